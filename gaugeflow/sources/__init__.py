"""Data sources and sinks: datasets, topics, tables, logs and files."""
