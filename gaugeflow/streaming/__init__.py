"""Structured Streaming jobs.

No job uses a watermark, because messages can arrive days late and must still be processed. State
that grows over time is kept in day-partitioned tables instead of the state store, and each batch
reads only the partitions it needs. All table and file writes are idempotent, so replaying a batch
creates no duplicates; only publishing to a topic is at-least-once.
"""
