"""Print DataFrames to the console."""

from pyspark.sql import DataFrame


def preview(df: DataFrame, limit: int = 10) -> None:
    """Print the first ``limit`` rows without truncating values."""
    df.show(limit, truncate=False)


def echo(lines_df: DataFrame) -> None:
    """Print every value of a single-column DataFrame, fetching one partition at a time."""
    for (line,) in lines_df.toLocalIterator():
        print(line)
