"""Helpers for partitioned writes: rebalancing and dynamic partition overwrite."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from gaugeflow.runtime import session_settings

_REBALANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Opening files dominates the cost of small writes, so keep tiny partitions in parallel tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@contextmanager
def arranged_by_partition(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced by ``partition_by``. Run the write inside the ``with`` block.

    Rebalancing writes a small partition to one file and splits a large one across many tasks.
    """
    with session_settings(rows.sparkSession, _REBALANCE_SETTINGS):
        yield rows.hint("rebalance", *partition_by)


def partition_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)
