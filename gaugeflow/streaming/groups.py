"""Named consumer groups with independent offsets, lag reporting and offset resets.

As with a broker, messages are assumed to arrive in offset order within each partition.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
)

from gaugeflow.folders import Folder
from gaugeflow.sources.batch_log import empty_dataframe
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming.progress import Progress

_POSITION_SCHEMA = (
    "consumer_group STRING, msg_partition BIGINT, next_offset BIGINT, consumed BIGINT"
)


@dataclass(frozen=True)
class ConsumerGroup:
    """Keeps one checkpoint per pass over the topic, at ``root/name/<pass_id>``."""

    spark: SparkSession
    root: str
    name: str

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a consumer group")

    def job_options(self) -> dict:
        """Return the keyword arguments for running a ``ConsumerJob`` as this group."""
        return {
            "checkpoint": self._checkpoint(self._current_pass()).uri,
            "notes_position": True,
        }

    def previous_checkpoint(self) -> str | None:
        """Return the checkpoint used before the last reset, or None if there is none."""
        return (
            self._checkpoint(pass_id - 1).uri
            if (pass_id := self._current_pass())
            else None
        )

    def progress(self) -> Progress:
        return Progress(self.spark, self._checkpoint(self._current_pass()).uri)

    def reset(self) -> None:
        """Reset the group so its next run starts at the earliest offset. Nothing is deleted."""
        progress = self.progress()
        if not Folder(self.spark, progress.checkpoint).exists():
            raise LookupError(f"there is no consumer group {self.name} in {self.root}")
        if progress.last_planned() > progress.last_committed():
            raise RuntimeError(
                f"{self.name} is in the middle of a batch; let its job finish first"
            )
        if progress.last_planned() >= 0:
            self._checkpoint(self._current_pass() + 1).create()

    def _current_pass(self) -> int:
        return max((Folder(self.spark, self.root) / self.name).numbers(), default=0)

    def _checkpoint(self, pass_id: int) -> Folder:
        return Folder(self.spark, self.root) / f"{self.name}/{pass_id}"


def compute_consumer_lag(spark: SparkSession, root: str, topic: Topic) -> DataFrame:
    """Return the position and lag of each group under ``root`` for every non-empty partition.

    ``consumed`` counts the messages read since the last reset, and ``lag`` counts those not yet
    read or skipped. Offsets may have gaps, so lag is computed by scanning the topic's offsets,
    once for all groups.
    """
    group_names = [
        folder.name for folder in Folder(spark, root).children("*") if folder.numbers()
    ]
    group_dfs = (
        ConsumerGroup(spark, root, name)
        .progress()
        .position()
        .select(lit(name), "msg_partition", "next_offset", "consumed")
        for name in group_names
    )
    # Small enough to broadcast: one row per group and partition.
    positions_df = broadcast(
        reduce(DataFrame.union, group_dfs, empty_dataframe(spark, _POSITION_SCHEMA))
    )
    join_keys = ["consumer_group", "msg_partition"]
    offset = col("msg_offset")
    return (
        topic.read(spark)
        .withColumn("consumer_group", explode(lit(group_names).cast("array<string>")))
        .join(positions_df, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            coalesce(F.max("consumed"), lit(0)).alias("consumed"),
            count_if(isnull("next_offset") | (offset >= col("next_offset"))).alias(
                "lag"
            ),
            F.max("next_offset").alias("next_offset"),
            F.max(offset + 1).alias("end_offset"),
        )
    )
