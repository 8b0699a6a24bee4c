"""Checkpoint-based progress tracking for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugeflow.folders import Folder
from gaugeflow.sources.batch_state import BatchState

_POSITION_SCHEMA = (
    "msg_partition BIGINT, first_read BIGINT, next_offset BIGINT, consumed BIGINT"
)


@dataclass(frozen=True)
class Progress:
    """The batch progress in ``checkpoint``, plus the topic offsets if the job tracks them."""

    spark: SparkSession
    checkpoint: str

    def last_planned(self) -> int:
        """Return the id of the last started batch, or -1 if there is none."""
        return max(
            Folder(self.spark, f"{self.checkpoint}/offsets").numbers(), default=-1
        )

    def last_committed(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return max(
            Folder(self.spark, f"{self.checkpoint}/commits").numbers(), default=-1
        )

    def position(self) -> DataFrame:
        """Return each partition's committed ``first_read``, ``next_offset`` and ``consumed``.

        Skipped messages advance ``next_offset`` but do not affect ``first_read`` or ``consumed``.
        """
        return self._positions.after(self.spark, self.last_committed())

    def advance(self, messages_df: DataFrame, batch_id: int, was_read: bool) -> None:
        """Record the position after a batch. Its messages count as skipped unless ``was_read``."""
        offset = col("msg_offset")
        updates_df = messages_df.select(
            "msg_partition", when(lit(was_read), offset), offset + 1, lit(int(was_read))
        )
        positions_df = (
            self._positions.after(self.spark, batch_id - 1)
            .union(updates_df)
            .groupBy("msg_partition")
            .agg(
                F.min("first_read").alias("first_read"),
                F.max("next_offset").alias("next_offset"),
                F.sum("consumed").alias("consumed"),
            )
        )
        self._positions.write(positions_df, batch_id)

    @property
    def _positions(self) -> BatchState:
        return BatchState(f"{self.checkpoint}/position", _POSITION_SCHEMA)
