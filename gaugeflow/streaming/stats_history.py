"""Version history and time travel for the statistics job's table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from gaugeflow import schemas
from gaugeflow.folders import Folder
from gaugeflow.functions.instants import MICROSECOND, to_micros
from gaugeflow.functions.numbers import floor_divide
from gaugeflow.operators.merge import latest_per_key, upsert_rows
from gaugeflow.operators.stats import Grain
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.streaming.progress import Progress


class UnknownVersionError(LookupError):
    """The requested table version does not exist."""


@dataclass(frozen=True)
class StatsHistory:
    """A changelog of the rows written by each batch, stored under the job's ``checkpoint``.

    Version 0 is the table's initial snapshot, and batch ``n`` produces version ``n + 1``. Reading
    the history requires neither the topic nor the table. Changes from other writers appear only
    once a batch updates the affected rows.
    """

    checkpoint: str
    grain: Grain

    @classmethod
    def at(cls, spark: SparkSession, checkpoint: str) -> "StatsHistory":
        """Load the history from an existing ``checkpoint``, parsing the grain from its marker."""
        markers = Folder(spark, checkpoint).children("grain-*")
        if not markers or not Folder(spark, f"{checkpoint}/versions").exists():
            raise UnknownVersionError(
                f"no statistics job has left a version in {checkpoint}"
            )
        _, length, pane, *keys = markers[0].name.split("-")
        slide = None if pane == length else int(pane) * MICROSECOND
        return cls(
            checkpoint,
            Grain(int(length) * MICROSECOND, tuple(filter(None, keys)), slide),
        )

    @property
    def log(self) -> BatchLog:
        """The log of each batch's ``accumulate_stats`` output."""
        schema = f"{self.grain.schema}, value_count BIGINT, added BIGINT"
        return BatchLog(f"{self.checkpoint}/versions", schema)

    def claim(self, spark: SparkSession) -> None:
        """Record this grain in the checkpoint, or raise ``ValueError`` if it has another."""
        checkpoint_dir = Folder(spark, self.checkpoint)
        grain = self.grain
        marker = f"grain-{to_micros(grain.length)}-{to_micros(grain.pane)}-{'-'.join(grain.keys)}"
        if not (checkpoint_dir / marker).exists():
            if checkpoint_dir.matching("grain-*"):
                raise ValueError(
                    f"{self.checkpoint} belongs to a job with other windows or keys"
                )
            checkpoint_dir.mark(marker)

    def begin_with(self, initial_df: DataFrame) -> None:
        """Save ``initial_df``, the table's contents at the job's first start, as version 0."""
        self.log.append_as_delivered(initial_df, batch_id=-1)

    def messages(self) -> Column:
        """Return an aggregate counting log rows' source messages, even those with no timestamp."""
        return floor_divide(F.sum("added"), self.grain.length // self.grain.pane)

    def latest_version(self, spark: SparkSession) -> int:
        return Progress(spark, self.checkpoint).last_committed() + 1

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return ``committed_at``, ``rows_written`` and ``messages`` per non-empty ``version``."""
        return (
            self._up_to(spark, self.latest_version(spark))
            .groupBy(col("written_in").alias("version"))
            .agg(
                F.max("processed_at").alias("committed_at"),
                count("window_start").alias("rows_written"),
                self.messages().alias("messages"),
            )
        )

    def as_of(self, spark: SparkSession, version: int) -> DataFrame:
        """Return the table as of ``version``; ``written_in`` is the version that wrote each row."""
        if not 0 <= version <= (latest_version := self.latest_version(spark)):
            raise UnknownVersionError(
                f"there is no version {version}; the latest is {latest_version}"
            )
        columns = [*schemas.column_names(self.grain.schema), "written_in"]
        log_df = (
            self._up_to(spark, version)
            .filter(isnotnull("window_start"))
            .select(*columns)
        )
        latest_df = latest_per_key(
            log_df.filter("written_in > 0"), self.grain.row_key, by="written_in"
        )
        return upsert_rows(
            log_df.filter("written_in = 0"), latest_df, self.grain.row_key
        )

    def _up_to(self, spark: SparkSession, version: int) -> DataFrame:
        log_df = self.log.read(spark).filter(col("batch_id") < version)
        return log_df.withColumn("written_in", (col("batch_id") + 1).cast("int"))
