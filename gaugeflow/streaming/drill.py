"""Failure injection and run metrics for verifying that a job recovers from a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gaugeflow.streaming.base import StreamJob
from gaugeflow.streaming.stats import AccumulatingStatsJob

_CRASH_MESSAGE = "planned crash of a recovery drill"
_RUN_SCHEMA = "run_no INT, input_rows BIGINT, table_rows BIGINT, total_readings BIGINT, updated_rows BIGINT"


def crash_after_writing(spark: SparkSession, job: StreamJob) -> bool:
    """Crash ``job`` between its next batch write and the checkpoint commit, the worst case.

    Return whether the crash was triggered. A job with no new input terminates normally.
    """

    def inject_failure(batch_id: int) -> None:
        raise RuntimeError(f"{_CRASH_MESSAGE} in batch {batch_id}")

    try:
        job.start(spark, after_batch=inject_failure).awaitTermination()
    except StreamingQueryException as exc:
        if _CRASH_MESSAGE not in str(exc):
            raise
        return True
    return False


class RunLedger:
    """Collects per-run metrics for a statistics job from its table and batch log."""

    def __init__(self, spark: SparkSession, job: AccumulatingStatsJob):
        self._spark, self._job = spark, job
        self._last_batch = -1
        self._runs: list[tuple[int, ...]] = []

    def run(self) -> None:
        """Drain the topic and record the rows read and updated since the previous run."""
        self._job.run(self._spark)
        last_batch, input_rows, updated_rows = self._changes().first()
        stats_df = self._job.table.read(self._spark)
        table_rows, total_readings = stats_df.agg(
            count("*"), F.sum("reading_count")
        ).first()
        self._runs.append(
            (input_rows or 0, table_rows, total_readings or 0, updated_rows)
        )
        self._last_batch = self._last_batch if last_batch is None else last_batch

    def runs(self) -> DataFrame:
        """Return one row per run; ``updated_rows`` counts existing rows that gained messages."""
        rows = [
            (run_no, *metrics) for run_no, metrics in enumerate(self._runs, start=1)
        ]
        return self._spark.createDataFrame(rows, _RUN_SCHEMA)

    def _changes(self) -> DataFrame:
        history = self._job.history
        written_df = history.log.read(self._spark).filter(
            col("batch_id") > self._last_batch
        )
        changes_df = written_df.groupBy(*self._job.grain.row_key).agg(
            F.max("batch_id").alias("last_batch"),
            F.sum("added").alias("added"),
            (F.max("reading_count") > F.sum("added")).alias("was_in_table"),
        )
        return changes_df.agg(
            F.max("last_batch"), history.messages(), count_if("was_in_table")
        )
