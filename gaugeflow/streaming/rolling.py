"""Alert job whose JSON files span batches and roll over by age, inactivity or size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugeflow.folders import Folder
from gaugeflow.functions.instants import MINUTE
from gaugeflow.sources.alert_files import AlertFiles, line_size
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.streaming.alerts import AlertJob
from gaugeflow.streaming.base import BatchOutput

_POLL_SECONDS = 10


@dataclass(frozen=True, kw_only=True)
class RollingAlertJob(AlertJob):
    """Commits each batch to the ``alerts`` log and publishes the batches to ``files`` on rollover.

    Spark cannot append to a file, so the log buffers pending alerts. A rollover happens when the
    oldest is ``max_age`` old, the newest is ``max_idle`` old, they reach the file size limit, or
    the job ends. Until then, the alerts are not visible to readers of ``files``.
    """

    alerts: BatchLog
    files: AlertFiles
    max_age: timedelta = 5 * MINUTE
    max_idle: timedelta = 2 * MINUTE

    def outputs(self) -> Sequence[BatchOutput]:
        return *super().outputs(), self.files

    def run(
        self, spark: SparkSession, trigger_interval: timedelta | None = None
    ) -> None:
        """Run the query and poll for rollovers, since an idle topic triggers no batches."""
        query = self.start(spark, trigger_interval)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self.roll(spark)
        finally:
            query.stop()
        self.roll(spark, closing=True)

    def roll(
        self, spark: SparkSession, now: datetime | None = None, closing: bool = False
    ) -> bool:
        """Publish pending alerts if due at ``now`` or if ``closing``; return whether they rolled.

        A rollover is written under its first batch id. Its last batch id is recorded before the
        write, so an interrupted rollover is retried with the same batch range.
        """
        now = now or datetime.now(UTC)
        checkpoint_dir = Folder(spark, self.checkpoint)
        last_started = max((checkpoint_dir / "rolling").numbers(), default=-1)
        last_completed = max((checkpoint_dir / "rolled").numbers(), default=-1)
        if last_started > last_completed:
            self._publish(spark, last_completed + 1, last_started)
        first_batch = last_started + 1
        last_batch = self.last_committed(spark)
        if first_batch > last_batch:
            return False
        is_due_df = self.alerts.read_batches(
            spark, *range(first_batch, last_batch + 1)
        ).agg(
            (F.sum(line_size()) >= self.files.max_bytes)
            | (F.min("detected_at") <= now - self.max_age)
            | (F.max("detected_at") <= now - self.max_idle)
            | (count("*") == 0)
        )
        if not (closing or is_due_df.first()[0]):
            return False
        (checkpoint_dir / "rolling").mark(str(last_batch))
        self._publish(spark, first_batch, last_batch)
        return True

    def _publish(self, spark: SparkSession, first_batch: int, last_batch: int) -> None:
        self.files.append(
            self.alerts.read_batches(spark, *range(first_batch, last_batch + 1)),
            first_batch,
        )
        Folder(spark, f"{self.checkpoint}/rolled").mark(str(last_batch))
