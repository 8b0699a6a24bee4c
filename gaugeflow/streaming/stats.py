"""Streaming jobs that upsert window statistics into a table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from gaugeflow.folders import Folder
from gaugeflow.operators.messages import decode_readings
from gaugeflow.operators.stats import (
    HOURLY,
    Grain,
    accumulate_stats,
    finalize_stats,
    partial_stats,
    select_window_keys,
)
from gaugeflow.runtime import cached
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.stats_table import VALUE_COUNT, StatsStore
from gaugeflow.streaming.base import ConsumerJob, with_batch_time
from gaugeflow.streaming.progress import Progress
from gaugeflow.streaming.stats_history import StatsHistory

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 5


@dataclass(frozen=True, kw_only=True)
class _StatsJob(ConsumerJob):
    table: StatsStore
    grain: Grain = HOURLY
    decode: Callable[[DataFrame], DataFrame] = decode_readings

    null_safe: ClassVar[bool] = True

    @property
    def history(self) -> StatsHistory:
        return StatsHistory(self.checkpoint, self.grain)

    def prepare(self, spark: SparkSession) -> None:
        self.history.claim(spark)
        self.table.create(spark)

    def _upsert(
        self, stats_df: DataFrame, message_count: int | None, batch_id: int
    ) -> None:
        """Upsert ``stats_df`` into the table, unless the batch had no messages."""
        if not message_count:
            logger.info("batch %d is empty", batch_id)
            return
        self.table.upsert(stats_df, self.null_safe, check_keys=False)
        logger.info(
            "batch %d: merged %d messages into %s",
            batch_id,
            message_count,
            self.table.name,
        )
        if logger.isEnabledFor(logging.INFO):
            for (row_json,) in stats_df.select(
                to_json(struct(*self.table.columns))
            ).take(_MAX_LOGGED_ROWS):
                logger.info("batch %d: %s", batch_id, row_json)


@dataclass(frozen=True, kw_only=True)
class AccumulatingStatsJob(_StatsJob):
    """Accumulates each message exactly once, regardless of lateness or batch boundaries.

    Adding a batch directly to the table would double-count it on replay. Instead, the updated rows
    go to ``history`` first as a write-ahead log, and a replay upserts those same rows. A batch
    reads only its own log entry.

    ``replays`` is the checkpoint of an earlier job that consumed the topic and tracked its offsets.
    Messages that job already added to the same table are not counted again.
    """

    replays: str | None = None

    def prepare(self, spark: SparkSession) -> None:
        super().prepare(spark)
        if VALUE_COUNT not in spark.table(self.table.name).columns:
            raise ValueError(
                f"add the column {VALUE_COUNT} BIGINT to {self.table.name} first"
            )
        table_marker = Folder(spark, self.checkpoint) / "table"
        if table_marker.read_text():
            return
        if not (existing_df := self.table.read(spark)).isEmpty():
            self.history.begin_with(existing_df)
            replayed_table = (
                self.replays and Folder(spark, f"{self.replays}/table").read_text()
            )
            if replayed_table == self.table.name:
                consumed_df = Progress(spark, self.replays).position().dropna()
                inherited_df = _prior_offsets_log(self.replays).read(spark)
                _prior_offsets_log(self.checkpoint).append(
                    inherited_df.unionByName(consumed_df, True), batch_id=0
                )
        table_marker.write_text(self.table.name)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        log = self.history.log
        if not log.has_batch(spark, batch_id):
            partials_df = partial_stats(
                self.decode(self._uncounted(batch_df)), self.grain
            )
            if batch_id == 0 and self.table.read(spark).isEmpty():
                # The initial backlog, by far the largest batch, has no existing rows to merge with.
                log.append(accumulate_stats(None, partials_df, self.grain), batch_id)
            else:
                with cached(partials_df):
                    existing_df = self.table.matching(
                        select_window_keys(partials_df, self.grain)
                    )
                    log.append(
                        accumulate_stats(existing_df, partials_df, self.grain), batch_id
                    )
        stats_df = log.read_batches(spark, batch_id)
        message_count = stats_df.agg(self.history.messages()).first()[0]
        self._upsert(
            stats_df.filter(isnotnull("window_start")), message_count, batch_id
        )

    def _uncounted(self, batch_df: DataFrame) -> DataFrame:
        offsets_log = _prior_offsets_log(self.checkpoint)
        if offsets_log.is_empty(batch_df.sparkSession):
            return batch_df
        # Small enough to broadcast: one row per partition for each earlier pass over the topic.
        ranges_df = broadcast(offsets_log.read(batch_df.sparkSession))
        is_in_range = batch_df.msg_offset.between(
            ranges_df.first_read, ranges_df.next_offset - 1
        )
        is_counted = (batch_df.msg_partition == ranges_df.msg_partition) & is_in_range
        return batch_df.join(ranges_df, is_counted, "left_anti")


def _prior_offsets_log(checkpoint: str) -> BatchLog:
    """Return the log of offset ranges already in the table when this checkpoint's job started."""
    schema = "msg_partition BIGINT, first_read BIGINT, next_offset BIGINT"
    return BatchLog(f"{checkpoint}/counted", schema)


@dataclass(frozen=True, kw_only=True)
class ReplacingStatsJob(_StatsJob):
    """Overwrites matching rows with each batch's aggregates, like a plain ``MERGE``.

    No write-ahead log is needed, but a window that spans batches reflects only the last one, and a
    group with a null key is inserted again by every batch that contains it.
    """

    null_safe = False

    def source(self, spark: SparkSession) -> DataFrame:
        return with_batch_time(super().source(spark))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch timestamp lets a replay identify the rows inserted by its first attempt.
        batch_time_row = batch_df.select(unix_micros("batch_time")).first()
        batch_time = (
            timestamp_micros(lit(batch_time_row[0])) if batch_time_row else None
        )
        with cached(partial_stats(self.decode(batch_df), self.grain)) as partials_df:
            message_count = partials_df.agg(F.sum("reading_count")).first()[0]
            self._upsert(
                finalize_stats(partials_df, self.grain, batch_time),
                message_count,
                batch_id,
            )
