"""Load, maintain and query the hourly statistics table."""

import logging
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gaugeflow import schemas
from gaugeflow.functions.instants import utc_date
from gaugeflow.operators import history, stats
from gaugeflow.operators.merge import latest_per_key, merge_rows
from gaugeflow.runtime import cached, materialize, new_scratch_path
from gaugeflow.sources import catalog, console
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.dataset import Dataset
from gaugeflow.sources.foreign_table import open_stats_table
from gaugeflow.sources.stats_table import StatsTable, new_scratch_table_name

logger = logging.getLogger(__name__)

AS_OF = datetime(2025, 3, 10, 12, 30, tzinfo=UTC)
KEEP_FROM = datetime(2025, 3, 8, 12, tzinfo=UTC)


def stats_table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create, load, list and drop a statistics table, and return a summary of its partitions."""
    table = StatsTable.scratch(spark)
    table.append(Dataset(spark, folder).stored_stats())
    table.create(spark)
    logger.info("namespaces: %s", catalog.list_namespaces(spark))
    logger.info(
        "tables: %s", catalog.list_tables(spark, catalog.get_namespace(table.name))
    )
    partitions = materialize(stats.partition_summary(table.read(spark)), "partitions")
    catalog.drop_table(spark, table.name)
    return partitions


def catalog_table_upkeep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Show, backfill, compact and purge another writer's table, summarizing it after each step."""
    dataset = Dataset(spark, folder)
    table_name = new_scratch_table_name(spark)
    stage_summaries = []
    dataset.stored_stats().write.saveAsTable(table_name, format="parquet")

    def record_summary(stage: str) -> None:
        summary = stats.table_summary(open_stats_table(spark, table_name).read(spark))
        stage_summaries.append(
            materialize(summary.select(lit(stage).alias("stage"), "*"), stage)
        )

    record_summary("show")
    with cached(stats.history_stats(dataset.readings())) as hourly_stats:
        open_stats_table(spark, table_name).upsert(hourly_stats, check_keys=False)
    record_summary("backfill")
    open_stats_table(spark, table_name).compact(spark)
    record_summary("compact")
    catalog.drop_table(spark, table_name)
    record_summary("purge")
    return reduce(DataFrame.union, stage_summaries)


def stats_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch, in order, into a copy of the stored statistics and return the result."""
    dataset = Dataset(spark, folder)
    table = StatsTable.scratch(spark)
    table.append(dataset.stored_stats())
    table.upsert_in_turn(dataset.stats_batches())
    return table.read(spark)


def stats_merge_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a single plain ``MERGE`` of the latest loaded row per key into the stored rows."""
    dataset = Dataset(spark, folder)
    latest_rows = latest_per_key(
        dataset.stats_batches(), schemas.STATS_KEY, by="batch_id"
    )
    return merge_rows(
        dataset.stored_stats(), latest_rows.drop("batch_id", "unit"), schemas.STATS_KEY
    )


def stats_append_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch, in order, to a log with schema evolution; later batches add ``unit``."""
    batch_log = BatchLog(
        new_scratch_path(spark, "stats-log"),
        f"{schemas.STATS_SCHEMA}, unit STRING",
        "window_start",
    )
    for batch_id, batch in _iter_load_batches(Dataset(spark, folder).stats_batches()):
        batch_log.append_as_delivered(batch, batch_id)
    columns = schemas.column_names(schemas.STATS_BATCH_SCHEMA)
    return batch_log.read_evolved(spark).select(
        *columns, utc_date("window_start").alias("window_date")
    )


def stats_table_compaction(
    spark: SparkSession, folder: str, keep_from: datetime = KEEP_FROM
) -> DataFrame:
    """Compact a copy of the stored statistics, dropping expired hours and deduplicating by key."""
    table = StatsTable.scratch(spark)
    table.append(Dataset(spark, folder).stored_stats())
    table.compact(spark, keep_from)
    return table.read(spark)


def stats_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows written by each batch."""
    return history.summarize_loads(Dataset(spark, folder).stats_batches())


def stats_as_of(
    spark: SparkSession, folder: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return a snapshot of the loaded statistics as of ``moment``."""
    return history.as_of(Dataset(spark, folder).stats_batches(), moment)


def stats_changes_between_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed of the rows inserted or updated by each batch."""
    return history.build_change_feed(Dataset(spark, folder).stats_batches())


def stats_for_type(
    spark: SparkSession, folder: str, sensor_type: str = "temperature"
) -> DataFrame:
    """Return the stored statistics for one sensor type, newest first."""
    return stats.select_stats_newest_first(
        Dataset(spark, folder).stored_stats(), sensor_type
    )


def latest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent stored rows."""
    return stats.get_latest_windows(Dataset(spark, folder).stored_stats())


def stats_preview(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Print and return up to ``limit`` arbitrary stored rows, without a full table scan."""
    preview_rows = Dataset(spark, folder).stored_stats().limit(limit)
    console.preview(preview_rows, limit)
    return preview_rows


def stats_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored hourly statistics by day."""
    return stats.daily_rollup(Dataset(spark, folder).stored_stats())


def stats_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each sensor's hourly statistics as backfill candidates."""
    return stats.find_missing_hours(Dataset(spark, folder).stored_stats())


def _iter_load_batches(batches: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch in order with its producer's schema, dropping ``unit`` if it is all null."""
    unit_counts = batches.groupBy("batch_id").agg(count("unit")).collect()
    for batch_id, unit_count in sorted(unit_counts):
        batch = batches.filter(col("batch_id") == batch_id).drop("batch_id")
        yield batch_id, batch if unit_count else batch.drop("unit")
