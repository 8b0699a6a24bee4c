"""Statistics tables created by other writers, and a factory that opens any stats table by name."""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, struct, when

from gaugeflow.folders import Folder
from gaugeflow.functions.keys import join_null_safe
from gaugeflow.operators.merge import latest_per_key, merge_once, upsert_rows
from gaugeflow.operators.stats import HOURLY, Grain
from gaugeflow.runtime import session_settings
from gaugeflow.sources import catalog
from gaugeflow.sources.merge_table import MergeStatsTable
from gaugeflow.sources.stats_table import (
    PARTITION_COLUMNS,
    StatsStore,
    StatsTable,
    is_within_retention,
    with_value_count,
)

FILE_FORMATS = ("parquet", "orc")
ROW_LEVEL_FORMATS = ("iceberg",)

_COPY, _RESTORED = ".rewrite-", "_restored"


def open_stats_table(
    spark: SparkSession,
    name: str,
    provider: str = "parquet",
    warehouse: str | None = None,
    grain: Grain = HOURLY,
) -> StatsStore:
    """Open table ``name`` in format ``provider``, whichever writer created it, or create it."""
    if provider in ROW_LEVEL_FORMATS:
        table_cls = MergeStatsTable
    else:
        table_cls = (
            ForeignStatsTable
            if _detect_foreign_table(spark, name, provider, warehouse)
            else StatsTable
        )
    table = table_cls(name, warehouse, grain.schema, grain.row_key, provider)
    table.create(spark)
    return table


@dataclass(frozen=True)
class ForeignStatsTable(StatsStore):
    """An existing file-based table whose format, schema and partitioning are preserved.

    It is not partitioned by day, so updating any existing row rewrites the whole table. New keys
    are appended.
    """

    def create(self, spark: SparkSession) -> None:
        for backup in _find_unrestored_backups(
            spark, catalog.get_table_folder(spark, self.name)
        ):
            self._overwrite(spark, backup)
            backup.mark(_RESTORED)

    def upsert(
        self, updates_df: DataFrame, null_safe: bool = True, check_keys: bool = True
    ) -> None:
        if check_keys:
            self._refuse_repeats(updates_df)
        stored_df = self._stored(updates_df.sparkSession)
        incoming_df = with_value_count(updates_df).select(*stored_df.columns)
        if join_null_safe(
            stored_df, incoming_df.select(*self.keys), self.keys, "left_semi"
        ).isEmpty():
            incoming_df.hint("rebalance").write.insertInto(self.name)
        else:
            self._rewrite(
                (upsert_rows if null_safe else merge_once)(
                    stored_df, incoming_df, self.keys
                )
            )

    def compact(self, spark: SparkSession, keep_from: datetime | None = None) -> None:
        stored_df = self._stored(spark)
        is_retained = is_within_retention(keep_from)
        retained_key_count = count_distinct(when(is_retained, struct(*self.keys)))
        if stored_df.agg(retained_key_count < count("*")).first()[0]:
            self._rewrite(latest_per_key(stored_df.filter(is_retained), self.keys))

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``.

        Spark truncates the table before writing, so the rows are backed up to a sibling folder
        until the overwrite completes.
        """
        spark = df.sparkSession
        table_folder = catalog.get_table_folder(spark, self.name)
        backup = Folder(spark, f"{table_folder.uri}{_COPY}{uuid.uuid4().hex}")
        writer = df.write.partitionBy(*catalog.get_partition_columns(spark, self.name))
        writer.save(backup.uri, self.provider)
        self._overwrite(spark, backup)
        (backup / "_SUCCESS").remove()
        backup.remove()

    def _overwrite(self, spark: SparkSession, backup: Folder) -> None:
        df = spark.read.load(backup.uri, self.provider, spark.table(self.name).schema)
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            df.write.insertInto(self.name, overwrite=True)


def _detect_foreign_table(
    spark: SparkSession, name: str, provider: str, warehouse: str | None
) -> bool:
    """Return whether another writer created ``name``, registering such a table if orphaned."""
    if spark.catalog.tableExists(name):
        return PARTITION_COLUMNS[0] not in spark.table(name).columns
    if not (folder := catalog.find_orphaned_folder(spark, name, warehouse)):
        return False
    backups = _find_unrestored_backups(spark, folder)
    if not backups and folder.matching("[^._]*") == folder.matching(
        f"{PARTITION_COLUMNS[0]}=*"
    ):
        return False
    catalog.register_external_table(spark, name, folder, provider, *backups[:1])
    return True


def _find_unrestored_backups(spark: SparkSession, table_folder: Folder) -> list[Folder]:
    backups = Folder(spark, table_folder.uri.rpartition("/")[0]).children(
        f"{table_folder.name}{_COPY}*"
    )
    complete_backups = (backup for backup in backups if (backup / "_SUCCESS").exists())
    return [backup for backup in complete_backups if not (backup / _RESTORED).exists()]
