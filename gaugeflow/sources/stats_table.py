"""Window statistics table, partitioned by day and sensor type.

Plain files do not support row-level updates, so an upsert rewrites the affected partitions. A table
supports only one writer at a time, and readers are not isolated from its writes.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    when,
)

from gaugeflow import schemas
from gaugeflow.functions.instants import utc_date
from gaugeflow.functions.keys import join_null_safe
from gaugeflow.operators.merge import latest_per_key, merge_once, upsert_rows
from gaugeflow.runtime import new_scratch_path, session_settings
from gaugeflow.sources import catalog
from gaugeflow.sources.partitions import arranged_by_partition

PARTITION_COLUMNS = ("window_date", "type_key")
SCRATCH_NAMESPACE = "gaugeflow_scratch"
# Count of non-null readings, needed to merge aggregates. Null means every reading had a value.
VALUE_COUNT = "value_count"

# A partition with multiple files is compacted if their average size is below this threshold.
_SMALL_FILE_BYTES = 4 << 20
_SWAPPED_MARKER = "_swapped"


class DuplicateKeyError(ValueError):
    """Raised when a batch of updates contains duplicate keys, making the upsert ambiguous."""


@dataclass(frozen=True)
class StatsStore(ABC):
    """Base class for a catalog table ``name`` (``namespace.table``) keyed by ``keys``.

    ``warehouse`` optionally overrides the catalog's default location for the namespace.
    """

    name: str
    warehouse: str | None = None
    schema: str = schemas.STATS_SCHEMA
    keys: tuple[str, ...] = schemas.STATS_KEY
    provider: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    @abstractmethod
    def create(self, spark: SparkSession) -> None:
        """Create the namespace and table if missing, and recover any interrupted write."""

    @abstractmethod
    def upsert(
        self, updates: DataFrame, null_safe: bool = True, check_keys: bool = True
    ) -> None:
        """Update the rows that match a key in ``updates`` and insert the unmatched updates.

        Behaves like ``upsert_rows``, or ``merge_once`` if ``null_safe=False``; both are idempotent.
        ``updates`` is scanned several times, so cache it if it is expensive to compute. Duplicate
        keys are rejected; disable ``check_keys`` for a group-by result, whose keys are unique.
        """

    @abstractmethod
    def compact(self, spark: SparkSession, keep_from: datetime | None = None) -> None:
        """Delete windows before ``keep_from`` and keep only the latest row per key."""

    def read(self, spark: SparkSession, sensor_type: str | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``sensor_type``."""
        predicate = lit(True) if sensor_type is None else self._is_of_type(sensor_type)
        return self._stored(spark).filter(predicate).select(*self.columns)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match a key in ``lookup_df``, including ``VALUE_COUNT``.

        ``lookup_df`` is scanned twice.
        """
        pruned = self._stored(lookup_df.sparkSession).filter(self._may_match(lookup_df))
        rows = pruned.select(*self.columns, VALUE_COUNT)
        return join_null_safe(
            rows, lookup_df.select(*self.keys), self.keys, "left_semi"
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        # Streaming jobs write through their own session, so this session's file cache may be stale.
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def _is_of_type(self, sensor_type: str) -> Column:
        return col("sensor_type") == sensor_type

    def _may_match(self, lookup_df: DataFrame) -> Column:
        """Build a partition pruning predicate for the days present in ``lookup_df``."""
        days = (
            lookup_df.select(utc_date("window_start").cast("string"))
            .dropna()
            .distinct()
            .collect()
        )
        day_starts = [f"TIMESTAMP '{day} 00:00:00Z'" for (day,) in days]
        filters = (
            f"window_start BETWEEN {ts} AND {ts} + INTERVAL 24 HOURS"
            for ts in day_starts
        )
        return expr(" OR ".join(filters) or "false")

    def _refuse_repeats(self, updates: DataFrame) -> None:
        if not updates.groupBy(*self.keys).count().filter("count > 1").isEmpty():
            raise DuplicateKeyError(f"updates to {self.name} repeat a key")


@dataclass(frozen=True)
class StatsTable(StatsStore):
    """A file-based table partitioned by UTC date and sensor type.

    Sensor types are not always valid directory names, so partitions use ``type_key`` instead.
    """

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        schema: str = schemas.STATS_SCHEMA,
        keys: Sequence[str] = schemas.STATS_KEY,
    ) -> "StatsTable":
        """Create an empty table in ``SCRATCH_NAMESPACE``."""
        table = cls(new_scratch_table_name(spark), schema=schema, keys=tuple(keys))
        table.create(spark)
        return table

    def create(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(self.name) or self._register(spark):
            self._complete_swaps(spark)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without checking for duplicate keys."""
        self._insert(with_value_count(rows), overwrite=False)

    def upsert(
        self, updates: DataFrame, null_safe: bool = True, check_keys: bool = True
    ) -> None:
        """Upsert ``updates``, reading and writing only the affected partitions, once each."""
        self._complete_swaps(updates.sparkSession)
        if partitions := self._partitions_of(updates, check_keys):
            self._merge_into(partitions, updates, null_safe)

    def upsert_in_turn(self, batches: DataFrame, batch_col: str = "batch_id") -> None:
        """Upsert batches sequentially, ordered by ``batch_col``, which must not be null.

        A single scan finds the partitions and checks the keys of all batches. The first batch with
        duplicate keys raises ``DuplicateKeyError``; earlier batches are not rolled back.
        """
        partitions = self._partitions_of(batches, True, [batch_col])
        get_batch_id = itemgetter(batch_col)
        if None in map(get_batch_id, partitions):
            raise ValueError(f"a load for {self.name} has no {batch_col}")
        self._complete_swaps(batches.sparkSession)
        for batch_id, batch_partitions in groupby(
            sorted(partitions, key=get_batch_id), get_batch_id
        ):
            self._merge_into(
                list(batch_partitions),
                batches.filter(col(batch_col) == batch_id),
                null_safe=True,
            )

    def compact(self, spark: SparkSession, keep_from: datetime | None = None) -> None:
        """Apply retention, deduplicate and compact small files, only in partitions that need it."""
        self._complete_swaps(spark)
        table_df = self._stored(spark)
        is_retained = is_within_retention(keep_from)
        files = collect_set(struct("_metadata.file_name", "_metadata.file_size"))
        total_bytes = aggregate(
            files["file_size"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        has_small_files = (size(files) > 1) & (
            total_bytes / size(files) < _SMALL_FILE_BYTES
        )
        retained_count = count_distinct(when(is_retained, struct(*self.keys)))
        agg_exprs = retained_count.alias("kept"), (
            (retained_count < count("*")) | has_small_files
        ).alias("is_due")
        to_compact = (
            table_df.groupBy(*self._partition)
            .agg(*agg_exprs)
            .filter("is_due")
            .collect()
        )
        if to_rewrite := [partition for partition in to_compact if partition.kept]:
            rows = table_df.filter(self._is_in(to_rewrite) & is_retained).select(
                *self.columns, VALUE_COUNT
            )
            self._insert(latest_per_key(rows, self.keys), overwrite=True)
        expired = [
            {name: row[name] for name in self._folders}
            for row in to_compact
            if not row.kept
        ]
        catalog.drop_partitions(spark, self.name, expired)

    @property
    def _folders(self) -> tuple[str, ...]:
        return (
            PARTITION_COLUMNS
            if "sensor_type" in self.columns
            else PARTITION_COLUMNS[:1]
        )

    @property
    def _partition(self) -> list[Column]:
        return [col(name).cast("string").alias(name) for name in self._folders]

    def _register(self, spark: SparkSession) -> bool:
        partition_fields = ("window_date DATE", "type_key STRING")[: len(self._folders)]
        table_schema = ", ".join(
            [self.schema, f"{VALUE_COUNT} BIGINT", *partition_fields]
        )
        return catalog.create_file_table(
            spark, self.name, table_schema, self._folders, self.provider, self.warehouse
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        partition_exprs = {
            "window_date": utc_date("window_start"),
            "type_key": type_key("sensor_type"),
        }
        return rows.withColumns({name: partition_exprs[name] for name in self._folders})

    def _is_of_type(self, sensor_type: str) -> Column:
        return col("type_key") == type_key(lit(sensor_type))

    def _may_match(self, lookup_df: DataFrame) -> Column:
        return self._is_in(self._partitions_of(lookup_df, check_keys=False))

    def _partitions_of(
        self, updates: DataFrame, check_keys: bool, group_cols: Sequence[str] = ()
    ) -> list[Row]:
        key_counts = (
            updates.groupBy(*group_cols, *self.keys).count()
            if check_keys
            else updates.withColumn("count", lit(1))
        )
        max_key_count = F.max("count").alias("copies")
        return (
            self._placed(key_counts)
            .groupBy(*group_cols, *self._partition)
            .agg(max_key_count)
            .collect()
        )

    def _merge_into(
        self, partitions: Sequence[Row], updates: DataFrame, null_safe: bool
    ) -> None:
        if invalid_partitions := sorted(
            self._label(row) for row in partitions if row.copies > 1
        ):
            raise DuplicateKeyError(
                f"updates to {self.name} repeat a key in {invalid_partitions}"
            )
        spark = updates.sparkSession
        updates = with_value_count(updates).select(*self.columns, VALUE_COUNT)
        target_df = (
            self._stored(spark).filter(self._is_in(partitions)).select(*updates.columns)
        )
        merge = upsert_rows if null_safe else merge_once
        merged = (
            merge(target_df, updates, self.keys) if target_df.inputFiles() else updates
        )
        self._insert(merged, overwrite=True)

    def _label(self, partition: Row) -> str:
        return "/".join(filter(None, (partition[name] for name in self._folders)))

    def _is_in(self, partitions: Sequence[Row]) -> Column:
        days = [
            lit(day).cast("date") for day in {row.window_date for row in partitions}
        ]
        labels = [self._label(partition) for partition in partitions]
        return col("window_date").isin(days) & concat_ws("/", *self._folders).isin(
            labels
        )

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        insert_df = self._placed(rows.select(*self.columns, VALUE_COUNT))
        overwrite_settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with (
            session_settings(rows.sparkSession, overwrite_settings),
            arranged_by_partition(insert_df, *self._folders) as rebalanced,
        ):
            rebalanced.write.insertInto(self.name, overwrite=overwrite)

    def _complete_swaps(self, spark: SparkSession) -> None:
        """Commit the partitions that an interrupted overwrite had fully staged but not yet moved.

        Spark stages all new partitions, then deletes each old one and renames its replacement.
        """
        table_dir = catalog.get_table_folder(spark, self.name)
        partition_glob = "/".join(f"{name}=*" for name in self._folders)
        for staging_dir in table_dir.children(".spark-staging-*"):
            if (
                not (staging_dir / "_SUCCESS").exists()
                or (staging_dir / _SWAPPED_MARKER).exists()
            ):
                continue
            for staged in staging_dir.children(partition_glob):
                if not (
                    target := table_dir / staged.uri.removeprefix(f"{staging_dir.uri}/")
                ).exists():
                    staged.move_to(target)
            spark.catalog.recoverPartitions(self.name)
            if pending_paths := staging_dir.matching(partition_glob):
                reader = spark.read.schema(f"{self.schema}, {VALUE_COUNT} BIGINT")
                self._insert(reader.load(pending_paths, self.provider), overwrite=True)
            staging_dir.mark(_SWAPPED_MARKER)


def type_key(sensor_type: Column | str) -> Column:
    """Build a unique, path-safe partition value from a sensor type's sanitized prefix and hash."""
    prefix = regexp_replace(substring(sensor_type, 1, 24), "[^A-Za-z0-9]", "_")
    return concat(prefix, lit("-"), substring(sha2(sensor_type, 256), 1, 32))


def new_scratch_table_name(spark: SparkSession) -> str:
    """Return a unique table name in ``SCRATCH_NAMESPACE``, located in the shared directory."""
    catalog.create_namespace(
        spark, SCRATCH_NAMESPACE, new_scratch_path(spark, "warehouse")
    )
    return f"{SCRATCH_NAMESPACE}.stats_{uuid.uuid4().hex}"


def with_value_count(stats: DataFrame) -> DataFrame:
    """Add a null ``VALUE_COUNT`` column to ``stats`` if it is missing."""
    if VALUE_COUNT in stats.columns:
        return stats
    return stats.withColumn(VALUE_COUNT, lit(None).cast("bigint"))


def is_within_retention(keep_from: datetime | None) -> Column:
    """Return a predicate for windows starting at or after ``keep_from``, always true if unset."""
    return col("window_start") >= keep_from if keep_from else lit(True)
