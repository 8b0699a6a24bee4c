"""Tests for idempotency and crash recovery of the partitioned table and the append-only log."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import concat, lit, raise_error

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR
from gaugeflow.sources import catalog
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.foreign_table import ForeignStatsTable, open_stats_table
from gaugeflow.sources.merge_table import MergeStatsTable
from gaugeflow.sources.stats_table import DuplicateKeyError, StatsTable
from tests.building import at, create_dataframe, parse_utc
from tests.comparing import assert_same_rows


def hour(
    day_hour: str,
    sensor_id: str | None = "t-1",
    sensor_type: str | None = "temperature",
    version: int = 1,
):
    start = at(f"2025-03-{day_hour}:00")
    written_at = at("2025-03-11T00:00") + version * HOUR
    return (
        start,
        start + HOUR,
        sensor_id,
        sensor_type,
        "hall",
        1.0,
        1.0,
        1.0,
        None,
        version,
        written_at,
    )


def stats(spark, *rows):
    return create_dataframe(spark, list(rows), schemas.STATS_SCHEMA)


def loads(spark, *batch_rows):
    rows = [(batch_id, *row) for batch_id, row in batch_rows]
    return create_dataframe(spark, rows, f"batch_id BIGINT, {schemas.STATS_SCHEMA}")


def open_table(spark, warehouse: Path, provider: str = "parquet"):
    """Open the table in ``warehouse`` under a name not yet registered in the catalog."""
    return open_stats_table(
        spark, f"test_{uuid.uuid4().hex}.hourly", provider, str(warehouse)
    )


@pytest.fixture
def table(spark, tmp_path) -> StatsTable:
    return open_table(spark, tmp_path)


def test_create_and_drop_are_idempotent(spark, table, tmp_path):
    namespace = catalog.get_namespace(table.name)
    table.append(stats(spark, hour("08T10")))
    table.create(spark)
    assert table.read(spark).count() == 1
    assert namespace in catalog.list_namespaces(spark)
    assert catalog.list_tables(spark, namespace) == [table.name]

    catalog.drop_table(spark, table.name)
    catalog.drop_table(spark, table.name)
    assert catalog.list_tables(spark, namespace) == []
    assert not (tmp_path / "hourly").exists()


def test_drop_from_later_session_deletes_table_data(spark, table, tmp_path, caplog):
    table.append(stats(spark, hour("08T10")))
    catalog.drop_table(spark, open_table(spark, tmp_path).name)
    assert str(tmp_path / "hourly") in caplog.text
    open_table(spark, tmp_path).upsert(stats(spark, hour("08T11")))
    assert_same_rows(open_table(spark, tmp_path).read(spark), [hour("08T11")])


def test_non_ascii_and_long_sensor_types_are_isolated_and_readable_in_sql(spark, table):
    sensor_types = ["온도", "습도", "x" * 65, "x" * 66]
    table.append(
        stats(spark, *(hour("08T10", sensor_type=name) for name in sensor_types))
    )
    files_before = [table.read(spark, name).inputFiles() for name in sensor_types]
    table.upsert(stats(spark, hour("08T10", sensor_type="온도", version=2)))
    files_after = [table.read(spark, name).inputFiles() for name in sensor_types]
    assert files_before[0] != files_after[0] and files_before[1:] == files_after[1:]
    assert_same_rows(
        spark.sql(f"SELECT sensor_type FROM {table.name}"), [(t,) for t in sensor_types]
    )


def test_each_sensor_type_round_trips_through_its_own_partition(spark, table):
    sensor_types = [
        "temperature",
        "Temperature",
        "humidity ",
        "007",
        "",
        "온도",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    table.append(
        stats(
            spark, *(hour("08T10", sensor_type=name) for name in [*sensor_types, None])
        )
    )
    assert_same_rows(
        table.read(spark).select("sensor_type"),
        [(name,) for name in [*sensor_types, None]],
    )
    for name in sensor_types:
        assert_same_rows(table.read(spark, name), [hour("08T10", sensor_type=name)])
        assert len(table.read(spark, name).inputFiles()) == 1


def test_upsert_is_idempotent_and_does_not_rewrite_other_partitions(spark, table):
    other_partition_rows = [hour("09T10"), hour("08T10", sensor_type="humidity")]
    table.append(stats(spark, *other_partition_rows))
    other_partition_files = set(table.read(spark).inputFiles())
    table.append(
        stats(spark, hour("08T10", None), hour("08T10", None, version=2), hour("08T11"))
    )

    updates = [hour("08T10", None, version=3), hour("08T12", version=3)]
    for _ in range(2):
        table.upsert(stats(spark, *updates))
        assert_same_rows(
            table.read(spark), [*other_partition_rows, hour("08T11"), *updates]
        )
    assert other_partition_files < set(table.read(spark).inputFiles())


def test_non_null_safe_upsert_keeps_duplicates_and_never_matches_null_keys(
    spark, table
):
    table.append(
        stats(spark, hour("08T10", None), hour("08T11"), hour("08T11", version=2))
    )
    table.upsert(
        stats(spark, hour("08T10", None, version=3), hour("08T11", version=3)),
        null_safe=False,
    )
    expected = [
        hour("08T10", None),
        hour("08T10", None, version=3),
        *[hour("08T11", version=3)] * 2,
    ]
    assert_same_rows(table.read(spark), expected)


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError, match="2025-03-08/temperature"):
        table.upsert(stats(spark, hour("08T10", None), hour("08T10", None, version=2)))
    assert table.read(spark).isEmpty()


def test_batches_are_applied_in_order_until_one_has_duplicate_keys(spark, table):
    latest = hour("08T10", None, version=2)
    other_day = hour("09T10")
    duplicate = hour("10T10")
    batch_rows = [
        (10, latest),
        (9, hour("08T10", None)),
        (9, other_day),
        (11, duplicate),
        (11, duplicate),
    ]
    with pytest.raises(DuplicateKeyError, match="2025-03-10/temperature"):
        table.upsert_in_turn(loads(spark, *batch_rows, (12, hour("11T10"))))
    assert_same_rows(table.read(spark), [latest, other_day])


def test_batch_upsert_ignores_empty_input_and_rejects_null_batch_id(spark, table):
    table.upsert_in_turn(loads(spark))
    with pytest.raises(ValueError, match="no batch_id"):
        table.upsert_in_turn(loads(spark, (1, hour("08T10")), (None, hour("08T11"))))
    assert table.read(spark).isEmpty()


def test_crash_during_partition_overwrite_loses_no_rows(spark, table, tmp_path):
    # Simulate an interrupted overwrite: day 8 is deleted but not yet replaced, and day 9 is stale.
    table.append(stats(spark, hour("07T10"), hour("09T10")))
    staged_rows = [hour("08T10"), hour("08T11", version=2), hour("09T10", version=2)]
    open_table(spark, tmp_path / "other").append(stats(spark, *staged_rows))
    staging_dir = (tmp_path / "other/hourly").rename(
        tmp_path / "hourly/.spark-staging-killed"
    )
    (staging_dir / "_SUCCESS").touch()

    recovered_table = open_table(spark, tmp_path)
    assert_same_rows(recovered_table.read(spark), [hour("07T10"), *staged_rows])
    assert not list(staging_dir.glob("window_date=2025-03-08/*"))
    recovered_table.upsert(stats(spark, hour("09T10", version=3)))
    expected = [hour("07T10"), *staged_rows[:2], hour("09T10", version=3)]
    assert_same_rows(open_table(spark, tmp_path).read(spark), expected)


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    table.append(stats(spark, hour("08T10")))
    failing_expr = raise_error(concat("location", lit(" failed"))).cast("double")
    with pytest.raises(Exception, match="hall failed"):
        table.upsert(
            stats(spark, hour("08T11"))
            .repartition(2)
            .withColumn("avg_value", failing_expr)
        )
    assert_same_rows(table.read(spark), [hour("08T10")])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


@pytest.mark.parametrize(
    ("provider", "partition_by"), [("parquet", []), ("orc", ["sensor_type"])]
)
def test_foreign_table_preserves_layout_after_crash(
    spark, tmp_path, monkeypatch, provider, partition_by
):
    def truncate_and_crash(self, spark, copy):
        spark.createDataFrame([], spark.table(self.name).schema).write.insertInto(
            self.name, overwrite=True
        )
        raise OSError("crash")

    existing_rows = [
        hour("07T10", sensor_type="co2"),
        hour("08T10"),
        hour("08T10", version=2),
        hour("08T11"),
    ]
    stats(spark, *existing_rows).write.partitionBy(*partition_by).save(
        str(tmp_path / "hourly"), provider
    )
    open_table(spark, tmp_path, provider).upsert(stats(spark, hour("08T12", None)))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(ForeignStatsTable, "_overwrite", truncate_and_crash)
        open_table(spark, tmp_path, provider).upsert(
            stats(spark, hour("08T11", version=3))
        )
    open_table(spark, tmp_path, provider).compact(spark, parse_utc("2025-03-08T00:00"))

    table = open_table(spark, tmp_path, provider)
    assert_same_rows(
        table.read(spark),
        [existing_rows[2], hour("08T11", version=3), hour("08T12", None)],
    )
    assert sorted(
        spark.read.load(str(tmp_path / "hourly"), provider).columns
    ) == sorted(table.columns)


def test_compaction_is_idempotent_and_permanently_removes_expired_rows(
    spark, table, tmp_path
):
    retained_rows = [hour("08T12", None, version=2), hour("09T00")]
    expired_rows = [
        hour("07T23", sensor_type=None),
        hour("08T11"),
        hour("08T11", sensor_type="it's"),
    ]
    table.append(stats(spark, *retained_rows, *expired_rows))
    table.append(stats(spark, hour("08T12", None)))
    files = set()
    for _ in range(2):
        open_table(spark, tmp_path).compact(spark, parse_utc("2025-03-08T12:00"))
        compacted_df = open_table(spark, tmp_path).read(spark)
        assert_same_rows(compacted_df, retained_rows)
        files.update(compacted_df.inputFiles())
        assert len(files) == 2


def test_batch_log_supports_schema_evolution_and_batch_replay(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), "at TIMESTAMP, note STRING", dated_by="at")
    event_time = at("2025-03-09T01:00")
    log.append(create_dataframe(spark, [(event_time, "first")], log.schema), 0)
    first_batch_files = set(log.read(spark).inputFiles())
    for _ in range(2):
        log.append_as_delivered(
            create_dataframe(
                spark, [(event_time, "second", "hPa")], f"{log.schema}, unit STRING"
            ),
            1,
        )
    evolved_df = log.read_evolved(spark)
    assert_same_rows(
        evolved_df.select("batch_id", "note", "unit"),
        [(0, "first", None), (1, "second", "hPa")],
    )
    assert first_batch_files < set(evolved_df.inputFiles())


def test_native_merge_runs_until_table_format_rejects_it(spark):
    table_name = f"plain_{uuid.uuid4().hex}"
    stats(spark, hour("08T10")).write.saveAsTable(table_name)
    merge_table = MergeStatsTable(f"default.{table_name}")
    expected_ddl = "USING iceberg PARTITIONED BY (days(window_start), sensor_type)"
    assert expected_ddl in merge_table.create_statement()
    with pytest.raises(DuplicateKeyError):
        merge_table.upsert(stats(spark, hour("08T10"), hour("08T10")))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        merge_table.upsert(stats(spark, hour("08T10")))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        merge_table.compact(spark)
