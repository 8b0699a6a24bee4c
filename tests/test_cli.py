"""End-to-end CLI tests, from publishing readings to querying the output tables."""

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeflow.cli import build_parser, main
from gaugeflow.functions.instants import MINUTE
from gaugeflow.operators.stats import Grain, history_stats
from gaugeflow.sources.alert_files import AlertFiles
from gaugeflow.sources.dataset import Dataset
from gaugeflow.sources.stats_table import StatsTable
from tests.building import parse_utc
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, recorded, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the temporary directory and returns stdout."""

    def run_command(line: str) -> str:
        argv = [
            arg.replace("@", f"{tmp_path}/").format(data=recorded)
            for arg in line.split()
        ]
        main(argv, spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def table_name() -> str:
    return f"cli_{uuid.uuid4().hex}.stats"


def test_both_jobs_process_published_readings_exactly_once(
    spark, recorded, tmp_path, run, table_name
):
    table_args = f"--table {table_name} --warehouse @warehouse"
    for _ in range(2):
        run("publish {data}/sensor_readings.parquet @topic --checkpoint @published")
    stdout = run(
        f"fanout --source @topic --checkpoint @progress {table_args} --output @alerts --echo"
    )
    run("alerts --source @topic --checkpoint @progress --group alerts --output @alerts")
    run("reset stats --checkpoint @progress")
    assert run("groups --source @topic --checkpoint @progress").count("NULL") == 3
    run(
        f"stats --source @topic --checkpoint @progress --group stats --start latest {table_args}"
    )
    run("groups --source @topic --checkpoint @progress --output @lags")
    lags_df = spark.read.parquet(str(tmp_path / "lags"))
    assert lags_df.filter("lag = 0 AND consumed = end_offset").count() == 6

    reading_count = (
        StatsTable(table_name).read(spark).agg(F.sum("reading_count")).first()[0]
    )
    assert (
        reading_count
        == Dataset(spark, recorded).readings().dropna(subset="event_time").count()
    )
    assert (
        AlertFiles(str(tmp_path / "alerts")).read(spark).count()
        == stdout.count("ALERT[")
        > 0
    )
    assert table_name in run("tables")


def test_custom_window_grain_applies_to_stats_and_history(
    spark, tmp_path, run, table_name
):
    grain_args = "--window-minutes 1 --group-by location"
    source_args = "--source {data}/sensor_messages.parquet"
    run(f"stats {source_args} --checkpoint @progress --table {table_name} {grain_args}")
    minute_stats_df = StatsTable(
        table_name, schema=Grain(keys=("location",)).schema
    ).read(spark)
    assert {end - start for start, end, *_ in collect_rows(minute_stats_df)} == {MINUTE}
    assert f"|{minute_stats_df.count()}" in run("history --checkpoint @progress")
    run("as-of 1 --checkpoint @progress --output @first")
    snapshot_df = spark.read.parquet(str(tmp_path / "first"))
    assert_same_rows(snapshot_df.drop("written_in"), collect_rows(minute_stats_df))


def test_backfill_compact_show_and_drop(spark, recorded, tmp_path, run, table_name):
    table_args = f"--table {table_name} --warehouse @warehouse --format orc"
    hourly_stats_df = history_stats(Dataset(spark, recorded).readings())
    for _ in range(2):
        run(f"backfill {{data}}/sensor_readings.parquet {table_args}")
        assert spark.table(table_name).count() == hourly_stats_df.count()
    run(f"compact {table_args} --keep-from 2025-03-04T12:00")
    assert (
        spark.table(table_name).count()
        == hourly_stats_df.filter(
            col("window_start") >= parse_utc("2025-03-04T12:00")
        ).count()
    )
    assert (
        run(f"show {table_args} --sensor-type temperature --limit 3").count(
            "|temperature"
        )
        == 3
    )
    for _ in range(2):
        run(f"drop {table_args}")
        assert not spark.catalog.tableExists(table_name)
        assert not list((tmp_path / "warehouse").iterdir())


def test_word_count_prints_report_and_rejects_existing_output(spark, tmp_path, run):
    (tmp_path / "input.txt").write_text("Pump pump\n\nvalve\n")
    stdout = run("word-count @input.txt @counts").replace(" ", "")
    assert "|1|pump|2|" in stdout and "|3|3|2|" in stdout
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        run("word-count @input.txt @counts")


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("validate {data}/sensor_messages.parquet", "verdict=quarantined"),
        (
            "monitor latest --source {data}/sensor_messages.parquet --checkpoint @progress",
            "side=0",
        ),
        (
            "alerts --roll --source {data}/sensor_messages.parquet --checkpoint @progress",
            "day=*",
        ),
        (
            "snapshots --source {data}/cluster_snapshots.parquet --checkpoint @progress",
            "workers",
        ),
        ("query latest_stats {data}", "*.parquet"),
    ],
)
def test_commands_write_expected_output(tmp_path, run, line, written):
    run(f"{line} --output @output")
    assert list((tmp_path / "output").glob(written))


def test_trained_model_scores_topic_messages(spark, tmp_path, run):
    run("learn baselines {data}/sensor_readings.parquet --model @model")
    source_args = "--source {data}/sensor_messages.parquet --checkpoint @progress"
    run(f"score baselines --model @model {source_args} --output @scores")
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .agg(F.min(F.abs("z_score")))
        .first()[0]
        > 4
    )


def test_missing_source_raises_error(run, table_name):
    with pytest.raises(AnalysisException, match="does not exist"):
        run(f"stats --source @nowhere --checkpoint @progress --table {table_name}")


def test_continuous_trigger_interval_defaults_to_one_minute():
    line = "alerts --source s --checkpoint c --output o --continuous"
    assert build_parser().parse_args(line.split()).continuous == MINUTE
