"""The command line: ``python -m gaugeflow <command>``. Any failure ends it with an error status."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.models.anomaly import AnomalyModel
from gaugeflow.models.baselines import learn_baselines
from gaugeflow.operators.messages import encode_readings
from gaugeflow.operators.stats import HOURLY, Grain, history_stats, get_latest_windows
from gaugeflow.plans.index import named_queries
from gaugeflow.plans.messages import validate_and_write_messages
from gaugeflow.plans.words import count_words_in_files
from gaugeflow.runtime import cached, session_builder
from gaugeflow.sources import catalog, console
from gaugeflow.sources.alert_files import AlertFiles
from gaugeflow.sources.foreign_table import (
    FILE_FORMATS,
    ROW_LEVEL_FORMATS,
    open_stats_table,
)
from gaugeflow.sources.stats_table import StatsStore
from gaugeflow.sources.topics import Topic, open_topic
from gaugeflow.streaming.alerts import AlertJob, alert_log, quarantine_log
from gaugeflow.streaming.base import COMMIT_INTERVAL, StreamJob, run_concurrently
from gaugeflow.streaming.coincidence import CoincidenceJob
from gaugeflow.streaming.cooldown import CooldownJob
from gaugeflow.streaming.groups import ConsumerGroup, compute_consumer_lag
from gaugeflow.streaming.late_split import LateSplitJob
from gaugeflow.streaming.publishing import PublishJob
from gaugeflow.streaming.readings import DeduplicationJob, LatestReadingJob
from gaugeflow.streaming.rolling import RollingAlertJob
from gaugeflow.streaming.scoring import AnomalyScoreJob, BaselineScoreJob
from gaugeflow.streaming.sessions import AlertSessionJob
from gaugeflow.streaming.silences import SilenceJob
from gaugeflow.streaming.snapshots import SnapshotIngestJob
from gaugeflow.streaming.stats import AccumulatingStatsJob, ReplacingStatsJob
from gaugeflow.streaming.stats_history import StatsHistory

_SCORING_JOBS = {"baselines": BaselineScoreJob, "anomaly": AnomalyScoreJob}
_MONITOR_JOBS = {
    "dedup": DeduplicationJob,
    "late-split": LateSplitJob,
    "silences": SilenceJob,
}
_RULE_BASED_MONITOR_JOBS = {
    "latest": LatestReadingJob,
    "sessions": AlertSessionJob,
    "cooldown": CooldownJob,
    "coincidences": CoincidenceJob,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` or in a session of its own."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    if spark is None:
        spark = session_builder().getOrCreate()
        spark.sparkContext.setLogLevel("WARN")
    arguments.command(spark, arguments)


def stats(spark: SparkSession, given: Namespace) -> None:
    """Merge the topic's new messages into a table of window statistics."""
    _build_stats_job(spark, given, given.group).run(spark, given.continuous)


def alerts(spark: SparkSession, given: Namespace) -> None:
    """Write the topic's out-of-range readings to dated JSON files."""
    _build_alert_job(spark, given, given.group).run(spark, given.continuous)


def fanout(spark: SparkSession, given: Namespace) -> None:
    """Run both jobs on one topic, as the consumer groups stats and alerts."""
    jobs = [
        _build_stats_job(spark, given, "stats"),
        _build_alert_job(spark, given, "alerts"),
    ]
    run_concurrently(spark, jobs, given.continuous)


def groups(spark: SparkSession, given: Namespace) -> None:
    """List the consumer groups with their position and backlog in every partition."""
    lags = compute_consumer_lag(spark, given.checkpoint, open_topic(given.source))
    _output_report(lags.orderBy("consumer_group", "msg_partition"), given)


def reset(spark: SparkSession, given: Namespace) -> None:
    """Rewind one consumer group to the earliest message."""
    ConsumerGroup(spark, given.checkpoint, given.group).reset()


def monitor(spark: SparkSession, given: Namespace) -> None:
    """Run one of the further streaming jobs into a folder."""
    options = (
        {"rules_path": given.rules} if given.job in _RULE_BASED_MONITOR_JOBS else {}
    )
    job_type = (_MONITOR_JOBS | _RULE_BASED_MONITOR_JOBS)[given.job]
    job = job_type(**_build_folder_job_options(given), **options)
    job.run(spark, given.continuous)
    console.preview(job.result(spark))


def learn(spark: SparkSession, given: Namespace) -> None:
    """Fit a model of usual readings on logged history, and save it in a new folder."""
    readings = spark.read.schema(schemas.READING_SCHEMA).parquet(given.readings)
    if given.kind == "baselines":
        learn_baselines(readings).write.parquet(given.model)
    else:
        AnomalyModel.fit(readings, given.model)


def score(spark: SparkSession, given: Namespace) -> None:
    """Score the topic's readings with a saved model."""
    job = _SCORING_JOBS[given.kind](
        model_path=given.model, **_build_folder_job_options(given)
    )
    job.run(spark, given.continuous)


def snapshots(spark: SparkSession, given: Namespace) -> None:
    """Flatten files of cluster snapshots into status, worker and application tables."""
    job = SnapshotIngestJob(
        path=given.source,
        output=given.output,
        checkpoint=given.checkpoint,
        files_per_batch=given.batch_limit,
    )
    job.run(spark, given.continuous)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish Parquet files of readings to a topic."""
    topic = open_topic(given.topic)
    if given.checkpoint:
        PublishJob(path=given.readings, topic=topic, checkpoint=given.checkpoint).run(
            spark
        )
    else:
        topic.publish(
            encode_readings(
                spark.read.schema(schemas.MEASUREMENT_SCHEMA).parquet(given.readings)
            )
        )


def validate(spark: SparkSession, given: Namespace) -> None:
    """Sort a topic's messages into valid readings and a quarantine."""
    judged = validate_and_write_messages(
        open_topic(given.topic).read(spark), given.output, given.fail_on_invalid
    )
    console.preview(judged.groupBy("reject_reason").count())


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Upsert the hours of logged readings into the table of hourly statistics."""
    with cached(
        history_stats(spark.read.schema(schemas.READING_SCHEMA).parquet(given.readings))
    ) as hours:
        _table(spark, given).upsert(hours, check_keys=False)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Expire old hours, drop repeated keys and unite small files."""
    _table(spark, given).compact(spark, given.keep_from)


def show(spark: SparkSession, given: Namespace) -> None:
    """Print the newest rows of the table of hourly statistics."""
    rows = _table(spark, given).read(spark, given.sensor_type)
    console.preview(get_latest_windows(rows, given.limit), given.limit)


def history(spark: SparkSession, given: Namespace) -> None:
    """List the versions that the statistics job has left, the newest first."""
    versions = StatsHistory.at(spark, given.checkpoint).versions(spark)
    _output_report(versions.orderBy("version", ascending=False), given)


def as_of(spark: SparkSession, given: Namespace) -> None:
    """Read the statistics job's table as it stood at an earlier version."""
    _output_report(
        StatsHistory.at(spark, given.checkpoint).as_of(spark, given.version), given
    )


def drop(spark: SparkSession, given: Namespace) -> None:
    """Drop a table for good. The catalog purges its files, if it manages them."""
    catalog.drop_table(spark, _table(spark, given).name)


def tables(spark: SparkSession, given: Namespace) -> None:
    """List the catalog's namespaces and their tables."""
    for namespace in catalog.list_namespaces(spark):
        print(namespace, *catalog.list_tables(spark, namespace), sep="\n  ")


def word_count(spark: SparkSession, given: Namespace) -> None:
    """Count the words in text files."""
    count_words_in_files(spark, given.input, given.output)


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made query on a folder of telemetry tables."""
    _output_report(named_queries()[given.name](spark, given.folder), given)


def build_parser() -> ArgumentParser:
    """The parser of all commands; each one's help is its function's docstring."""
    parser = ArgumentParser(
        prog="gaugeflow", description="Sensor telemetry jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        purpose = inspect.getdoc(command)
        sub = commands.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        sub.set_defaults(command=command, roll=False)
        for add_options in option_groups:
            add_options(sub)
        return sub.add_argument

    consumer = _stream_options, _start_options, _group_options
    add(stats, *consumer, _table_options, _stats_options)
    option = add(alerts, *consumer, _output_options, _rule_options, _alert_options)
    option(
        "--roll",
        action="store_true",
        help="keep files open for 5 minutes, 2 idle ones or 1 MiB",
    )
    add(
        fanout,
        _stream_options,
        _start_options,
        _table_options,
        _stats_options,
        _output_options,
        _rule_options,
        _alert_options,
    )
    add(groups, _source_options, _checkpoint_options, _report_options)
    add(reset, _checkpoint_options)("group")
    option = add(monitor, _stream_options, _output_options, _rule_options)
    option("job", choices=[*_MONITOR_JOBS, *_RULE_BASED_MONITOR_JOBS])
    add(learn, _model_options)("readings")
    add(score, _model_options, _stream_options, _output_options)
    add(snapshots, _stream_options, _output_options)

    option = add(publish)
    option("readings")
    option("topic", help="kafka://servers/name, or a folder")
    option(
        "--checkpoint", help="publish only the files that earlier runs with it did not"
    )
    option = add(validate, _output_options)
    option("topic", help="kafka://servers/name, or a folder")
    option("--fail-on-invalid", action="store_true")

    add(backfill, _table_options)("readings")
    add(compact, _table_options)("--keep-from", type=_instant, help="ISO-8601 time")
    option = add(show, _table_options)
    option("--sensor-type")
    option("--limit", type=int, default=10)
    add(history, _checkpoint_options, _report_options)
    add(as_of, _checkpoint_options, _report_options)("version", type=int)
    add(drop, _table_options)
    add(tables)

    option = add(word_count)
    option("input")
    option("output", nargs="?", help="a new folder for all counts")
    option = add(query, _report_options)
    option(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("folder")
    return parser


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="kafka://servers/name, or a folder of files"
    )


def _checkpoint_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder of the jobs' progress"
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    parser.add_argument("--limit", type=int, default=50, help="most rows to print")


def _start_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        default="earliest",
        choices=["earliest", "latest"],
        help="where the very first run begins; later runs go on from their progress",
    )
    parser.add_argument(
        "--from-latest", dest="start", action="store_const", const="latest"
    )


def _group_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group", help="run as this consumer group, one of several in CHECKPOINT"
    )


def _stream_options(parser: ArgumentParser) -> None:
    _source_options(parser)
    _checkpoint_options(parser)
    parser.add_argument(
        "--min-partitions", type=int, help="fewest tasks that read from Kafka"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages (Kafka) or files per batch"
    )
    parser.add_argument(
        "--continuous",
        action="store_const",
        const=COMMIT_INTERVAL,
        help="keep running and commit every 60 seconds, instead of stopping once drained",
    )


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="namespace.table")
    parser.add_argument(
        "--warehouse", help="folder of the namespace, if it has to be created"
    )
    parser.add_argument(
        "--format", default="parquet", choices=[*FILE_FORMATS, *ROW_LEVEL_FORMATS]
    )


def _stats_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--late-data", default="accumulate", choices=["accumulate", "replace"]
    )
    parser.add_argument("--window-minutes", type=_minutes, default="60")
    parser.add_argument("--slide-minutes", type=_minutes)
    parser.add_argument(
        "--group-by",
        nargs="+",
        default=schemas.SENSOR_COLUMNS,
        choices=[*schemas.SENSOR_COLUMNS, "unit"],
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def _rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", help="Parquet table of threshold rules; default: standard ranges"
    )


def _model_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=list(_SCORING_JOBS))
    parser.add_argument("--model", required=True, help="folder of the model")


def _alert_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="folder for invalid messages; default: OUTPUT-quarantine"
    )
    parser.add_argument("--echo", action="store_true", help="also print every alert")


def _output_report(rows: DataFrame, given: Namespace) -> None:
    if given.output:
        rows.write.parquet(given.output)
    else:
        console.preview(rows, given.limit)


def _build_consumer_options(
    spark: SparkSession, given: Namespace, name: str | None
) -> tuple[dict, str | None]:
    """The arguments of a ``ConsumerJob``, and its group's checkpoint from before a reset."""
    group = ConsumerGroup(spark, given.checkpoint, name) if name else None
    previous = group.previous_checkpoint() if group else None
    from_latest = given.start == "latest" and not previous
    options = {"topic": _open_source_topic(given, name), "from_latest": from_latest}
    return (
        options | (group.job_options() if group else {"checkpoint": given.checkpoint}),
        previous,
    )


def _build_stats_job(
    spark: SparkSession, given: Namespace, group: str | None
) -> StreamJob:
    grain = Grain(given.window_minutes, tuple(given.group_by), given.slide_minutes)
    options, previous = _build_consumer_options(spark, given, group)
    options |= {"table": _table(spark, given, grain), "grain": grain}
    if given.late_data == "replace":
        return ReplacingStatsJob(**options)
    return AccumulatingStatsJob(replays=previous, **options)


def _build_alert_job(
    spark: SparkSession, given: Namespace, group: str | None
) -> AlertJob:
    files = AlertFiles(given.output)
    options, _ = _build_consumer_options(spark, given, group)
    options |= {
        "rules_path": given.rules,
        "quarantine": quarantine_log(
            given.quarantine or f"{given.output.rstrip('/')}-quarantine"
        ),
        "echo": given.echo,
    }
    if given.roll:
        open_alerts = alert_log(f"{options['checkpoint']}/open-alerts")
        return RollingAlertJob(alerts=open_alerts, files=files, **options)
    return AlertJob(alerts=files, **options)


def _build_folder_job_options(given: Namespace) -> dict:
    return {
        "topic": _open_source_topic(given),
        "output": given.output,
        "checkpoint": given.checkpoint,
    }


def _open_source_topic(given: Namespace, group: str | None = None) -> Topic:
    return open_topic(given.source, given.batch_limit, given.min_partitions, group)


def _table(spark: SparkSession, given: Namespace, grain: Grain = HOURLY) -> StatsStore:
    return open_stats_table(spark, given.table, given.format, given.warehouse, grain)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
