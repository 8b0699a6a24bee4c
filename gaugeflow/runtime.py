"""Spark session setup, tuning settings and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gaugeflow.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A task that writes fewer partitions than this keeps a file open for each, avoiding Spark's default
# sort by partition columns before the write.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "9"}


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the session config. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is split into segments that are processed by different tasks.
SEGMENT_ROWS = Setting("spark.gaugeflow.segmentRows", 50_000)
# Maximum number of rows from one group or broadcast table that a task may hold in memory.
MAX_ROWS_PER_TASK = Setting("spark.gaugeflow.inTaskRows", 250_000)


def session_builder(app_name: str = "gaugeflow") -> SparkSession.Builder:
    """Return a session builder with the library's defaults; the deployment sets the master."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="gaugeflow-")
        Folder(spark, temp_dir).remove_at_exit()
        spark.sparkContext.setCheckpointDir(temp_dir)
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gaugeflow/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, in a way that survives executor loss.

    The result is written to a scratch folder that is deleted on application exit. Upstream shuffle
    files are cleaned up immediately so that they do not accumulate on disk during a long job.
    """
    folder, reloaded = _write_and_reload(rows, purpose)
    folder.remove_at_exit()
    return reloaded


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits.

    The files are partitioned by the ``partition_by`` columns.
    """
    folder, reloaded = _write_and_reload(rows, purpose, *partition_by)
    try:
        yield reloaded
    finally:
        folder.remove()


class IterationCheckpointer:
    """Materializes the state of each iteration, retaining only the latest checkpoint."""

    def __init__(self, purpose: str):
        self._purpose, self._latest = purpose, None

    def advance(self, state: DataFrame) -> DataFrame:
        folder, reloaded = _write_and_reload(state, self._purpose)
        folder.remove_at_exit()
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return reloaded


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a materialized ``table`` and add a broadcast hint if within ``MAX_ROWS_PER_TASK``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits hot keys.
    """
    return (
        broadcast(table)
        if table.count() <= MAX_ROWS_PER_TASK.of(table.sparkSession)
        else table
    )


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    # Let AQE coalesce the cached plan. Otherwise the cache, and every write from it, keeps all
    # shuffle partitions, however small.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_and_reload(
    rows: DataFrame, purpose: str, *partition_by: str
) -> tuple[Folder, DataFrame]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(
        spark,
        cleanup_conf | CONCURRENT_WRITER_SETTINGS if partition_by else cleanup_conf,
    ):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return Folder(spark, path), spark.read.schema(rows.schema).parquet(path)
