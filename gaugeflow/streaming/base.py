"""Base classes for checkpointed streaming jobs that run until caught up or indefinitely."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.runtime import repartition_small_scan
from gaugeflow.schemas import MESSAGE_ID_COLUMNS
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming.progress import Progress

COMMIT_INTERVAL = timedelta(seconds=60)


class BatchOutput(Protocol):
    """A sink keyed by the batch IDs of a single checkpoint."""

    path: str

    def is_empty(self, spark: SparkSession) -> bool: ...


class CheckpointMismatchError(RuntimeError):
    """Raised when a new checkpoint would restart batch IDs at 0 and overwrite existing output."""


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A job that passes each micro-batch to ``process`` and tracks progress in ``checkpoint``."""

    checkpoint: str

    output_mode: ClassVar[str] = "append"
    # Columns that uniquely identify a row, used to repartition small batches across cores.
    identity: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def source(self, spark: SparkSession) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. The batch is replayed after a crash."""

    def outputs(self) -> Sequence[BatchOutput]:
        """Return the outputs tied to this job's checkpoint."""
        return ()

    def prepare(self, spark: SparkSession) -> None:
        """Prepare the outputs. Called every time the job starts."""
        if Progress(spark, self.checkpoint).last_planned() >= 0:
            return
        for output in self.outputs():
            if not output.is_empty(spark):
                raise CheckpointMismatchError(
                    f"{output.path} was not written under {self.checkpoint}"
                )

    def last_committed(self, spark: SparkSession) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return Progress(spark, self.checkpoint).last_committed()

    def consume(self, batch: DataFrame, batch_id: int) -> None:
        """Pass a micro-batch to ``process``, repartitioning it first if needed."""
        self.process(
            repartition_small_scan(batch, *self.identity) if self.identity else batch,
            batch_id,
        )

    def start(
        self,
        spark: SparkSession,
        every: timedelta | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted.

        ``after_batch`` is called with the ID of each batch once it is written.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            self.consume(batch, batch_id)
            if after_batch:
                after_batch(batch_id)

        self.prepare(spark)
        writer = self.source(spark).writeStream.foreachBatch(handle_batch)
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=self.checkpoint
        )

    def run(self, spark: SparkSession, every: timedelta | None = None) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        self.start(spark, every).awaitTermination()


@dataclass(frozen=True, kw_only=True)
class TopicJob(StreamJob):
    """A job that consumes ``topic`` from the earliest offset."""

    topic: Topic

    identity = MESSAGE_ID_COLUMNS

    def source(self, spark: SparkSession) -> DataFrame:
        return self.topic.stream(spark)


@dataclass(frozen=True, kw_only=True)
class ConsumerJob(TopicJob):
    """A job that can start from the latest offset and record its consumer position.

    With ``from_latest``, messages already in the topic when the job first starts are skipped.
    """

    from_latest: bool = False
    notes_position: bool = False

    def source(self, spark: SparkSession) -> DataFrame:
        if not self.from_latest:
            return self.topic.stream(spark)
        return self.topic.tail(
            spark, self.checkpoint, partial(self._note, was_read=False)
        )

    def consume(self, batch: DataFrame, batch_id: int) -> None:
        super().consume(batch, batch_id)
        self._note(batch, batch_id, was_read=True)

    def _note(self, batch: DataFrame, batch_id: int, was_read: bool) -> None:
        if self.notes_position:
            Progress(batch.sparkSession, self.checkpoint).advance(
                batch, batch_id, was_read
            )


@dataclass(frozen=True, kw_only=True)
class FolderJob(TopicJob):
    """A job that writes its result to the ``output`` directory."""

    output: str

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the result of all batches processed so far."""


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column. Spark checkpoints the value, so it is stable across replays."""
    return stream.withColumn("batch_time", current_timestamp())


def run_concurrently(
    spark: SparkSession, jobs: Sequence[StreamJob], every: timedelta | None = None
) -> None:
    """Run independent ``jobs`` concurrently. If one fails, stop them all and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            active_queries.append(job.start(spark, every))
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
