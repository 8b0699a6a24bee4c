"""Jobs that maintain tables of valid readings: deduplicated history and latest per sensor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, struct

from gaugeflow import schemas
from gaugeflow.operators.alerts import range_state, with_rules
from gaugeflow.operators.messages import (
    filter_valid,
    select_rejected_messages,
    usable_readings,
    validate_readings,
    clear_valid_payloads,
)
from gaugeflow.runtime import cached
from gaugeflow.sources.batch_log import BatchLog, HourlyLog
from gaugeflow.sources.batch_state import BatchState
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.alerts import quarantine_log
from gaugeflow.streaming.base import BatchOutput, FolderJob

_MEASUREMENT_COLUMNS = schemas.column_names(schemas.MEASUREMENT_SCHEMA)


@dataclass(frozen=True, kw_only=True)
class DeduplicationJob(FolderJob):
    """Writes deduplicated readings under ``output``, no matter how late duplicates arrive.

    Duplicates share an event time, so a batch is compared only against the event hours it contains.
    """

    @property
    def readings(self) -> HourlyLog:
        return HourlyLog(
            f"{self.output}/readings", schemas.MEASUREMENT_SCHEMA, "event_time"
        )

    @property
    def quarantine(self) -> BatchLog:
        return quarantine_log(f"{self.output}/quarantine")

    def outputs(self) -> Sequence[BatchOutput]:
        return self.readings, self.quarantine

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            clear_valid_payloads(validate_readings(batch_df, timed=True))
        ) as validated_df:
            self.quarantine.append(select_rejected_messages(validated_df), batch_id)
            incoming_df = filter_valid(validated_df).select(*_MEASUREMENT_COLUMNS)
            existing_df = self.readings.earlier(
                incoming_df, batch_id, ["sensor_id", "event_time"]
            )
            self.readings.append(
                incoming_df.distinct().join(
                    existing_df, _MEASUREMENT_COLUMNS, "left_anti"
                ),
                batch_id,
            )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.readings.read(spark).drop("batch_id")


@dataclass(frozen=True, kw_only=True)
class LatestReadingJob(FolderJob):
    """Maintains each sensor's latest reading, range state and message count at ``output``.

    The aggregation state is only one row per sensor, so it is kept in Spark's state store.
    """

    rules_path: str | None = None

    output_mode = "complete"
    identity = ()

    @property
    def current(self) -> BatchState:
        return BatchState(
            self.output, f"{schemas.MEASUREMENT_SCHEMA}, state STRING, messages BIGINT"
        )

    def outputs(self) -> Sequence[BatchOutput]:
        return (self.current,)

    def source(self, spark: SparkSession) -> DataFrame:
        latest = max_by(
            struct(*_MEASUREMENT_COLUMNS),
            struct("event_time", *schemas.MESSAGE_ID_COLUMNS),
        )
        return (
            usable_readings(self.topic.stream(spark))
            .groupBy("sensor_id")
            .agg(latest.alias("newest"), count("*").alias("messages"))
            .select("newest.*", "messages")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_rules(
            batch_df, read_rules(batch_df.sparkSession, self.rules_path), how="left"
        )
        self.current.write(enriched_df.withColumn("state", range_state()), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.current.read(spark)
