"""Health checks for the message topic: data quality, offsets and lateness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from gaugeflow.functions.instants import HOUR, to_micros, micros_between, utc_date
from gaugeflow.operators.messages import (
    BAD_VALUE,
    MALFORMED_JSON,
    MISSING_FIELD,
    decode_readings,
    validate_readings,
)
from gaugeflow.runtime import materialize
from gaugeflow.schemas import MESSAGE_ID_COLUMNS
from gaugeflow.skewsafe.quantiles import contains_percentile
from gaugeflow.skewsafe.series import Series


def sender() -> Column:
    """Return the message key as a string column named ``sender``."""
    return col("msg_key").cast("string").alias("sender")


def compute_daily_quality(messages: DataFrame) -> DataFrame:
    """Count valid, rejected and duplicate messages per sender and UTC day.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    reason = col("reject_reason")
    digest = unhex(sha2("payload", 256))
    return (
        validate_readings(messages)
        .groupBy(utc_date("broker_time").alias("day"), sender())
        .agg(
            count("*").alias("messages"),
            count_if(reason.isNull()).alias("valid"),
            count_if(reason == MALFORMED_JSON).alias("malformed"),
            count_if(reason == MISSING_FIELD).alias("missing_field"),
            count_if(reason == BAD_VALUE).alias("bad_value"),
            (count("payload") - count_distinct(digest)).alias("resent"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, gaps, out-of-order timestamps and key skew."""
    series = Series.of(
        messages.select(*MESSAGE_ID_COLUMNS, "broker_time"),
        ["msg_partition"],
        ["msg_offset"],
    )
    lagged = series.with_previous(offset_before="msg_offset", time_before="broker_time")
    offset_gap = coalesce(col("msg_offset") - col("offset_before") - 1, lit(0))
    offset_stats = lagged.rows.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(offset_gap > 0).alias("holes"),
        F.sum(offset_gap).alias("missing_offsets"),
        count_if(col("broker_time") < col("time_before")).alias("time_reversals"),
    )
    key_stats = (
        messages.filter(isnotnull("msg_key"))
        .groupBy("msg_partition", "msg_key")
        .count()
        .groupBy("msg_partition")
        .agg(
            count("*").alias("distinct_keys"), F.max("count").alias("top_key_messages")
        )
    )
    return offset_stats.join(key_stats, "msg_partition", "left").fillna(0)


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Compute exact arrival lag statistics and out-of-order message counts per sensor."""
    message_times = decode_readings(messages).select(
        "sensor_id", "broker_time", "event_time", *MESSAGE_ID_COLUMNS
    )
    arrivals = materialize(message_times.dropna(), "arrivals")
    lags = arrivals.withColumn("lag", micros_between("event_time", "broker_time"))
    lag = col("lag")
    lag_stats = (
        Series.of(lags, ["sensor_id"], ["lag", *MESSAGE_ID_COLUMNS])
        .with_rank()
        .rows.groupBy("sensor_id")
        .agg(
            count("*").alias("messages"),
            F.min(lag).alias("min_lag_us"),
            F.max(when(contains_percentile(50), lag)).alias("median_lag_us"),
            F.max(when(contains_percentile(95), lag)).alias("p95_lag_us"),
            F.max(lag).alias("max_lag_us"),
            count_if(lag > to_micros(HOUR)).alias("over_one_hour"),
        )
    )
    # Break broker-time ties by event time so tied messages are in order relative to each other.
    out_of_order_counts = (
        Series.of(
            arrivals, ["sensor_id"], ["broker_time", "event_time", *MESSAGE_ID_COLUMNS]
        )
        .with_running_max("newest", "event_time")
        .rows.groupBy("sensor_id")
        .agg(count_if(col("newest") > col("event_time")).alias("out_of_order"))
    )
    return lag_stats.join(out_of_order_counts, "sensor_id")
