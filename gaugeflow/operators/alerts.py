"""Alert detection that checks readings against the normal range of their sensor type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    format_string,
    isnan,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
)

from gaugeflow.functions.documents import to_json_line
from gaugeflow.functions.instants import format_iso_timestamp
from gaugeflow.functions.strings import name_based_uuid, format_two_decimals
from gaugeflow.operators.readings import deduplicate_by_reading_id
from gaugeflow.schemas import MESSAGE_ID_COLUMNS

LOW = "LOW"
HIGH = "HIGH"
NORMAL = "NORMAL"
NO_RULE = "NO_RULE"

MAX_BROADCAST_RULES = 10_000

# Alert document fields, in output order, mapped to their source columns.
DOCUMENT_FIELDS = {
    "alertId": "alert_id",
    "sensorId": "sensor_id",
    "sensorType": "sensor_type",
    "location": "location",
    "value": "value",
    "unit": "unit",
    "alertType": "alert_type",
    "threshold": "threshold",
    "timestamp": "timestamp",
    "detectedAt": "detected_at",
}
# Format string for alerts in console output and notifications.
_ALERT_LINE = "ALERT[%s] %s: %s %s (threshold: %s) at %s"


def with_rules(readings: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``normal_min`` and ``normal_max`` on exact sensor type; ``readings`` may be a stream.

    The rules are broadcast only if there are at most ``MAX_BROADCAST_RULES``. Multiple rules for
    one type raise ``ValueError`` because they would duplicate its alerts.
    """
    types = [
        row.sensor_type
        for row in rules.select("sensor_type").take(MAX_BROADCAST_RULES + 1)
    ]
    if len(types) <= MAX_BROADCAST_RULES:
        is_unique = len(set(types)) == len(types)
        lookup = broadcast(rules)
    else:
        is_unique = rules.groupBy("sensor_type").count().filter("count > 1").isEmpty()
        lookup = rules
    if not is_unique:
        raise ValueError("a sensor type has more than one threshold rule")
    return readings.join(lookup, "sensor_type", how).select(
        *readings.columns, "normal_min", "normal_max"
    )


def range_state() -> Column:
    """Classify a reading joined to its rule as ``LOW``, ``HIGH``, ``NORMAL`` or ``NO_RULE``.

    The normal range is inclusive. Null and NaN values cross no bound, so they count as normal.
    """
    value = col("value")
    return (
        when(isnull("normal_min"), NO_RULE)
        .when(value < col("normal_min"), LOW)
        .when((value > col("normal_max")) & ~isnan(value), HIGH)
        .otherwise(NORMAL)
    )


def classify_readings(
    readings: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``alert_type`` and ``threshold``, the crossed bound; both null unless out of range."""
    alert_type = col("alert_type")
    threshold = when(alert_type == LOW, col("normal_min")).when(
        alert_type == HIGH, col("normal_max")
    )
    state = range_state()
    return (
        with_rules(readings, rules, how)
        .withColumn("alert_type", when(state.isin(LOW, HIGH), state))
        .withColumn("threshold", threshold)
        .drop("normal_min", "normal_max")
    )


def detect_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the readings outside their normal range, with ``alert_type`` and ``threshold``."""
    return classify_readings(readings, rules).filter(isnotnull("alert_type"))


def detect_historical_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect alerts in logged readings, deduplicating last so that only alerts are shuffled."""
    alerts = detect_alerts(readings, rules)
    return deduplicate_by_reading_id(alerts, *alerts.columns)


def counts_by_direction() -> list[Column]:
    """Return the ``low_alerts`` and ``high_alerts`` aggregate expressions."""
    alert_type = col("alert_type")
    return [
        count_if(alert_type == kind).alias(f"{kind.lower()}_alerts")
        for kind in (LOW, HIGH)
    ]


def with_alert_metadata(
    alerts: DataFrame, now: Column, alert_id: Column | None = None
) -> DataFrame:
    """Add ``detected_at`` and ``alert_id``.

    The default id is derived from the message's position in the topic, so it is stable across
    replays and distinct for messages with identical payloads. Pass ``F.uuid()`` for random ids.
    """
    alert_id = (
        name_based_uuid("topic", *MESSAGE_ID_COLUMNS) if alert_id is None else alert_id
    )
    return alerts.withColumns({"alert_id": alert_id, "detected_at": now})


def with_historical_alert_metadata(alerts: DataFrame, now: Column) -> DataFrame:
    """Add ``timestamp``, ``alert_id`` and ``detected_at`` to alerts from logged readings."""
    timestamped = alerts.withColumn("timestamp", format_iso_timestamp("event_time"))
    return with_alert_metadata(
        timestamped, now, name_based_uuid(lit("reading"), "reading_id")
    )


def alert_document() -> list[Column]:
    """Return the ten fields of an alert's JSON document; requires the alert metadata columns."""
    columns = {field: col(column) for field, column in DOCUMENT_FIELDS.items()}
    columns["detectedAt"] = replace(
        format_iso_timestamp("detected_at"), lit(".000000"), lit("")
    )
    return [column.alias(field) for field, column in columns.items()]


def alert_json() -> Column:
    """Serialize an alert as one line of JSON; requires the alert metadata columns."""
    return to_json_line(*alert_document())


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``message``, the alert as one line of text; nulls print as ``null``."""
    value = format_two_decimals(col("value"))
    threshold = format_two_decimals(col("threshold"))
    message = format_string(
        _ALERT_LINE, "alert_type", "sensor_id", value, "unit", threshold, "location"
    )
    return alerts.withColumn("message", message)
