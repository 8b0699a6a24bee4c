"""Cleaning of readings that are misspelt, in the wrong unit or incomplete.

Measurement values are never imputed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnull,
    lit,
    lower,
    struct,
    substring_index,
    timestamp_millis,
    trim,
    when,
)

from gaugeflow.functions.numbers import finite_or_null, is_finite, parse_decimal
from gaugeflow.operators.messages import decode_readings
from gaugeflow.operators.readings import deduplicate_by_reading_id
from gaugeflow.runtime import broadcast_if_small
from gaugeflow.schemas import MEASUREMENT_SCHEMA, MESSAGE_ID_COLUMNS, column_names
from gaugeflow.skewsafe.lookup import skew_safe_join

# Error codes sent instead of a measurement: a sentinel and the unsigned 16-bit maximum in tenths.
ERROR_CODES = (-999.0, 6553.5)

_METADATA_COLUMNS = ("sensor_type", "location", "unit")


def normalize(
    readings: DataFrame, error_codes: Sequence[float] = ERROR_CODES
) -> DataFrame:
    """Deduplicate logged readings and normalize them to the format the threshold rules expect.

    Types are trimmed and lower-cased, Fahrenheit is converted to Celsius, and error codes and
    non-finite values are set to null. ``corrections`` lists the columns that were changed.
    """
    value = col("value")
    is_fahrenheit = col("unit") == "fahrenheit"
    converted = when(is_fahrenheit, (value - 32) / 1.8).otherwise(value)
    corrected = {
        "sensor_type": lower(trim("sensor_type")),
        "value": when(is_finite(value) & ~value.isin(*error_codes), converted),
        "unit": when(is_fahrenheit, "celsius").otherwise(col("unit")),
    }
    return _with_corrections(
        deduplicate_by_reading_id(readings, *readings.columns), corrected
    )


def repair_messages(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Recover readings, where possible, from messages that fail strict validation.

    A missing sensor id is taken from the message key, and a missing type, location or unit from
    the registry. Values with a matching unit suffix and timestamps in epoch milliseconds are also
    accepted. ``corrections`` lists the columns that were filled in.
    """
    value_text = col("value_text")
    time_text = col("timestamp")
    decoded = decode_readings(messages, keep_value_text=True).withColumns(
        {
            "value": finite_or_null(coalesce("value", parse_decimal(value_text))),
            "sender": coalesce("sensor_id", col("msg_key").cast("string")),
        }
    )
    measurement_columns = column_names(MEASUREMENT_SCHEMA)
    incomplete = decoded.filter(greatest(*map(isnull, measurement_columns))).drop(
        "payload"
    )
    registry_lookup = registry.select(
        col("sensor_id").alias("sender"), struct(*_METADATA_COLUMNS).alias("listed")
    )

    filled = {name: coalesce(name, f"listed.{name}") for name in _METADATA_COLUMNS}
    number_text = substring_index(value_text, " ", 1)
    parsed_value = when(
        value_text == concat(number_text, lit(" "), filled["unit"]),
        parse_decimal(number_text),
    )
    parsed_time = when(
        time_text.rlike(r"\A\d{13}\z"), timestamp_millis(time_text.try_cast("bigint"))
    )
    filled |= {
        "sensor_id": col("sender"),
        "value": coalesce("value", finite_or_null(parsed_value)),
        "event_time": coalesce("event_time", parsed_time),
    }
    candidates = skew_safe_join(
        incomplete, broadcast_if_small(registry_lookup), ["sender"], "left"
    )
    repaired = _with_corrections(
        candidates, {name: filled[name] for name in measurement_columns}
    )
    return repaired.select(
        *MESSAGE_ID_COLUMNS, *measurement_columns, "corrections"
    ).dropna()


def _with_corrections(df: DataFrame, corrected: Mapping[str, Column]) -> DataFrame:
    changed = [
        when(~column.eqNullSafe(col(name)), name) for name, column in corrected.items()
    ]
    return df.withColumns({**corrected, "corrections": concat_ws(",", *changed)})
