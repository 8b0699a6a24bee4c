"""Strict JSON parsing and null-preserving JSON serialization."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}
# Randomize the field name so that producers cannot spoof the sentinel.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame, col_name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``col_name``.

    The result is null unless ``text`` is exactly one JSON object matching ``fields_ddl``.
    ``from_json`` stops after the first value, so it would accept trailing content. To detect that,
    the text is wrapped in an array where it must be immediately followed by a sentinel element.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    schema = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD} BOOLEAN>>, _corrupt STRING"
    wrapper = col(col_name)
    is_valid = (
        get(wrapper[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD] & wrapper["_corrupt"].isNull()
    )
    parsed_df = df.withColumn(
        col_name, from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(
        col_name,
        when(is_valid, get(wrapper[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD)),
    )


def to_json_line(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single-line JSON object, preserving field order and nulls."""
    return to_json(struct(*fields), _KEEP_NULL_FIELDS)
