"""String expressions for log formatting, ID generation and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    concat_ws,
    format_string,
    lower,
    md5,
    regexp_replace,
    split,
    when,
)

_ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def format_two_decimals(value: Column) -> Column:
    """Format ``value`` to two decimal places, rounding ties away from zero. Nulls are preserved."""
    return when(value.isNotNull(), format_string("%.2f", value))


def name_based_uuid(*parts: Column | str) -> Column:
    """Build a deterministic version 3 UUID from ``parts``, so replays produce the same ID."""
    return regexp_replace(
        md5(concat_ws(":", *parts)),
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )


def split_lowercase_words(text: Column | str) -> Column:
    """Lowercase ``text`` and split it on ASCII whitespace, dropping empty tokens."""
    # The UNICODE collation lowercases using the root locale; the default uses the JVM locale.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")
    return array_remove(split(lowered, _ASCII_WHITESPACE_PATTERN), "")
