"""Word frequencies for the ``text`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    replace,
    row_number,
)

from gaugeflow.functions.strings import split_lowercase_words


def tokenize(texts: DataFrame) -> DataFrame:
    """Split text into one row per ``word`` occurrence. Punctuation is not stripped."""
    return texts.select(explode(split_lowercase_words("text")).alias("word"))


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word``."""
    return tokenize(texts).groupBy("word").count()


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort words by descending frequency, breaking ties in code point order."""
    return counts.orderBy(desc("count"), "word")


def get_top_words(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` words in ``sort_by_frequency`` order, with their ``rank``."""
    rank = row_number().over(Window.orderBy(desc("count"), "word"))
    return (
        sort_by_frequency(counts)
        .limit(limit)
        .select(rank.alias("rank"), "word", "count")
    )


def compute_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row counting lines in ``texts`` and total and distinct words in ``counts``."""
    without_newlines = replace("text", lit("\n"), lit(""))
    line_counts = texts.select(
        (octet_length("text") - octet_length(without_newlines) + 1).alias("lines")
    )
    return line_counts.unionByName(
        counts.select("count"), allowMissingColumns=True
    ).agg(
        coalesce(F.sum("lines"), lit(0)).alias("total_lines"),
        coalesce(F.sum("count"), lit(0)).alias("total_words"),
        count("count").alias("unique_words"),
    )
