"""Read and write UTF-8 text files and word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

_WORD_COUNTS_SCHEMA = "word STRING, count BIGINT"


def read_lines(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Return one ``text`` row per line of ``source``, which is a path or a sequence of lines."""
    if isinstance(source, str):
        return spark.read.text(source, lineSep="\n").toDF("text")
    return spark.createDataFrame([(line,) for line in source], "text STRING")


def write_texts(texts: DataFrame, path: str) -> None:
    """Write each non-null ``text``, followed by a line feed, to the new directory ``path``."""
    # Readers strip a byte order mark at the start of a file, so prepend a space to preserve it.
    text = col("text")
    escaped = when(text.startswith("\ufeff"), concat(lit(" "), text)).otherwise(text)
    texts.filter(text.isNotNull()).select(escaped).write.text(path, lineSep="\n")


def write_counts(counts: DataFrame, path: str) -> None:
    """Write word counts as Parquet to the new directory ``path``."""
    counts.write.parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the word counts stored at ``path``."""
    return spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(path)
