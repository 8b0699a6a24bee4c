"""Helpers for building small corpora. All texts and vectors here are synthetic test data."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Limits low enough for a few dozen rows to need several chunks, tiles and blocks.
SMALL_CHUNKS_CONF = {
    "spark.gaugeflow.llm.chunkMembers": "3",
    "spark.gaugeflow.llm.blockVectors": "32",
    "spark.gaugeflow.llm.tileVectors": "24",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block blocks bucket class_id component count digest first_number group kept label length "
    "n_tokens n_words node of_group parse payload piece row score scored size slot source stripe "
    "target vector"
).split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a random word sequence that no other seed is likely to produce."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghkmnoprstué", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


LONG_TEXT = " ".join(generate_words(1, 120_000))
SHORT_TEXT = " ".join(generate_words(2, 40))
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, SHORT_TEXT),
    (5, SHORT_TEXT),
    (6, SHORT_TEXT),
    (None, SHORT_TEXT),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return _create_dataframe(
        spark, rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )


def examples(spark: SparkSession, rows: Iterable[tuple[str, int]]) -> DataFrame:
    return _create_dataframe(
        spark, rows, pa.schema({"text": pa.string(), "label": pa.int32()})
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence | None]]
) -> DataFrame:
    return _create_dataframe(
        spark,
        rows,
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a null column and one column per conflicting name, with that name as its value."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def preserves_conflicting_columns(df: DataFrame, replaced: Sequence[str] = ()) -> bool:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in replaced]
    return [list(row) for row in df.select(names).distinct().collect()] == [names]


def _create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
