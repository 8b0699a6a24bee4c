"""Labelled examples for the classifiers, with a fixed quarter of the documents held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from gaugeflow.runtime import materialize


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, based on the CRC-32 of its id string."""
    return crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` documents outside the holdout set.

    Sampling is by id hash. Null ids and labels other than 0 and 1 are skipped, and null texts
    become empty. Duplicate ids use their maximum text and label; identical examples appear once.
    """
    doc_id = col("doc_id")
    sampled_labels = (
        labels.filter(~is_held_out(doc_id) & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64(doc_id), doc_id)
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
    )
    return materialize(examples.select("text", "label").distinct(), "examples")
