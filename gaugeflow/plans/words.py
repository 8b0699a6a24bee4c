"""Word count jobs for the documents dataset and for arbitrary text files."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import words
from gaugeflow.runtime import new_scratch_path
from gaugeflow.sources import console, text_files
from gaugeflow.sources.dataset import Dataset


def count_words_in_files(
    spark: SparkSession, source: str, output: str | None = None, top: int = 20
) -> DataFrame:
    """Save word counts for the files at ``source``, then print the ``top`` words and the totals."""
    output = output or new_scratch_path(spark, "word-counts")
    lines = text_files.read_lines(spark, source)
    text_files.write_counts(words.count_words(lines), output)
    counts = text_files.read_counts(spark, output)
    console.preview(words.get_top_words(counts, top), top)
    console.preview(words.compute_totals(lines, counts))
    return counts


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as text files, count their words, and return the saved counts."""
    corpus_path = new_scratch_path(spark, "corpus")
    text_files.write_texts(Dataset(spark, folder).texts(), corpus_path)
    return count_words_in_files(spark, corpus_path)


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words in the documents."""
    return words.get_top_words(words.count_words(Dataset(spark, folder).texts()))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines, words and distinct words across all documents."""
    texts = Dataset(spark, folder).texts()
    return words.compute_totals(texts, words.count_words(texts))
