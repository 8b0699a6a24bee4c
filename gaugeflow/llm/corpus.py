"""Read a corpus of ``documents``, ``labels`` and ``embeddings`` stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.labels import sample_training_examples
from gaugeflow.runtime import repartition_small_scan


@dataclass(frozen=True)
class CorpusReader:
    """Reads the Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Return all documents, repartitioned if needed to parallelize text processing."""
        return repartition_small_scan(self.table("documents"), "doc_id")

    def examples(self, label_col: str) -> DataFrame:
        """Return training examples for the ``label_col`` column of the labels table."""
        return sample_training_examples(
            self.table("documents"), self.table("labels"), label_col
        )
