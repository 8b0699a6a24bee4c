"""Pipeline that filters, deduplicates and packs raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage
except the last preserves the columns of ``docs``, regardless of their names, and empty input always
yields empty output. The classifiers are trained on the labelled documents in ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from gaugeflow.llm.corpus import CorpusReader
from gaugeflow.llm.dart_minhash import DartMinHash
from gaugeflow.llm.packing import pack_batches
from gaugeflow.llm.quality import QUALITY_THRESHOLD, QualityModel, WordVectors
from gaugeflow.llm.relative_lz import remove_repeated_spans
from gaugeflow.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon
from gaugeflow.llm.words import word_count
from gaugeflow.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold, including null and empty texts.

    The score depends only on the full text, so duplicate rows are kept or dropped together.
    """
    lexicon = learn_lexicon(CorpusReader(spark, sf_dir).examples("toxic"))
    return docs.filter(lexicon.score("text") < TOXICITY_THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the quality threshold. Null and blank texts are dropped.

    The score depends only on the full text, so duplicate rows are kept or dropped together.
    """
    model = QualityModel.fit(
        WordVectors.learn(docs), CorpusReader(spark, sf_dir).examples("quality")
    )
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with a null ID are kept, as is one row for each ID whose text has no words.
    """
    return DartMinHash().deduplicate(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a lower ID.

    ``n_chars`` is recomputed for modified texts, which may end up empty. Rows without an ID or text
    are unchanged, and rows that share an ID are not deduplicated against each other.
    """
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        is_modified = deduped_df.n_removed > 0
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(deduped_df.row.n_chars)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a batch. A text with no words yields one row with no batch."""
    return pack_batches(docs, word_count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = CorpusReader(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
