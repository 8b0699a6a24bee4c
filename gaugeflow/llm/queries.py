"""Query entry points that take ``(spark, folder)`` and run each operator on its full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gaugeflow.llm.bpe import Tokenizer
from gaugeflow.llm.corpus import CorpusReader
from gaugeflow.llm.dart_minhash import DartMinHash
from gaugeflow.llm.inner_products import quantize, top_inner_products
from gaugeflow.llm.labels import is_held_out
from gaugeflow.llm.masked_lm import MaskedModel
from gaugeflow.llm.packing import pack_batches
from gaugeflow.llm.quality import QUALITY_THRESHOLD, QualityModel, WordVectors
from gaugeflow.llm.range_join import find_near_duplicate_vectors
from gaugeflow.llm.relative_lz import remove_repeated_spans
from gaugeflow.llm.sharding import assign_shards, shard_for_key
from gaugeflow.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon
from gaugeflow.llm.words import word_count

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch documents by word count, using length buckets that minimize padding."""
    return pack_batches(CorpusReader(spark, folder).documents(), word_count("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    corpus = CorpusReader(spark, folder)
    lexicon = learn_lexicon(corpus.examples("toxic"))
    return _predict_labels(
        corpus.documents(), lexicon.score("text"), TOXICITY_THRESHOLD
    )


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = (
        CorpusReader(spark, folder)
        .table("documents")
        .select(
            "doc_id",
            (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            lit("key").alias("law"),
        )
    )
    sharded_df = assign_shards(records_df, "doc_id", num_shards)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", num_shards + 1))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, return the top five others by quantized inner product."""
    embeddings_df = CorpusReader(spark, folder).table("embeddings")
    quantized_df = embeddings_df.withColumn("embedding", quantize("embedding", 256))
    return top_inner_products(quantized_df.filter("vec_id % 50 = 0"), quantized_df, k=5)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbor count and component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        CorpusReader(spark, folder).table("embeddings"), threshold=0.9
    )


def token_digests(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    path = ranks_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    round_trip = Tokenizer.load(path).round_trip("text").alias("trip")
    encoded_df = (
        CorpusReader(spark, folder)
        .documents()
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training split."""
    corpus = CorpusReader(spark, folder)
    documents_df = corpus.documents()
    model = QualityModel.fit(
        WordVectors.learn(documents_df), corpus.examples("quality")
    )
    return _predict_labels(documents_df, model.score("text"), QUALITY_THRESHOLD)


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked model trained on all documents."""
    documents_df = CorpusReader(spark, folder).documents().select("doc_id", "text")
    return MaskedModel.train(documents_df).score_corpus().drop("text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return DartMinHash().classes(CorpusReader(spark, folder).documents())


def repeated_span_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated_df = remove_repeated_spans(
        CorpusReader(spark, folder).documents(), window=13
    )
    kept_text = coalesce("kept_text", lit(""))
    digest = sha2(trim(regexp_replace(kept_text, r"\s{2,}|[\t-\r]", " ")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _predict_labels(
    documents_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = is_held_out(col("doc_id"))
    scored_df = documents_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
