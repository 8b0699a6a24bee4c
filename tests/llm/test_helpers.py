import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from gaugeflow.llm.labels import sample_training_examples
from gaugeflow.llm.parcels import deliver, pack_records, unpack_records
from gaugeflow.llm.tasks import iter_slices, sum_over_partitions
from gaugeflow.llm.tiles import map_tiles, assign_tiles
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import session_settings
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.building import documents, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\v\x1c\xa0\0", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string()).slice(1))
    decoded_words = [
        word.decode() for word in tokenized.distinct.take(tokenized.ids).to_pylist()
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]


def test_window_fingerprints_match_when_words_match():
    tokenized = TokenizedTexts(pa.array(["a b c a b", "c", None, "b  a\nb"]))
    fingerprints, counts = tokenized.windows(2)
    assert counts.tolist() == [4, 0, 0, 2]
    assert [fingerprints.tolist().index(fp) for fp in fingerprints] == [
        0,
        1,
        2,
        0,
        4,
        0,
    ]
    assert tokenized.windows(2, keep_short=True)[1].tolist() == [4, 1, 0, 2]


def test_slices_preserve_order_and_respect_byte_limit():
    texts = ["x" * size for size in (10, 500, 10, 10, 40, 0, 30)]
    batches = list(iter_slices([pa.record_batch({"text": texts})], limit=64))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 64 or batch.num_rows == 1 for batch in batches)


def test_pack_records_groups_by_shard():
    records = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2, 1000))
    shard_ids = records[0] % 300
    packed = pa.table(pack_records(shard_ids, records))
    assert packed["shard"].to_pylist() == sorted(set(shard_ids))
    assert (
        unpack_records(packed, 2) == records[:, np.argsort(shard_ids, kind="stable")]
    ).all()


def test_wide_shard_range_is_fully_grouped_in_one_shuffle(spark):
    def summarize_shard(records):
        return pa.record_batch(
            {"shard": records[0, :1], "senders": [sorted(records[1].tolist())]}
        )

    shards = np.arange(0, 100_000, 2500)
    batches = [
        pack_records(shards, np.stack([shards, shards * 0 + sender]))
        for sender in range(3)
    ]
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    result_df = deliver(
        packed_df, 2, summarize_shard, "shard BIGINT, senders ARRAY<BIGINT>"
    )
    assert physical_plan(result_df).count("Exchange") == 1
    assert dict(result_df.collect()) == {shard: [0, 1, 2] for shard in shards.tolist()}


def test_shards_are_evenly_distributed_across_partitions(spark):
    def get_partition_id(records):
        return pa.record_batch({"task": [TaskContext.get().partitionId()]})

    packed_df = spark.createDataFrame(
        pa.table(pack_records(np.arange(12), np.arange(12)[None]))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        tasks_df = deliver(packed_df, 1, get_partition_id, "task BIGINT")
        assert physical_plan(tasks_df).count("Exchange") == 1
        assert_same_rows(tasks_df, [(task,) for task in range(6)] * 2)


def test_sum_includes_all_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (np.bincount(b["id"].to_numpy() % 7, minlength=7) for b in batches),
            np.zeros(7),
        )

    assert (
        sum_over_partitions(spark.range(0, 71, 1, 5), compute_histogram, 7).tolist()
        == [11] + [10] * 6
    )


def test_tiles_cover_each_pair_with_an_inner_member_exactly_once(spark):
    members_df = spark.range(40).select(
        (col("id") % 2).alias("group"),
        col("id").alias("node"),
        (col("id") < 24).alias("is_inner"),
        lit(3).alias("inner_chunks"),
        lit(2).alias("outer_chunks"),
    )

    def generate_pairs(tile, split):
        nodes = tile["node"].to_numpy()
        a, b = np.triu_indices(len(nodes), 1)
        pair_mask = (a < split) & (b >= split) | (split == 0)
        return np.sort([nodes[a[pair_mask]], nodes[b[pair_mask]]], axis=0)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual_pairs = collect_rows(
            map_tiles(assign_tiles(members_df, "node"), generate_pairs, "a", "b")
        )
    assert_same_rows(
        actual_pairs, [(a, b) for a in range(24) for b in range(a + 2, 40, 2)]
    )


def test_training_examples_exclude_holdout_and_invalid_rows(spark):
    # IDs 7 and 15 are in the holdout set.
    doc_rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (7, "held"),
        (15, "out"),
        (None, "e"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 5),
        (7, 1),
        (15, 0),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")
    assert_same_rows(
        sample_training_examples(documents(spark, doc_rows), labels_df, "toxic"),
        [("a", 1), ("", 0)],
    )
    assert (
        sample_training_examples(
            documents(spark, doc_rows), labels_df, "toxic", max_examples=1
        ).count()
        <= 1
    )
