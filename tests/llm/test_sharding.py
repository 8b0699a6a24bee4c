import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from gaugeflow.llm.queries import document_shards
from gaugeflow.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.comparing import physical_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    preserves_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(sharded_df):
    positions = collect_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in positions)
    expected = [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    assert sorted(positions) == sorted(expected)


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    keys_df = spark.range(1).select(explode(array(*map(lit, keys))).alias("key"))
    hashed_df = keys_df.select("key", jump_hash(col("key"), shards))
    assert collect_rows(hashed_df) == [
        (key, reference_jump_hash(key, shards)) for key in keys
    ]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments = collect_rows(
        spark.range(20_000).select(shard_for_key("id", 9), shard_for_key("id", 10))
    )
    assert all(after in (before, 9) for before, after in assignments)
    assert all(
        1800 < size < 2200
        for size in Counter(after for _, after in assignments).values()
    )


def test_assigns_slot_to_every_edge_case_document(spark):
    sharded_df = assign_shards(create_edge_case_documents(spark), "doc_id", 3)
    assert sharded_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        dict(EDGE_CASE_DOCUMENTS)
    )
    assert preserves_conflicting_columns(sharded_df, replaced=["slot"])
    assert_contiguous_positions(sharded_df)


def test_skewed_key_with_tiebreaker_gets_contiguous_slots(spark):
    df = spark.range(3000).withColumn("source", when(col("id") % 3 == 0, "hot"))
    assert_contiguous_positions(assign_shards(df, "source", 4, ties=["id"]))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", 3).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), "id", 2),
        str(tmp_path / "out"),
        rows_per_file=20,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
    second_part_df = spark.read.parquet(str(tmp_path / "out/shard=1/part=1"))
    assert [row.slot for row in second_part_df.collect()] == list(range(20, 40))


def test_query_computes_record_metadata_without_python_udfs(spark, tmp_path):
    documents(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = document_shards(spark, str(tmp_path))
    metadata = sorted(
        collect_rows(result.select("doc_id", "size", "text_crc32", "law"))
    )
    assert metadata == [(1, 18, zlib.crc32("é".encode()), "key"), (2, 16, 0, "key")]
    assert result.where("grown_shard NOT IN (shard, 40)").isEmpty()
    assert not any(
        name in physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )
