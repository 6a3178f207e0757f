"""Test rendezvous sharding against a reference implementation and verify its invariants."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from liftworks.llm.queries import document_shards
from liftworks.llm.sharding import assign_shards, plan_resharding, write_shards
from liftworks.operators.joins import JoinLimits
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from tests.llm.made_up import read_rows


def reference_rendezvous_shard(key: object, weights: dict[int, float]) -> int:
    digest = xxhash.xxh64_intdigest(
        str(key).encode(), xxhash.xxh64_intdigest(bytes(4), 42)
    )

    def score_shard(shard: int) -> float:
        combined_hash = xxhash.xxh64_intdigest(
            struct.pack("<i", shard),
            xxhash.xxh64_intdigest(struct.pack("<Q", digest), 42),
        )
        return weights[shard] / -math.log(((combined_hash >> 12) + 0.5) / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_each_document_to_highest_scoring_shard(spark, corpus_dir):
    rows = document_shards(spark, corpus_dir).collect()
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        text_bytes = (text or "").encode()
        shard, new_shard = (
            reference_rendezvous_shard(doc_id, dict.fromkeys(range(count), 1.0))
            for count in (40, 41)
        )
        assert new_shard in (shard, 40)
        expected.append(
            (
                doc_id,
                len(text_bytes) + 16,
                zlib.crc32(text_bytes),
                "key",
                shard,
                new_shard,
            )
        )
    assert sorted((*row[:5], row.grown_shard) for row in rows) == sorted(expected)
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        row.shard
        for row in assign_shards(
            spark.range(20_000), {3: 6, 8: 3, 9: 1, 4: 0}, "id"
        ).collect()
    )
    assert sizes == pytest.approx({3: 12_000, 8: 6_000, 9: 2_000}, rel=0.06)


def test_resharding_only_moves_rows_to_or_from_changed_shard(spark):
    df = spark.range(10_000)
    weights = dict.fromkeys(range(10), 1.0)
    moved_rows = plan_resharding(df, 10, 11, "id").collect()
    assert {row.new_shard for row in moved_rows} == {10} and len(
        moved_rows
    ) == pytest.approx(10_000 / 11, rel=0.1)
    assert {
        row.old_shard
        for row in plan_resharding(df, weights, weights | {4: 0.0}, "id").collect()
    } == {4}
    assert {
        row.new_shard
        for row in plan_resharding(df, weights, weights | {4: 2.0}, "id").collect()
    } == {4}


def test_slots_are_independent_of_partitioning_and_key_type(spark):
    expected = sorted(assign_shards(spark.range(500), 4, "id").collect())
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        int_key_df = spark.range(500).select(F.col("id").cast("int")).repartition(7)
        assert sorted(assign_shards(int_key_df, 4, "id").collect()) == expected


@pytest.mark.parametrize("spread_by", [(), ("part",)])
def test_duplicate_and_null_keys_map_to_one_shard_per_key(spark, spread_by):
    df = create_local_df(
        spark,
        [(key, n // 2) for key in ("hot", None, "") for n in range(40)],
        "key string, part int",
    )
    sharded = assign_shards(df, 5, "key", spread_by).collect()
    assert len(sharded) == 120 and len({(row.key, row.shard) for row in sharded}) == 3
    assert_contiguous_slots(sharded)


def test_slot_assignment_distributes_skewed_key_across_tasks(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded = assign_shards(df, 4, "key", limits=JoinLimits(rows_per_salt=100))
        sharded = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(sharded) == 30_000
        and len({row.shard for row in sharded if row.key is None}) == 1
    )
    assert max(Counter(row.task for row in sharded).values()) < 6_000
    assert_contiguous_slots(sharded)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), 3, "id"), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert (
        slots == list(range(len(slots)))
        and spark.read.parquet(str(tmp_path / "out")).count() == 300
    )


@pytest.mark.parametrize("shards", [0, {}, {1: -1.0, 2: 2.0}, {1: math.nan}])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(spark.range(1), shards, "id")
