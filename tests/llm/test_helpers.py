"""Tests for connected components, salted aggregation, and invariants shared by all corpus operators."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.llm.additive_model import AdditiveModel
from liftworks.llm.components import connected_components
from liftworks.llm.decontamination import decontaminate, find_contamination
from liftworks.llm.frames import bit_block_masks, bounded_slices
from liftworks.llm.line_dedup import deduplicate_lines
from liftworks.llm.mixing import plan_mix
from liftworks.llm.near_duplicates import drop_near_duplicates
from liftworks.llm.quality import filter_by_quality, score_quality
from liftworks.llm.secrets import common_format_examples, learn_formats, scan_secrets
from liftworks.llm.sharding import assign_shards
from liftworks.llm.skew import with_group_aggregates
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import scratch_tables
from tests.compare import get_executed_plan
from tests.llm.brute_force import find_connected_components

CONFLICTING_COLUMN_NAMES = "row doc block position shift salt found lines kept draw score slot copies n_words a.b".split()


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1040), 40)
    edges = [
        *((rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)),
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(4800, 5200)),
        *[(7000, 7001)] * 3,
    ]
    with scratch_tables(spark) as store:
        actual = connected_components(
            create_local_df(spark, edges, "node long, other long"), store
        ).collect()
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = with_group_aggregates(skewed_df, ["key"], "id", size=F.count("*"))
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("size"))
            .collect()
        )
    assert sum(count for _, count, _ in partition_stats) == 30_000
    assert all(
        count < 5_000 and max_group_size == 15_000
        for _, count, max_group_size in partition_stats
    )


def test_bounded_slices_cover_all_rows_within_budget():
    assert list(bounded_slices(np.array([3, 3, 100, 0, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
    assert list(bounded_slices(np.array([], int), 5)) == []


@pytest.mark.parametrize("count", [1, 2, 5, 64])
def test_block_masks_cover_each_bit_exactly_once(count):
    assert sum(mask % 2**64 for mask in bit_block_masks(count)) == 2**64 - 1


@pytest.mark.parametrize("operator", [drop_near_duplicates, deduplicate_lines])
def test_deduplication_shuffles_text_once(spark, docs_of, operator):
    result_df = operator(docs_of(["some text", "some text"]).repartition(2))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 2


def _create_benchmark_df(docs_df):
    return create_local_df(
        docs_df.sparkSession, [(1, "unrelated item")], "item_id long, text string"
    )


@pytest.mark.parametrize(
    ("operator", "outputs"),
    [
        (lambda df: assign_shards(df, 3), {"shard", "slot"}),
        (
            lambda df: scan_secrets(
                df, learn_formats(common_format_examples(df.sparkSession, 5))
            ),
            {"secrets"},
        ),
        (
            lambda df: find_contamination(df, _create_benchmark_df(df)),
            "n_words n_hit item_ids spans contaminated".split(),
        ),
        (lambda df: decontaminate(df, _create_benchmark_df(df)), set()),
        (
            lambda df: plan_mix(df, {"web": 1.0}, size="doc_id"),
            {"source_size", "target", "rate", "copies"},
        ),
        (drop_near_duplicates, set()),
        (deduplicate_lines, {"n_lines", "n_removed"}),
        (lambda df: score_quality(df, AdditiveModel(0.0, ())), {"score"}),
        (lambda df: filter_by_quality(df, AdditiveModel(0.0, ())), set()),
    ],
)
def test_extra_columns_pass_through_despite_name_conflicts(docs_of, operator, outputs):
    extra_columns = {
        name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES
    } | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    docs_df = docs_of(["first text is this", "another one entirely"]).withColumns(
        {"source": F.lit("web"), **extra_columns}
    )
    result_df = operator(docs_df)
    assert sorted(result_df.columns) == sorted({*docs_df.columns, *outputs})
    passthrough_columns = [
        f"`{name}`" for name in docs_df.columns if name not in outputs
    ]
    assert (
        result_df.select(*passthrough_columns).orderBy("doc_id").collect()
        == docs_df.select(*passthrough_columns).collect()
    )
