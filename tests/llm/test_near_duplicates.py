"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from liftworks.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from liftworks.llm.queries import near_duplicate_documents
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import scratch_tables
from tests.compare import assert_rows_equal, get_executed_plan, stored_plans
from tests.llm.brute_force import (
    hamming_distance,
    bitwise_majority,
    find_connected_components,
    tokenize_whitespace,
)
from tests.llm.made_up import generate_clustered_fingerprints, generate_prose, read_rows


def reference_simhash(text: str | None) -> int:
    words = tokenize_whitespace(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    return bitwise_majority(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def test_groups_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    }
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 3
    )
    components = find_connected_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(near_duplicate_documents(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"),
    [(0, 512), (1, 512), (2, 512), (3, 512), (3, 2), (4, 3), (6, 512)],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_size
):
    fingerprints = generate_clustered_fingerprints(random.Random(max_distance))
    with scratch_tables(spark) as store:
        edges_df = build_fingerprint_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint long"),
            max_distance,
            store,
            tile_size,
        )
        actual = find_connected_components(fingerprints, edges_df.collect())
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert actual == find_connected_components(fingerprints, similar_pairs)


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = range(2**11)
    with scratch_tables(spark) as store:
        edges = build_fingerprint_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint long"), 3, store
        ).collect()
    assert set(find_connected_components(fingerprints, edges).values()) == {0} and len(
        edges
    ) < 5 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(6)
    duplicated_text, first_text, second_text, null_id_text = (
        generate_prose(rng, 20, 200) for _ in range(4)
    )
    expected = [
        (2, duplicated_text.replace("b", "B") + " more"),
        (5, first_text),
        (5, second_text),
        (None, null_id_text),
        (8, None),
    ]
    rows = [
        *expected,
        (4, duplicated_text),
        (None, duplicated_text),
        (5, first_text),
        (None, null_id_text),
        (9, ""),
        (10, " "),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_local_df(spark, rows, "doc_id long, text string")),
        expected,
    )


def test_grouping_distributes_skewed_duplicates_across_tasks(spark):
    docs = spark.range(4000, numPartitions=2).selectExpr(
        "7L AS doc_id", "'page not found' AS text"
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        task_counts = (
            find_near_duplicate_groups(docs)
            .groupBy(F.input_file_name(), "component_id")
            .count()
            .collect()
        )
    assert sum(row["count"] for row in task_counts) == 4000
    assert all(row.component_id == 7 and row["count"] < 1000 for row in task_counts)


def test_deduplication_does_not_broadcast_corpus_sized_tables(docs_of):
    with stored_plans() as plans:
        deduplicated_df = drop_near_duplicates(
            docs_of(["one two three", "One two three", "four five six"])
        )
    assert not [
        plan
        for plan in (*plans, get_executed_plan(deduplicated_df))
        if "BroadcastExchange" in plan
    ]
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (2,)])


def test_grouping_does_not_broadcast_signatures_or_salted_groups(docs_of):
    with stored_plans() as plans:
        groups_df = find_near_duplicate_groups(
            docs_of(["one two three", "One two three", "four five six"])
        )
    assert plans and not [plan for plan in plans if "BroadcastExchange" in plan]
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2)]
    )


def test_texts_are_read_and_fingerprinted_in_small_batches(spark, docs_of, monkeypatch):
    config_keys = (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    )
    original_values = [spark.conf.get(name) for name in config_keys]
    batch_sizes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        if "ArrowEvalPython" in get_executed_plan(writer._df):
            batch_sizes.extend(int(spark.conf.get(name)) for name in config_keys)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    groups_df = find_near_duplicate_groups(
        docs_of(["one two three", "four five six"] * 600)
    )
    assert (
        batch_sizes
        and max(batch_sizes) <= 512
        and [spark.conf.get(name) for name in config_keys] == original_values
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(n, n % 2) for n in range(1200)]
    )
