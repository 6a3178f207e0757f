"""Tests for source mixing: targets against iterative redistribution, optimality of sampling rates, and rounding."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from liftworks.llm.mixing import MixConfig, apply_mix, plan_mix
from liftworks.llm.queries import source_mix
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.brute_force import tokenize_whitespace
from tests.llm.made_up import read_rows

SCHEMA = "doc_id long, source string, lang string, size long"


def compute_capped_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped
    return capped


def sum_by_column(rows, group_col, weight_col) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row[group_col]] += row["size"] * row[weight_col]
    return sums


def test_sampled_size_per_source_is_close_to_target(spark, corpus_dir):
    corpus_rows = read_rows(corpus_dir, "documents", "doc_id", "source", "text")
    documents = [
        (doc_id, source, len(tokenize_whitespace(text)))
        for doc_id, source, text in corpus_rows
    ]
    lengths_by_source = defaultdict(list)
    for _, source, size in documents:
        lengths_by_source[source].append(size)
    source_sizes = {
        source: sum(lengths) for source, lengths in lengths_by_source.items()
    }
    targets = compute_capped_targets(source_sizes)
    rows = source_mix(spark, corpus_dir).collect()

    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, source, size in documents
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in rows)
    sampled_sizes = sum_by_column(rows, "source", "copies")
    assert all(
        abs(sampled_sizes[source] - target) <= max(lengths_by_source[source]) / 2
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def bilingual(spark):
    """Build a corpus whose up-weighted source is mostly German, so weights alone would shift the language mix."""
    rng = random.Random(8)
    german_shares = (
        [("web", 0.2)] * 5000 + [("books", 0.6)] * 2000 + [(None, 0.4)] * 1000
    )
    rows = [
        (n, source, "de" if rng.random() < share else "en", rng.randint(1, 400))
        for n, (source, share) in enumerate(german_shares)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_rates_are_an_exponential_tilt_satisfying_all_constraints(bilingual):
    config = MixConfig(max_copies=9, keep_shares=["lang"], slack=1e-6)
    rows = (
        plan_mix(bilingual, {"web": 3, "books": 5, None: 2}, config)
        .selectExpr("*", "1 AS one")
        .collect()
    )
    total_size = sum(row["size"] for row in rows)
    targets = {
        "web": 0.3 * total_size,
        "books": 0.5 * total_size,
        None: 0.2 * total_size,
    }
    assert sum_by_column(rows, "source", "rate") == pytest.approx(targets, rel=1e-9)
    assert sum_by_column(rows, "lang", "rate") == pytest.approx(
        sum_by_column(rows, "lang", "one"), rel=1e-4
    )
    # Given the constraints, the maximum-entropy solution has one factor per language, shared by all sources.
    rates = {(row.source, row.lang): row.rate for row in rows}
    factors = [rates[source, "de"] / rates[source, "en"] for source in targets]
    assert factors == pytest.approx([factors[0]] * 3) and factors[0] < 0.8

    assert sum_by_column(rows, "source", "copies") == pytest.approx(targets, abs=50)
    assert sum_by_column(rows, "lang", "copies") == pytest.approx(
        sum_by_column(rows, "lang", "one"), rel=0.04
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
    )


def test_plan_is_deterministic_regardless_of_partitioning(spark, bilingual):
    weights = {"web": 1, "books": 1}
    config = MixConfig(volume=0.9, keep_shares=["lang"])
    baseline_rows = plan_mix(bilingual, weights, config).collect()
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            plan_mix(bilingual.repartition(5), weights, config), baseline_rows
        )
    assert {row.copies for row in baseline_rows if row.source is None} == {0}
    assert max(row.rate for row in baseline_rows) == 2


def test_weights_take_precedence_over_conflicting_share_constraints(spark):
    docs_df = create_local_df(
        spark, [(n, "ab"[n % 2], "ab"[n % 2], 10) for n in range(200)], SCHEMA
    )
    rows = plan_mix(
        docs_df, {"a": 9, "b": 1}, MixConfig(keep_shares=["lang"])
    ).collect()
    assert sum_by_column(rows, "source", "copies") == {"a": 1800, "b": 200}


def test_duplicate_rows_are_sampled_separately_and_max_copies_caps_volume(spark):
    docs_df = create_local_df(
        spark,
        [(None, "a", None, 5)] * 5000 + [(1, "a", None, None), (2, "a", None, -3)],
        SCHEMA,
    )
    assert apply_mix(
        plan_mix(docs_df, {"a": 1}, MixConfig(volume=0.5))
    ).count() == pytest.approx(2500, abs=2)
    upsampled_df = apply_mix(
        plan_mix(docs_df, {"a": 1, "absent": 7}, MixConfig(volume=10, max_copies=3))
    )
    assert_rows_equal(
        upsampled_df.groupBy("doc_id", "copy").count(),
        [(None, copy, 5000) for copy in range(3)],
    )
