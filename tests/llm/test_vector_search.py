"""Test top-k vector search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import operator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.impact_index import ImpactIndex
from liftworks.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from liftworks.llm.vector_search import top_k_search
from liftworks.sources.readers import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm.made_up import read_rows


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id or not exclude_self
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_nearest_vectors_match_brute_force(spark, corpus_dir):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = nearest_vectors(spark, corpus_dir)
    assert "Broadcast" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)
    assert_rows_equal(
        result,
        brute_force_top_k(vectors, [row for row in vectors if row[0] % 50 == 0], 5),
    )
    assert_matches_sql(result, NEAREST_VECTORS_SQL, corpus_dir)


@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(1, 200),
    width=st.integers(0, 6),
    largest=st.sampled_from([1, 3, 300, 10**9]),
    k=st.integers(1, 7),
)
@settings(max_examples=200, deadline=None, database=None)
def test_impact_index_returns_exact_top_k(seed, rows, width, largest, k):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-largest, largest + 1, (count, width)) for count in (rows, 5)
    )
    excluded = rng.random((rows, 5)) < 0.2
    hits_by_query = {
        hits.query: hits
        for hits in ImpactIndex(vectors, levels=seed % 12 + 1).search(
            queries, k, excluded
        )
    }
    for query_index, query in enumerate(queries):
        expected = sorted(
            (-int(vectors[row] @ query), row)
            for row in np.flatnonzero(~excluded[:, query_index])
        )[:k]
        assert (
            list(
                zip(
                    -hits_by_query[query_index].scores,
                    hits_by_query[query_index].rows,
                    strict=True,
                )
            )
            == expected
        )


def test_search_terminates_early_and_rescores_few_rows():
    rng = np.random.default_rng(0)
    vectors = (rng.standard_t(3, (4000, 32)) * 50).astype(np.int64)
    results = list(
        ImpactIndex(vectors, levels=40).search(
            vectors[:50], 5, np.zeros((4000, 50), bool)
        )
    )
    assert np.median([hits.rescored for hits in results]) <= 40
    assert np.median([hits.tiers_read for hits in results]) < max(
        hits.tiers_read for hits in results
    )


@pytest.mark.parametrize(("k", "exclude_self"), [(3, True), (100, False)])
def test_tiled_search_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark, k, exclude_self
):
    rng = np.random.default_rng(1)
    vectors = [(n, rng.integers(-2, 3, rng.integers(0, 4)).tolist()) for n in range(60)]
    invalid_rows = [(None, [9, 9]), (90, None), (91, [9, None])]
    df = create_local_df(
        spark, vectors + vectors[:9] + invalid_rows, "vec_id long, vector array<long>"
    )
    df = df.selectExpr("*", "1 AS block", "2 AS score")
    expected = brute_force_top_k(vectors, vectors, k, exclude_self)
    assert_rows_equal(top_k_search(df, df, k, exclude_self, block_rows=16), expected)


def test_raises_when_scores_could_overflow():
    large_vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        list(
            ImpactIndex(large_vectors, 4).search(
                large_vectors, 1, np.zeros((2, 2), bool)
            )
        )
