"""Tests for cross-experiment methods against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from liftworks.operators import cleaning, overlap, portfolio, resampling
from liftworks.plans.models import EXPERIMENT_KEYS, stage_portfolio
from liftworks.queries import portfolio as queries
from liftworks.queries.shared_sql import ARM_COLUMNS, PORTFOLIO_CTES, stats_ctes
from liftworks.sources.catalog import PORTFOLIO_EXPOSURES
from liftworks.sources.readers import create_local_df, scan_parquet
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql

COUNTS_SCHEMA = "experiment_id long, n_control long, n_treatment long, conv_control long, conv_treatment long"
STATS_CTE = f"WITH {PORTFOLIO_CTES}, {stats_ctes('clean', 'experiment_id')}"


def test_q_values_match_benjamini_hochberg_for_many_experiments_with_ties(spark):
    rng = random.Random(1)
    rows = [
        (key, 5000, 5000, rng.randint(450, 550), rng.randint(450, 620))
        for key in range(4000)
    ]
    rows += [(key, 100, 100, 10, 10) for key in range(4000, 6000)] + [
        (6000, 10**7, 10**7, 10**6, 2 * 10**6)
    ]
    actual = portfolio.adjust_p_values(
        create_local_df(spark, rows, COUNTS_SCHEMA), EXPERIMENT_KEYS
    ).collect()

    by_p_value_desc = sorted(actual, key=lambda row: -row.p_value)
    scaled_p_values = (
        row.p_value * len(rows) / (len(rows) - index)
        for index, row in enumerate(by_p_value_desc)
    )
    assert len(actual) == len(rows) and by_p_value_desc[-1].p_value == 0
    assert [row.q_value for row in by_p_value_desc] == pytest.approx(
        list(accumulate(scaled_p_values, min)), rel=1e-12
    )


def _bisect_tau2(lifts, variances):
    def weighted_mean(tau2):
        return float(np.average(lifts, weights=1 / (variances + tau2)))

    low, high = 0.0, 1e6
    for _ in range(200):
        mid = (low + high) / 2
        is_too_low = (
            (lifts - weighted_mean(mid)) ** 2 / (variances + mid)
        ).sum() > len(lifts) - 1
        low, high = (mid, high) if is_too_low else (low, mid)
    return weighted_mean(low), low


def test_shrinkage_matches_bisection(spark, data_dir):
    sql = f"{STATS_CTE} SELECT experiment_id, lift_pp, v * 10000 FROM stats WHERE smaller_arm >= 100 AND v > 0"
    effects = run_sql(sql, data_dir).fetchall()
    pooled, tau2 = (
        _bisect_tau2(*np.array(effects)[:, 1:].T) if effects else (None, None)
    )
    expected = [
        (key, lift, pooled, tau2, (tau2 * lift + var * pooled) / (tau2 + var))
        for key, lift, var in effects
    ]
    assert_rows_equal(queries.portfolio_lift_shrinkage(spark, data_dir), expected)


@pytest.mark.parametrize("experiments", [1, 3])
def test_homogeneous_lifts_shrink_fully_to_pooled_lift(spark, experiments):
    counts = create_local_df(
        spark,
        [(key, 1000, 1000, 100, 110 + key) for key in range(experiments)],
        COUNTS_SCHEMA,
    )
    rows = portfolio.shrink_lifts(counts, EXPERIMENT_KEYS).collect()
    assert len(rows) == experiments
    assert all(
        row.tau2 == 0 and math.isclose(row.shrunk_lift_pp, row.pooled_lift_pp)
        for row in rows
    )


@pytest.mark.parametrize("narrow_limit", [1, 3, 1000])
def test_overlap_is_exact_for_any_narrow_limit(spark, odd_dir, narrow_limit):
    clean_df = cleaning.clean_users(
        stage_portfolio(scan_parquet(spark, odd_dir, PORTFOLIO_EXPOSURES)),
        EXPERIMENT_KEYS,
    )
    pairs = overlap.compute_experiment_overlap(clean_df, narrow_limit=narrow_limit)
    assert_matches_sql(pairs, queries.PORTFOLIO_OVERLAP_SQL, odd_dir)


def test_overlap_counts_users_in_every_experiment_without_pair_explosion(spark):
    # Generating every experiment pair for the three monitoring bots would produce 15 billion rows.
    bots = spark.range(300_000).selectExpr(
        "id div 3 AS experiment_id", "-1 - id % 3 AS user_id"
    )
    regular_users = spark.range(66).selectExpr(
        "id % 2 + if(id < 34, 0, 10) AS experiment_id", "id div 2 AS user_id"
    )
    pairs = overlap.compute_experiment_overlap(
        bots.union(regular_users).selectExpr("*", "'control' AS experiment_group")
    )
    assert_rows_equal(pairs, [(0, 1, 20, 20, None, None)])


def _assert_near_simulation(rows):
    sample_beta = np.random.default_rng(0).beta
    for row in rows:
        control_rates = sample_beta(
            1 + row.conv_control, 1 + row.n_control - row.conv_control, 400_000
        )
        lifts = (
            sample_beta(
                1 + row.conv_treatment,
                1 + row.n_treatment - row.conv_treatment,
                400_000,
            )
            - control_rates
        )
        assert 0 <= row.prob_meaningful <= row.prob_better <= 1
        assert row.prob_better == pytest.approx((lifts > 0).mean(), abs=0.004)
        assert row.prob_meaningful == pytest.approx((lifts > 0.01).mean(), abs=0.004)


def test_probability_to_beat_matches_simulation(spark, data_dir):
    rows = queries.portfolio_probability_to_beat(spark, data_dir).collect()
    counts = run_sql(
        f"{STATS_CTE} SELECT experiment_id, {ARM_COLUMNS} FROM stats WHERE smaller_arm > 0",
        data_dir,
    )
    assert_rows_equal((row[:5] for row in rows), counts.fetchall())
    _assert_near_simulation(rows)


def test_probability_to_beat_handles_extreme_and_imbalanced_arm_sizes(spark):
    arms = [
        (1, 0),
        (1, 1),
        (3, 1),
        (200, 0),
        (200, 200),
        (10**9, 0),
        (10**9, 10**8),
        (10**9, 11 * 10**7),
    ]
    rows = [(0, n0, n1, x0, x1) for n0, x0 in arms for n1, x1 in arms]
    _assert_near_simulation(
        resampling.add_probability_to_beat(
            create_local_df(spark, rows, COUNTS_SCHEMA)
        ).collect()
    )
