"""Tests for sketch and resampling estimates against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL
from liftworks.operators import resampling, sketches, timeline
from liftworks.operators.joins import JoinLimits
from liftworks.queries import estimates
from liftworks.queries.cleaning import valid_assignments
from liftworks.queries.funnel import FUNNEL_STEPS_SQL
from liftworks.queries.shared_sql import EXPERIMENT_CTES, stats_ctes
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql

EXPOSURE_GAPS_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT user_id, experiment_group, (epoch_us(times[2]) - epoch_us(times[1])) / 1e6 AS gap_seconds
FROM (SELECT user_id, experiment_group, list_sort(list_distinct(list(ts))) AS times
      FROM valid SEMI JOIN clean USING (user_id) GROUP BY ALL)
WHERE len(times) > 1"""


def test_funnel_reach_is_exact_within_sketch_capacity(spark, data_dir):
    assert_rows_equal(
        estimates.approx_funnel_reach(spark, data_dir),
        run_sql(FUNNEL_STEPS_SQL, data_dir).fetchall(),
    )


def test_funnel_reach_is_within_tolerance_for_large_overlapping_batches(spark):
    def build_sketches(start, stop):
        ids_by_step = {
            step: spark.range(start, stop + 200_000 * i, 5**i)
            for i, step in enumerate(FUNNEL)
        }
        return sketches.step_sketches(
            {step: df.toDF("user_id") for step, df in ids_by_step.items()}
        )

    sketches_df = build_sketches(0, 1_500_000).union(
        build_sketches(1_000_000, 2_000_000)
    )
    for row in sketches.estimate_funnel_reach(sketches_df).collect():
        exact_users = 2_000_000 / 5 ** (row.step_order - 1)
        assert (
            abs(row.approx_users - exact_users)
            <= 0.03 * exact_users + 0.001 * 2_000_000
        )


def test_cumulative_reach_is_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH log AS (SELECT experiment_id, user_id, ts::DATE AS day FROM experiment_log
                     WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)
        SELECT experiment_id, day, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM log b WHERE b.experiment_id = a.experiment_id AND b.day <= a.day)
        FROM log a GROUP BY experiment_id, day ORDER BY ALL"""
    actual = sorted(estimates.approx_cumulative_reach(spark, data_dir).collect())
    for row, expected in zip(
        actual, run_sql(exact_sql, data_dir).fetchall(), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_approx_heavy_users_includes_heavy_and_excludes_light_users(spark, data_dir):
    counts_sql = (
        "SELECT user_id, count(*) FROM ab_data WHERE user_id IS NOT NULL GROUP BY ALL"
    )
    exact_counts = dict(run_sql(counts_sql, data_dir).fetchall())
    total = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_heavy_users(spark, data_dir).collect())
    assert {
        user_id for user_id, count in exact_counts.items() if count >= 0.003 * total
    } <= set(approx_counts)
    for user_id, count in approx_counts.items():
        assert (
            exact_counts[user_id] >= 0.002 * total
            and abs(count - exact_counts[user_id]) <= 0.001 * total
        )


@pytest.mark.parametrize("tasks", [2, 16])
def test_finds_heavy_users_in_high_cardinality_data(spark, tasks):
    user_id = F.when(F.col("id") % 1000 < 600, F.col("id") % 200).otherwise(F.col("id"))
    exposures_df = spark.range(3_000_000, numPartitions=tasks).select(
        user_id.alias("user_id")
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        approx_counts = dict(sketches.estimate_frequent_users(exposures_df).collect())
    assert approx_counts == pytest.approx(dict.fromkeys(range(200), 9000), abs=750)


def test_return_gaps_match_sql_above_broadcast_limit(spark, odd_dir):
    gaps_df = timeline.compute_return_gaps(
        valid_assignments(spark, odd_dir), JoinLimits(broadcast_rows=0, rows_per_salt=2)
    )
    assert_matches_sql(gaps_df, EXPOSURE_GAPS_SQL, odd_dir)


def test_return_gap_quantiles_are_within_rank_error(spark, data_dir):
    gaps_by_arm_sql = f"SELECT experiment_group, list_sort(list(gap_seconds)) FROM ({EXPOSURE_GAPS_SQL}) GROUP BY ALL"
    gaps = dict(run_sql(gaps_by_arm_sql, data_dir).fetchall())
    rows = estimates.approx_return_gap_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (arm, percentile) for arm in sorted(gaps) for percentile in (25, 50, 75, 90, 99)
    ]
    for arm, percentile, count, gap in rows:
        tolerance = 0.001 * count + 1
        assert count == len(gaps[arm]) and gap in gaps[arm]
        assert (
            bisect_left(gaps[arm], gap) + 1 - tolerance
            <= percentile * count / 100
            <= bisect_right(gaps[arm], gap) + tolerance
        )


def test_bootstrap_matches_wald_interval_and_is_deterministic(spark, data_dir):
    wald_sql = f"""
        WITH {EXPERIMENT_CTES},
        scoped AS (SELECT 'All' AS scope, * FROM results
                   UNION ALL SELECT country, * FROM results WHERE country IN ('US', 'UK', 'CA')),
        {stats_ctes("scoped", "scope")}
        SELECT scope, lift_pp, ci_low_pp, ci_high_pp, 100 * sqrt(v)
        FROM stats WHERE smaller_arm >= 100 ORDER BY scope"""
    actual = sorted(estimates.bootstrap_lift_interval(spark, data_dir).collect())
    for row, (scope, lift, ci_low, ci_high, std_error) in zip(
        actual, run_sql(wald_sql, data_dir).fetchall(), strict=True
    ):
        assert (row.scope, row.lift_pp) == (scope, pytest.approx(lift))
        assert (row.ci_low_pp, row.ci_high_pp) == pytest.approx(
            (ci_low, ci_high), abs=std_error / 2
        )
    assert (
        sorted(estimates.bootstrap_lift_interval(spark, data_dir).collect()) == actual
    )


def test_bootstrap_from_counts_matches_user_level_resampling(spark):
    schema = "n_control long, n_treatment long, conv_control long, conv_treatment long"
    counts_df = create_local_df(
        spark,
        [(400, 300, 12, 45), (400, 300, 9, 45), (400, 300, 12, 291), (99, 300, 12, 45)],
        schema,
    )
    (row,) = resampling.compute_bootstrap_interval(
        counts_df, resamples=20_000
    ).collect()
    resample = np.random.default_rng(1).choice
    control = np.arange(400) < 12
    treatment = np.arange(300) < 45
    lifts = resample(treatment, (20_000, 300)).mean(axis=1) - resample(
        control, (20_000, 400)
    ).mean(axis=1)
    assert (row.ci_low_pp, row.ci_high_pp) == pytest.approx(
        tuple(np.percentile(lifts * 100, [2.5, 97.5])), abs=0.2
    )


def test_aa_false_positive_rate_is_close_to_nominal(spark, data_dir):
    control_sql = f"WITH {EXPERIMENT_CTES}, {stats_ctes()} SELECT n_control, conv_control FROM stats"
    ((users, conversions),) = run_sql(control_sql, data_dir).fetchall()
    rows = sorted(estimates.aa_split_calibration(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (split_no, users, conversions) for split_no in range(1, 201)
    ]
    if not users:
        assert {row[3:] for row in rows} == {(0, 0, None)}
        return
    pooled_rate = conversions / users
    for row in rows:
        n_b = users - row.n_a
        rate_diff = row.conv_a / row.n_a - (conversions - row.conv_a) / n_b
        assert abs(row.n_a - users / 2) <= 3 * math.sqrt(users)
        z = rate_diff / math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / row.n_a + 1 / n_b)
        )
        assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert 1 <= sum(row.p_value < 0.05 for row in rows) <= 25
    assert 65 <= sum(row.p_value < 0.5 for row in rows) <= 135


def test_aa_splits_do_not_depend_on_partitioning(spark):
    def run_splits(num_partitions):
        users_df = spark.range(500, numPartitions=num_partitions).selectExpr(
            "id AS user_id",
            "'control' AS experiment_group",
            "int(id < 100) AS converted",
        )
        return resampling.run_aa_tests(users_df, splits=13).collect()

    assert len(run_splits(1)) == 13
    assert_rows_equal(run_splits(1), run_splits(7))
