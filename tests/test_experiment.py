"""Tests for experiment statistics, covering worked examples and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.operators import cleaning, experiment, precision, subgroups
from liftworks.operators.staging import stage_experiment
from liftworks.plans.models import EXPERIMENT_KEYS, stage_portfolio
from liftworks.sources.catalog import EXPOSURES, PORTFOLIO_EXPOSURES
from liftworks.sources.readers import create_local_df, scan_parquet
from tests.compare import assert_rows_equal
from tests.made_up import create_users_df

COUNTS_SCHEMA = ", ".join(f"{name} long" for name in experiment.ARM_COUNTS)

# Each case is (control conversions, control users, treatment conversions, treatment users).
CASES = {
    "win": (200, 2000, 260, 2000),
    "harm": (260, 2000, 200, 2000),
    "flat": (100, 1000, 100, 1000),
    "tiny": (100_000, 1_000_000, 102_000, 1_000_000),
    "skewed": (500, 5000, 560, 4500),
    "between": (200, 2000, 242, 2000),
}


def test_ztest_interval_and_verdict(spark):
    counts_df = experiment.arm_counts(create_users_df(spark, CASES), ["case"])
    verdicts_df = experiment.with_verdict(
        experiment.with_practical_class(experiment.with_interval(counts_df))
    )
    rounded_cols = (
        F.round(name, 6)
        for name in ("lift_pp", "ci_low_pp", "ci_high_pp", "z_stat", "p_value")
    )
    assert_rows_equal(
        verdicts_df.select("case", *rounded_cols, "practical", "verdict"),
        [
            ("win", 3.0, 1.024868, 4.975132, 2.973724, 0.002942, "meaningful", "GO"),
            (
                "harm",
                -3.0,
                -4.975132,
                -1.024868,
                -2.973724,
                0.002942,
                "harmful",
                "NO-GO",
            ),
            ("flat", 0.0, -2.629616, 2.629616, 0.0, 1.0, "below_threshold", "NO-GO"),
            (
                "tiny",
                0.2,
                0.116476,
                0.283524,
                4.693258,
                0.000003,
                "below_threshold",
                "GO",
            ),
            (
                "skewed",
                2.444444,
                1.171004,
                3.717885,
                3.778410,
                0.000158,
                "meaningful",
                "GO",
            ),
            (
                "between",
                2.1,
                0.157923,
                4.042077,
                2.118191,
                0.034159,
                "meaningful",
                "GO",
            ),
        ],
    )


def test_srm_check_flags_sample_ratio_mismatch(spark):
    users_df = create_users_df(
        spark, {name: CASES[name] for name in ("flat", "skewed")}
    )
    assert_rows_equal(
        experiment.srm_check(users_df, by=["case"]).drop("n_control", "n_treatment"),
        [
            ("flat", 0.0, 1.0, False),
            ("skewed", 500 / 19, math.erfc(math.sqrt(250 / 19)), True),
        ],
    )


def test_undefined_statistics_are_null_with_no_go_verdict(spark):
    users_df = create_users_df(
        spark,
        {
            "nobody": (0, 50, 0, 50),
            "everybody": (50, 50, 50, 50),
            "one_arm": (0, 0, 10, 50),
        },
    )
    verdicts_df = experiment.ship_verdict(users_df, by=["case"]).select(
        "z_stat", "p_value", "significant", "verdict"
    )
    assert_rows_equal(verdicts_df, [(None, None, False, "NO-GO")] * 3)


def test_counts_above_sqrt_of_max_long_do_not_overflow(spark):
    counts_df = create_local_df(
        spark, [(4 * 10**12, 10**12, 4 * 10**11, 2 * 10**11)], COUNTS_SCHEMA
    )
    verdicts_df = experiment.with_verdict(experiment.with_split_check(counts_df))
    assert_rows_equal(
        verdicts_df.select("chi2", "srm_p", "p_value", "verdict"),
        [(1.8e12, 0.0, 0.0, "GO")],
    )


def test_monthly_impact_accepts_explicit_duration(spark):
    impact_df = experiment.monthly_impact(
        create_users_df(spark, {"win": CASES["win"]}), duration=20, horizon_days=10
    )
    assert_rows_equal(impact_df, [(4000, 20, 2000.0, 3.0, 60.0)])


def test_bonferroni_divides_by_the_planned_tests_even_if_one_is_skipped(spark):
    # The US p-value, 0.0205, lies between 0.05 / 3 and 0.05 / 2.
    cases = {
        "US": (200, 2000, 246, 2000),
        "UK": (10, 100, 30, 100),
        "CA": (10, 99, 30, 100),
        "MX": CASES["win"],
    }
    users_df = create_users_df(spark, cases, key="country")
    uncorrected_df = subgroups.compute_subgroup_effects(users_df)
    corrected_df = subgroups.compute_bonferroni_effects(users_df)
    assert_rows_equal(
        uncorrected_df.select("country", "significant"), [("US", "Yes"), ("UK", "Yes")]
    )
    assert_rows_equal(
        corrected_df.select("country", "significant"), [("US", "No"), ("UK", "Yes")]
    )
    assert_rows_equal(subgroups.familywise_error(uncorrected_df), [(2, 0.0975)])


def test_stratification_removes_lift_caused_by_imbalance(spark):
    users_df = create_users_df(
        spark, {"US": (90, 900, 10, 100), "UK": (50, 100, 450, 900)}, key="country"
    )
    assert experiment.conversion_lift(users_df).first().lift_pp == pytest.approx(32)
    assert_rows_equal(
        subgroups.compute_stratified_lift(users_df).drop("se_pp"), [(2, 0.0, 0.0, 1.0)]
    )


def test_heterogeneity_is_null_when_a_stratum_has_zero_variance(spark):
    users_df = create_users_df(
        spark, {"US": (0, 100, 0, 100), "UK": (10, 100, 30, 100)}, key="country"
    )
    assert_rows_equal(
        subgroups.compute_stratified_lift(users_df).drop("se_pp"),
        [(2, 10.0, None, None)],
    )


def test_cuped_removes_lift_caused_by_pre_experiment_imbalance(spark):
    # Past buyers convert at 80% and others at 10% in both arms, but treatment has more past buyers.
    users_df = create_users_df(
        spark, {"past buyer": (320, 400, 480, 600), "other": (60, 600, 40, 400)}
    )
    users_df = users_df.withColumn(
        "user_id", F.xxhash64("case", "experiment_group", "user_id")
    )
    history_df = users_df.filter(F.col("case") == "past buyer").select(
        "user_id", F.lit(1.0).alias("past_rate")
    )
    row = precision.compute_cuped_lift(users_df, history_df).first()
    assert (row.lift_pp, row.slope, row.adjusted_lift_pp) == pytest.approx(
        (14, 0.7, 0), abs=1e-9
    )
    assert row.variance_left_pct == pytest.approx(
        100 * 0.25 / (0.38 * 0.62 + 0.52 * 0.48)
    )


def test_minimum_detectable_lift_has_80_percent_power(spark):
    counts_df = experiment.arm_counts(
        create_users_df(spark, {"flat": (3000, 10_000, 3000, 10_000)})
    )
    lift = (
        precision.compute_minimum_detectable_lift(counts_df).first().detectable_lift_pp
        / 100
    )
    draws = (
        np.random.default_rng(0)
        .binomial(10_000, [0.3 - lift / 2, 0.3 + lift / 2], (5000, 2))
        .tolist()
    )
    simulations_df = create_local_df(
        spark, [(10_000, 10_000, *draw) for draw in draws], COUNTS_SCHEMA
    )
    assert experiment.with_ztest(simulations_df).filter(
        "significant"
    ).count() / 5000 == pytest.approx(0.8, abs=0.02)


def test_swapping_arms_negates_z_stat_and_preserves_p_value(spark, odd_dir):
    raw_df = scan_parquet(spark, odd_dir, EXPOSURES)
    swapped_exposures_df = stage_experiment(
        raw_df, arms={"control": "treatment", "treatment": "control"}
    )
    swapped_users_df = cleaning.clean_users(
        swapped_exposures_df,
        expected_pages={"control": "new_page", "treatment": "old_page"},
    )
    baseline = experiment.proportion_ztest(
        cleaning.clean_users(stage_experiment(raw_df))
    ).first()
    assert_rows_equal(
        experiment.proportion_ztest(swapped_users_df).select("z_stat", "p_value"),
        [(-baseline.z_stat, baseline.p_value)],
    )


@pytest.mark.parametrize("key", [4, 51, 52])
def test_grouped_readout_matches_single_experiment_readout(spark, odd_dir, key):
    exposures_df = stage_portfolio(scan_parquet(spark, odd_dir, PORTFOLIO_EXPOSURES))
    grouped_rows = experiment.experiment_readout(
        cleaning.clean_users(exposures_df, EXPERIMENT_KEYS),
        exposures_df,
        by=EXPERIMENT_KEYS,
    ).collect()
    single_experiment_df = exposures_df.filter(F.col("experiment_id") == key)
    expected = [row[1:] for row in grouped_rows if row.experiment_id == key]
    assert_rows_equal(
        experiment.experiment_readout(
            cleaning.clean_users(single_experiment_df), single_experiment_df
        ),
        expected,
    )
