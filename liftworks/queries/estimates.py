"""Approximate queries using bounded-size sketches, and resampling-based validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators import cleaning, resampling, sketches, subgroups, timeline
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    STG_EXPERIMENT,
    EXPERIMENT_KEYS,
    Models,
    stage_portfolio,
)
from liftworks.sources.catalog import PORTFOLIO_EXPOSURES
from liftworks.sources.readers import scan_parquet
from liftworks.sources.tables import write_mart
from liftworks.sources.workspace import new_scratch_path


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one user ID sketch per step, and estimate funnel reach from those sketches alone."""
    step_sketches_df = sketches.step_sketches(
        Models.from_parquet(spark, data_dir).steps()
    )
    return sketches.estimate_funnel_reach(
        write_mart(step_sketches_df, new_scratch_path(spark, "step-sketches"))
    )


def approx_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one user ID sketch per experiment and day, and estimate daily and cumulative reach."""
    exposures_df = stage_portfolio(scan_parquet(spark, data_dir, PORTFOLIO_EXPOSURES))
    daily_sketches_df = sketches.build_daily_user_sketches(
        exposures_df, EXPERIMENT_KEYS
    )
    return sketches.estimate_cumulative_reach(
        write_mart(daily_sketches_df, new_scratch_path(spark, "daily-sketches")),
        EXPERIMENT_KEYS,
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as bots: user IDs that account for roughly 0.25% or more of the exposure log."""
    return sketches.estimate_frequent_users(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


def approx_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-arm percentiles of the time between a user's first and second exposures."""
    return timeline.estimate_return_gap_quantiles(
        cleaning.filter_valid_assignments(
            Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
        )
    )


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for lift from 1,000 bootstrap resamples of users, overall and per country."""
    results_df = Models.from_parquet(spark, data_dir)[EXPERIMENT_RESULTS]
    return resampling.compute_bootstrap_interval(
        subgroups.count_arms_by_scope(results_df)
    )


def aa_split_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 200 A/A tests on random splits of the control arm to estimate the false positive rate."""
    return resampling.run_aa_tests(
        cleaning.clean_users(Models.from_parquet(spark, data_dir)[STG_EXPERIMENT])
    )
