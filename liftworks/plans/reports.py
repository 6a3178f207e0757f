"""Reports and dashboard datasets, built from the persisted marts without reading the raw files.

Each returns lazy DataFrames keyed by table name. `deliver` writes them out for downstream reporting.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import (
    ALPHA,
    ARMS,
    DIMENSIONS,
    HOME,
    MIN_ARM_USERS,
    MONTH_DAYS,
    PRACTICAL_LIFT_PP,
)
from liftworks.functions.rates import percent
from liftworks.functions.rows import union_all
from liftworks.operators import experiment, funnel, segments, subgroups
from liftworks.operators.quality import column_profile
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    Models,
)
from liftworks.plans.warehouse import open_warehouse
from liftworks.session import run_concurrently
from liftworks.sources.tables import read_mart, write_mart
from liftworks.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

# The dashboard has no access to the exposure log, so the experiment duration is passed in.
DEFAULT_TEST_DAYS = 21


def deliver(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to `output_dir/<name>`, preserving row order, and return the persisted tables."""
    write_tasks = (
        partial(write_mart, df, f"{output_dir}/{name}", keep_order=True)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def _read_funnel_marts(
    spark: SparkSession, marts_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_mart(spark, f"{marts_dir}/{FUNNEL_METRICS}"), read_mart(
        spark, f"{marts_dir}/{FUNNEL_SEGMENTS}"
    )


def _unpivot_findings(df: DataFrame, topic: str, metrics: Sequence[str]) -> DataFrame:
    return segments.segment_metrics_long(df, topic, metrics).select(
        F.lit(topic).alias("topic"),
        F.col(topic).alias("item"),
        F.col("variable").alias("metric"),
        F.col("value").cast("double").alias("metric_value"),
    )


def funnel_study(spark: SparkSession, marts_dir: str) -> dict[str, DataFrame]:
    """Analyze funnel drop-off overall, by device and by gender.

    `funnel_findings` holds all metrics in long format. `dropoff_table`, `device_rollup` and
    `gender_rollup` are the tables displayed in the report.
    """
    metrics_df, segments_df = _read_funnel_marts(spark, marts_dir)
    by_device = segments.rollup_device(segments_df)
    by_gender = segments.rollup_gender(segments_df)
    segment_metric_columns = (HOME.users, *segments.ROLLUP_RATES)
    findings = [
        _unpivot_findings(
            funnel.funnel_transitions(metrics_df),
            "transition",
            ("users_lost", "drop_off_pct"),
        ),
        _unpivot_findings(by_device, "device", segment_metric_columns),
        _unpivot_findings(by_gender, "gender", segment_metric_columns),
    ]
    return {
        "funnel_findings": union_all(findings),
        "dropoff_table": funnel.dropoff_table(metrics_df),
        "device_rollup": by_device,
        "gender_rollup": by_gender,
    }


def funnel_dashboard(spark: SparkSession, marts_dir: str) -> dict[str, DataFrame]:
    """Build the datasets for the funnel dashboard.

    `funnel_chart` has the user count at each step overall, by device and by gender, and
    `device_choices` and `gender_choices` populate its selectors. `dropoff_table` and `dropoff_matrix`
    feed the summary table and the heat map.
    """
    metrics_df, segments_df = _read_funnel_marts(spark, marts_dir)
    by_segment = segments.segment_steps_long(
        segments.rollup_by_dimension(segments_df), "segment", by=["segment_by"]
    )
    overall_df = metrics_df.withColumns(
        {name: F.lit(label) for name, label in segments.ALL_USERS_SEGMENT.items()}
    )
    return {
        "funnel_chart": overall_df.select(*by_segment.columns).unionByName(by_segment),
        **{
            f"{dim}_choices": segments.get_segment_values(segments_df, dim)
            for dim in DIMENSIONS
        },
        "dropoff_table": funnel.dropoff_table(metrics_df),
        "dropoff_matrix": segments.dropoff_matrix(segments_df),
    }


def experiment_dashboard(
    spark: SparkSession,
    marts_dir: str,
    test_days: int = DEFAULT_TEST_DAYS,
    alpha: float = ALPHA,
) -> dict[str, DataFrame]:
    """Build the datasets for the experiment dashboard in a single scan of the per-user mart.

    `experiment_breakdown` has the overall result with its verdict, and the uncorrected test for each
    country that meets the minimum sample size. `experiment_headline` has each arm's share of users,
    the sample ratio mismatch (SRM) check, the z-test, absolute and relative lift, and the confidence interval.
    """
    counts_df = checkpoint(
        subgroups.count_arms_by_scope(
            read_mart(spark, f"{marts_dir}/{EXPERIMENT_RESULTS}")
        )
    )
    is_overall = F.col("scope") == subgroups.OVERALL_SCOPE
    breakdown_df = (
        counts_df.filter(is_overall | (experiment.EFFECT.smaller_size >= MIN_ARM_USERS))
        .transform(experiment.with_impact, test_days)
        .transform(experiment.with_verdict, alpha)
        .select(
            "scope",
            *subgroups.effect_report_columns(),
            *(
                F.when(is_overall, F.col(name)).alias(name)
                for name in ("verdict", "monthly_delta")
            ),
        )
    )
    headline_df = (
        counts_df.filter(is_overall)
        .drop("scope")
        .withColumns(
            {
                f"{arm}_share_pct": percent(F.col(f"n_{arm}"), experiment.EFFECT.size)
                for arm in ARMS
            }
        )
        .transform(experiment.with_split_check, alpha)
        .transform(experiment.with_ztest, alpha)
        .transform(experiment.with_interval)
    )
    return {"experiment_breakdown": breakdown_df, "experiment_headline": headline_df}


def warehouse_overview(
    spark: SparkSession, marts_dir: str, sources: Models | None = None
) -> dict[str, DataFrame]:
    """Register the warehouse views and return their `column_profile`, along with `experiment_headline`."""
    views = open_warehouse(spark, marts_dir, sources)
    return {
        "column_profile": column_profile({name: spark.table(name) for name in views}),
        "experiment_headline": experiment_dashboard(spark, marts_dir)[
            "experiment_headline"
        ],
    }


def build_experiment_readout(
    spark: SparkSession,
    marts_dir: str,
    exposures_df: DataFrame,
    alpha: float = ALPHA,
    threshold_pp: float = PRACTICAL_LIFT_PP,
    horizon_days: int = MONTH_DAYS,
) -> DataFrame:
    """Build a single-row readout from the persisted experiment mart, and warn on sample ratio mismatch.

    The duration comes from the staged `exposures_df`, since invalid rows also show that the test was running.
    """
    results_df = read_mart(spark, f"{marts_dir}/{EXPERIMENT_RESULTS}")
    readout_df = checkpoint(
        experiment.experiment_readout(
            results_df, exposures_df, alpha, threshold_pp, horizon_days
        )
    )
    row = readout_df.first()
    if row.srm_flag:
        logger.warning(
            "sample ratio mismatch: %d control and %d treatment users (p = %.3g); the result cannot be trusted",
            row.n_control,
            row.n_treatment,
            row.srm_p,
        )
    return readout_df
