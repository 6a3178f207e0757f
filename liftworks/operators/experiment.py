"""A/B test statistics and ship decisions.

`results` has one row per clean user. A single aggregation reduces it to four counts per group, and the
`with_*` functions derive statistics from those counts, so they can be chained without rescanning it.
Values are not rounded. An undefined statistic is null, and is never significant or a reason to ship.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, ARMS, MONTH_DAYS, PRACTICAL_LIFT_PP, Z_95
from liftworks.functions.clock import full_days_between
from liftworks.functions.distributions import (
    chi_square_p_value,
    normal_two_sided_p_value,
)
from liftworks.functions.proportions import ProportionComparison, Sample
from liftworks.functions.rates import percent
from liftworks.functions.rows import explode_records, is_true, total
from liftworks.operators.cleaning import in_arm
from liftworks.operators.joins import join_aggregates

ARM_COUNTS = ("n_control", "n_treatment", "conv_control", "conv_treatment")
EFFECT = ProportionComparison(
    Sample("n_treatment", "conv_treatment"),
    baseline=Sample("n_control", "conv_control"),
)

READOUT_COLUMNS = (
    *ARM_COUNTS,
    "srm_p",
    "srm_flag",
    "z_stat",
    "p_value",
    "lift_pp",
    "rel_lift_pct",
    "ci_low_pp",
    "ci_high_pp",
    "practical",
    "test_days",
    "monthly_users",
    "monthly_delta",
    "verdict",
)


def arm_counts(
    results: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count each arm's users and conversions, one row per group. Input rows are weighted by `weight` if given."""

    def count_users(condition: Column) -> Column:
        return (
            F.count_if(condition)
            if weight is None
            else total(F.when(condition, weight))
        )

    return results.groupBy(*by).agg(
        *(count_users(in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
        *(
            count_users(in_arm(arm) & (F.col("converted") == 1)).alias(f"conv_{arm}")
            for arm in ARMS
        ),
    )


def filter_min_arm_size(counts: DataFrame, min_n: int = 1) -> DataFrame:
    """Return the groups with at least `min_n` users in each arm."""
    return counts.filter(EFFECT.smaller_size >= min_n)


def with_split_check(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `chi2`, `srm_p` and `srm_flag` from a sample ratio mismatch (SRM) test against an even split."""
    return (
        counts.withColumn("chi2", EFFECT.size_chi2)
        .withColumn("srm_p", chi_square_p_value(F.col("chi2")))
        .withColumn("srm_flag", is_true(F.col("srm_p") < alpha))
    )


def with_ztest(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `z_stat`, `p_value` and `significant` from the two-sided pooled z-test."""
    return (
        counts.withColumn("z_stat", EFFECT.z_stat)
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
        .withColumn("significant", is_true(F.col("p_value") < alpha))
    )


def with_verdict(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the z-test and `verdict`, which is 'GO' for a significant positive lift regardless of its size or SRM."""
    should_ship = F.col("significant") & (F.col("z_stat") > 0)
    return with_ztest(counts, alpha).withColumn(
        "verdict", F.when(should_ship, "GO").otherwise("NO-GO")
    )


def with_lift(counts: DataFrame) -> DataFrame:
    """Add `lift_pp`, in percentage points, and `rel_lift_pct`, as a percentage of the control rate."""
    return counts.withColumns(
        {"lift_pp": EFFECT.difference_pp, "rel_lift_pct": EFFECT.relative_pct}
    )


def with_interval(counts: DataFrame, z_crit: float = Z_95) -> DataFrame:
    """Add the lift and its Wald interval: `half_width_pp`, `ci_low_pp` and `ci_high_pp`."""
    lift = F.col("lift_pp")
    half_width = F.col("half_width_pp")
    return (
        with_lift(counts)
        .withColumn("half_width_pp", EFFECT.half_width_pp(z_crit))
        .withColumns({"ci_low_pp": lift - half_width, "ci_high_pp": lift + half_width})
    )


def with_practical_class(
    intervals: DataFrame, threshold_pp: float = PRACTICAL_LIFT_PP
) -> DataFrame:
    """Add `practical`, the lift's practical significance class, to the output of `with_interval`.

    `within_threshold` flags whether the whole confidence interval lies within +/- `threshold_pp`, which
    distinguishes "no meaningful effect" from "insufficient evidence".
    """
    lift = F.col("lift_pp")
    practical = F.when(F.abs(lift) < threshold_pp, "below_threshold").when(
        lift > 0, "meaningful"
    )
    is_within = (F.col("ci_low_pp") > -threshold_pp) & (
        F.col("ci_high_pp") < threshold_pp
    )
    return intervals.withColumns(
        {
            "practical": practical.when(lift <= 0, "harmful"),
            "within_threshold": is_within,
        }
    )


def with_impact(
    counts: DataFrame,
    duration: DataFrame | int,
    horizon_days: int = MONTH_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `test_days`, and the projected users and incremental conversions over `horizon_days`.

    `duration` is either the output of `experiment_duration` or a fixed number of days.
    """
    if isinstance(duration, DataFrame):
        with_days = join_aggregates(counts, duration.select(*by, "test_days"), by)
    else:
        with_days = counts.withColumn("test_days", F.lit(duration).cast("long"))
    return with_days.withColumn(
        "monthly_users", F.try_divide(EFFECT.size, F.col("test_days")) * horizon_days
    ).withColumn("monthly_delta", EFFECT.difference_pp / 100.0 * F.col("monthly_users"))


def arm_totals(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per arm, including empty arms, with its users, its conversions and both arms' total users."""
    arm_rows = explode_records(
        {
            "experiment_group": arm,
            "users": F.col(f"n_{arm}"),
            "total_users": EFFECT.size,
            "conversions": F.col(f"conv_{arm}"),
        }
        for arm in ARMS
    )
    return arm_counts(results, by).select(*by, arm_rows)


def arm_conversion(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the user count, user share, conversions and conversion rate of each non-empty arm."""
    users = F.col("users")
    conversions = F.col("conversions")
    share = percent(users, F.col("total_users")).alias("share_pct")
    return (
        arm_totals(results, by)
        .filter(users > 0)
        .select(*by, "experiment_group", users, "total_users", share, conversions)
        .withColumn("conversion_rate", conversions / users)
    )


def arm_sizes(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the user count and share of total users for each non-empty arm."""
    return arm_conversion(results, by).drop("conversions", "conversion_rate")


def experiment_duration(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the uncleaned log's time range and duration in full days (at least 1, or null without timestamps)."""
    days = full_days_between(F.col("first_ts"), F.col("last_ts"))
    return (
        log.groupBy(*by)
        .agg(
            F.count("*").alias("log_rows"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
        .withColumn("test_days", F.when(days < 1, 1).otherwise(days))
    )


def srm_check(
    results: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Check for a sample ratio mismatch, which indicates broken randomisation."""
    checked = with_split_check(arm_counts(results, by), alpha)
    return checked.select(*by, "n_control", "n_treatment", "chi2", "srm_p", "srm_flag")


def proportion_ztest(
    results: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the arms' conversion rates differ. A positive z favours treatment."""
    return with_ztest(arm_counts(results, by), alpha)


def conversion_lift(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the absolute and relative lift of treatment over control."""
    return with_lift(arm_counts(results, by)).select(*by, "lift_pp", "rel_lift_pct")


def lift_interval(
    results: DataFrame, z_crit: float = Z_95, by: Sequence[str] = ()
) -> DataFrame:
    """Return the absolute lift with its confidence interval."""
    intervals = with_interval(arm_counts(results, by), z_crit)
    return intervals.select(*by, "lift_pp", "half_width_pp", "ci_low_pp", "ci_high_pp")


def practical_significance(
    results: DataFrame, threshold_pp: float = PRACTICAL_LIFT_PP, by: Sequence[str] = ()
) -> DataFrame:
    """Classify the lift and its confidence interval against the practical significance threshold."""
    return with_practical_class(
        with_interval(arm_counts(results, by)), threshold_pp
    ).drop(*ARM_COUNTS)


def monthly_impact(
    results: DataFrame,
    duration: DataFrame | int,
    horizon_days: int = MONTH_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Project monthly users at the experiment's traffic rate, and the incremental conversions from shipping."""
    return with_impact(arm_counts(results, by), duration, horizon_days, by).select(
        *by,
        EFFECT.size.alias("users"),
        "test_days",
        "monthly_users",
        EFFECT.difference_pp.alias("lift_pp"),
        "monthly_delta",
    )


def ship_verdict(
    results: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Return the arm counts, z-test results and ship decision."""
    return with_verdict(arm_counts(results, by), alpha)


def experiment_readout(
    results: DataFrame,
    log: DataFrame,
    alpha: float = ALPHA,
    threshold_pp: float = PRACTICAL_LIFT_PP,
    horizon_days: int = MONTH_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the full evaluation as one row per group, with the duration taken from the staged `log`.

    The SRM check and practical significance class are informational and do not affect the verdict.
    """
    return (
        with_impact(
            arm_counts(results, by), experiment_duration(log, by), horizon_days, by
        )
        .transform(with_interval)
        .transform(with_practical_class, threshold_pp)
        .transform(with_split_check, alpha)
        .transform(with_verdict, alpha)
        .select(*by, *READOUT_COLUMNS)
    )
