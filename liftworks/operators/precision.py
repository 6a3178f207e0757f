"""Minimum detectable effect and CUPED variance reduction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import (
    ARMS,
    CONTROL,
    MIN_ARM_USERS,
    PRACTICAL_LIFT_PP,
    TREATMENT,
    Z_95,
    Z_POWER_80,
)
from liftworks.functions.rates import percent
from liftworks.functions.rows import record
from liftworks.operators.cleaning import in_arm, is_usable, join_per_user
from liftworks.operators.experiment import EFFECT, filter_min_arm_size


def compute_minimum_detectable_lift(
    counts: DataFrame,
    threshold_pp: float = PRACTICAL_LIFT_PP,
    z_alpha: float = Z_95,
    z_power: float = Z_POWER_80,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) for each row of `experiment.arm_counts`.

    `users_needed` is the sample size at which the MDE equals `threshold_pp`, given the current traffic
    split. Both are null if all outcomes are identical. Rows missing either arm are excluded.
    """
    mde_pp = F.nullif((z_alpha + z_power) * EFFECT.pooled_error * 100.0, F.lit(0.0))
    return (
        filter_min_arm_size(counts)
        .select(*by, EFFECT.size.alias("users"), mde_pp.alias("detectable_lift_pp"))
        .withColumn(
            "users_needed",
            F.ceil(F.col("users") * (F.col("detectable_lift_pp") / threshold_pp) ** 2),
        )
    )


def conversion_history(log: DataFrame) -> DataFrame:
    """Compute each user's `past_rate` as their conversion rate over the usable rows of an earlier staged log."""
    return (
        log.filter(is_usable())
        .groupBy("user_id")
        .agg(F.avg("converted").alias("past_rate"))
    )


def compute_past_conversion_rate(
    conversions: DataFrame, before: Column, lookback_days: int = 270
) -> DataFrame:
    """Compute each user's `past_rate` as the fraction of the `lookback_days` preceding `before` with a conversion.

    `conversions` has `user_id` and `conversion_date`. Counting distinct days rather than rows ignores
    duplicates and prevents bots from dominating the CUPED slope.
    """
    recent = conversions.dropna().filter(
        F.datediff(before, "conversion_date").between(1, lookback_days)
    )
    return recent.groupBy("user_id").agg(
        (F.count_distinct("conversion_date") / lookback_days).alias("past_rate")
    )


def compute_cuped_lift(
    clean_df: DataFrame,
    history: DataFrame,
    min_n: int = MIN_ARM_USERS,
    z_crit: float = Z_95,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the CUPED-adjusted lift and its confidence interval, using `past_rate` as the covariate.

    See Deng et al., "Improving the Sensitivity of Online Controlled Experiments by Utilizing
    Pre-Experiment Data", 2013. `history` must predate the experiment. Users without history get a
    past rate of 0. The slope is fitted per group, and each group needs at least `min_n` users per arm.
    """
    covariate = F.coalesce("past_rate", F.lit(0.0))
    slope = F.col("slope")
    return (
        join_per_user(
            clean_df.select(*by, "user_id", "experiment_group", "converted"),
            history,
            by,
        )
        .groupBy(*by)
        .agg(
            F.coalesce(F.regr_slope("converted", covariate), F.lit(0.0)).alias("slope"),
            *(_arm_moments(arm, covariate).alias(arm) for arm in ARMS),
        )
        .filter(F.least(*(f"{arm}.users" for arm in ARMS)) >= max(min_n, 1))
        .select(
            *by,
            _adjusted_lift_pp(0.0).alias("lift_pp"),
            slope,
            _adjusted_lift_pp(slope).alias("adjusted_lift_pp"),
            (F.sqrt(_adjusted_lift_variance(slope)) * z_crit * 100.0).alias(
                "half_width_pp"
            ),
            percent(_adjusted_lift_variance(slope), _adjusted_lift_variance(0.0)).alias(
                "variance_left_pct"
            ),
        )
    )


def _arm_moments(arm: str, covariate: Column) -> Column:
    """Aggregate the moments needed to derive an arm's adjusted mean and variance for any slope in a single pass."""
    x = F.when(in_arm(arm), covariate)
    y = F.when(in_arm(arm), F.col("converted"))
    return record(
        {
            "users": F.count(y),
            "past": F.avg(x),
            "rate": F.avg(y),
            "past_variance": F.var_pop(x),
            "covariance": F.covar_pop(x, y),
        }
    )


def _adjusted_lift_pp(slope: Column | float) -> Column:
    control, treatment = (
        F.col(f"{arm}.rate") - slope * F.col(f"{arm}.past")
        for arm in (CONTROL, TREATMENT)
    )
    return (treatment - control) * 100.0


def _adjusted_lift_variance(slope: Column | float) -> Column:
    def variance_of_mean(arm: Column) -> Column:
        residual_var = arm["rate"] * (1 - arm["rate"]) + slope * (
            slope * arm["past_variance"] - 2 * arm["covariance"]
        )
        return F.greatest(residual_var, F.lit(0.0)) / arm["users"]

    return variance_of_mean(F.col(CONTROL)) + variance_of_mean(F.col(TREATMENT))
