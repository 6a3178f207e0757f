"""Time-based experiment analysis: cumulative results, sequential testing and user retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, ARMS, CONTROL, MIN_ARM_USERS, TREATMENT
from liftworks.functions.clock import seconds_between, full_days_between
from liftworks.functions.rates import percent
from liftworks.functions.rows import (
    aggregate_into_rows,
    explode_records,
    total,
    union_all,
)
from liftworks.operators.cleaning import (
    arms_seen,
    first_outcome,
    in_arm,
    clean_users_from_summaries,
    filter_valid_assignments,
)
from liftworks.operators.experiment import (
    ARM_COUNTS,
    EFFECT,
    arm_counts,
    srm_check,
    with_interval,
    with_lift,
    with_verdict,
)
from liftworks.operators.joins import DEFAULT_LIMITS, KeyCounts, JoinLimits


def _drop_null_timestamps(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_timestamp").isNotNull())


def _accumulate_arm_counts(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute running totals of daily arm counts. Each window partition has only one row per calendar day."""
    cumulative_window = Window.partitionBy(*by).orderBy("as_of_date")
    return daily_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ARM_COUNTS}
    )


def readout_as_of_each_day(
    valid_df: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative experiment result as of the end of each day that has a valid row.

    A user is counted from their first exposure date until the date they appear in the other arm.
    Reducing the log to an entry and exit date per user avoids cleaning it again for every day.
    """
    valid_df = _drop_null_timestamps(valid_df).withColumn(
        "day", F.to_date("event_timestamp")
    )
    control_day = F.col(f"{CONTROL}_day")
    treatment_day = F.col(f"{TREATMENT}_day")
    entry_day = F.least(control_day, treatment_day)
    in_both_arms = control_day.isNotNull() & treatment_day.isNotNull()
    user_intervals_df = (
        valid_df.groupBy(*by, "user_id")
        .agg(
            *(
                F.min(F.when(in_arm(arm), F.col("day"))).alias(f"{arm}_day")
                for arm in ARMS
            ),
            first_outcome().alias("converted"),
        )
        .withColumns(
            {
                "experiment_group": F.when(entry_day == control_day, CONTROL).otherwise(
                    TREATMENT
                ),
                "entry": entry_day,
                "exit": F.when(in_both_arms, F.greatest(control_day, treatment_day)),
            }
        )
    )
    deltas_df = arm_counts(user_intervals_df, (*by, "entry", "exit")).select(
        *by,
        explode_records(
            {"as_of_date": F.col(date_col)}
            | {name: F.col(name) * sign for name in ARM_COUNTS}
            for date_col, sign in (("entry", 1), ("exit", -1))
        ),
    )
    daily_df = (
        union_all(
            [
                deltas_df.dropna(subset="as_of_date"),
                valid_df.select(*by, F.col("day").alias("as_of_date")),
            ]
        )
        .groupBy(*by, "as_of_date")
        .agg(*(total(name).alias(name) for name in ARM_COUNTS))
    )
    readout_df = with_verdict(with_lift(_accumulate_arm_counts(daily_df, by)), alpha)
    return readout_df.select(
        *by, "as_of_date", *ARM_COUNTS, "lift_pp", "z_stat", "p_value", "verdict"
    )


def run_sequential_test(
    clean_df: DataFrame,
    prior_variance: float = 1e-4,
    min_n: int = MIN_ARM_USERS,
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a daily always-valid p-value, which allows continuous monitoring and early stopping.

    Uses the mixture sequential probability ratio test (Johari et al., "Always Valid Inference",
    2022), with a normal prior of `prior_variance` on the difference in rates.
    """
    variance, lift = F.col("variance"), F.col("lift")
    mixture_variance = variance + prior_variance
    likelihood_ratio = F.sqrt(mixture_variance / variance) * F.exp(
        -prior_variance * lift * lift / (2.0 * variance * mixture_variance)
    )
    daily_p_value = F.when(
        (variance > 0) & (EFFECT.smaller_size >= min_n),
        F.least(likelihood_ratio, F.lit(1.0)),
    ).otherwise(1.0)
    daily_df = arm_counts(
        _drop_null_timestamps(clean_df).withColumn(
            "as_of_date", F.to_date("event_timestamp")
        ),
        (*by, "as_of_date"),
    )
    return (
        _accumulate_arm_counts(daily_df, by)
        .withColumns({"variance": EFFECT.variance, "lift": EFFECT.difference})
        .withColumn(
            "always_valid_p",
            F.min(daily_p_value).over(Window.partitionBy(*by).orderBy("as_of_date")),
        )
        .select(*by, "as_of_date", "n_control", "n_treatment", "always_valid_p")
        .withColumn("can_stop", F.col("always_valid_p") < alpha)
    )


def lift_by_exposure_week(clean_df: DataFrame, exposures_df: DataFrame) -> DataFrame:
    """Compute lift by week of first exposure, counting weeks from the start of the staged exposure log."""
    start_time = exposures_df.agg(F.min("event_timestamp")).scalar()
    week = F.floor(full_days_between(start_time, F.col("event_timestamp")) / 7) + 1
    weekly_df = arm_counts(
        _drop_null_timestamps(clean_df).withColumn("week_no", week.cast("int")),
        ["week_no"],
    )
    return with_interval(weekly_df).select(
        "week_no", *ARM_COUNTS, "lift_pp", "ci_low_pp", "ci_high_pp"
    )


def check_srm_by_day(
    clean_df: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Check for sample ratio mismatch (SRM) per first exposure date, to find when randomisation broke."""
    dated_df = _drop_null_timestamps(clean_df).withColumn(
        "exposure_date", F.to_date("event_timestamp")
    )
    return srm_check(dated_df, alpha, (*by, "exposure_date"))


def _aggregate_clean_user_visits(
    valid_df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each clean user's arm and the `aggregates` computed over all their valid rows."""
    return clean_users_from_summaries(
        valid_df.groupBy(*by, "user_id").agg(*arms_seen(), *aggregates)
    ).drop("landing_page")


def time_to_conversion(exposures_df: DataFrame) -> DataFrame:
    """Estimate each arm's cumulative conversion by full days since first exposure (Kaplan and Meier, 1958).

    Unlike the mart, this counts a clean user's first conversion on any visit. Users who never convert
    are censored at the end of the staged exposure log, so those observed only briefly do not dilute
    later days. Rows with a null timestamp set neither a start nor an end time. `se_pp` is Greenwood's
    standard error, and is null once all users have converted.
    """
    event_time = F.col("event_timestamp")
    converted_at = F.col("converted_at")
    time_aggs = F.min(event_time).alias("start"), F.min(
        F.when(F.col("converted") == 1, event_time)
    ).alias("converted_at")
    end_time = F.coalesce(converted_at, exposures_df.agg(F.max(event_time)).scalar())
    daily_df = (
        _aggregate_clean_user_visits(filter_valid_assignments(exposures_df), *time_aggs)
        .dropna(subset="start")
        .withColumn("day_no", full_days_between(F.col("start"), end_time).cast("int"))
        .groupBy("experiment_group", "day_no")
        .agg(
            F.count(converted_at).alias("conversions"),
            F.count_if(converted_at.isNull()).alias("censored"),
        )
    )
    # Each window partition has only one row per day of the experiment.
    arm_window = Window.partitionBy("experiment_group")
    at_risk = F.col("at_risk")
    conversions = F.col("conversions")
    survival_prob = F.product(1 - conversions / at_risk).over(
        arm_window.orderBy("day_no")
    )
    greenwood_sum = F.sum(
        F.try_divide(conversions / at_risk, at_risk - conversions)
    ).over(arm_window.orderBy("day_no"))
    at_risk_count = F.sum(conversions + F.col("censored")).over(
        arm_window.orderBy(F.desc("day_no"))
    )
    return daily_df.withColumn("at_risk", at_risk_count).select(
        "experiment_group",
        "day_no",
        "at_risk",
        "conversions",
        "censored",
        (100 * (1 - survival_prob)).alias("converted_pct"),
        F.when(survival_prob > 0, 100 * survival_prob * F.sqrt(greenwood_sum)).alias(
            "se_pp"
        ),
    )


def retention_by_arm(
    valid_df: DataFrame, horizons: Sequence[int] = (1, 7, 30), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of each arm's clean users who return on a later day within each horizon."""
    # The set is bounded by the number of calendar days, even for a high-volume user such as a monitoring bot.
    visit_dates = F.sort_array(F.collect_set(F.to_date("event_timestamp"))).alias(
        "days"
    )
    days_to_return = F.datediff(F.get("days", 1), F.get("days", 0))
    horizon_aggs = (
        {
            "horizon_days": horizon,
            "users": F.count("*"),
            "returned_users": F.count_if(days_to_return <= horizon),
        }
        for horizon in horizons
    )
    user_dates_df = _aggregate_clean_user_visits(valid_df, visit_dates, by=by).filter(
        F.size("days") > 0
    )
    counts_df = aggregate_into_rows(
        user_dates_df, horizon_aggs, (*by, "experiment_group")
    )
    return counts_df.withColumn(
        "return_pct", percent(F.col("returned_users"), F.col("users"))
    )


def compute_return_gaps(
    valid_df: DataFrame, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the seconds between the two earliest distinct timestamps of each returning clean user."""
    event_time = F.col("event_timestamp")
    visit_stats_df = _aggregate_clean_user_visits(
        valid_df,
        F.min(event_time).alias("first"),
        F.max(event_time).alias("last"),
        F.count(event_time).alias("visits"),
    )
    returning_users = KeyCounts(
        visit_stats_df.filter(F.col("last") > F.col("first")).drop("last"),
        ["user_id"],
        "visits",
        limits,
    )
    return (
        returning_users.join(
            valid_df.select("user_id", event_time),
            "inner",
            add=["experiment_group", "first"],
        )
        .filter(event_time > F.col("first"))
        .groupBy("user_id", "experiment_group", "first")
        .agg(seconds_between(F.col("first"), F.min(event_time)).alias("gap_seconds"))
        .drop("first")
    )


def estimate_return_gap_quantiles(
    valid_df: DataFrame,
    ranks: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles per arm of the gaps from `compute_return_gaps`.

    Each percentile is an observed gap with a relative rank error of at most 1/`accuracy` within its arm.
    """
    quantiles = F.percentile_approx(
        "gap_seconds", [rank / 100 for rank in ranks], accuracy
    )
    percentile_rows = explode_records(
        {
            "percentile_rank": rank,
            "gaps": F.col("gaps"),
            "gap_seconds": F.col("quantiles")[index],
        }
        for index, rank in enumerate(ranks)
    )
    return (
        compute_return_gaps(valid_df)
        .groupBy("experiment_group")
        .agg(F.count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select("experiment_group", percentile_rows)
    )
