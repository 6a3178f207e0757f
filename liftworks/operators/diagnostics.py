"""Data quality diagnostics for exposure logs, and sensitivity analysis of the cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, CONTROL, EXPECTED_PAGES, TREATMENT
from liftworks.functions.clock import epoch_minutes, start_of_hour
from liftworks.functions.rates import percent
from liftworks.functions.rows import (
    aggregate_into_rows,
    explode_records,
    is_true,
    record,
    total,
)
from liftworks.operators.cleaning import (
    first_outcome,
    in_arm,
    is_usable,
    has_expected_page,
)
from liftworks.operators.experiment import ARM_COUNTS, with_lift, with_ztest
from liftworks.operators.joins import DEFAULT_LIMITS, KeyCounts, JoinLimits


def _is_conversion() -> Column:
    return F.col("converted") == 1


def cleaning_waterfall(
    log: DataFrame,
    expected_pages: Mapping[str, str] = EXPECTED_PAGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows, users and conversions of a staged log by cleaning status (the `fate` column).

    Every row gets the first status that applies: unusable, mismatched, contaminated, repeat or kept.
    """
    usable = is_true(is_usable())
    page_matches = is_true(has_expected_page(expected_pages))
    valid = usable & page_matches
    conditions = {
        "unusable": ~usable,
        "mismatched": usable & ~page_matches,
        "valid": valid,
    }
    per_user = log.groupBy(*by, "user_id").agg(
        *(F.count_if(cond).alias(f"{name}_rows") for name, cond in conditions.items()),
        *(
            F.count_if(cond & _is_conversion()).alias(f"{name}_conversions")
            for name, cond in conditions.items()
        ),
        (
            F.bool_or(valid & in_arm(CONTROL)) != F.bool_or(valid & in_arm(TREATMENT))
        ).alias("is_clean"),
        first_outcome(valid).alias("outcome"),
    )

    is_clean = F.col("is_clean")
    outcome = F.col("outcome")
    valid_rows = F.col("valid_rows")
    valid_conversions = F.col("valid_conversions")
    counts_by_status = {
        "unusable": (F.col("unusable_rows"), F.col("unusable_conversions")),
        "mismatched": (F.col("mismatched_rows"), F.col("mismatched_conversions")),
        "contaminated": (
            F.when(~is_clean, valid_rows),
            F.when(~is_clean, valid_conversions),
        ),
        "repeat": (
            F.when(is_clean, valid_rows - 1),
            F.when(is_clean, valid_conversions - outcome),
        ),
        "kept": (F.when(is_clean, 1), F.when(is_clean, outcome)),
    }
    totals = (
        {
            "fate_order": order,
            "fate": status,
            "row_count": total(rows),
            "users": F.count_if(F.col("user_id").isNotNull() & (rows > 0)),
            "conversions": total(conversions),
        }
        for order, (status, (rows, conversions)) in enumerate(
            counts_by_status.items(), start=1
        )
    )
    return aggregate_into_rows(per_user, totals, by)


def _summarise_user_arms(valid_log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each user's row and conversion counts per arm, and their first exposure as the struct `first`."""
    counts, first_exposures = [], []
    for arm in ARMS:
        time = F.min(F.when(in_arm(arm), F.col("event_timestamp")))
        rows = F.count_if(in_arm(arm))
        counts += [
            rows.alias(f"{arm}_rows"),
            F.count_if(in_arm(arm) & _is_conversion()).alias(f"{arm}_conversions"),
        ]
        exposure = {
            "is_untimed": time.isNull(),
            "time": time,
            "converted": first_outcome(in_arm(arm)),
            "arm": arm,
        }
        first_exposures.append(F.when(rows > 0, record(exposure)))
    return valid_log.groupBy(*by, "user_id").agg(
        *counts, F.least(*first_exposures).alias("first")
    )


def _counts_by_policy(arm: str) -> dict[str, dict[str, Column]]:
    """Return aggregates over `_summarise_user_arms` that count one arm's units and conversions per policy."""
    first_in_arm = F.col("first.arm") == arm
    first_converted = F.col("first.converted") == 1
    clean_in_arm = first_in_arm & (F.least(*(f"{name}_rows" for name in ARMS)) == 0)
    counts = {
        "standard": (
            F.count_if(clean_in_arm),
            F.count_if(clean_in_arm & first_converted),
        ),
        "first_touch": (
            F.count_if(first_in_arm),
            F.count_if(first_in_arm & first_converted),
        ),
        "any_conversion": (
            F.count_if(clean_in_arm),
            F.count_if(clean_in_arm & (F.col(f"{arm}_conversions") > 0)),
        ),
        "per_row": (total(f"{arm}_rows"), total(f"{arm}_conversions")),
    }
    return {
        policy: {f"n_{arm}": units, f"conv_{arm}": conversions}
        for policy, (units, conversions) in counts.items()
    }


def cleaning_rule_sensitivity(
    valid_log: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the experiment under four policies for cross-arm users and repeat visits, in a single pass.

    - standard: the first exposure of each clean user.
    - first_touch: the first exposure of every user; ties between arms go to control.
    - any_conversion: clean users, counted as converted if any of their rows converted.
    - per_row: every valid row, without deduplication.
    """
    control, treatment = map(_counts_by_policy, ARMS)
    policies = (
        {"policy": policy} | control[policy] | treatment[policy] for policy in control
    )
    counts = aggregate_into_rows(_summarise_user_arms(valid_log, by), policies, by)
    return with_ztest(with_lift(counts)).select(
        *by, "policy", *ARM_COUNTS, "lift_pp", "p_value"
    )


def _filter_timestamped_arm_rows(log: DataFrame) -> DataFrame:
    return log.filter(
        F.col("event_timestamp").isNotNull() & F.col("experiment_group").isin(*ARMS)
    )


def mismatch_by_day(
    log: DataFrame,
    expected_pages: Mapping[str, str] = EXPECTED_PAGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows per day and arm with the expected page, the other arm's page, or any other value."""
    swapped_pages = {
        CONTROL: expected_pages[TREATMENT],
        TREATMENT: expected_pages[CONTROL],
    }
    mismatches = F.col("exposures") - F.col("own_page_rows")
    return (
        _filter_timestamped_arm_rows(log)
        .groupBy(
            *by, F.to_date("event_timestamp").alias("exposure_date"), "experiment_group"
        )
        .agg(
            F.count("*").alias("exposures"),
            F.count_if(has_expected_page(expected_pages)).alias("own_page_rows"),
            F.count_if(has_expected_page(swapped_pages)).alias("swapped_rows"),
        )
        .withColumns(
            {
                "other_rows": mismatches - F.col("swapped_rows"),
                "mismatch_pct": percent(mismatches, F.col("exposures")),
            }
        )
    )


def hourly_exposures(
    log: DataFrame, expected_pages: Mapping[str, str] = EXPECTED_PAGES
) -> DataFrame:
    """Count raw exposures, page mismatches and conversions per clock hour and arm. Also supports streaming input."""
    return (
        _filter_timestamped_arm_rows(log)
        .groupBy(
            start_of_hour(F.col("event_timestamp")).alias("hour_start"),
            "experiment_group",
        )
        .agg(
            F.count("*").alias("exposures"),
            F.count_if(~is_true(has_expected_page(expected_pages))).alias(
                "mismatched_rows"
            ),
            F.count_if(_is_conversion()).alias("conversions"),
        )
    )


def peak_rows_per_window(df: DataFrame, window: timedelta) -> DataFrame:
    """Return each user's exact maximum row count (`peak_rows`) in any half-open sliding `window`.

    Uses a sweep line: each row adds 1 at its timestamp and subtracts 1 one window later, and the peak is
    the maximum running sum. The sum is computed within each minute and then across minutes, so a bot's
    rows are partitioned by minute instead of skewing a single task.
    """
    time = F.col("event_timestamp")
    count = F.col("count")
    delta_records = [
        {"moment": time, "change": count},
        {"moment": time + F.lit(window), "change": -count},
    ]
    deltas = (
        df.filter(time.isNotNull())
        .groupBy("user_id", time)
        .count()
        .select("user_id", explode_records(delta_records))
        .withColumn("minute", epoch_minutes(F.col("moment")))
    )
    per_minute = (
        deltas.withColumn(
            "level",
            F.sum("change").over(
                Window.partitionBy("user_id", "minute").orderBy("moment")
            ),
        )
        .groupBy("user_id", "minute")
        .agg(F.sum("change").alias("change"), F.max("level").alias("rise"))
    )
    sum_before_minute = F.sum("change").over(
        Window.partitionBy("user_id").orderBy("minute")
    ) - F.col("change")
    return (
        per_minute.withColumn("level", sum_before_minute + F.col("rise"))
        .groupBy("user_id")
        .agg(F.max("level").alias("peak_rows"))
    )


def find_heavy_users(
    log: DataFrame, min_rows: int = 20, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find likely bots and monitoring accounts, with their peak row count in any one-hour window.

    A user qualifies with at least `min_rows` rows, valid or not.
    """
    rows = log.filter(F.col("user_id").isNotNull())
    arms_seen = sum((F.count_if(in_arm(arm)) > 0).cast("int") for arm in ARMS)
    per_user = rows.groupBy("user_id").agg(
        F.count("*").alias("exposures"),
        arms_seen.alias("arms_seen"),
        F.count_if(_is_conversion()).alias("conversions"),
    )
    heavy = KeyCounts(
        per_user.filter(F.col("exposures") >= min_rows),
        ["user_id"],
        "exposures",
        limits,
    )
    peaks = peak_rows_per_window(
        heavy.join(rows.select("user_id", "event_timestamp"), "left_semi"),
        timedelta(hours=1),
    )
    return heavy.counts.join(peaks, "user_id", "left").select(
        "user_id",
        "exposures",
        percent(F.col("exposures"), rows.agg(F.count("*")).scalar()).alias("share_pct"),
        "arms_seen",
        "conversions",
        F.coalesce("peak_rows", F.lit(0)).alias("peak_hour_rows"),
    )
