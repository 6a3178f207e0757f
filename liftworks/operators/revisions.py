"""Incremental updates to user summaries from late-arriving exposures.

A late-arriving row can add a user, replace their outcome or exclude them. The summaries from
`cleaning.user_summaries` hold enough state to determine which, without rereading the earlier log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, CONTROL, TREATMENT
from liftworks.functions.rows import is_true, record, total
from liftworks.operators.cleaning import SUMMARY_COLUMNS, user_summaries
from liftworks.operators.joins import build_bloom_filter


def _merge_summaries(existing: Column, incoming: Column) -> Column:
    """Merge two summary structs for the same user. `existing` is null for a new user."""
    first_timestamp = F.least(existing["event_timestamp"], incoming["event_timestamp"])
    outcomes = (
        F.when(
            summary["event_timestamp"].eqNullSafe(first_timestamp), summary["converted"]
        )
        for summary in (existing, incoming)
    )
    arm_flags = {
        f"in_{arm}": is_true(existing[f"in_{arm}"]) | incoming[f"in_{arm}"]
        for arm in ARMS
    }
    return record(
        arm_flags
        | {"event_timestamp": first_timestamp, "converted": F.least(*outcomes)}
    )


def _clean_outcome(summary: Column) -> Column:
    """Return the user's outcome, or null if the user is unknown or contaminated (exposed to both arms)."""
    return F.when(
        summary["in_control"] != summary["in_treatment"], summary["converted"]
    )


def get_changed_summaries(
    existing_df: DataFrame, incoming_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the users whose summary `incoming_df` changes, with `before` (null if new) and `after` structs."""

    def pack_into_struct(summaries_df: DataFrame, name: str) -> DataFrame:
        return summaries_df.withColumn(name, F.struct(*SUMMARY_COLUMNS)).drop(
            *SUMMARY_COLUMNS
        )

    return (
        pack_into_struct(incoming_df, "arrived")
        .join(pack_into_struct(existing_df, "before"), [*by, "user_id"], "left")
        .withColumn("after", _merge_summaries(F.col("before"), F.col("arrived")))
        .filter(~F.col("after").eqNullSafe(F.col("before")))
        .drop("arrived")
    )


def compute_mart_changes(
    existing_df: DataFrame, incoming_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mart change ('insert', 'update' or 'delete') for each user affected by a new batch of valid rows.

    Only users in `incoming_df` can change, so a Bloom filter drops most of the valid rows in
    `existing_df` before the shuffle.
    """
    existing_summaries_df = user_summaries(
        existing_df.transform(build_bloom_filter(incoming_df.select(*by, "user_id"))),
        by,
    )
    changed_df = get_changed_summaries(
        existing_summaries_df, user_summaries(incoming_df, by), by
    )
    old_outcome = F.col("old_converted")
    new_outcome = F.col("new_converted")
    was_treated = F.coalesce("before.in_treatment", "after.in_treatment")
    return (
        changed_df.withColumns(
            {
                "old_converted": _clean_outcome(F.col("before")),
                "new_converted": _clean_outcome(F.col("after")),
            }
        )
        .filter(~old_outcome.eqNullSafe(new_outcome))
        .select(
            *by,
            "user_id",
            F.when(old_outcome.isNull(), "insert")
            .when(new_outcome.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            F.when(was_treated, TREATMENT).otherwise(CONTROL).alias("experiment_group"),
            old_outcome,
            new_outcome,
        )
    )


def compute_arm_count_deltas(
    changed_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the deltas that changed summaries apply to `experiment.arm_counts`. Removed users count negatively."""

    def sum_deltas(arm: str, outcomes: tuple[int, ...]) -> Column:
        before, after = (
            is_true(
                summary[f"in_{arm}"] & _clean_outcome(summary).isin(*outcomes)
            ).cast("long")
            for summary in (F.col("before"), F.col("after"))
        )
        return total(after - before)

    return changed_df.groupBy(*by).agg(
        *(sum_deltas(arm, (0, 1)).alias(f"n_{arm}") for arm in ARMS),
        *(sum_deltas(arm, (1,)).alias(f"conv_{arm}") for arm in ARMS),
    )
