"""Build user journeys: one row per visitor, with step flags and profile dimensions.

The funnel is based on set membership rather than event order. A visitor is any user present in the
first step, and counts as reaching every step they appear in, even if they skipped an earlier one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import DIMENSIONS, UNKNOWN_SEGMENT, Step
from liftworks.functions.rows import nulls_last_sort_key, union_all


def union_step_ids(
    step_dfs: Mapping[Step, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Union the non-null user IDs from all steps, tagging each with its 1-based `step_order`."""
    return union_all(
        df.filter(F.col("user_id").isNotNull()).select(
            *by, "user_id", F.lit(order).alias("step_order")
        )
        for order, df in enumerate(step_dfs.values(), start=1)
    )


def aggregate_step_flags(
    step_dfs: Mapping[Step, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user ID found in any step, with a flag for each step.

    A single aggregation replaces one join per step. It shuffles once, deduplicates repeated IDs,
    and uses map-side partial aggregation to limit skew from high-volume users such as crawlers.
    """
    flags = (
        F.bool_or(F.col("step_order") == order).alias(step.flag)
        for order, step in enumerate(step_dfs, start=1)
    )
    return union_step_ids(step_dfs, by).groupBy(*by, "user_id").agg(*flags)


def step_flags(step_dfs: Mapping[Step, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return one row per visitor with a flag for each step, excluding users missing from the first step."""
    return aggregate_step_flags(step_dfs, by).filter(F.col(next(iter(step_dfs)).flag))


def deduplicate_profiles(
    users: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Deduplicate to one profile per user so that the profile join cannot fan out.

    Keeps the earliest `signup_date`, breaking ties by `dims` in ascending order. Nulls always sort last.
    """
    per_user = users.filter(F.col("user_id").isNotNull()).groupBy("user_id")
    if not dims:
        return per_user.agg(F.min("signup_date").alias("session_date"))
    return per_user.agg(
        F.min(nulls_last_sort_key("signup_date", *dims)).alias("profile")
    ).select(
        "user_id",
        F.col("profile.signup_date").alias("session_date"),
        *(f"profile.{dim}" for dim in dims),
    )


def _join_profiles(
    flags: DataFrame, users: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Left-join deduplicated profiles with a sort-merge join.

    Both sides scale with the visitor count and are already partitioned by user, so a broadcast would not help.
    """
    return flags.join(
        deduplicate_profiles(users, dims).hint("merge"), "user_id", "left"
    )


def build_user_journey(
    flags: DataFrame, users: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Add each visitor's `dims` to their step flags, leaving them null for visitors without a profile."""
    other_cols = [name for name in flags.columns if name != "user_id"]
    return _join_profiles(flags, users, dims).select("user_id", *dims, *other_cols)


def build_visitors(
    flags: DataFrame, users: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Add each visitor's `session_date` and `dims` to their step flags, filling null `dims` with 'unknown'."""
    return fill_unknown(_join_profiles(flags, users, dims), dims)


def fill_unknown(df: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Fill null `dims` with 'unknown', which merges them with any 'unknown' values in the source data."""
    return df.withColumns(
        {dim: F.coalesce(dim, F.lit(UNKNOWN_SEGMENT)) for dim in dims}
    )
