"""Approximate counts from small, mergeable sketches, for inputs where exact counts are too slow.

Only sketches are shuffled, never raw IDs. Sketches from separate loads can be unioned and passed to the
estimators together; IDs that appear in more than one load are counted once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL, Step
from liftworks.functions.rows import explode_records
from liftworks.operators.journey import union_step_ids

# A theta sketch of 2^16 IDs takes 0.5 MB and has a standard error of 0.4%.
_THETA_BITS = 16
# A HyperLogLog sketch of 2^14 registers takes 16 kB and has a standard error of 0.8%.
_HLL_BITS = 14
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def step_sketches(steps: Mapping[Step, DataFrame]) -> DataFrame:
    """Build one theta sketch of user IDs per non-empty step. Unlike HyperLogLog, these support intersection."""
    return (
        _with_merge_group(union_step_ids(steps))
        .groupBy("step_order", "merge_group")
        .agg(F.theta_sketch_agg("user_id", _THETA_BITS).alias("sketch"))
        .groupBy("step_order")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )


def estimate_funnel_reach(
    sketches: DataFrame, steps: Sequence[Step] = FUNNEL
) -> DataFrame:
    """Estimate the visitors at each step by intersecting its sketch with the first step's."""
    merged_df = sketches.agg(
        *(
            F.theta_union_agg(
                F.when(F.col("step_order") == order, F.col("sketch")), _THETA_BITS
            ).alias(step.name)
            for order, step in enumerate(steps, start=1)
        )
    )
    return merged_df.select(
        explode_records(
            {
                "step": step.label,
                "step_order": order,
                "approx_users": F.theta_sketch_estimate(
                    F.theta_intersection(steps[0].name, step.name)
                ),
            }
            for order, step in enumerate(steps, start=1)
        )
    )


def build_daily_user_sketches(
    exposures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact row count and a HyperLogLog sketch of user IDs for each day of a staged exposure log."""
    return (
        exposures.dropna(subset=["user_id", "event_timestamp"])
        .groupBy(*by, F.to_date("event_timestamp").alias("exposure_date"))
        .agg(
            F.count("*").alias("exposures"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_cumulative_reach(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate daily and cumulative distinct users from the daily sketches."""
    cumulative_window = Window.partitionBy(*by).orderBy("exposure_date")
    return (
        sketches.groupBy(*by, "exposure_date")
        .agg(
            F.sum("exposures").alias("exposures"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            *by,
            "exposure_date",
            "exposures",
            F.hll_sketch_estimate("sketch").alias("approx_daily_users"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("approx_cumulative_users"),
        )
    )


def estimate_frequent_users(
    exposures: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Return the user IDs estimated to account for at least `min_share` of rows, in one pass with bounded memory.

    The frequent-items sketch overestimates a count by at most `min_share` / 10 of the total row count.
    """
    max_frequent_users = math.ceil(1 / (0.9 * min_share))
    max_items_tracked = F.lit(math.ceil(30 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        _with_merge_group(exposures.select("user_id").dropna())
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("all_rows"), merged_sketch.alias("sketch"))
        .select(
            "all_rows",
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(max_frequent_users)
                )
            ),
        )
        .filter(F.col("count") >= F.col("all_rows") * min_share)
        .select(F.col("item").alias("user_id"), F.col("count").alias("approx_rows"))
    )
