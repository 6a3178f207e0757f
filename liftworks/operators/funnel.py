"""Funnel step counts, conversion rates and drop-off metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL, Step, transition_label
from liftworks.functions.rates import mart_percent, percent
from liftworks.functions.rows import explode_records, total

# Column headings of the drop-off table.
REPORT_LABELS = MappingProxyType(
    {
        "step": "Step",
        "users": "Users",
        "drop_off_count": "Drop-off Count",
        "drop_off_pct": "Drop-off % (from prev step)",
        "conversion_from_home_pct": "Cumulative % (from home)",
    }
)


def funnel_counts(
    journey: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count the visitors at each step, returning one row per group."""
    return journey.groupBy(*by).agg(
        *(F.count_if(step.flag).alias(step.users) for step in steps)
    )


def sum_step_counts(
    counts: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Sum step counts per group. The input rows must cover disjoint sets of visitors."""
    return counts.groupBy(*by).agg(
        *(total(step.users).alias(step.users) for step in steps)
    )


def unpivot_step_counts(
    counts: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot step counts into one row per step, with its label and order."""
    return counts.select(
        *by,
        explode_records(
            {"step": step.label, "step_order": order, "users": F.col(step.users)}
            for order, step in enumerate(steps, start=1)
        ),
    )


def step_metrics(
    counts: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each step's user count, drop-off from the previous step and cumulative conversion rate.

    Drop-off is the difference between consecutive step counts, so it is negative when more visitors
    skip into a step than drop off before it.
    """
    entrants = F.col(steps[0].users)
    rows = [(steps[0].label, 1, entrants, F.lit(0).cast("long"), 0.0, 100.0)]
    for order, (prev_step, step) in enumerate(pairwise(steps), start=2):
        prev_users = F.col(prev_step.users)
        users = F.col(step.users)
        lost = prev_users - users
        rows.append(
            (
                step.label,
                order,
                users,
                lost,
                mart_percent(lost, prev_users),
                mart_percent(users, entrants),
            )
        )
    columns = (
        "step",
        "step_order",
        "users",
        "drop_off_count",
        "drop_off_pct",
        "conversion_from_home_pct",
    )
    return counts.select(
        *by, explode_records(dict(zip(columns, row, strict=True)) for row in rows)
    )


def funnel_metrics(
    journey: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `step_metrics` for a journey. Empty, ungrouped input still returns one row per step."""
    return step_metrics(funnel_counts(journey, steps, by), steps, by)


def funnel_transitions(
    metrics: DataFrame, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per transition between consecutive steps, with its entrants and drop-off."""
    labels = F.lit(
        [transition_label(prev_step, step) for prev_step, step in pairwise(steps)]
    )
    return metrics.filter(F.col("step_order") > 1).select(
        *by,
        F.get(labels, F.col("step_order") - 2).alias("transition"),
        "step_order",
        (F.col("users") + F.col("drop_off_count")).alias("entrants"),
        F.col("drop_off_count").alias("users_lost"),
        "drop_off_pct",
    )


def funnel_bottleneck(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the transition with the highest unrounded drop-off rate.

    Ties go to the earlier transition. Transitions with no entrants are excluded.
    """
    drop_off_pct = percent(F.col("users_lost"), F.col("entrants")).alias("drop_off_pct")
    candidate = F.struct(
        drop_off_pct,
        (-F.col("step_order")).alias("earliness"),
        "transition",
        "users_lost",
    )
    return (
        transitions.filter(F.col("entrants") > 0)
        .groupBy(*by)
        .agg(F.max(candidate).alias("worst"))
        .filter(F.col("worst").isNotNull())
        .select(*by, "worst.transition", "worst.users_lost", "worst.drop_off_pct")
    )


def ordered_report(mart: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort a mart for display, since row order is not guaranteed when reading Parquet."""
    return mart.orderBy(*sort_keys)


def dropoff_table(
    metrics: DataFrame, labels: Mapping[str, str] = REPORT_LABELS
) -> DataFrame:
    """Sort step metrics by step order and rename the columns to their report headings."""
    return ordered_report(metrics, ["step_order"]).select(
        *(F.col(name).alias(label) for name, label in labels.items())
    )


def path_patterns(membership: DataFrame, steps: Sequence[Step] = FUNNEL) -> DataFrame:
    """Count users per combination of visited steps. A regular path starts at the first step and has no gaps."""
    is_regular = reduce(
        and_,
        (
            F.col(prev_step.flag) | ~F.col(step.flag)
            for prev_step, step in pairwise(steps)
        ),
    )
    patterns = membership.groupBy(*(step.flag for step in steps)).agg(
        F.count("*").alias("users")
    )
    # The unpartitioned window is safe: there is one row per pattern, at most 15 for four steps.
    total_users = F.sum("users").over(Window.partitionBy())
    return patterns.select(
        *(F.col(step.flag).alias(f"in_{step.name}") for step in steps),
        "users",
        percent(F.col("users"), total_users).alias("share_pct"),
        is_regular.alias("is_regular"),
    )
