"""Funnel metrics segmented by device and gender.

`funnel_segments` aggregates visitors into a cube of counts, from which the other functions derive their results.
Counts are additive across segments but rates are not, so every rollup recomputes its rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import (
    CONFIRMATION,
    DIMENSIONS,
    FUNNEL,
    GENDERS,
    HOME,
    PAYMENT,
    SEARCH,
    UNKNOWN_SEGMENT,
    Step,
)
from liftworks.functions.rates import mart_percent, percent, report_percent
from liftworks.functions.rows import explode_records
from liftworks.operators.funnel import (
    funnel_counts,
    unpivot_step_counts,
    sum_step_counts,
)
from liftworks.operators.journey import fill_unknown

ALL_USERS_SEGMENT = {"segment_by": "All Users", "segment": "all"}
ROLLUP_RATES = ("payment_reach_pct", "purchase_rate_pct", "payment_dropoff_pct")

_REACH_RATES = {
    SEARCH: "search_rate_pct",
    PAYMENT: "payment_rate_pct",
    CONFIRMATION: "purchase_rate_pct",
}


def funnel_segments(
    journey: DataFrame,
    steps: Sequence[Step] = FUNNEL,
    dims: Sequence[str] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return step counts, reach rates and the last transition's drop-off for each combination of `dims`."""
    entry_step, *later_steps = steps
    penultimate_users, final_users = (F.col(step.users) for step in steps[-2:])
    rates = {
        _REACH_RATES.get(step, f"{step.name}_rate_pct"): mart_percent(
            F.col(step.users), F.col(entry_step.users)
        )
        for step in later_steps
    }
    rates[f"{steps[-2].name}_dropoff_pct"] = mart_percent(
        penultimate_users - final_users, penultimate_users
    )
    return funnel_counts(fill_unknown(journey, dims), steps, (*by, *dims)).withColumns(
        rates
    )


def filter_known_segments(segments: DataFrame, dim: str) -> DataFrame:
    """Return the rows where `dim` is known, regardless of the other dimensions."""
    return segments.filter(F.col(dim) != UNKNOWN_SEGMENT)


def get_segment_values(segments: DataFrame, dim: str) -> DataFrame:
    """Return the sorted, distinct known values of a dimension, for use as filter options."""
    return filter_known_segments(segments, dim).select(dim).distinct().orderBy(dim)


def _rollup(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    steps = [step for step in FUNNEL if step.users in segments.columns]
    home, payment, confirmation = (
        F.col(step.users) for step in (HOME, PAYMENT, CONFIRMATION)
    )
    return sum_step_counts(segments, steps, keys).withColumns(
        {
            "payment_reach_pct": report_percent(payment, home),
            "purchase_rate_pct": report_percent(confirmation, home),
            "payment_dropoff_pct": report_percent(payment - confirmation, payment),
        }
    )


def rollup_device(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return step counts and rates per known device."""
    return _rollup(filter_known_segments(segments, "device"), (*by, "device"))


def rollup_gender(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return step counts and rates per known gender."""
    return _rollup(filter_known_segments(segments, "gender"), (*by, "gender"))


def rollup_selected(
    segments: DataFrame, dim: str, values: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return step counts and rates for the selected values of `dim`. An empty selection returns no rows."""
    return _rollup(segments.filter(F.col(dim).isin(list(values))), (*by, dim))


def rollup_by_dimension(
    segments: DataFrame, dims: Sequence[str] = DIMENSIONS, with_everyone: bool = False
) -> DataFrame:
    """Return step counts and rates per known value (`segment`) of each dimension (`segment_by`), in one pass."""
    segment_labels = [
        {"segment_by": dim.title(), "segment": F.col(dim)} for dim in dims
    ]
    labelled_df = segments.select(
        "*",
        explode_records(
            [ALL_USERS_SEGMENT, *segment_labels] if with_everyone else segment_labels
        ),
    )
    return _rollup(
        filter_known_segments(labelled_df, "segment"), ("segment_by", "segment")
    )


def segment_metrics_long(
    rollup: DataFrame,
    dim: str,
    metrics: Sequence[str] = ROLLUP_RATES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per segment and metric, for a grouped bar chart. Null values are kept."""
    return rollup.unpivot([*by, dim], list(metrics), "variable", "value")


def segment_steps_long(
    rollup: DataFrame, dim: str, steps: Sequence[Step] = FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per segment and step, with the number of users who reach that step."""
    return unpivot_step_counts(rollup, steps, (*by, dim))


def dropoff_matrix(
    segments: DataFrame,
    row_dim: str = "device",
    col_dim: str = "gender",
    col_values: Sequence[str] = (*GENDERS, UNKNOWN_SEGMENT),
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot payment drop-off to one row per known value of `row_dim` and one column per value in `col_values`.

    Every requested column is present, so the schema does not depend on the data. Rows whose pivoted
    values are all null are dropped.
    """
    pivot_cols = {
        f"{col_dim}_{value}": F.when(
            F.col(col_dim) == value, F.col("payment_dropoff_pct")
        )
        for value in col_values
    }
    return (
        filter_known_segments(segments, row_dim)
        .groupBy(*by, row_dim)
        .agg(*(F.avg(expr).alias(name) for name, expr in pivot_cols.items()))
        .dropna(how="all", subset=list(pivot_cols))
    )


def segment_gap(rollup: DataFrame, dim: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each segment's traffic share and its gap to the lowest drop-off. Expects a small `rollup`."""
    group_window = Window.partitionBy(*by)
    return rollup.select(
        *by,
        dim,
        HOME.users,
        percent(F.col(HOME.users), F.sum(HOME.users).over(group_window)).alias(
            "traffic_share_pct"
        ),
        "payment_dropoff_pct",
        (
            F.col("payment_dropoff_pct")
            - F.min("payment_dropoff_pct").over(group_window)
        ).alias("gap_pp"),
    )


def opportunity_size(
    rollup: DataFrame,
    dim: str,
    monthly_users: float,
    lift_pp: float = 2.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Allocate monthly traffic to segments and estimate extra conversions at `lift_pp`. Expects a small `rollup`."""
    traffic_share = F.try_divide(
        HOME.users, F.sum(HOME.users).over(Window.partitionBy(*by))
    )
    return (
        rollup.select(*by, dim, HOME.users, traffic_share.alias("traffic_share"))
        .withColumn("monthly_users", F.col("traffic_share") * float(monthly_users))
        .withColumn("extra_conversions", F.col("monthly_users") * lift_pp / 100.0)
    )
