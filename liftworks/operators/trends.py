"""Funnel trends over time.

Each operator takes the output of `journey.build_visitors` and first aggregates it to daily or monthly
counts, so window and time series sizes scale with the date range rather than with traffic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import CONFIRMATION, DEVICES, FUNNEL, Step, transition_label
from liftworks.functions.rates import percent
from liftworks.functions.rows import explode_records, is_true, total
from liftworks.operators.funnel import funnel_counts
from liftworks.operators.payments import is_payer, count_payers


def drop_null_session_dates(visitors_df: DataFrame) -> DataFrame:
    """Drop visitors with a null `session_date`."""
    return visitors_df.where(F.col("session_date").isNotNull())


def count_daily_steps(
    visitors_df: DataFrame, dim: str = "device", steps: Sequence[Step] = FUNNEL
) -> DataFrame:
    """Count the users at each funnel step, grouped by session date and `dim`."""
    return funnel_counts(
        drop_null_session_dates(visitors_df), steps, ["session_date", dim]
    )


def payment_dropoff_alerts(
    visitors_df: DataFrame,
    dim: str = "device",
    values: Sequence[str] = DEVICES,
    baseline_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Z-score each day's payment completion rate against the preceding calendar days, and flag sharp drops."""
    payers_df = drop_null_session_dates(visitors_df).where(
        is_payer() & F.col(dim).isin(*values)
    )
    baseline_window = (
        Window.partitionBy(dim)
        .orderBy(F.unix_date("session_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.col("baseline_rate")
    standard_error = F.sqrt(baseline * (1 - baseline) / F.col("payers"))
    return (
        count_payers(payers_df, [dim, "session_date"])
        .withColumn(
            "baseline_rate",
            F.try_divide(
                F.sum("completers").over(baseline_window),
                F.sum("payers").over(baseline_window),
            ),
        )
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("completers") / F.col("payers") - baseline, standard_error
            ),
        )
        .withColumn("is_alert", is_true(F.col("z_score") < -z_threshold))
    )


def decompose_purchase_rate(visitors_df: DataFrame, dim: str = "device") -> DataFrame:
    """Decompose the month-over-month change in purchase rate into mix and rate effects per segment.

    Summed over a month's rows, `mix_pp` and `rate_pp` equal the change from the previous month. A
    segment that is missing from one of the two months contributes only to the mix effect.
    """
    monthly_df = (
        drop_null_session_dates(visitors_df)
        .groupBy(F.trunc("session_date", "month").alias("month"), dim)
        .agg(
            F.count("*").alias("visitors"),
            F.avg(F.col(CONFIRMATION.flag).cast("int")).alias("rate"),
        )
    )
    # Emit each month twice: as the current period, and as the previous period for the next month.
    comparison_periods = explode_records(
        [
            {"month_start": F.col("month"), "is_later": True},
            {"month_start": F.add_months("month", 1), "is_later": False},
        ]
    )
    is_current = F.col("is_later")
    is_previous = ~F.col("is_later")
    month_window = Window.partitionBy("month_start")
    comparison_df = (
        monthly_df.select(dim, "visitors", "rate", comparison_periods)
        .groupBy("month_start", dim)
        .agg(
            total(F.when(is_previous, F.col("visitors"))).alias("visitors0"),
            total(F.when(is_current, F.col("visitors"))).alias("visitors1"),
            F.max(F.when(is_previous, F.col("rate"))).alias("rate0"),
            F.max(F.when(is_current, F.col("rate"))).alias("rate1"),
        )
        .withColumns(
            {
                f"share{i}": F.try_divide(
                    f"visitors{i}", F.sum(f"visitors{i}").over(month_window)
                )
                for i in (0, 1)
            }
        )
        .dropna(subset=["share0", "share1"])
    )
    share0, share1 = F.col("share0"), F.col("share1")
    rate0 = F.coalesce("rate0", "rate1")
    rate1 = F.coalesce("rate1", "rate0")
    return comparison_df.select(
        "month_start",
        dim,
        (100.0 * (share1 - share0) * (rate0 + rate1) / 2).alias("mix_pp"),
        (100.0 * (rate1 - rate0) * (share0 + share1) / 2).alias("rate_pp"),
    )


def detect_change_points(
    visitors_df: DataFrame,
    dim: str = "device",
    values: Sequence[str] = DEVICES,
    steps: Sequence[Step] = FUNNEL,
    min_gain: float = 10.0,
) -> DataFrame:
    """Split the daily conversion rate series of each `dim` value and transition into constant-rate intervals.

    Uses binary segmentation: split where two pooled rates fit the series best, provided that this
    increases the binomial log-likelihood by more than `min_gain`, then repeat on both sides.
    """
    transitions = explode_records(
        {
            "transition": transition_label(from_step, to_step),
            "entered": F.col(from_step.flag),
            "went_on": F.col(to_step.flag),
        }
        for from_step, to_step in pairwise(steps)
    )
    series_df = (
        drop_null_session_dates(visitors_df)
        .where(F.col(dim).isin(*values))
        .groupBy(dim, "session_date", *(step.flag for step in steps))
        .count()
        .select(dim, "session_date", "count", transitions)
        .where("entered")
        .select(
            dim,
            "transition",
            "session_date",
            F.col("count").alias("entrants"),
            F.when(F.col("went_on"), F.col("count")).otherwise(0).alias("continuers"),
        )
    )
    schema = f"`{dim}` string, transition string, first_date date, last_date date, entrants long, continuers long"
    intervals_df = series_df.groupBy(dim, "transition").applyInPandas(
        _make_segmentation_udf([dim, "transition"], min_gain), schema
    )
    return intervals_df.withColumn(
        "rate_pct", percent(F.col("continuers"), F.col("entrants"))
    )


def _make_segmentation_udf(
    keys: list[str], min_gain: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that segments one series. It is a closure, so executors need not import this package."""

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / trials)
            for count in (successes, trials - successes)
        )

    def segment_series(pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = pdf.groupby([*keys, "session_date"], as_index=False).sum()
        cum_trials, cum_successes = (
            np.concatenate([[0], daily_pdf[name].cumsum()])
            for name in ("entrants", "continuers")
        )

        def score_interval(start, stop):
            return log_likelihood(
                cum_successes[stop] - cum_successes[start],
                cum_trials[stop] - cum_trials[start],
            )

        is_change_point = np.zeros(len(daily_pdf), dtype=bool)
        pending = [(0, len(daily_pdf))]
        while pending:
            start, stop = pending.pop()
            splits = np.arange(start + 1, stop)
            gains = (
                score_interval(start, splits)
                + score_interval(splits, stop)
                - score_interval(start, stop)
            )
            if splits.size and gains.max() > min_gain:
                best_split = splits[gains.argmax()]
                is_change_point[best_split] = True
                pending += [(start, best_split), (best_split, stop)]

        return (
            daily_pdf.assign(stretch=is_change_point.cumsum())
            .groupby([*keys, "stretch"], as_index=False)
            .agg(
                first_date=("session_date", "min"),
                last_date=("session_date", "max"),
                entrants=("entrants", "sum"),
                continuers=("continuers", "sum"),
            )
            .drop(columns="stretch")
        )

    return segment_series
