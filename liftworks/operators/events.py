"""Funnel analysis over a raw event log with `user_id`, `ts` and `event_type` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import CONFIRMATION, HOME, PAYMENT, SEARCH
from liftworks.functions.clock import seconds_between
from liftworks.functions.rows import aggregate_into_rows
from liftworks.operators.joins import DEFAULT_LIMITS, JoinLimits, hot_keys, salted_join
from liftworks.sources.workspace import checkpoint_as_table

VIEW = "view"
CLICK = "click"
SIGNUP = "signup"
PURCHASE = "purchase"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null user id and timestamp."""
    return events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def user_day_journey(events: DataFrame) -> DataFrame:
    """Return one row per user and day, with funnel step flags derived from that day's events in any order."""

    def has_event(*event_types: str) -> Column:
        return F.count_if(F.col("event_type").isin(*event_types)) > 0

    return (
        filter_valid_events(events)
        .groupBy("user_id", F.to_date("ts").alias("event_date"))
        .agg(
            F.lit(True).alias(HOME.flag),
            has_event(VIEW, CLICK).alias(SEARCH.flag),
            has_event(SIGNUP).alias(PAYMENT.flag),
            (has_event(SIGNUP) & has_event(PURCHASE)).alias(CONFIRMATION.flag),
        )
    )


def ordered_paths(
    events: DataFrame,
    steps: Sequence[str],
    window: timedelta,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per user and funnel entry, where `at_<n>` is the time step n was reached, or null.

    A user enters the funnel at each day's earliest `steps[0]` event. Each later step matches their earliest
    event of that type strictly after the previous step and within `window` of entry.

    Every step is an equi-join on user and day. A path probes only the days left in its window and a
    user has at most one path per day, so join fan-out per event is bounded even for very active users.
    """
    join_keys = ["user_id", "day"]
    events = (
        filter_valid_events(events)
        .filter(F.col("event_type").isin(*steps))
        .withColumn("day", F.to_date("ts"))
    )
    entry_ts = F.min(F.when(F.col("event_type") == steps[0], F.col("ts")))
    user_days = checkpoint_as_table(
        events.groupBy(*join_keys).agg(
            entry_ts.alias("at_1"), F.count("*").alias("events")
        )
    )
    hot_user_days = hot_keys(user_days, join_keys, "events", limits)

    paths = user_days.filter(F.col("at_1").isNotNull()).select("user_id", "at_1")
    window_end = F.col("at_1") + F.lit(window)
    for step_order, event_type in enumerate(steps[1:], start=2):
        previous_ts = F.col(f"at_{step_order - 1}")
        probes = paths.withColumn(
            "day",
            F.explode_outer(F.sequence(F.to_date(previous_ts), F.to_date(window_end))),
        )
        candidates = events.filter(F.col("event_type") == event_type).select(
            *join_keys, "ts"
        )
        ts_in_window = F.when(
            (F.col("ts") > previous_ts) & (F.col("ts") <= window_end), F.col("ts")
        )
        paths = (
            salted_join(candidates, probes, join_keys, hot_user_days, "right")
            .groupBy(*paths.columns)
            .agg(F.min(ts_in_window).alias(f"at_{step_order}"))
        )
    return paths


def ordered_funnel(
    events: DataFrame,
    steps: Sequence[str] = (VIEW, CLICK, SIGNUP, PURCHASE),
    window: timedelta = timedelta(hours=72),
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate `ordered_paths` by entry date: the entries reaching each step and their mean time from entry."""
    step_metrics = (
        {
            "step_order": step_order,
            "step": event_type,
            "users": F.count(f"at_{step_order}"),
            "mean_seconds": F.avg(
                seconds_between(F.col("at_1"), F.col(f"at_{step_order}"))
            ),
        }
        for step_order, event_type in enumerate(steps, start=1)
    )
    paths = ordered_paths(events, steps, window, limits).withColumn(
        "entry_date", F.to_date("at_1")
    )
    return aggregate_into_rows(paths, step_metrics, ["entry_date"])
