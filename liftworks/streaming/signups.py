"""Streaming job that detects abandoned signups in a raw event log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.functions.rows import is_true, union_all
from liftworks.operators.events import PURCHASE, SIGNUP, filter_valid_events
from liftworks.operators.joins import hot_keys, build_bloom_filter, salted_join
from liftworks.sources.workspace import cached
from liftworks.streaming.job import StreamJob

_PURCHASE_WINDOW = timedelta(days=1)
_USER_DAY_KEY = ("user_id", "day")
_SIGNUP_KEY = (*_USER_DAY_KEY, "signup_ts")


class SignupAbandonment(StreamJob):
    """Detect signups with no purchase by the same user in the following 24 hours, bounds inclusive.

    A signup is converted if and only if that day's last purchase is at or after it, or the next day's
    first purchase is at or before its deadline. Two timestamps per user and day therefore summarize any
    number of purchases, which avoids joining signups to individual purchases. A pending signup stays
    stored until a matching purchase arrives, however late. It is reported as abandoned once the
    maximum event time passes its deadline.

    The user-day and pending signup tables are partitioned by day, and a batch reads only the affected days.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = self.table("user_days", partition_by=["day"])
        self._unsettled = self.table("unsettled_signups", partition_by=["day"])
        self._clock = self.table("latest_event")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).withColumn("day", F.to_date("ts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        signups_df, user_days_df = _extract_signups_and_user_days(batch_df)
        event_times_df = batch_df.select("ts")
        if batch_id > 0:
            user_day_filter = _build_user_day_filter(user_days_df)
            signups_df = union_all(
                [
                    signups_df,
                    self._unsettled.read(before=batch_id, narrow=user_day_filter),
                ]
            )
            user_days_df = union_all(
                [user_days_df, self._days.read(before=batch_id, narrow=user_day_filter)]
            )
            event_times_df = union_all(
                [event_times_df, self._clock.read(before=batch_id)]
            )

        with cached(_aggregate_updated_days(user_days_df)) as updated_days_df:
            self._days.upsert(updated_days_df, _USER_DAY_KEY, version=batch_id)
            signup_changes_df = _resolve_signups(signups_df, updated_days_df)
            self._unsettled.upsert(
                signup_changes_df,
                _SIGNUP_KEY,
                delete_where=F.col("deadline").isNull(),
                version=batch_id,
            )
        # Commit the maximum event time last, so readers never see a signup converted in this batch as overdue.
        self._clock.replace(
            event_times_df.agg(F.max("ts").alias("ts")), version=batch_id
        )

    def read(self) -> DataFrame:
        is_overdue = F.col("deadline") < self._clock.read().scalar()
        return (
            self._unsettled.read()
            .filter(is_overdue)
            .select("user_id", "signup_ts", "deadline")
        )


def _extract_signups_and_user_days(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a batch's signups and its unaggregated user-day rows, both flagged `is_new`."""
    event_time = F.col("ts")
    signups_df, purchases_df = (
        events_df.filter(F.col("event_type") == event_type)
        for event_type in (SIGNUP, PURCHASE)
    )
    user_day_dfs = [
        signups_df.select(*_USER_DAY_KEY, F.lit(1).alias("signup_rows")),
        purchases_df.select(*_USER_DAY_KEY, event_time.alias("last_that_day")),
        purchases_df.select(
            "user_id",
            F.date_sub("day", 1).alias("day"),
            event_time.alias("first_next_day"),
        ),
    ]
    is_new = F.lit(True).alias("is_new")
    return signups_df.select(
        *_USER_DAY_KEY, event_time.alias("signup_ts"), is_new
    ), union_all(user_day_dfs).select("*", is_new)


def _build_user_day_filter(user_days_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for these user-days that may keep false positives. Collects one row per date to the driver."""
    dates = [day for (day,) in user_days_df.select("day").distinct().collect()]
    bloom_filter = build_bloom_filter(user_days_df.select(*_USER_DAY_KEY))
    return lambda df: bloom_filter(df.filter(F.col("day").isin(dates)))


def _aggregate_updated_days(user_days_df: DataFrame) -> DataFrame:
    """Aggregate the stored and new rows of each user-day that has at least one new row."""
    return (
        user_days_df.groupBy(*_USER_DAY_KEY)
        .agg(
            F.sum("signup_rows").alias("signup_rows"),
            F.max("last_that_day").alias("last_that_day"),
            F.min("first_next_day").alias("first_next_day"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def _resolve_signups(signups_df: DataFrame, user_days_df: DataFrame) -> DataFrame:
    """Return new pending signups with their deadline, and stored signups that have converted with a null deadline."""
    deadline = F.col("signup_ts") + F.lit(_PURCHASE_WINDOW)
    is_converted = is_true(
        (F.col("last_that_day") >= F.col("signup_ts"))
        | (F.col("first_next_day") <= deadline)
    )
    deduplicated_df = signups_df.groupBy(*_SIGNUP_KEY).agg(
        F.bool_or(F.col("is_new").isNull()).alias("is_stored")
    )
    return (
        salted_join(
            deduplicated_df,
            user_days_df,
            _USER_DAY_KEY,
            hot_keys(user_days_df, _USER_DAY_KEY, "signup_rows"),
            "inner",
        )
        .filter(F.col("is_stored") == is_converted)
        .select(*_SIGNUP_KEY, F.when(~is_converted, deadline).alias("deadline"))
    )
