"""Streaming job over the funnel step feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import DIMENSIONS, FUNNEL, HOME, Step
from liftworks.operators.funnel import sum_step_counts
from liftworks.operators.journey import deduplicate_profiles, fill_unknown
from liftworks.streaming.job import StreamJob
from liftworks.streaming.sightings import track_state_changes


class FunnelSegments(StreamJob):
    """Incrementally maintain step counts per device and gender, using the staged profiles in `users`.

    The input is `journey.union_step_ids` of the step feeds, which may arrive out of order: a step
    received before the visitor's home row is counted once that row arrives. The state stores each
    visitor's segment, and each batch adds only its deltas to the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self._users = users
        self._counts = self.table("funnel_segments")

    def partitions_for(self, row_count: int) -> int:
        return super().partitions_for(row_count + self._users.count())

    def transform(self, stream_df: DataFrame) -> DataFrame:
        def step_indicator(snapshot: str, step: Step) -> Column:
            return (
                F.col(f"{snapshot}.{HOME.name}") & F.col(f"{snapshot}.{step.name}")
            ).cast("long")

        step_flags = {
            step.name: F.col("step_order") == order
            for order, step in enumerate(FUNNEL, start=1)
        }
        count_deltas = (
            (step_indicator("after", step) - step_indicator("before", step)).alias(
                step.users
            )
            for step in FUNNEL
        )
        combined_df = self.with_static_rows(
            stream_df, deduplicate_profiles(self._users).drop("session_date")
        )
        return (
            track_state_changes(combined_df, ["user_id"], step_flags, carry=DIMENSIONS)
            .filter(F.col(f"after.{HOME.name}") & (F.col("after") != F.col("before")))
            .select(*DIMENSIONS, *count_deltas)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = fill_unknown(batch_df)
        if self._counts.exists(before=batch_id):
            counts_df = counts_df.unionByName(self._counts.read(before=batch_id))
        self._counts.replace(
            sum_step_counts(counts_df, by=DIMENSIONS), version=batch_id
        )

    def read(self) -> DataFrame:
        return self._counts.read()
