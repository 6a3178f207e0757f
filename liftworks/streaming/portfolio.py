"""Streaming jobs over the raw exposures of multiple experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, ARMS
from liftworks.functions.clock import epoch_micros
from liftworks.functions.rows import union_all
from liftworks.operators import cleaning, experiment, revisions
from liftworks.operators.experiment import ARM_COUNTS, EFFECT
from liftworks.plans.models import EXPERIMENT_KEYS, stage_portfolio
from liftworks.streaming.job import StreamJob
from liftworks.streaming.sightings import track_state_changes

_EXPERIMENT_USER_KEY = (*EXPERIMENT_KEYS, "user_id")


class ContaminationAlerts(StreamJob):
    """Append one alert per experiment and user, in the first batch where the user has been seen in both arms."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alerts = self.table("alerts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = cleaning.filter_valid_assignments(stage_portfolio(stream_df))
        was_in_both, is_in_both = (
            F.least(*(f"{snapshot}.{arm}" for arm in ARMS))
            for snapshot in ("before", "after")
        )
        arm_states_df = track_state_changes(
            valid_df, _EXPERIMENT_USER_KEY, {arm: cleaning.in_arm(arm) for arm in ARMS}
        )
        return arm_states_df.filter(is_in_both & ~was_in_both).select(
            *_EXPERIMENT_USER_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(batch_df, version=batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


class PortfolioMonitor(StreamJob):
    """Maintain cleaned arm sizes, conversions, lift and a sample ratio mismatch (SRM) flag per experiment.

    The streaming state gives each user's contribution before and after a batch. The net delta is
    added to the scoreboard, so a user can be retracted without rescanning earlier users.
    """

    # The state for each experiment and user holds 52 numeric values.
    rows_per_partition = 500_000

    def __init__(self, spark: SparkSession, folder: str, alpha: float = ALPHA):
        super().__init__(spark, folder)
        self._alpha = alpha
        self._scoreboard = self.table("scoreboard")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = cleaning.filter_valid_assignments(stage_portfolio(stream_df))
        # Packed sort key matching the order used in cleaning (null timestamps last), with the outcome in the lowest bit.
        sort_key = F.least(
            epoch_micros(F.col("event_timestamp")), F.lit(2**61)
        ) * 2 + F.col("converted")
        user_states_df = track_state_changes(
            valid_df,
            _EXPERIMENT_USER_KEY,
            {f"in_{arm}": cleaning.in_arm(arm) for arm in ARMS},
            {"first_row": sort_key},
        )
        summaries = {
            snapshot: F.col(snapshot)
            .withField("converted", F.col(snapshot)["first_row"].bitwiseAND(1))
            .dropFields("first_row")
            for snapshot in ("before", "after")
        }
        return user_states_df.withColumns(summaries).filter(
            F.col("before") != F.col("after")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = (
            [self._scoreboard.read(before=batch_id)] if batch_id > 0 else []
        )
        counts_df = union_all(
            [
                *previous_totals,
                revisions.compute_arm_count_deltas(batch_df, EXPERIMENT_KEYS),
            ]
        )
        self._scoreboard.replace(self._score(counts_df), version=batch_id)

    def read(self) -> DataFrame:
        return self._scoreboard.read()

    def _score(self, counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(*EXPERIMENT_KEYS)
            .agg(*(F.sum(name).alias(name) for name in ARM_COUNTS))
            .filter(EFFECT.size > 0)
            .transform(experiment.with_lift)
            .transform(experiment.with_split_check, self._alpha)
            .select(*EXPERIMENT_KEYS, *ARM_COUNTS, "lift_pp", "srm_p", "srm_flag")
        )
