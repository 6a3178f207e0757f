"""Streaming jobs over the raw exposures of a single experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.functions.rows import union_all
from liftworks.operators import cleaning
from liftworks.operators.diagnostics import hourly_exposures
from liftworks.operators.staging import stage_experiment
from liftworks.plans.incremental import update_experiment_mart
from liftworks.plans.models import EXPERIMENT_RESULTS
from liftworks.streaming.job import StreamJob
from liftworks.streaming.sightings import track_state_changes


class ExposureIngest(StreamJob):
    """Ingest exposures into a staging table, dropping exact duplicates but applying no other cleaning.

    The state stores only a SHA-256 digest of each row. Each micro-batch is therefore the union of
    its input rows and a digest-only row for each digest not seen before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._exposures = self.table("exposures")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        staged_df = stage_experiment(stream_df)
        row_json = F.to_json(
            F.array(*(F.col(name).cast("string") for name in staged_df.columns))
        )
        hashed_df = staged_df.select(
            F.unhex(F.sha2(row_json, 256)).alias("digest"), F.struct("*").alias("row")
        )
        new_digests_df = track_state_changes(
            hashed_df, ["digest"], {"seen": F.lit(True)}
        ).filter(~F.col("before.seen"))
        return union_all([hashed_df, new_digests_df.select("digest")])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.dropna().select("digest", "row.*").distinct()
        new_digests_df = batch_df.filter(F.col("row").isNull())
        self._exposures.append(
            deduplicated_df.join(new_digests_df, "digest", "left_semi").drop("digest"),
            version=batch_id,
        )

    def read(self) -> DataFrame:
        return self._exposures.read()


class CleanUsers(StreamJob):
    """Incrementally maintain the per-user experiment mart, using the staged `countries` lookup table.

    A late-arriving row with an earlier timestamp replaces a user's outcome, and a row in the other arm
    deletes the user. Deleted users stay in the streaming state, so they are never reinserted. The
    state also stores each user's country.
    """

    def __init__(self, spark: SparkSession, folder: str, countries: DataFrame):
        super().__init__(spark, folder)
        self._countries = countries
        self._mart = self.table(EXPERIMENT_RESULTS)

    def partitions_for(self, row_count: int) -> int:
        return super().partitions_for(row_count + self._countries.count())

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = cleaning.filter_valid_assignments(stage_experiment(stream_df))
        combined_df = self.with_static_rows(
            valid_df, cleaning.deduplicate_countries(self._countries)
        )
        exposed_df = cleaning.user_summaries(combined_df, carry=["country"]).dropna(
            subset="in_control"
        )
        # Spark 4.1 fails to cache a batch known to be sorted by a union's column. This no-op hides the ordering.
        return exposed_df.withColumn("user_id", F.col("user_id").bitwiseOR(0))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        update_experiment_mart(self._mart, batch_df, version=batch_id)

    def read(self) -> DataFrame:
        return self._mart.read()


class HourlyExposures(StreamJob):
    """Maintain counts of exposures, page mismatches and raw conversions per hour and arm."""

    # With only two rows per hour, the result is small enough to overwrite on every batch.
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self.table("hourly_exposures")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return hourly_exposures(stage_experiment(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.replace(batch_df, version=batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()
