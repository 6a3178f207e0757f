"""Definitions of the twelve warehouse models and their dependencies.

four step sources -> stg_funnel_* --+-> int_user_journey -+-> mart_funnel_metrics
user_table ------> stg_users -------+                     +-> mart_funnel_segments
ab_data ---------> stg_experiment --+-> int_experiment ----> mart_experiment_results
countries -------> stg_countries ---+
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import DIMENSIONS, FUNNEL, Step
from liftworks.operators import cleaning, funnel, journey, segments, staging
from liftworks.session import run_concurrently
from liftworks.sources import catalog
from liftworks.sources.catalog import Source
from liftworks.sources.readers import scan_csv, scan_parquet
from liftworks.sources.workspace import Materializer

STEP_MODELS = {step: f"stg_funnel_{step.name}" for step in FUNNEL}
STG_USERS = "stg_users"
STG_EXPERIMENT = "stg_experiment"
STG_COUNTRIES = "stg_countries"
INT_USER_JOURNEY = "int_user_journey"
INT_EXPERIMENT = "int_experiment"
FUNNEL_METRICS = "mart_funnel_metrics"
FUNNEL_SEGMENTS = "mart_funnel_segments"
EXPERIMENT_RESULTS = "mart_experiment_results"

EXPERIMENT_KEYS = ("experiment_id",)


@dataclass(frozen=True)
class Model:
    """A warehouse table definition. `build` takes one DataFrame per input, which is a source or an upstream model."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


def _build_user_journey(users: DataFrame, *steps: DataFrame) -> DataFrame:
    return journey.build_user_journey(
        journey.step_flags(dict(zip(FUNNEL, steps, strict=True))), users
    )


def _build_clean_users(log: DataFrame, countries: DataFrame) -> DataFrame:
    return cleaning.attach_country(
        cleaning.clean_users(log).drop("event_timestamp"), countries
    )


STAGING_MODELS = (
    *(
        Model(name, (catalog.STEP_SOURCES[step].name,), staging.stage_step)
        for step, name in STEP_MODELS.items()
    ),
    Model(STG_USERS, (catalog.PROFILES.name,), staging.stage_users),
    Model(STG_EXPERIMENT, (catalog.EXPOSURES.name,), staging.stage_experiment),
    Model(STG_COUNTRIES, (catalog.USER_COUNTRIES.name,), staging.stage_countries),
)
INTERMEDIATE_MODELS = (
    Model(INT_USER_JOURNEY, (STG_USERS, *STEP_MODELS.values()), _build_user_journey),
    Model(INT_EXPERIMENT, (STG_EXPERIMENT, STG_COUNTRIES), _build_clean_users),
)
MART_MODELS = (
    Model(FUNNEL_METRICS, (INT_USER_JOURNEY,), funnel.funnel_metrics),
    Model(FUNNEL_SEGMENTS, (INT_USER_JOURNEY,), segments.funnel_segments),
    Model(EXPERIMENT_RESULTS, (INT_EXPERIMENT,), cleaning.experiment_results),
)
MODELS = {
    model.name: model for model in (*STAGING_MODELS, *INTERMEDIATE_MODELS, *MART_MODELS)
}

_SOURCES = {source.name: source for source in catalog.WAREHOUSE_SOURCES}


class Models(dict[str, DataFrame]):
    """Mapping of source and model names to lazy DataFrames, each resolved on first access.

    Assigning to a name overrides its DataFrame for any downstream models resolved afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        scan_source: Callable[[Source], DataFrame],
        is_text: bool = False,
    ):
        super().__init__()
        self.spark = spark
        self._scan = scan_source
        self._is_text = is_text

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create a registry backed by the Parquet tables in `data_dir`."""
        return cls(spark, partial(scan_parquet, spark, data_dir))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, data_dir: str, multiline: bool = False
    ) -> Models:
        """Create a registry backed by the CSV exports in `data_dir`."""
        return cls(
            spark, partial(scan_csv, spark, data_dir, multiline=multiline), is_text=True
        )

    def __missing__(self, name: str) -> DataFrame:
        if model := MODELS.get(name):
            self[name] = model.build(*(self[input_name] for input_name in model.inputs))
        else:
            self[name] = self._scan(_SOURCES[name])
        return self[name]

    def from_sources(self) -> Models:
        """Return a new registry over the same sources, with no models resolved yet."""
        return Models(self.spark, lambda source: self[source.name], self._is_text)

    def parsed_once(self, names: Sequence[str], materialize: Materializer) -> Models:
        """Return a registry for a job that reads the named tables several times.

        With CSV sources, `materialize` writes them to Parquet to avoid repeated parsing and allow column pruning.
        """
        if not self._is_text:
            return self
        registry = Models(self.spark, lambda source: self[source.name])
        materialized_dfs = run_concurrently(
            self.spark, (partial(self._stored, name, materialize) for name in names)
        )
        registry.update(zip(names, materialized_dfs, strict=True))
        return registry

    def _stored(self, name: str, materialize: Materializer) -> DataFrame:
        return materialize(self[name])

    def user_summaries(self) -> DataFrame:
        """Return per-user summaries, including contaminated users. If cached, `int_experiment` reuses them."""
        return cleaning.user_summaries(
            cleaning.filter_valid_assignments(self[STG_EXPERIMENT])
        )

    def steps(self, steps: Sequence[Step] = FUNNEL) -> dict[Step, DataFrame]:
        """Return the staged user IDs for each of the given funnel steps."""
        return {step: self[STEP_MODELS[step]] for step in steps}

    def step_flags(self, steps: Sequence[Step] = FUNNEL) -> DataFrame:
        """Return each user's funnel step flags, without profile columns."""
        return journey.step_flags(self.steps(steps))

    def visitors(
        self, steps: Sequence[Step] = FUNNEL, dims: Sequence[str] = DIMENSIONS
    ) -> DataFrame:
        """Run `journey.build_visitors`, reading only the given steps and profile columns."""
        return journey.build_visitors(self.step_flags(steps), self[STG_USERS], dims)

    def timed_results(self) -> DataFrame:
        """Return the per-user experiment mart with the `event_timestamp` of each user's retained exposure."""
        users = cleaning.attach_country(
            cleaning.clean_users(self[STG_EXPERIMENT]), self[STG_COUNTRIES]
        )
        return cleaning.experiment_results(users, keep=["event_timestamp"])


def stage_portfolio(raw_df: DataFrame) -> DataFrame:
    """Stage a multi-experiment exposure log, dropping rows with a null `experiment_id`."""
    return staging.stage_experiment(raw_df, keep=EXPERIMENT_KEYS).filter(
        F.col("experiment_id").isNotNull()
    )
