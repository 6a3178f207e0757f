"""Build all twelve models, skipping any that are downstream of a failed data quality check.

The first attempt uses the sources as delivered. The second quarantines every source row that
fails a staging check and retries the models that have not passed yet. Staging and intermediate
models are registered as views. Marts are persisted, and a skipped mart keeps its previous contents.
`open_warehouse` registers the same twelve names in a later session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import astuple
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftworks.functions.rows import union_all
from liftworks.operators.quality import (
    UNIQUE,
    Check,
    group_checks_by_model,
    check_unique,
    quality_report,
)
from liftworks.plans.checks import (
    DECLARED_CHECKS,
    get_checks_for_models,
    log_failures,
    sift_staged,
    get_validated_model,
)
from liftworks.plans.incremental import replace_experiment_mart
from liftworks.plans.models import (
    INT_EXPERIMENT,
    EXPERIMENT_RESULTS,
    INTERMEDIATE_MODELS,
    MART_MODELS,
    MODELS,
    STAGING_MODELS,
    Model,
    Models,
)
from liftworks.session import run_concurrently
from liftworks.sources.readers import create_local_df
from liftworks.sources.tables import StoredTable, register_view, write_mart
from liftworks.sources.workspace import cached, checkpoint_as_table

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
BUILD_STATUS = "build_status"
QUARANTINED_ROWS = "set_aside_rows"

_STATUS_SCHEMA = (
    "attempt int, model string, status string, failed_checks int, row_count bigint"
)
_QUARANTINE_SCHEMA = "model string, column_name string, check_name string, user_id bigint, delivered_row string"


class ModelBuildResult(NamedTuple):
    """The build result for one model. Counts are None if the model was skipped."""

    status: str
    failed_checks: int | None = None
    row_count: int | None = None


class WarehouseBuild:
    """A single warehouse build, which may take several attempts.

    Use it as a context manager. Checks and downstream models read each model several times, so each
    CSV source is parsed once and checkpointed as Parquet in the shared directory. The intermediate
    models and each source's duplicate IDs are cached until the context exits.
    """

    def __init__(
        self, models: Models, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
    ):
        if unknown_models := {check.model for check in checks} - set(MODELS):
            raise ValueError(
                f"checks are declared for unknown models: {sorted(unknown_models)}"
            )
        self._spark = models.spark
        # Use a fresh registry: models the caller has already resolved would still include quarantined rows.
        self._models = models.from_sources().parsed_once(
            [model.inputs[0] for model in STAGING_MODELS], checkpoint_as_table
        )
        self._repeats: dict[Check, DataFrame] = {}
        self._output_dir = output_dir
        self._checks = checks
        self._outcomes: dict[str, ModelBuildResult] = {
            name: ModelBuildResult(SKIPPED) for name in MODELS
        }
        self._held = ExitStack()

    def __enter__(self) -> WarehouseBuild:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def attempt(self) -> Mapping[str, ModelBuildResult]:
        """Build and validate, layer by layer, each model that has not passed yet but whose upstream models have."""
        for layer in (STAGING_MODELS, INTERMEDIATE_MODELS, MART_MODELS):
            ready_models = [model for model in layer if self._is_due(model)]
            results = run_concurrently(
                self._spark, (partial(self._build, model) for model in ready_models)
            )
            self._outcomes.update(
                zip((model.name for model in ready_models), results, strict=True)
            )
        return dict(self._outcomes)

    def set_aside_bad_rows(self) -> DataFrame:
        """Quarantine rows that failed staging checks, record the applied checks, and exclude the rows from retries."""
        failed_models = [
            model.name
            for model in STAGING_MODELS
            if self._outcomes[model.name].status == FAILED
        ]
        split_rows = partial(sift_staged, self._models, repeats=self._repeats)
        splits = run_concurrently(
            self._spark,
            (
                partial(split_rows, name, get_checks_for_models([name], self._checks))
                for name in failed_models
            ),
        )
        invalid_dfs = [split.failing for split in splits] or [
            create_local_df(self._spark, [], _QUARANTINE_SCHEMA)
        ]
        applied_checks = [
            astuple(check)
            for check in get_checks_for_models(failed_models, self._checks)
        ]
        quarantined_df = write_mart(
            union_all(invalid_dfs),
            f"{self._output_dir}/{QUARANTINED_ROWS}",
            note=applied_checks,
        )
        self._models.update(
            zip(failed_models, (split.passing for split in splits), strict=True)
        )
        self._repeats.clear()
        return quarantined_df

    def _is_due(self, model: Model) -> bool:
        upstream_results = (
            self._outcomes[name] for name in model.inputs if name in MODELS
        )
        return self._outcomes[model.name].status != PASSED and all(
            result.status == PASSED for result in upstream_results
        )

    def _cache(self, df: DataFrame) -> DataFrame:
        return self._held.enter_context(cached(df))

    def _build(self, model: Model) -> ModelBuildResult:
        df = self._models[model.name]
        checks = get_checks_for_models([model.name], self._checks)
        if model.name == EXPERIMENT_RESULTS:
            df = replace_experiment_mart(
                df, self._models.user_summaries(), self._output_dir
            )
        elif model in MART_MODELS:
            df = write_mart(df, f"{self._output_dir}/{model.name}")
        elif model in INTERMEDIATE_MODELS:
            if model.name == INT_EXPERIMENT:
                self._cache(self._models.user_summaries())
            self._cache(df)
        elif self._outcomes[model.name].status == SKIPPED:
            for check in (check for check in checks if check.kind == UNIQUE):
                self._repeats[check] = self._cache(
                    check_unique(df, check.column, check.within)
                )
        register_view(df, model.name)

        if not checks:
            return ModelBuildResult(PASSED, 0, df.count())
        check_results = quality_report(
            {model.name: df}, checks, self._repeats
        ).collect()
        log_failures(check_results)
        failed_checks = sum(not result.passed for result in check_results)
        return ModelBuildResult(
            FAILED if failed_checks else PASSED,
            failed_checks,
            check_results[0].row_count,
        )


def build_warehouse(
    models: Models,
    output_dir: str,
    checks: Sequence[Check] = DECLARED_CHECKS,
    set_aside: bool = True,
) -> DataFrame:
    """Build the warehouse from `models`, e.g. `Models.from_csv(spark, raw_dir)`; return each attempt's results.

    If `set_aside` is False, only the first attempt runs. Results are written to `build_status`
    and quarantined rows to `set_aside_rows`. An interrupted build is safe to rerun.
    """
    with WarehouseBuild(models, output_dir, checks) as build:
        attempts = [build.attempt()]
        if set_aside:
            build.set_aside_bad_rows()
            attempts.append(build.attempt())
    status_rows = [
        (attempt_number, name, *result)
        for attempt_number, results in enumerate(attempts, start=1)
        for name, result in results.items()
    ]
    status_df = create_local_df(models.spark, status_rows, _STATUS_SCHEMA).coalesce(1)
    return write_mart(
        status_df,
        f"{output_dir}/{BUILD_STATUS}",
        keep_order=True,
        note={"set_aside": set_aside},
    )


def open_warehouse(
    spark: SparkSession, output_dir: str, sources: Models | None = None
) -> dict[str, DataFrame]:
    """Register an existing warehouse as views in this session and return them. Nothing is built or modified.

    Marts are read from storage; any that have never been built are omitted. Given the build's `sources`,
    such as `Models.from_csv(spark, raw_dir)`, the other nine models are registered as views over
    them, excluding the rows that the build quarantined.
    """
    status_table, quarantine_table = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in (BUILD_STATUS, QUARANTINED_ROWS)
    )
    marts = {
        mart.name: StoredTable(spark, f"{output_dir}/{mart.name}")
        for mart in MART_MODELS
    }
    views = {name: table.read() for name, table in marts.items() if table.exists()}
    if not (views or status_table.exists()):
        raise FileNotFoundError(f"no warehouse has been built in {output_dir}")
    if sources is not None:
        models = sources.from_sources()
        if status_table.exists() and status_table.note()["set_aside"]:
            applied_checks = (
                Check(*fields, tuple(values), tuple(within))
                for *fields, values, within in quarantine_table.note()
            )
            quarantined_df = quarantine_table.read()
            for name, model_checks in group_checks_by_model(applied_checks).items():
                models[name] = get_validated_model(
                    models, name, model_checks, quarantined_df
                )
        views = {
            model.name: models[model.name]
            for model in (*STAGING_MODELS, *INTERMEDIATE_MODELS)
        } | views
    return {name: register_view(df, name) for name, df in views.items()}
