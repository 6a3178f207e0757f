"""Build individual marts from the source data as delivered.

These jobs report source check failures in `<mart>_source_checks` and continue, because the models
tolerate null and duplicate ids. `plans.warehouse` is the strict alternative.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from liftworks.operators import cleaning, funnel
from liftworks.operators.quality import NOT_NULL, UNIQUE, Check
from liftworks.plans.checks import (
    DECLARED_CHECKS,
    get_checks_for_models,
    report_checks,
    require_checks,
)
from liftworks.plans.incremental import replace_experiment_mart
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    STG_EXPERIMENT,
    EXPERIMENT_KEYS,
    STEP_MODELS,
    STG_COUNTRIES,
    STG_USERS,
    Models,
)
from liftworks.session import run_concurrently
from liftworks.sources.tables import write_mart
from liftworks.sources.workspace import cached, scratch_tables

PORTFOLIO_RESULTS = "mart_portfolio_results"

_PORTFOLIO_CHECKS = (
    Check(PORTFOLIO_RESULTS, "experiment_id", NOT_NULL),
    Check(PORTFOLIO_RESULTS, "user_id", NOT_NULL),
    Check(PORTFOLIO_RESULTS, "user_id", UNIQUE, within=EXPERIMENT_KEYS),
)


def _make_validator(
    name: str, checks: Sequence[Check]
) -> Callable[[DataFrame], None] | None:
    model_checks = get_checks_for_models([name], checks)
    return partial(require_checks, checks=model_checks) if model_checks else None


def publish_mart(
    df: DataFrame, name: str, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Overwrite a mart only if the written rows pass its checks; return the published mart."""
    return write_mart(df, f"{output_dir}/{name}", _make_validator(name, checks))


def publish_experiment_mart(
    models: Models, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Publish the per-user experiment mart like `publish_mart`, with the summaries needed for incremental merges."""
    validator = _make_validator(EXPERIMENT_RESULTS, checks)
    with cached(models.user_summaries()) as summaries_df:
        return replace_experiment_mart(
            models[EXPERIMENT_RESULTS], summaries_df, output_dir, validator
        )


def _build(
    publish: Callable[[Models], DataFrame],
    models: Models,
    staging_names: Sequence[str],
    mart_path: str,
    checks: Sequence[Check],
) -> DataFrame:
    """Publish a mart and check its staging models concurrently, parsing the sources only once for both."""
    if not (source_checks := get_checks_for_models(staging_names, checks)):
        return publish(models)
    with scratch_tables(models.spark, keep_shuffles=True) as materialize:
        models = models.parsed_once(staging_names, materialize)
        actions = partial(publish, models), partial(
            report_checks, models, source_checks, f"{mart_path}_source_checks"
        )
        return run_concurrently(models.spark, actions)[0]


def build_funnel_metrics(
    models: Models, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Rebuild and return the mart of users, drop-off and cumulative conversion per step."""

    def publish(parsed_models: Models) -> DataFrame:
        return publish_mart(
            funnel.funnel_metrics(parsed_models.step_flags()),
            FUNNEL_METRICS,
            output_dir,
            checks,
        )

    mart_df = _build(
        publish,
        models,
        [*STEP_MODELS.values()],
        f"{output_dir}/{FUNNEL_METRICS}",
        checks,
    )
    return funnel.ordered_report(mart_df, ["step_order"])


def build_funnel_segments(
    models: Models, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Rebuild and return the mart of funnel counts and rates per device and gender."""

    def publish(parsed_models: Models) -> DataFrame:
        return publish_mart(
            parsed_models[FUNNEL_SEGMENTS], FUNNEL_SEGMENTS, output_dir, checks
        )

    return _build(
        publish,
        models,
        [*STEP_MODELS.values(), STG_USERS],
        f"{output_dir}/{FUNNEL_SEGMENTS}",
        checks,
    )


def build_experiment_results(
    models: Models, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Rebuild and return the mart with one clean row per experiment user.

    An interrupted build leaves the previous mart in place and is safe to retry.
    """
    publish = partial(publish_experiment_mart, output_dir=output_dir, checks=checks)
    return _build(
        publish,
        models,
        [STG_EXPERIMENT, STG_COUNTRIES],
        f"{output_dir}/{EXPERIMENT_RESULTS}",
        checks,
    )


def build_portfolio_results(
    exposures_df: DataFrame, countries: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild the mart with one clean row per experiment and user, from the staged exposures of all experiments."""
    clean_df = cleaning.attach_country(
        cleaning.clean_users(exposures_df, EXPERIMENT_KEYS), countries, EXPERIMENT_KEYS
    )
    results_df = cleaning.experiment_results(clean_df, keep=EXPERIMENT_KEYS)
    return publish_mart(results_df, PORTFOLIO_RESULTS, output_dir, _PORTFOLIO_CHECKS)


def refresh_funnel_marts(models: Models, output_dir: str) -> None:
    """Overwrite both funnel marts without validation, in one pass: step totals are rolled up from the segments."""
    segments_df = write_mart(models[FUNNEL_SEGMENTS], f"{output_dir}/{FUNNEL_SEGMENTS}")
    write_mart(
        funnel.step_metrics(funnel.sum_step_counts(segments_df)),
        f"{output_dir}/{FUNNEL_METRICS}",
    )
