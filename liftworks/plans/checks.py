"""Declared data quality checks, and the jobs that run them and persist the results."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from importlib import resources

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from liftworks.functions.rows import union_all
from liftworks.operators.quality import (
    ACCEPTED_VALUES,
    Check,
    ValidationResult,
    group_checks_by_model,
    exclude_quarantined_rows,
    quality_report,
    validate_rows,
)
from liftworks.plans.models import MART_MODELS, MODELS, STAGING_MODELS, Models
from liftworks.sources.tables import write_mart
from liftworks.sources.workspace import cached

logger = logging.getLogger(__name__)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class FailedChecks(Exception):
    """Raised when a table fails checks that it must pass before it is published."""


def parse_checks(toml_text: str) -> tuple[Check, ...]:
    """Parse checks from TOML text in the format of this package's `checks.toml`."""
    return tuple(
        Check(
            model,
            column,
            kind,
            tuple(columns[column]) if kind == ACCEPTED_VALUES else (),
        )
        for model, kinds in tomllib.loads(toml_text).items()
        for kind, columns in kinds.items()
        for column in columns
    )


DECLARED_CHECKS = parse_checks(
    resources.files(__package__).joinpath("checks.toml").read_text(encoding="utf-8")
)


def get_checks_for_models(
    models: Iterable[str], checks: Sequence[Check] = DECLARED_CHECKS
) -> list[Check]:
    """Return the checks that apply to the named models."""
    model_names = set(models)
    return [check for check in checks if check.model in model_names]


STAGING_CHECKS = tuple(get_checks_for_models(model.name for model in STAGING_MODELS))


def _format_failure(result: Row) -> str:
    return f"{result.check_name} on {result.model}.{result.column_name} has {result.failures} failures"


def log_failures(results: Iterable[Row]) -> None:
    """Log a warning for each failed check in a quality report."""
    for result in results:
        if not result.passed:
            logger.warning("check %s", _format_failure(result))


@contextmanager
def computed_once(models: Models, checks: Sequence[Check]) -> Iterator[None]:
    """Cache the intermediate input models of every mart that has checks, for the duration of the context."""
    upstream_models = {
        parent
        for mart in MART_MODELS
        if get_checks_for_models([mart.name], checks)
        for parent in mart.inputs
    }
    with ExitStack() as stack:
        for name in upstream_models:
            stack.enter_context(cached(models[name]))
        yield


def report_checks(models: Models, checks: Sequence[Check], path: str) -> DataFrame:
    """Run the checks and write the quality report to `path`. Failures are logged as warnings, not raised."""
    with computed_once(models, checks):
        report_df = write_mart(quality_report(models, checks), path)
    log_failures(report_df.collect())
    return report_df


def require_checks(rows: DataFrame, checks: Sequence[Check]) -> None:
    """Raise `FailedChecks` if `rows` fail any of the checks."""
    results = quality_report({check.model: rows for check in checks}, checks).collect()
    if failures := [_format_failure(result) for result in results if not result.passed]:
        raise FailedChecks("; ".join(failures))


def sift_staged(
    models: Models,
    name: str,
    checks: Sequence[Check],
    repeats: Mapping[Check, DataFrame] | None = None,
) -> ValidationResult:
    """Validate a staging model and split it into passing and failing rows.

    Each failing row includes `delivered_row`, the full source row as JSON, so that failures from all
    sources share one schema and can be traced back when fixing the source data.
    """
    model = MODELS[name]
    (source,) = model.inputs
    staged_df = model.build(
        models[source].withColumn("delivered", F.struct("*")), keep=["delivered"]
    )
    result = validate_rows(staged_df, checks, repeats)
    delivered_row = F.to_json("delivered", _LOSSLESS_JSON_OPTIONS)
    return ValidationResult(
        passing=result.passing.drop("delivered"),
        failing=result.failing.select(
            "model",
            "column_name",
            "check_name",
            "user_id",
            delivered_row.alias("delivered_row"),
        ),
    )


def get_validated_model(
    models: Models, name: str, checks: Sequence[Check], quarantine_df: DataFrame
) -> DataFrame:
    """Return a staging model's passing rows by excluding the stored failing rows from `sift_staged`."""
    model = MODELS[name]
    (source,) = model.inputs
    source_row = F.from_json(
        "delivered_row", models[source].schema, _LOSSLESS_JSON_OPTIONS
    ).alias("delivered")

    def get_failing_rows(check: Check) -> DataFrame:
        matches_check = F.least(
            *(F.col(column) == value for column, value in check.label.items())
        )
        return model.build(
            quarantine_df.filter(matches_check).select(source_row).select("delivered.*")
        )

    return exclude_quarantined_rows(models[name], checks, get_failing_rows)


def write_failing_rows(models: Models, checks: Sequence[Check], path: str) -> DataFrame:
    """Write every staged row that fails a check to `path`, once per failed check."""
    failing_dfs = (
        sift_staged(models, name, model_checks).failing
        for name, model_checks in group_checks_by_model(checks).items()
    )
    return write_mart(union_all(failing_dfs), path)
