"""Queries for the declared data quality checks and their failing rows and values."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from liftworks.definitions import DEVICES
from liftworks.operators import quality
from liftworks.plans.checks import (
    DECLARED_CHECKS,
    STAGING_CHECKS,
    report_checks,
    write_failing_rows,
)
from liftworks.plans.models import STG_EXPERIMENT, STG_COUNTRIES, STG_USERS, Models
from liftworks.queries.funnel import FUNNEL_METRICS_SQL, USER_JOURNEY_SQL
from liftworks.queries.segments import FUNNEL_SEGMENTS_SQL
from liftworks.queries.shared_sql import EXPERIMENT_CTES
from liftworks.queries.staging import (
    STAGE_COUNTRIES_SQL,
    STAGE_EXPERIMENT_SQL,
    STAGE_USERS_SQL,
)
from liftworks.sources import catalog
from liftworks.sources.workspace import new_scratch_path

MODELS_SQL = f"""
WITH {EXPERIMENT_CTES},
stg_funnel_home AS (FROM home_page_table), stg_funnel_search AS (FROM search_page_table),
stg_funnel_payment AS (FROM payment_page_table), stg_funnel_confirmation AS (FROM payment_confirmation_table),
stg_users AS ({STAGE_USERS_SQL}), stg_countries AS ({STAGE_COUNTRIES_SQL}),
stg_experiment AS (SELECT *, nullif(grp, '') AS experiment_group FROM ab_data),
int_user_journey AS ({USER_JOURNEY_SQL}), int_experiment AS (FROM results),
mart_funnel_metrics AS ({FUNNEL_METRICS_SQL}), mart_funnel_segments AS ({FUNNEL_SEGMENTS_SQL}),
mart_experiment_results AS (FROM results)"""


def _failures_sql(check: quality.Check) -> str:
    """Build a SQL query that returns one row per failure of a check."""
    if check.kind == quality.NOT_NULL:
        return f"FROM {check.model} WHERE {check.column} IS NULL"
    counts_sql = (
        f"SELECT {check.column}, count(*) AS n_records FROM {check.model} GROUP BY ALL"
    )
    if check.kind == quality.UNIQUE:
        return f"{counts_sql} HAVING count({check.column}) > 1"
    return f"{counts_sql} HAVING {check.column} NOT IN {check.values}"


def _staging_failures_sql(kind: str, select_template: str) -> str:
    """Build SQL for the failures of all staging checks of one kind. `select_template` may contain `{column}`."""
    queries = (
        f"SELECT '{check.model}' AS model, {select_template.format(column=check.column)} FROM ({_failures_sql(check)})"
        for check in STAGING_CHECKS
        if check.kind == kind
    )
    return f"{MODELS_SQL} {' UNION ALL '.join(queries)}"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 43 declared checks across the twelve models. A failed check does not stop the others."""
    report_df = report_checks(
        Models.from_parquet(spark, data_dir),
        DECLARED_CHECKS,
        new_scratch_path(spark, "quality"),
    )
    return report_df.drop("row_count")


QUALITY_REPORT_SQL = MODELS_SQL + " UNION ALL ".join(f"""
SELECT '{check.model}' AS model, '{check.column}' AS column_name, '{check.kind}' AS check_name,
       count(*) AS failures, failures = 0 AS passed
FROM ({_failures_sql(check)})""" for check in DECLARED_CHECKS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged exposures where `converted` is null."""
    return quality.check_not_null(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT], "converted"
    )


CHECK_NOT_NULL_SQL = f"{STAGE_EXPERIMENT_SQL} WHERE converted IS NULL"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate user IDs in the staged countries table."""
    return quality.check_unique(
        Models.from_parquet(spark, data_dir)[STG_COUNTRIES], "user_id"
    )


CHECK_UNIQUE_SQL = "SELECT user_id, count(*) AS n_records FROM countries GROUP BY ALL HAVING count(user_id) > 1"


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged device values other than desktop and mobile."""
    return quality.check_accepted_values(
        Models.from_parquet(spark, data_dir)[STG_USERS], "device", DEVICES
    )


CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT device, count(*) AS n_records FROM ({STAGE_USERS_SQL}) WHERE device NOT IN ('desktop', 'mobile') GROUP BY ALL"""


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full staged rows that fail a not-null check and return their model, column and user ID."""
    checks = [check for check in STAGING_CHECKS if check.kind == quality.NOT_NULL]
    failures_df = write_failing_rows(
        Models.from_parquet(spark, data_dir),
        checks,
        new_scratch_path(spark, "failing-rows"),
    )
    return failures_df.select("model", "column_name", "user_id")


NOT_NULL_FAILURES_SQL = _staging_failures_sql(
    quality.NOT_NULL, "'{column}' AS column_name, user_id"
)


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged IDs that fail a uniqueness check."""
    return quality.find_unique_failures(
        Models.from_parquet(spark, data_dir), STAGING_CHECKS
    )


UNIQUE_FAILURES_SQL = _staging_failures_sql(quality.UNIQUE, "user_id, n_records")


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged devices, arms and countries that fail an accepted-values check."""
    return quality.find_accepted_values_failures(
        Models.from_parquet(spark, data_dir), STAGING_CHECKS
    )


ACCEPTED_VALUES_FAILURES_SQL = _staging_failures_sql(
    quality.ACCEPTED_VALUES,
    "'{column}' AS column_name, {column} AS bad_value, n_records",
)


def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity between consecutive funnel steps, and for the profile and country tables."""
    registry = Models.from_parquet(spark, data_dir)
    steps = [source.name for source in catalog.STEP_SOURCES.values()]
    profiles = catalog.PROFILES.name
    exposures = catalog.EXPOSURES.name
    countries = catalog.USER_COUNTRIES.name
    step_pairs = [(child, parent) for parent, child in pairwise(steps)]
    funnel_coverage_df = quality.compute_key_coverage(
        registry, [*step_pairs, (steps[0], profiles), (profiles, steps[0])]
    )
    return funnel_coverage_df.unionByName(
        quality.compute_key_coverage(
            registry, [(exposures, countries), (countries, exposures)]
        )
    )


KEY_COVERAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_ids,
       count(*) FILTER (is_missing) AS missing_ids, 100 * avg(is_missing::INT) AS missing_pct
FROM (SELECT NOT EXISTS (FROM {parent} p WHERE p.user_id = c.user_id) AS is_missing
      FROM (SELECT DISTINCT user_id FROM {child} WHERE user_id IS NOT NULL) c)"""
    for child, parent in (
        ("search_page_table", "home_page_table"),
        ("payment_page_table", "search_page_table"),
        ("payment_confirmation_table", "payment_page_table"),
        ("home_page_table", "user_table"),
        ("user_table", "home_page_table"),
        ("ab_data", "countries"),
        ("countries", "ab_data"),
    )
)
