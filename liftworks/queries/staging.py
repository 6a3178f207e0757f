"""Queries for the staging models, and for models registered as views or written as marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import DIMENSIONS
from liftworks.functions.rows import union_all
from liftworks.operators import experiment, funnel
from liftworks.plans.models import (
    INT_EXPERIMENT,
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    STG_EXPERIMENT,
    STG_COUNTRIES,
    STG_USERS,
    Models,
)
from liftworks.queries.funnel import FUNNEL_METRICS_SQL
from liftworks.queries.segments import FUNNEL_SEGMENTS_SQL
from liftworks.queries.shared_sql import EXPERIMENT_CTES, RESULT_COLUMNS, TEST_DAYS
from liftworks.sources import tables
from liftworks.sources.workspace import new_scratch_path


def stage_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged user IDs for all four funnel steps, including nulls and duplicates."""
    step_dfs = Models.from_parquet(spark, data_dir).steps()
    return union_all(
        df.select(F.lit(step.name).alias("step"), "user_id")
        for step, df in step_dfs.items()
    )


STAGE_STEP_SQL = """
SELECT 'home' AS step, user_id FROM home_page_table
UNION ALL SELECT 'search', user_id FROM search_page_table
UNION ALL SELECT 'payment', user_id FROM payment_page_table
UNION ALL SELECT 'confirmation', user_id FROM payment_confirmation_table"""


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged visitor profiles."""
    return Models.from_parquet(spark, data_dir)[STG_USERS]


STAGE_USERS_SQL = """
SELECT user_id, session_date AS signup_date, lower(nullif(device, '')) AS device, lower(nullif(sex, '')) AS gender
FROM user_table"""


def stage_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged exposure log."""
    return Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]


STAGE_EXPERIMENT_SQL = (
    "SELECT * RENAME (ts AS event_timestamp, grp AS experiment_group) FROM ab_data"
)


def stage_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged user-to-country lookup table."""
    return Models.from_parquet(spark, data_dir)[STG_COUNTRIES]


STAGE_COUNTRIES_SQL = "SELECT user_id, nullif(country, '') AS country FROM countries"


def staged_log_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged log as the `stg_experiment` view and query it for the experiment's time range."""
    tables.register_view(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT], STG_EXPERIMENT
    )
    return experiment.experiment_duration(spark.table(STG_EXPERIMENT))


STAGED_LOG_WINDOW_SQL = f"""
SELECT count(*) AS log_rows, min(ts) AS first_ts, max(ts) AS last_ts, {TEST_DAYS} AS test_days FROM ab_data"""


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned users as the `int_experiment` view and count null countries per arm in SQL."""
    tables.register_view(
        Models.from_parquet(spark, data_dir)[INT_EXPERIMENT], INT_EXPERIMENT
    )
    return spark.sql(
        "SELECT experiment_group, count(*) AS users, count_if(country IS NULL) AS without_country "
        f"FROM {INT_EXPERIMENT} GROUP BY experiment_group"
    )


PUBLISH_VIEW_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment_group, count(*) AS users,
       count(*) FILTER (NOT EXISTS (FROM countries c WHERE c.user_id = clean.user_id AND country <> ''))
           AS without_country
FROM clean GROUP BY experiment_group"""


def write_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user experiment mart and return the written data."""
    return tables.write_mart(
        Models.from_parquet(spark, data_dir)[EXPERIMENT_RESULTS],
        new_scratch_path(spark, "mart"),
    )


WRITE_MART_SQL = f"WITH {EXPERIMENT_CTES} SELECT {RESULT_COLUMNS} FROM results"


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel mart, then read it back using only its path, as a downstream consumer would."""
    path = new_scratch_path(spark, "mart")
    tables.write_mart(Models.from_parquet(spark, data_dir)[FUNNEL_METRICS], path)
    return tables.read_mart(spark, path)


READ_MART_SQL = FUNNEL_METRICS_SQL


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment mart and return it sorted by device, then gender."""
    mart_df = tables.write_mart(
        Models.from_parquet(spark, data_dir)[FUNNEL_SEGMENTS],
        new_scratch_path(spark, "mart"),
    )
    return funnel.ordered_report(mart_df, DIMENSIONS)


ORDERED_REPORT_SQL = f"{FUNNEL_SEGMENTS_SQL} ORDER BY device, gender"
