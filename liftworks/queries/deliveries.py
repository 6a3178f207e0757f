"""Queries that audit and ingest the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.deliveries import audit_deliveries
from liftworks.plans import ingest
from liftworks.plans.from_deliveries import build_from_deliveries
from liftworks.sources.catalog import CSV_FILES
from liftworks.sources.readers import scan_parquet
from liftworks.sources.workspace import new_scratch_path


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivered files for header drift, empty files and duplicate deliveries."""
    return audit_deliveries(scan_parquet(spark, data_dir, CSV_FILES))


CSV_DELIVERY_AUDIT_SQL = """
WITH files AS (
    SELECT *, list_filter(
                  string_split(replace(if(starts_with(csv_text, chr(65279)), csv_text[2:], csv_text),
                                       chr(13) || chr(10), chr(10)), chr(10)),
                  lambda line: line <> '') AS lines,
           coalesce(string_split(replace(lines[1], '"', ''), ','), []) AS present,
           CASE source_name WHEN 'ab_data' THEN ['user_id', 'timestamp', 'group', 'landing_page', 'converted']
                            WHEN 'user_table' THEN ['user_id', 'date', 'device', 'sex']
                            WHEN 'countries' THEN ['user_id', 'country'] ELSE ['user_id', 'page'] END AS expected
    FROM raw_csv_files)
SELECT file_id, source_name,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(expected) AS name EXCEPT SELECT unnest(present))) AS missing_columns,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(present) AS name EXCEPT SELECT unnest(expected))) AS extra_columns,
       len(lines[2:]) AS data_lines,
       nullif(min(file_id) OVER (PARTITION BY source_name, csv_text), file_id) AS resend_of
FROM files"""


def ingest_exposure_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exposure log files into typed staging rows, quarantining malformed records."""
    return ingest.ingest_exposures(
        scan_parquet(spark, data_dir, CSV_FILES), new_scratch_path(spark, "exposures")
    ).staged


def ingest_profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the profile files into typed, lowercased staging rows, quarantining malformed records."""
    return ingest.ingest_profiles(
        scan_parquet(spark, data_dir, CSV_FILES), new_scratch_path(spark, "profiles")
    ).staged


def ingest_step_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files for the four funnel steps into staged user IDs, quarantining malformed records."""
    return ingest.ingest_steps(
        scan_parquet(spark, data_dir, CSV_FILES), new_scratch_path(spark, "steps")
    ).staged


def ingest_country_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the country files into typed staging rows, quarantining malformed records."""
    return ingest.ingest_countries(
        scan_parquet(spark, data_dir, CSV_FILES), new_scratch_path(spark, "countries")
    ).staged


def csv_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would accept or reject, by source and rejection reason."""
    return ingest.dry_run(scan_parquet(spark, data_dir, CSV_FILES))


def warehouse_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three marts from the delivered files, skipping duplicate files, and count rows loaded and written."""
    return build_from_deliveries(
        scan_parquet(spark, data_dir, CSV_FILES), new_scratch_path(spark, "warehouse")
    )
