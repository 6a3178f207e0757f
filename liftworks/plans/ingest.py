"""Ingest delivered CSV files into staging tables and quarantine malformed records.

The text is parsed once. Accepted and rejected records are written to two partitions of one table, so
they are published atomically and reading one never scans the other's files. For deliveries with very
large files, see the `spread` option documented in `operators.deliveries.parse_records`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.operators import staging
from liftworks.operators.deliveries import parse_records
from liftworks.sources.catalog import (
    EXPOSURES,
    PROFILES,
    STEP_SOURCES,
    USER_COUNTRIES,
    USER_ID,
    WAREHOUSE_SOURCES,
    Source,
)
from liftworks.sources.tables import StoredTable

ACCEPTED, REJECTED = "accepted", "rejected"
_REJECT_COLUMNS = ("source_name", "record_no", "reject_reason", "record")


@dataclass(frozen=True)
class IngestResult:
    """The persisted output of a load: staged rows with their `file_id`, and rejected records with their reason."""

    staged: DataFrame
    rejected: DataFrame


def read_ingested(spark: SparkSession, path: str) -> IngestResult:
    """Read the staged and rejected records that the latest load wrote to `path`."""
    records_df = StoredTable(spark, path).read()
    return IngestResult(
        staged=records_df.filter(F.col("status") == ACCEPTED).drop(
            "status", *_REJECT_COLUMNS
        ),
        rejected=records_df.filter(F.col("status") == REJECTED).select(
            "file_id", *_REJECT_COLUMNS
        ),
    )


def _with_status(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(
        "status", F.when(F.col("reject_reason").isNull(), ACCEPTED).otherwise(REJECTED)
    )


def _write_records(
    records_df: DataFrame,
    stage_fn: Callable[..., DataFrame],
    path: str,
    keep: Sequence[str] = (),
) -> IngestResult:
    staged_df = _with_status(
        stage_fn(records_df, keep=("file_id", *keep, *_REJECT_COLUMNS))
    )
    StoredTable(records_df.sparkSession, path, partition_by=["status"]).replace(
        staged_df
    )
    return read_ingested(records_df.sparkSession, path)


def _parse_source_records(files: DataFrame, source: Source, spread: bool) -> DataFrame:
    return parse_records(
        files.filter(F.col("source_name") == source.name), source.fields, spread=spread
    )


def _parse_step_records(files: DataFrame, spread: bool) -> DataFrame:
    """Parse the funnel step files. `step_order` is derived from the source name, so `page` is not needed."""
    source_names = [source.name for source in STEP_SOURCES.values()]
    records_df = parse_records(
        files.filter(F.col("source_name").isin(source_names)), [USER_ID], spread=spread
    )
    return records_df.withColumn(
        "step_order",
        F.array_position(F.lit(source_names), F.col("source_name")).cast("int"),
    )


def ingest_exposures(files: DataFrame, path: str, spread: bool = False) -> IngestResult:
    """Ingest the exposure logs in `files`."""
    return _write_records(
        _parse_source_records(files, EXPOSURES, spread), staging.stage_experiment, path
    )


def ingest_profiles(files: DataFrame, path: str, spread: bool = False) -> IngestResult:
    """Ingest the visitor profiles in `files`."""
    return _write_records(
        _parse_source_records(files, PROFILES, spread), staging.stage_users, path
    )


def ingest_countries(files: DataFrame, path: str, spread: bool = False) -> IngestResult:
    """Ingest the user-to-country mappings in `files`."""
    return _write_records(
        _parse_source_records(files, USER_COUNTRIES, spread),
        staging.stage_countries,
        path,
    )


def ingest_steps(files: DataFrame, path: str, spread: bool = False) -> IngestResult:
    """Ingest the files for all funnel steps."""
    return _write_records(
        _parse_step_records(files, spread),
        staging.stage_step,
        path,
        keep=["step_order"],
    )


def _parse_all_records(files: DataFrame) -> DataFrame:
    """Parse all seven sources in a single scan. The source name identifies the step, so `page` is not needed."""
    fields = dict.fromkeys(
        field
        for source in WAREHOUSE_SOURCES
        for field in source.fields
        if field.name != "page"
    )
    known_files_df = files.filter(
        F.col("source_name").isin([source.name for source in WAREHOUSE_SOURCES])
    )
    return parse_records(known_files_df, list(fields), WAREHOUSE_SOURCES)


def ingest_all(files: DataFrame, path: str) -> DataFrame:
    """Ingest all seven sources into a table partitioned by `status` and `source_name`; return the written records."""
    table = StoredTable(
        files.sparkSession, path, partition_by=["status", "source_name"]
    )
    table.replace(_with_status(_parse_all_records(files)))
    return table.read()


def dry_run(files: DataFrame) -> DataFrame:
    """Count the accepted and rejected records in `files` by source and reject reason, without writing anything."""
    return (
        _parse_all_records(files)
        .groupBy(
            "source_name", F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome")
        )
        .agg(F.count("*").alias("records"), F.min("file_id").alias("first_file_id"))
    )
