"""Build the three marts from delivered CSV files in a single run that tolerates bad files.

Resent files are skipped and malformed records are quarantined. Failed checks are reported but do not
remove rows. The marts, `delivered_records` and `quality_report` are each fully overwritten in the
output directory, so the job is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL
from liftworks.functions.rows import aggregate_into_rows, explode_records, union_all
from liftworks.operators.deliveries import audit_deliveries
from liftworks.operators.joins import KeyCounts
from liftworks.operators.quality import Check
from liftworks.plans.checks import DECLARED_CHECKS, computed_once, report_checks
from liftworks.plans.ingest import ACCEPTED, REJECTED, ingest_all
from liftworks.plans.marts import publish_experiment_mart, refresh_funnel_marts
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    MART_MODELS,
    STAGING_MODELS,
    Models,
)
from liftworks.session import run_concurrently
from liftworks.sources.tables import read_mart
from liftworks.sources.workspace import cached

DELIVERED_RECORDS = "delivered_records"
QUALITY_REPORT = "quality_report"
_RESENT_FILES = "resent_files"


def build_from_deliveries(
    files_df: DataFrame, output_dir: str, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Build the marts from `files_df (file_id, source_name, csv_text)` and return the run metrics.

    The result has columns `(model, item, sub_item, metric, metric_value)`. It holds each staging model's
    counts of accepted records, rejected records and resent files, plus the counts in the written marts.
    """
    spark = files_df.sparkSession
    resent_df = (
        audit_deliveries(files_df)
        .dropna(subset="resend_of")
        .select("file_id", "source_name", F.lit(1).alias("files"))
    )
    resent_keys = KeyCounts(resent_df, ["file_id"], "files")
    records_df = ingest_all(
        resent_keys.join(files_df, "left_anti"), f"{output_dir}/{DELIVERED_RECORDS}"
    )
    accepted_df = records_df.filter(F.col("status") == ACCEPTED)
    models = Models(
        spark, lambda source: accepted_df.filter(F.col("source_name") == source.name)
    )

    with cached(models.user_summaries()), computed_once(models, checks):
        jobs = (
            partial(refresh_funnel_marts, models, output_dir),
            partial(publish_experiment_mart, models, output_dir, checks=()),
            partial(report_checks, models, checks, f"{output_dir}/{QUALITY_REPORT}"),
        )
        run_concurrently(spark, jobs)

    statuses_df = union_all(
        [
            records_df.select("source_name", "status"),
            resent_keys.counts.withColumn("status", F.lit(_RESENT_FILES)),
        ]
    )
    marts = {
        mart.name: read_mart(spark, f"{output_dir}/{mart.name}") for mart in MART_MODELS
    }
    return union_all(
        [_compute_load_metrics(statuses_df), *_compute_mart_metrics(marts)]
    )


def _make_metric(
    model: str,
    metric: str,
    value: Column,
    item: Column | str = "all",
    sub_item: Column | str = "all",
) -> dict[str, object]:
    return {
        "model": model,
        "item": item,
        "sub_item": sub_item,
        "metric": metric,
        "metric_value": value,
    }


def _compute_load_metrics(statuses_df: DataFrame) -> DataFrame:
    metrics = (
        _make_metric(
            model.name,
            status,
            F.count_if(
                (F.col("source_name") == model.inputs[0]) & (F.col("status") == status)
            ),
        )
        for model in STAGING_MODELS
        for status in (ACCEPTED, REJECTED, _RESENT_FILES)
    )
    return aggregate_into_rows(statuses_df, metrics)


def _compute_mart_metrics(marts: Mapping[str, DataFrame]) -> list[DataFrame]:
    step_metrics = [
        _make_metric(FUNNEL_METRICS, "users", F.col("users"), F.col("step"))
    ]
    segment_metrics = [
        _make_metric(
            FUNNEL_SEGMENTS,
            step.users,
            F.col(step.users),
            F.col("device"),
            F.col("gender"),
        )
        for step in FUNNEL
    ]
    cohort_cols = ("experiment_group", "country")
    cohort_metrics = [
        _make_metric(EXPERIMENT_RESULTS, metric, value, *map(F.col, cohort_cols))
        for metric, value in (
            ("users", F.count("*")),
            ("conversions", F.sum("converted")),
        )
    ]
    return [
        marts[FUNNEL_METRICS].select(explode_records(step_metrics)),
        marts[FUNNEL_SEGMENTS].select(explode_records(segment_metrics)),
        aggregate_into_rows(
            marts[EXPERIMENT_RESULTS], cohort_metrics, cohort_cols
        ).drop(*cohort_cols),
    ]
