"""Funnel queries segmented by device and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import CHECKOUT, DEVICES, GENDERS, HOME
from liftworks.operators import funnel, segments
from liftworks.plans.models import FUNNEL_SEGMENTS, Models
from liftworks.queries.shared_sql import (
    STEP_COUNTS,
    VISITOR_CTES,
    mart_pct,
    report_pct,
    step_metrics_ctes,
)
from liftworks.sources.tables import write_mart
from liftworks.sources.workspace import new_scratch_path

MONTHLY_TRAFFIC = 414_000


def _rollup_sql(dimension: str, condition: str) -> str:
    return f"""
WITH {VISITOR_CTES}
SELECT *, {report_pct("payment_users", "home_users")} AS payment_reach_pct,
       {report_pct("confirmation_users", "home_users")} AS purchase_rate_pct,
       {report_pct("payment_users - confirmation_users", "payment_users")} AS payment_dropoff_pct
FROM (SELECT {dimension}, {STEP_COUNTS} FROM visitors WHERE {dimension} {condition} GROUP BY ALL)"""


def _load_checkout_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.funnel_segments(
        Models.from_parquet(spark, data_dir).visitors(CHECKOUT), CHECKOUT
    )


def funnel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts and rates per device and gender."""
    return Models.from_parquet(spark, data_dir)[FUNNEL_SEGMENTS]


FUNNEL_SEGMENTS_SQL = f"""
WITH {VISITOR_CTES}
SELECT *, {mart_pct("search_users", "home_users")} AS search_rate_pct,
       {mart_pct("payment_users", "home_users")} AS payment_rate_pct,
       {mart_pct("confirmation_users", "home_users")} AS purchase_rate_pct,
       {mart_pct("payment_users - confirmation_users", "payment_users")} AS payment_dropoff_pct
FROM (SELECT device, gender, {STEP_COUNTS} FROM visitors GROUP BY ALL)"""


def known_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments with a known device."""
    return segments.filter_known_segments(funnel_segments(spark, data_dir), "device")


KNOWN_SEGMENTS_SQL = f"FROM ({FUNNEL_SEGMENTS_SQL}) WHERE device <> 'unknown'"


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct known devices, sorted, for use as dashboard filter options."""
    return segments.get_segment_values(
        Models.from_parquet(spark, data_dir).visitors([HOME], ["device"]), "device"
    )


SEGMENT_VALUES_SQL = f"WITH {VISITOR_CTES} SELECT DISTINCT device FROM visitors WHERE device <> 'unknown' ORDER BY device"


def rollup_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts and rates per known device."""
    return segments.rollup_device(funnel_segments(spark, data_dir))


ROLLUP_DEVICE_SQL = _rollup_sql("device", "<> 'unknown'")


def rollup_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts and rates per known gender."""
    return segments.rollup_gender(funnel_segments(spark, data_dir))


ROLLUP_GENDER_SQL = _rollup_sql("gender", "<> 'unknown'")


def rollup_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts and rates for the female and male segments."""
    return segments.rollup_selected(funnel_segments(spark, data_dir), "gender", GENDERS)


ROLLUP_SELECTED_SQL = _rollup_sql("gender", "IN ('female', 'male')")


def selected_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment mart and roll it up by device for mobile, tablet and kiosk."""
    mart_df = write_mart(
        funnel_segments(spark, data_dir),
        f"{new_scratch_path(spark, 'marts')}/{FUNNEL_SEGMENTS}",
    )
    return segments.rollup_selected(mart_df, "device", ["mobile", "tablet", "kiosk"])


SELECTED_SEGMENT_ROLLUP_SQL = _rollup_sql("device", "IN ('mobile', 'tablet', 'kiosk')")


def segment_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three rates to one row per gender and metric."""
    return segments.segment_metrics_long(rollup_gender(spark, data_dir), "gender")


SEGMENT_METRICS_LONG_SQL = f"""
SELECT gender, unnest(['payment_reach_pct', 'purchase_rate_pct', 'payment_dropoff_pct']) AS variable,
       unnest([payment_reach_pct, purchase_rate_pct, payment_dropoff_pct]) AS value
FROM ({ROLLUP_GENDER_SQL})"""


def segment_steps_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the visitor counts to one row per device and step."""
    return segments.segment_steps_long(rollup_device(spark, data_dir), "device")


SEGMENT_STEPS_LONG_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("visitors", "device")}
SELECT device, step, step_order, users FROM metrics WHERE device <> 'unknown'"""


def dropoff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot payment drop-off into a device-by-gender matrix for a heatmap."""
    return segments.dropoff_matrix(_load_checkout_segments(spark, data_dir))


DROPOFF_MATRIX_SQL = f"""
SELECT device, max(payment_dropoff_pct) FILTER (gender = 'female') AS gender_female,
       max(payment_dropoff_pct) FILTER (gender = 'male') AS gender_male,
       max(payment_dropoff_pct) FILTER (gender = 'unknown') AS gender_unknown
FROM ({KNOWN_SEGMENTS_SQL})
WHERE gender IN ('female', 'male', 'unknown') AND payment_users > 0 GROUP BY device"""


def segment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic share and excess payment drop-off for desktop vs. mobile and female vs. male."""
    dimension = F.col("segment_by")
    segment = F.col("segment")
    segment_filter = ((dimension == "Device") & segment.isin(*DEVICES)) | (
        (dimension == "Gender") & segment.isin(*GENDERS)
    )
    rollup_df = segments.rollup_by_dimension(_load_checkout_segments(spark, data_dir))
    return segments.segment_gap(
        rollup_df.filter(segment_filter), "segment", by=["segment_by"]
    )


SEGMENT_GAP_SQL = f"""
WITH {VISITOR_CTES},
compared AS (
    SELECT *, {report_pct("payment_users - confirmation_users", "payment_users")} AS payment_dropoff_pct
    FROM (SELECT segment_by, segment, {STEP_COUNTS} FROM segmented GROUP BY ALL)
    WHERE segment_by || '/' || segment IN ('Device/desktop', 'Device/mobile', 'Gender/female', 'Gender/male'))
SELECT segment_by, segment, home_users, 1e2 * home_users / traffic AS traffic_share_pct, payment_dropoff_pct,
       payment_dropoff_pct - best AS gap_pp
FROM compared
JOIN (SELECT segment_by, sum(home_users) AS traffic, min(payment_dropoff_pct) AS best FROM compared GROUP BY ALL)
USING (segment_by)"""


def opportunity_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra monthly conversions per device (desktop, mobile) from a 2 percentage point lift."""
    visitors_df = Models.from_parquet(spark, data_dir).visitors([HOME], ["device"])
    device_counts_df = funnel.funnel_counts(
        visitors_df.filter(F.col("device").isin(*DEVICES)), [HOME], ["device"]
    )
    return segments.opportunity_size(
        device_counts_df, "device", MONTHLY_TRAFFIC, lift_pp=2.0
    )


OPPORTUNITY_SIZE_SQL = f"""
WITH {VISITOR_CTES}, counted AS (FROM visitors WHERE device IN ('desktop', 'mobile'))
SELECT *, traffic_share * 414000 AS monthly_users, traffic_share * 8280 AS extra_conversions
FROM (SELECT device, count(*) AS home_users, count(*) / (SELECT count(*) FROM counted) AS traffic_share
      FROM counted GROUP BY device)"""
