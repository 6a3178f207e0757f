"""Queries on payment page abandonment: segments, trends and sample sizes for a follow-up experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.definitions import CHECKOUT, CONFIRMATION, HOME
from liftworks.operators import payments, trends
from liftworks.plans.exports import export_payment_abandoners
from liftworks.plans.models import Models
from liftworks.queries.shared_sql import VISITOR_CTES, normal_tail, pooled_z
from liftworks.sources.workspace import new_scratch_path


def payment_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the visitors who reached the payment page but did not complete a purchase."""
    visitors = Models.from_parquet(spark, data_dir).visitors(CHECKOUT)
    return export_payment_abandoners(
        visitors, new_scratch_path(spark, "payment-abandoners")
    )


PAYMENT_ABANDONERS_SQL = f"""
WITH {VISITOR_CTES}
SELECT user_id, device, gender, session_date FROM visitors WHERE visited_payment AND NOT completed_purchase"""


def device_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the difference in payment abandonment rate between desktop and mobile, with a confidence interval."""
    return payments.run_abandonment_gap_test(
        Models.from_parquet(spark, data_dir).visitors(CHECKOUT, ["device"])
    )


DEVICE_GAP_TEST_SQL = f"""
WITH {VISITOR_CTES},
gap AS (
    SELECT count(*) FILTER (device = 'desktop') AS n1,
           count(*) FILTER (device = 'desktop' AND NOT completed_purchase) AS x1,
           count(*) FILTER (device = 'mobile') AS n0,
           count(*) FILTER (device = 'mobile' AND NOT completed_purchase) AS x0,
           x1 / nullif(n1, 0) AS r1, x0 / nullif(n0, 0) AS r0, (r1 - r0) * 100 AS gap_pp,
           196 * sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0) AS margin, {pooled_z("x1", "n1", "x0", "n0")} AS z_stat
    FROM visitors WHERE visited_payment)
SELECT n1 AS desktop_payers, x1 AS desktop_abandoners, n0 AS mobile_payers, x0 AS mobile_abandoners, gap_pp,
       gap_pp - margin AS ci_low_pp, gap_pp + margin AS ci_high_pp, z_stat, {normal_tail("z_stat")} AS p_value
FROM gap"""


def gender_effect_within_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Cochran-Mantel-Haenszel test of payment completion by gender, stratified by device."""
    return payments.run_stratified_completion_test(
        Models.from_parquet(spark, data_dir).visitors(CHECKOUT)
    )


GENDER_EFFECT_WITHIN_DEVICE_SQL = f"""
WITH {VISITOR_CTES},
strata AS (
    SELECT count(*)::DOUBLE AS n, (count(*) FILTER (gender = 'female'))::DOUBLE AS women,
           count(*) FILTER (completed_purchase) AS done,
           count(*) FILTER (gender = 'female' AND completed_purchase) AS a,
           women - a AS b, done - a AS c, n - women - c AS d
    FROM visitors WHERE visited_payment AND gender IN ('female', 'male') AND device IN ('desktop', 'mobile')
    GROUP BY device HAVING n >= 2)
SELECT *, {normal_tail("sqrt(chi2)")} AS p_value
FROM (
    SELECT coalesce(sum(n), 0)::BIGINT AS payers, sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
           sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio,
           pow(sum(a - women * done / n), 2)
               / nullif(sum(women * (n - women) * done * (n - done) / (n * n * (n - 1))), 0) AS chi2
    FROM strata)"""


def payment_dropoff_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a device's payment completion rate falls significantly below its trailing 14-day baseline."""
    return trends.payment_dropoff_alerts(
        Models.from_parquet(spark, data_dir).visitors(CHECKOUT, ["device"])
    )


PAYMENT_DROPOFF_ALERTS_SQL = f"""
WITH {VISITOR_CTES},
daily AS (
    SELECT device, session_date, count(*) AS payers, count(*) FILTER (completed_purchase) AS completers
    FROM visitors WHERE visited_payment AND device IN ('desktop', 'mobile') AND session_date IS NOT NULL GROUP BY ALL)
SELECT *, (completers / payers - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / payers), 0)
           AS z_score,
       coalesce(z_score < -3, false) AS is_alert
FROM (
    SELECT *, (SELECT sum(completers) / sum(payers) FROM daily b
               WHERE b.device = d.device AND d.session_date - b.session_date BETWEEN 1 AND 14) AS baseline_rate
    FROM daily d)"""


def purchase_rate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in purchase rate into device mix and within-device rate effects."""
    visitors = Models.from_parquet(spark, data_dir).visitors(
        [HOME, CONFIRMATION], ["device"]
    )
    return trends.decompose_purchase_rate(visitors)


PURCHASE_RATE_DECOMPOSITION_SQL = f"""
WITH {VISITOR_CTES},
later AS (
    SELECT month_start, device, n / sum(n) OVER (PARTITION BY month_start) AS s1, r1
    FROM (SELECT date_trunc('month', session_date)::DATE AS month_start, device, count(*) AS n,
                 avg(completed_purchase::INT) AS r1
          FROM visitors WHERE session_date IS NOT NULL GROUP BY ALL)),
earlier AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, device, s1 AS s0, r1 AS r0 FROM later)
SELECT month_start, device,
       50 * (coalesce(s1, 0) - coalesce(s0, 0)) * (coalesce(r0, r1) + coalesce(r1, r0)) AS mix_pp,
       coalesce(50 * (r1 - r0) * (s0 + s1), 0) AS rate_pp
FROM later FULL JOIN earlier USING (month_start, device)
WHERE month_start IN (SELECT month_start FROM later INTERSECT SELECT month_start FROM earlier)"""


def followup_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the users per arm and days needed to detect a 1 or 2 percentage point completion lift, per device."""
    return payments.followup_sample_size(
        Models.from_parquet(spark, data_dir).visitors(CHECKOUT, ["device"])
    )


FOLLOWUP_SAMPLE_SIZE_SQL = f"""
WITH {VISITOR_CTES},
plans AS (
    SELECT device, unnest([1, 2]) AS lift_pp, count(*) AS payers, avg(completed_purchase::INT) AS p
    FROM visitors WHERE visited_payment AND device IN ('desktop', 'mobile') GROUP BY device)
SELECT device, lift_pp, payers, p AS baseline_rate,
       if(q > 1, NULL, ceil(pow(2.8016, 2) * (p * (1 - p) + q * (1 - q)) / pow(lift_pp / 100, 2)))::BIGINT
           AS users_per_arm,
       2 * users_per_arm * (SELECT nullif(count(DISTINCT session_date), 0) FROM visitors) / payers AS days_needed
FROM (SELECT *, p + lift_pp / 100 AS q FROM plans)"""


def funnel_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points and return the date ranges with a stable rate for each device and transition."""
    return trends.detect_change_points(
        Models.from_parquet(spark, data_dir).visitors(dims=["device"])
    )
