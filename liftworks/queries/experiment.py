"""Queries that analyse the landing page A/B test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators import cleaning, experiment, subgroups, timeline
from liftworks.plans import reports
from liftworks.plans.models import EXPERIMENT_RESULTS, STG_EXPERIMENT, Models
from liftworks.queries.shared_sql import (
    ARM_COLUMNS,
    EXPERIMENT_CTES,
    IS_TESTED_COUNTRY,
    EFFECT_REPORT_COLUMNS,
    TEST_DAYS,
    normal_tail,
    stats_ctes,
)
from liftworks.sources.tables import write_mart
from liftworks.sources.workspace import new_scratch_path

_OVERALL_STATS_CTES = f"WITH {EXPERIMENT_CTES}, {stats_ctes()}"
_COUNTRY_STATS_CTES = f"WITH {EXPERIMENT_CTES}, {stats_ctes('results', 'country')}, tested AS (FROM stats WHERE {IS_TESTED_COUNTRY})"
_IMPACT_SUBQUERY = f"""(
    SELECT *, users / test_days * 30 AS monthly_users, monthly_users * lift_pp / 100 AS monthly_delta
    FROM (SELECT *, (SELECT {TEST_DAYS} FROM ab_data) AS test_days FROM stats))"""


def _load_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(Models.from_parquet(spark, data_dir)[STG_EXPERIMENT])


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_parquet(spark, data_dir)[EXPERIMENT_RESULTS]


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and traffic share of each arm after cleaning."""
    return experiment.arm_sizes(_load_clean_users(spark, data_dir))


def arm_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, conversions and conversion rate of each arm after cleaning."""
    return experiment.arm_conversion(_load_clean_users(spark, data_dir))


ARM_CONVERSION_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment_group, count(*) AS users, (sum(users) OVER ())::BIGINT AS total_users,
       1e2 * users / total_users AS share_pct, sum(converted)::BIGINT AS conversions, avg(converted) AS conversion_rate
FROM clean GROUP BY experiment_group"""
ARM_SIZES_SQL = (
    f"SELECT * EXCLUDE (conversions, conversion_rate) FROM ({ARM_CONVERSION_SQL})"
)


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a sample ratio mismatch (SRM) against the planned 50/50 split."""
    return experiment.srm_check(_load_clean_users(spark, data_dir))


SRM_CHECK_SQL = f"{_OVERALL_STATS_CTES} SELECT n_control, n_treatment, chi2, srm_p, srm_flag FROM stats"


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on the control and treatment conversion rates."""
    return experiment.proportion_ztest(_load_clean_users(spark, data_dir))


PROPORTION_ZTEST_SQL = f"{_OVERALL_STATS_CTES} SELECT {ARM_COLUMNS}, z_stat, p_value, significant FROM stats"


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and relative lift of treatment over control."""
    return experiment.conversion_lift(_load_clean_users(spark, data_dir))


CONVERSION_LIFT_SQL = f"{_OVERALL_STATS_CTES} SELECT lift_pp, rel_lift_pct FROM stats"


def lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift and its 95% confidence interval."""
    return experiment.lift_interval(_load_clean_users(spark, data_dir))


LIFT_INTERVAL_SQL = f"{_OVERALL_STATS_CTES} SELECT lift_pp, half_width_pp, ci_low_pp, ci_high_pp FROM stats"


def practical_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lift meets the practical significance threshold."""
    return experiment.practical_significance(_load_clean_users(spark, data_dir))


PRACTICAL_SIGNIFICANCE_SQL = f"""
{_OVERALL_STATS_CTES}
SELECT lift_pp, rel_lift_pct, half_width_pp, ci_low_pp, ci_high_pp, practical,
       abs(lift_pp) + half_width_pp < 1 AS within_threshold
FROM stats"""


def monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in monthly conversions from shipping the treatment."""
    exposures = Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    return experiment.monthly_impact(
        cleaning.clean_users(exposures), experiment.experiment_duration(exposures)
    )


MONTHLY_IMPACT_SQL = f"{_OVERALL_STATS_CTES} SELECT users, test_days, monthly_users, lift_pp, monthly_delta FROM {_IMPACT_SUBQUERY}"


def ship_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significance test result and the ship decision."""
    return experiment.ship_verdict(_load_clean_users(spark, data_dir))


SHIP_VERDICT_SQL = f"{_OVERALL_STATS_CTES} SELECT {ARM_COLUMNS}, z_stat, p_value, significant, verdict FROM stats"


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user mart and return a one-row readout of SRM, significance, lift, impact and ship decision."""
    models = Models.from_parquet(spark, data_dir)
    output_dir = new_scratch_path(spark, "readout")
    write_mart(models[EXPERIMENT_RESULTS], f"{output_dir}/{EXPERIMENT_RESULTS}")
    return reports.build_experiment_readout(spark, output_dir, models[STG_EXPERIMENT])


EXPERIMENT_READOUT_SQL = f"""
{_OVERALL_STATS_CTES}
SELECT {ARM_COLUMNS}, srm_p, srm_flag, z_stat, p_value, lift_pp, rel_lift_pct, ci_low_pp, ci_high_pp, practical,
       test_days, monthly_users, monthly_delta, verdict
FROM {_IMPACT_SUBQUERY}"""


def experiment_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user mart, export the dashboard tables built from it, and return the country breakdown."""
    output_dir = new_scratch_path(spark, "experiment-dashboard")
    write_mart(_load_results(spark, data_dir), f"{output_dir}/{EXPERIMENT_RESULTS}")
    return reports.deliver(
        spark, reports.experiment_dashboard(spark, output_dir), output_dir
    )["experiment_breakdown"]


def subgroup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the treatment effect in each country at the uncorrected significance level."""
    return subgroups.compute_subgroup_effects(_load_results(spark, data_dir))


SUBGROUP_EFFECTS_SQL = f"""
{_COUNTRY_STATS_CTES} SELECT country, {EFFECT_REPORT_COLUMNS}, if(significant, 'Yes', 'No') AS significant FROM tested"""
EXPERIMENT_DASHBOARD_FEED_SQL = f"""
{_OVERALL_STATS_CTES}
SELECT 'All' AS scope, {EFFECT_REPORT_COLUMNS}, if(significant, 'Yes', 'No') AS significant, verdict,
       lift_pp / 100 * users / 21 * 30 AS monthly_delta
FROM stats
UNION ALL SELECT *, NULL, NULL FROM ({SUBGROUP_EFFECTS_SQL})"""


def subgroup_bonferroni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the treatment effect in each country with a Bonferroni correction for three planned tests."""
    return subgroups.compute_bonferroni_effects(_load_results(spark, data_dir))


SUBGROUP_BONFERRONI_SQL = f"""
{_COUNTRY_STATS_CTES} SELECT country, {EFFECT_REPORT_COLUMNS}, if(tested.p_value * 3 < 0.05, 'Yes', 'No') AS significant FROM tested"""


def familywise_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the family-wise error rate of the uncorrected country tests."""
    return subgroups.familywise_error(subgroup_effects(spark, data_dir))


FAMILYWISE_ERROR_SQL = f"{_COUNTRY_STATS_CTES} SELECT count(*) AS tests, 1 - pow(0.95, tests) AS familywise_error FROM tested"


def country_effects_bonferroni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bonferroni-corrected country tests along with the uncorrected family-wise error rate."""
    return subgroups.with_familywise_error(subgroup_bonferroni(spark, data_dir))


COUNTRY_EFFECTS_BONFERRONI_SQL = f"""
SELECT *, (SELECT familywise_error FROM ({FAMILYWISE_ERROR_SQL})) AS familywise_error
FROM ({SUBGROUP_BONFERRONI_SQL})"""


def country_stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift stratified by country, with Cochran's Q test for heterogeneity across countries."""
    return subgroups.compute_stratified_lift(_load_results(spark, data_dir))


COUNTRY_STRATIFIED_LIFT_SQL = f"""
{_COUNTRY_STATS_CTES}
SELECT *, if(strata = 3, exp(-cochran_q / 2), {normal_tail("sqrt(cochran_q)")}) AS heterogeneity_p
FROM (
    SELECT count(*)::INT AS strata, sum(w * lift_pp) AS lift_pp, 100 * sqrt(sum(w * w * v)) AS se_pp,
           if(count(*) >= 2 AND min(v) > 0, sum(pow(r1 - r0 - common, 2) / v), NULL) AS cochran_q
    FROM (SELECT *, users / (SELECT sum(users) FROM tested) AS w,
                 (SELECT sum((r1 - r0) / v) / sum(1 / v) FROM tested) AS common
          FROM tested))"""


def readout_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative experiment readout as of the end of each day."""
    return timeline.readout_as_of_each_day(
        cleaning.filter_valid_assignments(
            Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
        )
    )


READOUT_AS_OF_EACH_DAY_SQL = f"""
WITH {EXPERIMENT_CTES},
replayed AS (
    SELECT as_of_date, if(count(DISTINCT experiment_group) = 1, min(experiment_group), NULL) AS experiment_group,
           min((ts, converted))[2] AS converted
    FROM (SELECT DISTINCT ts::DATE AS as_of_date FROM valid) JOIN valid ON ts::DATE <= as_of_date
    GROUP BY as_of_date, user_id),
{stats_ctes("replayed", "as_of_date")}
SELECT as_of_date, {ARM_COLUMNS}, lift_pp, z_stat, p_value, verdict FROM stats"""


def lift_by_exposure_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift by week of first exposure to show whether the effect decays over time."""
    exposures = Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    return timeline.lift_by_exposure_week(cleaning.clean_users(exposures), exposures)


LIFT_BY_EXPOSURE_WEEK_SQL = f"""
WITH {EXPERIMENT_CTES},
weekly AS (
    SELECT *, (1 + (epoch_us(ts) - (SELECT epoch_us(min(ts)) FROM ab_data)) // 604800000000)::INT AS week_no
    FROM clean WHERE ts IS NOT NULL),
{stats_ctes("weekly", "week_no")}
SELECT week_no, {ARM_COLUMNS}, lift_pp, ci_low_pp, ci_high_pp FROM stats"""


def srm_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SRM check by country and first exposure date to locate randomisation failures."""
    return timeline.check_srm_by_day(
        Models.from_parquet(spark, data_dir).timed_results(), by=["country"]
    )


SRM_BY_COUNTRY_DAY_SQL = f"""
WITH {EXPERIMENT_CTES}, {stats_ctes("results", "country, ts::DATE AS exposure_date")}
SELECT country, exposure_date, n_control, n_treatment, chi2, srm_p, srm_flag
FROM stats WHERE exposure_date IS NOT NULL"""


def retention_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users in each arm who return within 1, 7 and 30 days."""
    return timeline.retention_by_arm(
        cleaning.filter_valid_assignments(
            Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
        )
    )


RETENTION_BY_ARM_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment_group, horizon_days, count(*) AS users, count(*) FILTER (returned) AS returned_users,
       100 * avg(returned::INT) AS return_pct
FROM (
    SELECT *, EXISTS (FROM valid v WHERE v.user_id = u.user_id AND v.ts::DATE - u.ts::DATE BETWEEN 1 AND horizon_days)
               AS returned
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM clean WHERE ts IS NOT NULL) u)
GROUP BY ALL"""


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative conversion (Kaplan-Meier) per arm by days since first exposure, including later visits."""
    return timeline.time_to_conversion(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


TIME_TO_CONVERSION_SQL = f"""
WITH {EXPERIMENT_CTES},
spells AS (
    SELECT *, ((epoch_us(coalesce(hit, (SELECT max(ts) FROM ab_data))) - epoch_us(ts)) // 86400000000)::INT AS day_no
    FROM (SELECT *, (SELECT min(ts) FROM valid v WHERE v.user_id = u.user_id AND v.converted = 1) AS hit
          FROM clean u WHERE ts IS NOT NULL)),
days AS (
    SELECT experiment_group, d.day_no, count(*) AS at_risk, count(hit) FILTER (s.day_no = d.day_no) AS conversions,
           count(*) FILTER (s.day_no = d.day_no AND hit IS NULL) AS censored
    FROM (SELECT DISTINCT experiment_group, day_no FROM spells) d JOIN spells s USING (experiment_group)
    WHERE s.day_no >= d.day_no GROUP BY ALL)
SELECT * EXCLUDE (s, g), 100 * (1 - s) AS converted_pct, 100 * nullif(s, 0) * sqrt(g) AS se_pp
FROM (SELECT *, product((at_risk - conversions) / at_risk) OVER w AS s,
             sum(1 / nullif(at_risk - conversions, 0) - 1 / at_risk) OVER w AS g
      FROM days WINDOW w AS (PARTITION BY experiment_group ORDER BY day_no))"""
