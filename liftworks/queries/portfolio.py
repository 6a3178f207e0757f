"""Queries that evaluate many experiments in one job, applying the single-experiment analysis to each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.operators import (
    cleaning,
    compliance,
    experiment,
    overlap,
    portfolio,
    precision,
    resampling,
    subgroups,
    timeline,
)
from liftworks.plans.marts import build_portfolio_results
from liftworks.plans.models import (
    STG_EXPERIMENT,
    EXPERIMENT_KEYS,
    STG_COUNTRIES,
    Models,
    stage_portfolio,
)
from liftworks.queries.shared_sql import (
    ALL_EXPERIMENTS_CTES,
    ARM_COLUMNS,
    FOLLOWUP_CTES,
    IS_TESTED_COUNTRY,
    PORTFOLIO_CTES,
    RESULT_COLUMNS,
    TEST_DAYS,
    round_half_even,
    normal_tail,
    stats_ctes,
)
from liftworks.sources.catalog import (
    CONVERSION_HISTORY,
    FOLLOWUP_EXPOSURES,
    PORTFOLIO_EXPOSURES,
    Source,
)
from liftworks.sources.readers import scan_parquet
from liftworks.sources.workspace import new_scratch_path

_EXPERIMENT_STATS_CTES = (
    f"WITH {PORTFOLIO_CTES}, {stats_ctes('clean', 'experiment_id')}"
)


def _load_log(
    spark: SparkSession, data_dir: str, source: Source = PORTFOLIO_EXPOSURES
) -> DataFrame:
    return stage_portfolio(scan_parquet(spark, data_dir, source))


def _load_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(_load_log(spark, data_dir), EXPERIMENT_KEYS)


def _load_arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.arm_counts(_load_clean_users(spark, data_dir), EXPERIMENT_KEYS)


def portfolio_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exposure logs of all experiments and write one row per experiment and user."""
    countries = Models.from_parquet(spark, data_dir)[STG_COUNTRIES]
    return build_portfolio_results(
        _load_log(spark, data_dir), countries, new_scratch_path(spark, "portfolio")
    )


PORTFOLIO_CLEAN_USERS_SQL = (
    f"WITH {PORTFOLIO_CTES} SELECT experiment_id, {RESULT_COLUMNS} FROM results"
)


def experiment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's first and last log timestamps and its duration in whole days."""
    return experiment.experiment_duration(_load_log(spark, data_dir), EXPERIMENT_KEYS)


EXPERIMENT_DURATION_SQL = f"""
SELECT experiment_id, count(*) AS log_rows, min(ts) AS first_ts, max(ts) AS last_ts, {TEST_DAYS} AS test_days
FROM experiment_log WHERE experiment_id IS NOT NULL GROUP BY experiment_id"""


def portfolio_arm_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, traffic share, conversions and conversion rate per experiment and arm."""
    return experiment.arm_conversion(
        _load_clean_users(spark, data_dir), EXPERIMENT_KEYS
    )


PORTFOLIO_ARM_CONVERSION_SQL = f"""
WITH {PORTFOLIO_CTES}
SELECT experiment_id, experiment_group, count(*) AS users,
       (sum(users) OVER (PARTITION BY experiment_id))::BIGINT AS total_users, 1e2 * users / total_users AS share_pct,
       sum(converted)::BIGINT AS conversions, avg(converted) AS conversion_rate
FROM clean GROUP BY experiment_id, experiment_group"""


def portfolio_srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every experiment for a sample ratio mismatch."""
    return experiment.srm_check(_load_clean_users(spark, data_dir), by=EXPERIMENT_KEYS)


PORTFOLIO_SRM_CHECK_SQL = f"""
{_EXPERIMENT_STATS_CTES} SELECT experiment_id, n_control, n_treatment, chi2, srm_p, srm_flag FROM stats"""


def portfolio_ship_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significance test result and the ship decision for each experiment."""
    return experiment.ship_verdict(
        _load_clean_users(spark, data_dir), by=EXPERIMENT_KEYS
    )


PORTFOLIO_SHIP_VERDICTS_SQL = f"""
{_EXPERIMENT_STATS_CTES} SELECT experiment_id, {ARM_COLUMNS}, z_stat, p_value, significant, verdict FROM stats"""


def portfolio_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, 95% confidence interval and practical significance for each experiment with users in both arms."""
    return experiment.practical_significance(
        _load_clean_users(spark, data_dir), by=EXPERIMENT_KEYS
    ).dropna(subset="lift_pp")


PORTFOLIO_LIFT_INTERVALS_SQL = f"""
{_EXPERIMENT_STATS_CTES}
SELECT experiment_id, lift_pp, rel_lift_pct, half_width_pp, ci_low_pp, ci_high_pp, practical,
       abs(lift_pp) + half_width_pp < 1 AS within_threshold
FROM stats WHERE smaller_arm > 0"""


def portfolio_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's duration, monthly traffic and projected change in monthly conversions if shipped."""
    return experiment.monthly_impact(
        _load_clean_users(spark, data_dir),
        experiment_duration(spark, data_dir),
        by=EXPERIMENT_KEYS,
    )


PORTFOLIO_MONTHLY_IMPACT_SQL = f"""
{_EXPERIMENT_STATS_CTES}
SELECT experiment_id, users, test_days, users / test_days * 30 AS monthly_users, lift_pp,
       lift_pp / 100 * monthly_users AS monthly_delta
FROM stats JOIN ({EXPERIMENT_DURATION_SQL}) USING (experiment_id)"""


def portfolio_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full readout for each experiment: SRM, significance, lift, impact and ship decision."""
    return experiment.experiment_readout(
        _load_clean_users(spark, data_dir),
        _load_log(spark, data_dir),
        by=EXPERIMENT_KEYS,
    )


PORTFOLIO_READOUT_SQL = f"""
{_EXPERIMENT_STATS_CTES}
SELECT experiment_id, {ARM_COLUMNS}, srm_p, srm_flag, z_stat, p_value, stats.lift_pp, rel_lift_pct, ci_low_pp,
       ci_high_pp, practical, test_days, monthly_users, monthly_delta, verdict
FROM stats JOIN ({PORTFOLIO_MONTHLY_IMPACT_SQL}) USING (experiment_id)"""


def portfolio_detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's minimum detectable effect and the sample size to detect a 1 percentage point lift."""
    return precision.compute_minimum_detectable_lift(
        _load_arm_counts(spark, data_dir), by=EXPERIMENT_KEYS
    )


PORTFOLIO_DETECTABLE_LIFT_SQL = f"""
{_EXPERIMENT_STATS_CTES}
SELECT experiment_id, users,
       nullif(280.16 * sqrt(rate * (1 - rate) * users / n_control / n_treatment), 0) AS detectable_lift_pp,
       ceil(users * pow(detectable_lift_pp, 2))::BIGINT AS users_needed
FROM (SELECT *, (conv_control + conv_treatment) / users AS rate FROM stats WHERE smaller_arm > 0)"""


def portfolio_history_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's CUPED-adjusted lift, using conversion in the earlier page experiment as the covariate."""
    history = precision.conversion_history(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )
    return precision.compute_cuped_lift(
        _load_clean_users(spark, data_dir), history, by=EXPERIMENT_KEYS
    )


def _adjusted_lift_sql(experiment_ctes: str, covariate_sql: str) -> str:
    return f"""
WITH {experiment_ctes}, {stats_ctes("clean", "experiment_id")},
sloped AS (
    SELECT *, coalesce(covar_pop(converted, past) OVER w / nullif(var_pop(past) OVER w, 0), 0) AS slope
    FROM (SELECT *, coalesce(({covariate_sql}), 0) AS past FROM clean)
    WINDOW w AS (PARTITION BY experiment_id)),
arms AS (
    SELECT experiment_id, experiment_group, slope, avg(converted - slope * past) AS mean,
           var_pop(converted - slope * past) / count(*) AS variance
    FROM sloped GROUP BY ALL)
SELECT experiment_id, lift_pp, slope, 100 * sum(if(experiment_group = 'control', -mean, mean)) AS adjusted_lift_pp,
       196 * sqrt(sum(variance)) AS half_width_pp, 100 * sum(variance) / nullif(min(v), 0) AS variance_left_pct
FROM stats JOIN arms USING (experiment_id) WHERE smaller_arm >= 100 GROUP BY ALL"""


PORTFOLIO_HISTORY_ADJUSTED_LIFT_SQL = _adjusted_lift_sql(
    PORTFOLIO_CTES,
    "SELECT avg(converted) FROM ab_data a WHERE a.user_id = clean.user_id AND a.converted IN (0, 1)",
)


def returning_customer_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follow-up experiment's CUPED-adjusted lift, using conversion rates from before any follow-up began."""
    exposures = _load_log(spark, data_dir, FOLLOWUP_EXPOSURES)
    start_date = exposures.agg(F.min(F.to_date("event_timestamp"))).scalar()
    history = precision.compute_past_conversion_rate(
        scan_parquet(spark, data_dir, CONVERSION_HISTORY), before=start_date
    )
    return precision.compute_cuped_lift(
        cleaning.clean_users(exposures, EXPERIMENT_KEYS), history, by=EXPERIMENT_KEYS
    )


RETURNING_CUSTOMER_LIFT_SQL = _adjusted_lift_sql(
    FOLLOWUP_CTES,
    """SELECT count(DISTINCT conversion_date) / 270 FROM conversion_history h
       WHERE h.user_id = clean.user_id
         AND (SELECT min(ts)::DATE FROM followup_log WHERE experiment_id IS NOT NULL) - conversion_date
             BETWEEN 1 AND 270""",
)


def portfolio_country_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's effect by country, with and without a Bonferroni correction for three tests."""
    countries = Models.from_parquet(spark, data_dir)[STG_COUNTRIES]
    users = cleaning.attach_country(
        _load_clean_users(spark, data_dir), countries, EXPERIMENT_KEYS
    )
    return subgroups.compare_subgroup_significance(users, by=EXPERIMENT_KEYS)


PORTFOLIO_COUNTRY_EFFECTS_SQL = f"""
WITH {PORTFOLIO_CTES}, {stats_ctes("results", "experiment_id, country")}
SELECT experiment_id, country, n_control, n_treatment, {round_half_even("lift_pp", 3)} AS lift_pp,
       {round_half_even("p_value", 4)} AS p_value, significant,
       coalesce(stats.p_value * 3 < 0.05, false) AS significant_corrected
FROM stats WHERE {IS_TESTED_COUNTRY}"""


def portfolio_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Bonferroni and Benjamini-Hochberg corrections across experiments and flag the discoveries."""
    return portfolio.adjust_p_values(_load_arm_counts(spark, data_dir), EXPERIMENT_KEYS)


PORTFOLIO_FALSE_DISCOVERY_SQL = f"""
{_EXPERIMENT_STATS_CTES},
ranked AS (
    SELECT experiment_id, p_value, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS position
    FROM stats WHERE p_value IS NOT NULL)
SELECT experiment_id, p_value, least(m * p_value, 1) AS p_bonferroni,
       min(m * p_value / position) OVER (ORDER BY position DESC) AS q_value, q_value < 0.05 AS is_discovery
FROM ranked"""


def portfolio_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily always-valid p-value (mSPRT) per experiment, which allows continuous monitoring."""
    return timeline.run_sequential_test(
        _load_clean_users(spark, data_dir), by=EXPERIMENT_KEYS
    )


PORTFOLIO_SEQUENTIAL_TEST_SQL = f"""
WITH {PORTFOLIO_CTES},
so_far AS (
    FROM (SELECT DISTINCT experiment_id, ts::DATE AS as_of_date FROM clean) JOIN clean USING (experiment_id)
    WHERE ts::DATE <= as_of_date),
{stats_ctes("so_far", "experiment_id, as_of_date")}
SELECT experiment_id, as_of_date, n_control, n_treatment,
       least(1, min(if(v > 0 AND smaller_arm >= 100,
                       sqrt(1 + 1e-4 / v) * exp(-1e-4 * pow(r1 - r0, 2) / (2 * v * (v + 1e-4))), 1))
                OVER (PARTITION BY experiment_id ORDER BY as_of_date)) AS always_valid_p,
       always_valid_p < 0.05 AS can_stop
FROM stats"""


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find experiment pairs that share at least 20 users and test whether their arm assignments are independent."""
    return overlap.compute_experiment_overlap(_load_clean_users(spark, data_dir))


PORTFOLIO_OVERLAP_SQL = f"""
WITH {PORTFOLIO_CTES}, members AS (SELECT experiment_id, user_id, (experiment_group = 'treatment')::INT AS t FROM clean)
SELECT *, {normal_tail("sqrt(chi2)")} AS p_value
FROM (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS shared_users,
           count(*) FILTER (a.t = b.t) AS same_arm_users,
           if(min(a.t) < max(a.t) AND min(b.t) < max(b.t), count(*) * pow(corr(a.t, b.t), 2), NULL) AS chi2
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
    GROUP BY ALL HAVING count(*) >= 20)"""


def portfolio_interaction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for interaction effects between experiments that share users, across the portfolio and follow-up logs."""
    exposures = _load_log(spark, data_dir).unionByName(
        _load_log(spark, data_dir, FOLLOWUP_EXPOSURES)
    )
    return overlap.compute_interaction_effects(
        cleaning.clean_users(exposures, EXPERIMENT_KEYS)
    )


PORTFOLIO_INTERACTION_EFFECTS_SQL = f"""
WITH {ALL_EXPERIMENTS_CTES},
shared AS (
    SELECT a.*, b.experiment_id AS other_experiment_id, b.experiment_group AS other_arm
    FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.experiment_id <> b.experiment_id),
{stats_ctes("shared", "experiment_id, other_experiment_id, other_arm")},
pairs AS (
    SELECT experiment_id, other_experiment_id, sum(users)::BIGINT AS shared_users,
           min(lift_pp) FILTER (other_arm = 'control') AS lift_in_control_pp,
           min(lift_pp) FILTER (other_arm = 'treatment') AS lift_in_treatment_pp,
           lift_in_treatment_pp - lift_in_control_pp AS interaction_pp,
           if(min(smaller_arm) >= 100, interaction_pp / 100 / nullif(sqrt(sum(v)), 0), NULL) AS z_stat
    FROM stats GROUP BY experiment_id, other_experiment_id HAVING shared_users >= 20)
SELECT *, coalesce(p_value * count(p_value) OVER () < 0.05, false) AS significant
FROM (SELECT *, {normal_tail("z_stat")} AS p_value FROM pairs)"""


def complier_page_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the new page's complier average causal effect per experiment, including users served the wrong page."""
    return compliance.complier_page_effect(
        _load_log(spark, data_dir), by=EXPERIMENT_KEYS
    )


COMPLIER_PAGE_EFFECT_SQL = """
WITH counted AS (
    SELECT experiment_id, (grp = 'treatment')::INT AS t, converted AS y, (landing_page = 'new_page')::INT AS s
    FROM experiment_log
    WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL AND converted IN (0, 1)
      AND grp IN ('control', 'treatment') AND landing_page IN ('old_page', 'new_page')
    QUALIFY count(DISTINCT grp) OVER (PARTITION BY experiment_id, user_id) = 1
        AND row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY ts NULLS LAST, y, s) = 1),
effects AS (
    SELECT experiment_id, count(*) FILTER (t = 0) AS n_control, count(*) FILTER (t = 1) AS n_treatment,
           count(*) FILTER (s <> t) AS wrong_page_users,
           100 * (avg(y) FILTER (t = 1) - avg(y) FILTER (t = 0)) AS assigned_lift_pp,
           avg(s) FILTER (t = 1) - avg(s) FILTER (t = 0) AS uptake_gap,
           if(uptake_gap > 0 AND least(n_control, n_treatment) >= 100, assigned_lift_pp / uptake_gap, NULL)
               AS page_effect_pp
    FROM counted GROUP BY experiment_id HAVING min(t) < max(t)),
arms AS (
    SELECT experiment_id, t, var_pop(y - s * page_effect_pp / 100) / count(*) AS variance
    FROM counted JOIN effects USING (experiment_id) GROUP BY ALL)
SELECT *, 100 / uptake_gap * (SELECT sqrt(sum(variance)) FROM arms WHERE experiment_id = e.experiment_id) AS se_pp
FROM effects e"""


def portfolio_probability_to_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per experiment the probability that treatment beats control by any margin, and by 1 percentage point."""
    return resampling.add_probability_to_beat(_load_arm_counts(spark, data_dir))


def portfolio_lift_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each experiment's lift towards the portfolio mean to correct for the winner's curse."""
    return portfolio.shrink_lifts(_load_arm_counts(spark, data_dir), EXPERIMENT_KEYS)
