"""SQL expressions and common table expressions (CTEs) shared by the queries."""

from __future__ import annotations


def normal_tail(z: str) -> str:
    """Build SQL for the two-sided normal tail probability: a power series near 0, else Laplace's continued fraction."""
    x = f"(abs({z}) / sqrt(2))"
    series = f"list_reduce(range(60, 0, -1)::DOUBLE[], lambda acc, term: 1 + acc * 2 * {x} * {x} / (2 * term + 1), 1e0)"
    continued_fraction = f"list_reduce(range(200, 0, -1)::DOUBLE[], lambda acc, term: {x} + term / 2 / acc, {x})"
    gaussian = f"exp(-{x} * {x}) / sqrt(pi())"
    return f"(CASE WHEN {x} < 2 THEN 1 - 2 * {x} * {gaussian} * {series} ELSE {gaussian} / {continued_fraction} END)"


def pooled_z(x1: str, n1: str, x0: str, n0: str) -> str:
    """Build SQL for the pooled two-proportion z-statistic of `x1 / n1` vs. `x0 / n0`."""
    pooled_rate = f"(({x1} + {x0}) / nullif({n1} + {n0}, 0))"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / nullif({n1}, 0) + 1 / nullif({n0}, 0)))"
    return (
        f"(({x1} / nullif({n1}, 0) - {x0} / nullif({n0}, 0)) / nullif({std_error}, 0))"
    )


def round_half_even(value: str, decimals: int) -> str:
    """Build SQL that rounds to `decimals` places by rounding the scaled value half to even."""
    return f"(round_even(({value}) * 1e{decimals}, 0) / 1e{decimals})"


def mart_pct(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage with mart rounding (half up, two decimals)."""
    return f"(round(1e2 * ({numerator}) / nullif({denominator}, 0) * 100) / 100)"


def report_pct(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage with report rounding (half to even, two decimals)."""
    return round_half_even(f"({numerator}) / nullif({denominator}, 0) * 100", 2)


STEP_COUNTS = """
    count(*) AS home_users,
    count(*) FILTER (visited_search) AS search_users,
    count(*) FILTER (visited_payment) AS payment_users,
    count(*) FILTER (completed_purchase) AS confirmation_users"""

VISITOR_CTES = """
steps(step, step_order, transition) AS (
    VALUES ('Home Page', 1, NULL), ('Search Page', 2, 'Home → Search'),
           ('Payment Page', 3, 'Search → Payment'), ('Confirmation Page', 4, 'Payment → Confirm')),
profiles AS (
    SELECT * FROM (
        SELECT user_id, session_date, lower(nullif(device, '')) AS device, lower(nullif(sex, '')) AS gender
        FROM user_table)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY session_date NULLS LAST, device NULLS LAST, gender NULLS LAST) = 1),
journeys AS (
    SELECT h.user_id, p.session_date, p.device, p.gender, true AS visited_home,
           EXISTS (FROM search_page_table s WHERE s.user_id = h.user_id) AS visited_search,
           EXISTS (FROM payment_page_table s WHERE s.user_id = h.user_id) AS visited_payment,
           EXISTS (FROM payment_confirmation_table s WHERE s.user_id = h.user_id) AS completed_purchase
    FROM (SELECT DISTINCT user_id FROM home_page_table WHERE user_id IS NOT NULL) h
    LEFT JOIN profiles p USING (user_id)),
visitors AS (
    SELECT * REPLACE (coalesce(device, 'unknown') AS device, coalesce(gender, 'unknown') AS gender) FROM journeys),
segmented AS (
    SELECT 'All Users' AS segment_by, 'all' AS segment, * FROM visitors
    UNION ALL SELECT 'Device', device, * FROM visitors WHERE device <> 'unknown'
    UNION ALL SELECT 'Gender', gender, * FROM visitors WHERE gender <> 'unknown')"""


def step_metrics_ctes(journey_table: str, group_keys: str = "") -> str:
    """Build the `metrics` CTE, with one row per step and combination of the comma-separated `group_keys`."""
    select_prefix, partition_clause = (
        (f"{group_keys},", f"PARTITION BY {group_keys}") if group_keys else ("", "")
    )
    return f"""
metrics AS (
    SELECT {select_prefix} step, step_order::INT AS step_order, users,
           coalesce(lag(users) OVER w - users, 0) AS drop_off_count,
           if(step_order = 1, 0, {mart_pct("lag(users) OVER w - users", "lag(users) OVER w")}) AS drop_off_pct,
           if(step_order = 1, 100, {mart_pct("users", "first(users) OVER w")}) AS conversion_from_home_pct
    FROM (
        SELECT {select_prefix} unnest(['Home Page', 'Search Page', 'Payment Page', 'Confirmation Page']) AS step,
               unnest([1, 2, 3, 4]) AS step_order,
               unnest([home_users, search_users, payment_users, confirmation_users]) AS users
        FROM (SELECT {select_prefix} {STEP_COUNTS} FROM {journey_table} GROUP BY ALL))
    WINDOW w AS ({partition_clause} ORDER BY step_order))"""


IS_VALID_EXPOSURE = """(user_id IS NOT NULL AND converted IN (0, 1)
    AND landing_page = CASE grp WHEN 'control' THEN 'old_page' WHEN 'treatment' THEN 'new_page' END)"""


def cleaning_ctes(
    log_table: str = "ab_data", unit_keys: str = "user_id", suffix: str = ""
) -> str:
    """Build the CTEs that clean a raw exposure log: `valid`, `clean` (deduplicated) and `results` (adds country)."""
    return f"""
valid{suffix} AS (SELECT * RENAME (grp AS experiment_group) FROM {log_table} WHERE {IS_VALID_EXPOSURE}),
clean{suffix} AS (
    SELECT * FROM valid{suffix}
    QUALIFY count(DISTINCT experiment_group) OVER (PARTITION BY {unit_keys}) = 1
        AND row_number() OVER (PARTITION BY {unit_keys} ORDER BY ts NULLS LAST, converted) = 1),
results{suffix} AS (
    SELECT *, coalesce(
        (SELECT min(country) FROM countries c WHERE c.user_id = u.user_id AND country <> ''), 'Unknown') AS country
    FROM clean{suffix} u)"""


EXPERIMENT_CTES = cleaning_ctes()
PORTFOLIO_CTES = cleaning_ctes(
    "(FROM experiment_log WHERE experiment_id IS NOT NULL)", "experiment_id, user_id"
)
FOLLOWUP_CTES = cleaning_ctes(
    "(FROM followup_log WHERE experiment_id IS NOT NULL)", "experiment_id, user_id"
)
ALL_EXPERIMENTS_CTES = cleaning_ctes(
    "(FROM (FROM experiment_log UNION ALL FROM followup_log) WHERE experiment_id IS NOT NULL)",
    "experiment_id, user_id",
)
COMBINED_LOG_SUBQUERY = "(FROM ab_data UNION ALL FROM ab_data_delta)"

RESULT_COLUMNS = "user_id, experiment_group, landing_page, converted, country"
ARM_COLUMNS = "n_control, n_treatment, conv_control, conv_treatment"
TEST_DAYS = "if(count(ts) = 0, NULL, greatest((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000, 1))"


def stats_ctes(units_table: str = "clean", group_keys: str = "") -> str:
    """Build the `stats` CTE, with all A/B test statistics for `units_table` grouped by `group_keys`."""
    return f"""
stats AS (
    SELECT *, {normal_tail("z_stat")} AS p_value, {normal_tail("sqrt(chi2)")} AS srm_p,
           coalesce(p_value < 0.05, false) AS significant, coalesce(srm_p < 0.05, false) AS srm_flag,
           if(significant AND lift_pp > 0, 'GO', 'NO-GO') AS verdict
    FROM (
        SELECT *, n_control + n_treatment AS users, least(n_control, n_treatment) AS smaller_arm,
               conv_control / nullif(n_control, 0) AS r0, conv_treatment / nullif(n_treatment, 0) AS r1,
               (r1 - r0) * 100 AS lift_pp, (r1 - r0) / nullif(r0, 0) * 100 AS rel_lift_pct,
               r0 * (1 - r0) / n_control + r1 * (1 - r1) / n_treatment AS v,
               196 * sqrt(v) AS half_width_pp,
               lift_pp - half_width_pp AS ci_low_pp, lift_pp + half_width_pp AS ci_high_pp,
               CASE WHEN lift_pp >= 1 THEN 'meaningful' WHEN lift_pp <= -1 THEN 'harmful'
                    WHEN lift_pp IS NOT NULL THEN 'below_threshold' END AS practical,
               {pooled_z("conv_treatment", "n_treatment", "conv_control", "n_control")} AS z_stat,
               pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi2
        FROM (
            SELECT {f"{group_keys}," if group_keys else ""}
                   count(*) FILTER (experiment_group = 'control') AS n_control,
                   count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
                   count(*) FILTER (experiment_group = 'control' AND converted = 1) AS conv_control,
                   count(*) FILTER (experiment_group = 'treatment' AND converted = 1) AS conv_treatment
            FROM {units_table} GROUP BY ALL)))"""


IS_TESTED_COUNTRY = "country IN ('US', 'UK', 'CA') AND smaller_arm >= 100"
EFFECT_REPORT_COLUMNS = f"""n_control, n_treatment,
    {round_half_even("r0 * 100", 3)} AS cr_control_pct, {round_half_even("r1 * 100", 3)} AS cr_treatment_pct,
    {round_half_even("lift_pp", 3)} AS lift_pp, {round_half_even("p_value", 4)} AS p_value"""
