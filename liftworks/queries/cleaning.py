"""Queries that clean the exposure log into per-user experiment results and report on the dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.definitions import CONTROL, TREATMENT
from liftworks.operators import cleaning, diagnostics, revisions
from liftworks.operators.staging import stage_experiment
from liftworks.plans.exports import export_arm_cohort
from liftworks.plans.incremental import merge_delivery
from liftworks.plans.models import (
    INT_EXPERIMENT,
    EXPERIMENT_RESULTS,
    STG_EXPERIMENT,
    STG_COUNTRIES,
    Models,
)
from liftworks.queries import shared_sql
from liftworks.queries.shared_sql import (
    ARM_COLUMNS,
    COMBINED_LOG_SUBQUERY,
    EXPERIMENT_CTES,
    IS_VALID_EXPOSURE,
    RESULT_COLUMNS,
    stats_ctes,
)
from liftworks.sources.catalog import INCREMENTAL_EXPOSURES
from liftworks.sources.readers import scan_parquet
from liftworks.sources.workspace import new_scratch_path

_LOG_COLUMNS = (
    "user_id, ts AS event_timestamp, experiment_group, landing_page, converted"
)


def _load_incremental_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_experiment(scan_parquet(spark, data_dir, INCREMENTAL_EXPOSURES))


def valid_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposures that have a user ID, an outcome, and a landing page matching the assigned arm."""
    return cleaning.filter_valid_assignments(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


VALID_ASSIGNMENTS_SQL = f"WITH {EXPERIMENT_CTES} SELECT {_LOG_COLUMNS} FROM valid"


def contaminated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with valid exposures in both arms, who must be excluded from the experiment."""
    return cleaning.find_contaminated_users(valid_assignments(spark, data_dir))


CONTAMINATED_USERS_SQL = f"""
WITH {EXPERIMENT_CTES},
arms AS (SELECT user_id, experiment_group, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM valid GROUP BY ALL)
SELECT user_id, c.n AS control_rows, t.n AS treatment_rows, least(c.lo, t.lo) AS first_ts,
       greatest(c.hi, t.hi) AS last_ts
FROM arms c JOIN arms t USING (user_id) WHERE c.experiment_group < t.experiment_group"""


def exclude_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid exposures of users who appear in only one arm."""
    valid_df = valid_assignments(spark, data_dir)
    return cleaning.exclude_contaminated(
        valid_df, cleaning.find_contaminated_users(valid_df)
    )


EXCLUDE_CONTAMINATED_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT {_LOG_COLUMNS} FROM valid v
WHERE NOT EXISTS (FROM valid o WHERE o.user_id = v.user_id AND o.experiment_group <> v.experiment_group)"""


def first_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest valid exposure, regardless of which arms they saw later."""
    return cleaning.get_first_exposure(valid_assignments(spark, data_dir))


FIRST_EXPOSURE_SQL = f"""
SELECT unnest(first(v ORDER BY event_timestamp NULLS LAST, converted, experiment_group))
FROM ({VALID_ASSIGNMENTS_SQL}) v GROUP BY v.user_id"""


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean users joined to their country, which is null if there is no match."""
    return Models.from_parquet(spark, data_dir)[INT_EXPERIMENT]


ATTACH_COUNTRY_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT * EXCLUDE (ts), (SELECT min(country) FROM countries c WHERE c.user_id = u.user_id AND country <> '') AS country
FROM clean u"""


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean user with their arm, landing page, outcome and country."""
    return Models.from_parquet(spark, data_dir)[EXPERIMENT_RESULTS]


EXPERIMENT_RESULTS_SQL = f"WITH {EXPERIMENT_CTES} SELECT {RESULT_COLUMNS} FROM results"


def arm_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean users in the control arm."""
    return cleaning.filter_arm_cohort(experiment_results(spark, data_dir), CONTROL)


ARM_COHORT_SQL = f"{EXPERIMENT_RESULTS_SQL} WHERE experiment_group = 'control'"


def arm_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean UK users in the treatment arm."""
    return export_arm_cohort(
        experiment_results(spark, data_dir),
        new_scratch_path(spark, "cohort"),
        TREATMENT,
        "UK",
    )


ARM_COHORT_EXPORT_SQL = (
    f"{EXPERIMENT_RESULTS_SQL} WHERE experiment_group = 'treatment' AND country = 'UK'"
)


def experiment_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user mart, merge the incremental batch into it, and return the persisted result."""
    models = Models.from_parquet(spark, data_dir)
    output_dir = new_scratch_path(spark, "experiment-mart")
    merge_delivery(models[STG_EXPERIMENT], models[STG_COUNTRIES], output_dir)
    return merge_delivery(
        _load_incremental_log(spark, data_dir), models[STG_COUNTRIES], output_dir
    )


EXPERIMENT_MART_MERGE_SQL = f"WITH {shared_sql.cleaning_ctes(COMBINED_LOG_SUBQUERY)} SELECT {RESULT_COLUMNS} FROM results"


def experiment_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user inserts, updates and deletes that the incremental batch would apply to the mart."""
    incremental_df = cleaning.filter_valid_assignments(
        _load_incremental_log(spark, data_dir)
    )
    return revisions.compute_mart_changes(
        valid_assignments(spark, data_dir), incremental_df
    )


EXPERIMENT_MART_CHANGES_SQL = f"""
WITH {EXPERIMENT_CTES}, {shared_sql.cleaning_ctes(COMBINED_LOG_SUBQUERY, suffix="_later")}
SELECT user_id,
       CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(o.experiment_group, n.experiment_group) AS experiment_group,
       o.converted AS old_converted, n.converted AS new_converted
FROM clean o FULL JOIN clean_later n USING (user_id)
WHERE o.converted IS DISTINCT FROM n.converted"""


def exposure_cleaning_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and conversions dropped by each cleaning rule, and those retained."""
    return diagnostics.cleaning_waterfall(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


EXPOSURE_CLEANING_WATERFALL_SQL = f"""
WITH {EXPERIMENT_CTES},
judged AS (
    SELECT user_id, converted, if(user_id IS NOT NULL AND converted IN (0, 1), 2, 1) AS fate_order
    FROM ab_data WHERE {IS_VALID_EXPOSURE} IS NOT TRUE
    UNION ALL
    SELECT user_id, converted,
           CASE WHEN count(DISTINCT experiment_group) OVER (PARTITION BY user_id) = 2 THEN 3
                WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, converted) > 1 THEN 4 ELSE 5 END
    FROM valid)
SELECT fate_order, fate, count(judged.fate_order) AS row_count, count(DISTINCT user_id) AS users,
       count(*) FILTER (converted = 1) AS conversions
FROM (VALUES (1, 'unusable'), (2, 'mismatched'), (3, 'contaminated'), (4, 'repeat'), (5, 'kept')) f(fate_order, fate)
LEFT JOIN judged USING (fate_order) GROUP BY ALL"""


def assignment_mismatch_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily landing page mismatch rate for each arm."""
    return diagnostics.mismatch_by_day(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


ASSIGNMENT_MISMATCH_BY_DAY_SQL = """
SELECT ts::DATE AS exposure_date, grp AS experiment_group, count(*) AS exposures,
       count(*) FILTER (landing_page = own) AS own_page_rows, count(*) FILTER (landing_page = other) AS swapped_rows,
       count(*) FILTER ((landing_page IN (own, other)) IS NOT TRUE) AS other_rows,
       100 * avg((landing_page IS DISTINCT FROM own)::INT) AS mismatch_pct
FROM ab_data
JOIN (VALUES ('control', 'old_page', 'new_page'), ('treatment', 'new_page', 'old_page')) p(grp, own, other) USING (grp)
WHERE ts IS NOT NULL GROUP BY ALL"""


def cleaning_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the experiment result under four policies for handling cross-arm users and repeat visits."""
    return diagnostics.cleaning_rule_sensitivity(valid_assignments(spark, data_dir))


CLEANING_RULE_SENSITIVITY_SQL = f"""
WITH {EXPERIMENT_CTES},
units AS (
    SELECT unnest(['standard', 'first_touch', 'any_conversion', 'per_row']) AS policy,
           NULL AS experiment_group, NULL AS converted
    UNION ALL SELECT 'standard', experiment_group, converted FROM clean
    UNION ALL SELECT 'first_touch', experiment_group, converted FROM ({FIRST_EXPOSURE_SQL})
    UNION ALL SELECT 'any_conversion', experiment_group, max(converted) FROM valid SEMI JOIN clean USING (user_id)
              GROUP BY user_id, experiment_group
    UNION ALL SELECT 'per_row', experiment_group, converted FROM valid),
{stats_ctes("units", "policy")}
SELECT policy, {ARM_COLUMNS}, lift_pp, p_value FROM stats"""


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely bots and monitors: users with at least 20 exposures, and their peak count in any 60-minute window."""
    return diagnostics.find_heavy_users(
        Models.from_parquet(spark, data_dir)[STG_EXPERIMENT]
    )


HEAVY_USER_REPORT_SQL = """
SELECT user_id, count(*) AS exposures, 1e2 * count(*) / (SELECT count(user_id) FROM ab_data) AS share_pct,
       (count(DISTINCT grp) FILTER (grp IN ('control', 'treatment')))::INT AS arms_seen,
       count(*) FILTER (converted = 1) AS conversions, max(hour_rows) AS peak_hour_rows
FROM (SELECT *, count(ts) OVER (PARTITION BY user_id ORDER BY epoch_us(ts)
                                RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS hour_rows
      FROM ab_data WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING count(*) >= 20"""
