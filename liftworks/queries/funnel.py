"""Queries that analyse drop-off in the purchase funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators import funnel, journey, segments, trends
from liftworks.plans import reports
from liftworks.plans.incremental import load_daily_funnel
from liftworks.plans.marts import refresh_funnel_marts
from liftworks.plans.models import FUNNEL_SEGMENTS, INT_USER_JOURNEY, STG_USERS, Models
from liftworks.queries.shared_sql import (
    STEP_COUNTS,
    VISITOR_CTES,
    report_pct,
    step_metrics_ctes,
)
from liftworks.sources.tables import register_view
from liftworks.sources.workspace import new_scratch_path


def step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visitor with a flag for each funnel step."""
    return Models.from_parquet(spark, data_dir).step_flags()


STEP_FLAGS_SQL = (
    f"WITH {VISITOR_CTES} SELECT * EXCLUDE (session_date, device, gender) FROM journeys"
)


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's step flags, device and gender, and register them as the `int_user_journey` view."""
    return register_view(
        Models.from_parquet(spark, data_dir)[INT_USER_JOURNEY], INT_USER_JOURNEY
    )


USER_JOURNEY_SQL = f"WITH {VISITOR_CTES} SELECT * EXCLUDE (session_date) FROM journeys"


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the visitor count at each step."""
    return funnel.funnel_counts(step_flags(spark, data_dir))


FUNNEL_COUNTS_SQL = f"WITH {VISITOR_CTES} SELECT {STEP_COUNTS} FROM visitors"


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the visitor counts into one labelled row per step."""
    return funnel.unpivot_step_counts(funnel_counts(spark, data_dir))


FUNNEL_STEPS_SQL = f"WITH {VISITOR_CTES}, {step_metrics_ctes('visitors')} SELECT step, step_order, users FROM metrics"


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count, drop-off and cumulative conversion at each step."""
    return funnel.funnel_metrics(step_flags(spark, data_dir))


FUNNEL_METRICS_SQL = (
    f"WITH {VISITOR_CTES}, {step_metrics_ctes('visitors')} FROM metrics"
)


def dropoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step metrics sorted by step order, with display column names for reporting."""
    return funnel.dropoff_table(funnel_metrics(spark, data_dir))


DROPOFF_TABLE_SQL = f"""
SELECT step AS "Step", users AS "Users", drop_off_count AS "Drop-off Count",
       drop_off_pct AS "Drop-off % (from prev step)", conversion_from_home_pct AS "Cumulative % (from home)"
FROM ({FUNNEL_METRICS_SQL}) ORDER BY step_order"""


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop-off at each transition between consecutive steps."""
    return funnel.funnel_transitions(funnel_metrics(spark, data_dir))


FUNNEL_TRANSITIONS_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("visitors")}
SELECT transition, later.step_order, earlier.users AS entrants, later.drop_off_count AS users_lost, later.drop_off_pct
FROM metrics later JOIN steps USING (step_order) JOIN metrics earlier ON earlier.step_order = later.step_order - 1"""


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transition with the highest drop-off rate, overall and for each device and gender segment."""
    group_cols = ("segment_by", "segment")
    counts = segments.rollup_by_dimension(
        Models.from_parquet(spark, data_dir)[FUNNEL_SEGMENTS], with_everyone=True
    )
    return funnel.funnel_bottleneck(
        funnel.funnel_transitions(
            funnel.step_metrics(counts, by=group_cols), by=group_cols
        ),
        group_cols,
    )


FUNNEL_BOTTLENECK_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("segmented", "segment_by, segment")}
SELECT segment_by, segment, transition, drop_off_count AS users_lost,
       1e2 * drop_off_count / (users + drop_off_count) AS drop_off_pct
FROM metrics JOIN steps USING (step_order)
WHERE step_order > 1 AND users + drop_off_count > 0
QUALIFY row_number() OVER (
    PARTITION BY segment_by, segment ORDER BY drop_off_count / (users + drop_off_count) DESC, step_order) = 1"""


def funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics for each session date in a single job."""
    visitors = Models.from_parquet(spark, data_dir).visitors(dims=())
    return funnel.funnel_metrics(
        trends.drop_null_session_dates(visitors), by=["session_date"]
    )


FUNNEL_BY_DAY_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("visitors", "session_date")} FROM metrics WHERE session_date IS NOT NULL"""


def funnel_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the exact set of steps visited, to reveal skipped steps and entries that bypass the home page."""
    return funnel.path_patterns(
        journey.aggregate_step_flags(Models.from_parquet(spark, data_dir).steps())
    )


FUNNEL_PATH_PATTERNS_SQL = """
WITH ids AS (
    SELECT user_id FROM home_page_table UNION SELECT user_id FROM search_page_table
    UNION SELECT user_id FROM payment_page_table UNION SELECT user_id FROM payment_confirmation_table),
seen AS (
    SELECT EXISTS (FROM home_page_table s WHERE s.user_id = ids.user_id) AS in_home,
           EXISTS (FROM search_page_table s WHERE s.user_id = ids.user_id) AS in_search,
           EXISTS (FROM payment_page_table s WHERE s.user_id = ids.user_id) AS in_payment,
           EXISTS (FROM payment_confirmation_table s WHERE s.user_id = ids.user_id) AS in_confirmation
    FROM ids WHERE user_id IS NOT NULL)
SELECT *, 1e2 * users / (SELECT count(*) FROM seen) AS share_pct,
       concat(in_home::INT, in_search::INT, in_payment::INT, in_confirmation::INT)
           IN ('1000', '1100', '1110', '1111') AS is_regular
FROM (SELECT *, count(*) AS users FROM seen GROUP BY ALL)"""


def funnel_dropoff_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel marts, export the study tables built from them, and return all study metrics."""
    output_dir = new_scratch_path(spark, "funnel-study")
    refresh_funnel_marts(Models.from_parquet(spark, data_dir), output_dir)
    return reports.deliver(spark, reports.funnel_study(spark, output_dir), output_dir)[
        "funnel_findings"
    ]


FUNNEL_DROPOFF_STUDY_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("visitors")}
SELECT 'transition' AS topic, transition AS item, unnest(['users_lost', 'drop_off_pct']) AS metric,
       unnest([drop_off_count, drop_off_pct]) AS metric_value
FROM metrics JOIN steps USING (step_order) WHERE step_order > 1
UNION ALL
SELECT lower(segment_by), segment,
       unnest(['home_users', 'payment_reach_pct', 'purchase_rate_pct', 'payment_dropoff_pct']),
       unnest([home_users, {report_pct("payment_users", "home_users")},
               {report_pct("confirmation_users", "home_users")},
               {report_pct("payment_users - confirmation_users", "payment_users")}])
FROM (SELECT segment_by, segment, {STEP_COUNTS} FROM segmented WHERE segment_by <> 'All Users' GROUP BY ALL)"""


def funnel_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel marts, export the dashboard tables built from them, and return the funnel chart table."""
    output_dir = new_scratch_path(spark, "funnel-dashboard")
    refresh_funnel_marts(Models.from_parquet(spark, data_dir), output_dir)
    return reports.deliver(
        spark, reports.funnel_dashboard(spark, output_dir), output_dir
    )["funnel_chart"]


FUNNEL_DASHBOARD_FEED_SQL = f"""
WITH {VISITOR_CTES}, {step_metrics_ctes("segmented", "segment_by, segment")}
SELECT segment_by, segment, step, step_order, users FROM metrics WHERE segment_by <> 'All Users'
UNION ALL SELECT 'All Users', 'all', * FROM ({FUNNEL_STEPS_SQL})"""


def funnel_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per device after two overlapping incremental loads: to 15 March 2025, then from 1 March."""
    models = Models.from_parquet(spark, data_dir)
    output_path = new_scratch_path(spark, "daily-funnel")
    load_daily_funnel(
        models.steps(),
        models[STG_USERS],
        output_path,
        load_no=1,
        last_date=date(2025, 3, 15),
    )
    return load_daily_funnel(
        models.steps(),
        models[STG_USERS],
        output_path,
        load_no=2,
        first_date=date(2025, 3, 1),
    )


FUNNEL_DAILY_INCREMENTAL_SQL = f"""
WITH {VISITOR_CTES}
SELECT session_date, device, {STEP_COUNTS}, if(session_date < DATE '2025-03-01', 1, 2) AS load_no
FROM visitors WHERE session_date IS NOT NULL GROUP BY session_date, device"""
