"""Funnel queries over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators import events, funnel
from liftworks.queries.shared_sql import step_metrics_ctes
from liftworks.sources.catalog import EVENTS
from liftworks.sources.readers import scan_parquet


def event_day_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-step funnel at user-day grain, ignoring event order."""
    return funnel.funnel_metrics(
        events.user_day_journey(scan_parquet(spark, data_dir, EVENTS))
    )


EVENT_DAY_FUNNEL_SQL = f"""
WITH units AS (
    SELECT list_has_any(types, ['view', 'click']) AS visited_search, list_has_any(types, ['signup']) AS visited_payment,
           list_has_all(types, ['signup', 'purchase']) AS completed_purchase
    FROM (SELECT list(event_type) AS types FROM events
          WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts::DATE)),
{step_metrics_ctes("units")}
FROM metrics"""


def event_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strictly ordered funnel (view, click, signup, purchase) within a 72-hour window, per entry date."""
    return events.ordered_funnel(scan_parquet(spark, data_dir, EVENTS))


def _next_event_sql(event_type: str, prev_ts_column: str) -> str:
    return f"""(SELECT min(ts) FROM events e WHERE e.user_id = p.user_id AND event_type = '{event_type}'
                AND ts > p.{prev_ts_column} AND ts <= p.viewed + INTERVAL 72 HOUR)"""


EVENT_ORDERED_FUNNEL_SQL = f"""
WITH entries AS (
    SELECT user_id, ts::DATE AS entry_date, min(ts) AS viewed FROM events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
clicks AS (SELECT *, {_next_event_sql("click", "viewed")} AS clicked FROM entries p),
signups AS (SELECT *, {_next_event_sql("signup", "clicked")} AS signed_up FROM clicks p),
paths AS (SELECT *, {_next_event_sql("purchase", "signed_up")} AS purchased FROM signups p)
SELECT entry_date, step_order, step, count(reached) AS users,
       avg((epoch_us(reached) - epoch_us(viewed)) / 1e6) AS mean_seconds
FROM (SELECT entry_date, viewed, unnest([1, 2, 3, 4]) AS step_order,
             unnest(['view', 'click', 'signup', 'purchase']) AS step,
             unnest([viewed, clicked, signed_up, purchased]) AS reached
      FROM paths)
GROUP BY ALL"""
