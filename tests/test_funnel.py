"""Tests for the funnel operators on small, hand-computed examples."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL, Step, transition_label
from liftworks.operators import events, funnel, journey, segments, trends
from liftworks.operators.joins import JoinLimits
from liftworks.plans.models import FUNNEL_METRICS, FUNNEL_SEGMENTS, Models
from liftworks.queries.events import EVENT_ORDERED_FUNNEL_SQL
from liftworks.queries.payments import funnel_change_points
from liftworks.queries.shared_sql import VISITOR_CTES
from liftworks.sources.catalog import EVENTS
from liftworks.sources.readers import create_local_df, scan_parquet
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.made_up import SAMPLE_TABLES

COUNTS_SCHEMA = (
    "home_users long, search_users long, payment_users long, confirmation_users long"
)


def test_funnel_counts_skipped_steps_and_ignores_ids_absent_from_home(models_of):
    assert_rows_equal(
        models_of(SAMPLE_TABLES)[FUNNEL_METRICS],
        [
            ("Home Page", 1, 8, 0, 0.0, 100.0),
            ("Search Page", 2, 5, 3, 37.5, 62.5),
            ("Payment Page", 3, 4, 1, 20.0, 50.0),
            ("Confirmation Page", 4, 2, 2, 50.0, 25.0),
        ],
    )


def test_segments_normalize_case_and_label_missing_profiles(models_of):
    assert_rows_equal(
        models_of(SAMPLE_TABLES)[FUNNEL_SEGMENTS].drop(
            "search_rate_pct", "payment_rate_pct", "purchase_rate_pct"
        ),
        [
            ("desktop", "female", 1, 1, 0, 0, None),
            ("desktop", "male", 2, 2, 2, 1, 50.0),
            ("mobile", "female", 2, 1, 1, 0, 100.0),
            ("mobile", "male", 1, 0, 0, 0, None),
            ("unknown", "unknown", 2, 1, 1, 1, 0.0),
        ],
    )


def test_rollups_recompute_rates_from_summed_counts(models_of):
    segments_df = models_of(SAMPLE_TABLES)[FUNNEL_SEGMENTS]
    assert_rows_equal(
        segments.rollup_device(segments_df),
        [
            ("desktop", 3, 3, 2, 1, 66.67, 33.33, 50.0),
            ("mobile", 3, 1, 1, 0, 33.33, 0.0, 100.0),
        ],
    )
    assert segments.rollup_selected(segments_df, "device", []).isEmpty()
    assert_rows_equal(
        segments.dropoff_matrix(segments_df),
        [("desktop", None, 50.0, None), ("mobile", 100.0, None, None)],
    )


def test_reports_are_sorted_in_display_order(spark, odd_dir):
    models = Models.from_parquet(spark, odd_dir)
    dropoff_df = funnel.dropoff_table(models[FUNNEL_METRICS].repartition(3))
    assert [row["Step"] for row in dropoff_df.collect()] == [
        step.label for step in FUNNEL
    ]
    devices = [
        row.device
        for row in segments.get_segment_values(
            models[FUNNEL_SEGMENTS], "device"
        ).collect()
    ]
    assert devices == sorted(devices) and "unknown" not in devices


def test_segment_counts_and_dropoffs_reconcile_with_funnel_totals(spark, odd_dir):
    models = Models.from_parquet(spark, odd_dir)
    steps = models[FUNNEL_METRICS].collect()
    assert_rows_equal(
        funnel.sum_step_counts(models[FUNNEL_SEGMENTS]),
        [[step.users for step in steps]],
    )
    assert (
        sum(step.drop_off_count for step in steps) == steps[0].users - steps[-1].users
    )


def test_dropoff_can_be_negative(spark):
    metrics_df = funnel.step_metrics(
        create_local_df(spark, [(10, 2, 5, 0)], COUNTS_SCHEMA)
    )
    assert_rows_equal(
        metrics_df.filter("step_order = 3").select("drop_off_count", "drop_off_pct"),
        [(-3, -150.0)],
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((8, 4, 2, 1), [("Home → Search", 4, 50.0)]),
        (
            (100_000, 50_001, 25_000, 20_000),
            [("Search → Payment", 25_001, 100 * 25_001 / 50_001)],
        ),
        ((0, 0, 0, 0), []),
    ],
)
def test_bottleneck_uses_unrounded_rates_and_breaks_ties_by_step_order(
    spark, counts, expected
):
    transitions_df = funnel.funnel_transitions(
        funnel.step_metrics(create_local_df(spark, [counts], COUNTS_SCHEMA))
    )
    assert_rows_equal(funnel.funnel_bottleneck(transitions_df), expected)


def test_deduplicate_profiles_keeps_earliest_with_nulls_last(spark):
    day = date(2025, 1, 1)
    rows = [
        (1, None, "a", "a"),
        (1, day, None, "a"),
        (1, day, "z", None),
        (1, day, "z", "y"),
        (None, day, "a", "a"),
    ]
    users_df = create_local_df(
        spark, rows, "user_id long, signup_date date, device string, gender string"
    )
    assert_rows_equal(journey.deduplicate_profiles(users_df), [(1, day, "z", "y")])


def test_funnel_supports_custom_steps_and_grouping_keys(spark):
    steps = (
        Step("ad", "Advert", "Ad", "saw_ad"),
        Step("trial", "Free Trial", "Trial", "began_trial"),
    )
    step_rows = ([("a", 1), ("a", 2), ("b", 1)], [("a", 1), ("b", 2)])
    step_dfs = {
        step: create_local_df(spark, rows, "shop string, user_id long")
        for step, rows in zip(steps, step_rows, strict=True)
    }
    metrics_df = funnel.funnel_metrics(
        journey.step_flags(step_dfs, by=["shop"]), steps, by=["shop"]
    )
    assert_rows_equal(
        funnel.funnel_transitions(metrics_df, steps, by=["shop"]),
        [("a", "Ad → Trial", 2, 2, 1, 50.0), ("b", "Ad → Trial", 2, 1, 1, 100.0)],
    )


def test_decomposition_sums_to_the_change_in_purchase_rate(spark, odd_dir):
    visitors_df = Models.from_parquet(spark, odd_dir).visitors()
    monthly_df = visitors_df.groupBy(F.trunc("session_date", "month")).agg(
        F.avg(F.col("completed_purchase").cast("int"))
    )
    rate_by_month = dict(monthly_df.collect())
    total_effect_df = (
        trends.decompose_purchase_rate(visitors_df)
        .groupBy("month_start")
        .agg(F.sum(F.expr("mix_pp + rate_pp")))
    )
    # February has no visitors, so neither February nor March has a month-over-month comparison.
    month_pairs = [
        (date(2024, 12, 1), date(2025, 1, 1)),
        (date(2025, 3, 1), date(2025, 4, 1)),
    ]
    assert_rows_equal(
        total_effect_df,
        [
            (month, 100 * (rate_by_month[month] - rate_by_month[prev_month]))
            for prev_month, month in month_pairs
        ],
    )


def _log_likelihood(days):
    trials = sum(day[1] for day in days)
    successes = sum(day[2] for day in days)
    return sum(
        count * math.log(count / trials)
        for count in (successes, trials - successes)
        if count
    )


def _segment_by_changepoints(days):
    gains = [
        _log_likelihood(days[:i]) + _log_likelihood(days[i:]) - _log_likelihood(days)
        for i in range(1, len(days))
    ]
    if not gains or max(gains) <= 10:
        return [days]
    split_index = gains.index(max(gains)) + 1
    return _segment_by_changepoints(days[:split_index]) + _segment_by_changepoints(
        days[split_index:]
    )


def test_change_points_match_a_brute_force_search(spark, data_dir):
    expected = []
    for from_step, to_step in pairwise(FUNNEL):
        series_by_device = defaultdict(list)
        daily_sql = f"""
            WITH {VISITOR_CTES} SELECT device, session_date, count(*), count(*) FILTER ({to_step.flag}) FROM visitors
            WHERE {from_step.flag} AND device IN ('desktop', 'mobile') AND session_date IS NOT NULL
            GROUP BY ALL ORDER BY ALL"""
        for device, *day in run_sql(daily_sql, data_dir).fetchall():
            series_by_device[device].append(day)
        for device, days in series_by_device.items():
            for segment in _segment_by_changepoints(days):
                dates, entrants, conversions = zip(*segment, strict=True)
                totals = (
                    sum(entrants),
                    sum(conversions),
                    100 * sum(conversions) / sum(entrants),
                )
                expected.append(
                    (
                        device,
                        transition_label(from_step, to_step),
                        dates[0],
                        dates[-1],
                        *totals,
                    )
                )
    assert_rows_equal(funnel_change_points(spark, data_dir), expected)


def test_ordered_funnel_requires_strict_order_and_has_inclusive_deadline(spark):
    start = datetime(2025, 3, 8, 12)
    deadline = start + timedelta(hours=72)
    event_rows = [
        (1, start, "view"),
        (1, start, "click"),
        (1, deadline, "click"),
        (2, start, "view"),
        (2, deadline + timedelta(microseconds=1), "click"),
        (2, start + timedelta(hours=1), "signup"),
    ]
    assert_rows_equal(
        events.ordered_funnel(create_local_df(spark, event_rows, EVENTS.schema)).drop(
            "entry_date", "step_order"
        ),
        [
            ("view", 2, 0.0),
            ("click", 1, 72 * 3600.0),
            ("signup", 0, None),
            ("purchase", 0, None),
        ],
    )


def test_ordered_funnel_matches_sql_when_hot_keys_are_salted(spark, odd_dir):
    limits = JoinLimits(rows_per_salt=5, hot_keys=20)
    salted_df = events.ordered_funnel(
        scan_parquet(spark, odd_dir, EVENTS), limits=limits
    )
    assert_matches_sql(salted_df, EVENT_ORDERED_FUNNEL_SQL, odd_dir)
