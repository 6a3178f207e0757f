"""Test queries against hand-calculated results on small tables. All user data is synthetic."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from liftworks.definitions import CONTROL, EXPECTED_PAGES, TREATMENT
from liftworks.queries import all_queries
from liftworks.sources import catalog
from tests.compare import assert_rows_equal
from tests.made_up import SAMPLE_TABLES, write_tables

MONDAY = datetime(2025, 3, 3, 23)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
START_DATE = MONDAY.date()
STEPS = ("Home Page", "Search Page", "Payment Page", "Confirmation Page")


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda query_name, tables: all_queries()[query_name](
        spark, write_tables(tmp_path_factory.mktemp(query_name), tables)
    )


def two_sided_p_value(z):
    return math.erfc(abs(z) / math.sqrt(2))


def payers(*segments):
    """Build funnel tables from `(device, sex, date, num_completers, num_payers)` tuples."""
    tables, user_ids = defaultdict(list), count()
    for device, sex, day, num_completers, num_payers in segments:
        for i, user_id in zip(range(num_payers), user_ids, strict=False):
            tables[catalog.PROFILES].append((user_id, day, device, sex))
            for source in list(catalog.STEP_SOURCES.values())[
                : 4 if i < num_completers else 3
            ]:
                tables[source].append((user_id, "page"))
    return tables


def make_exposure(user_id, ts, arm, converted=0):
    return user_id, ts, arm, EXPECTED_PAGES[arm], converted


def make_arm_exposures(users, arm, num_conversions, ts=MONDAY):
    return [
        make_exposure(user_id, ts, arm, int(i < num_conversions))
        for i, user_id in enumerate(users)
    ]


def with_experiment_id(experiment_id, rows):
    return [(experiment_id, *row) for row in rows]


def test_device_gap(run):
    device_counts = (("Desktop", 20, 100), ("Mobile", 20, 50), ("Tablet", 0, 9))
    tables = payers(
        *((device, "Male", START_DATE, *counts) for device, *counts in device_counts)
    )
    half_width = 196 * math.sqrt(0.16 / 100 + 0.24 / 50)
    z = 0.2 / math.sqrt(11 / 15 * 4 / 15 * 0.03)
    expected = (
        100,
        80,
        50,
        30,
        20.0,
        20 - half_width,
        20 + half_width,
        z,
        two_sided_p_value(z),
    )
    assert_rows_equal(run("device_gap_test", tables), [expected])


def test_mantel_haenszel_on_kidney_stone_data(run):
    """Stratification reverses the odds ratio in Charig et al. (1986), the textbook case of Simpson's paradox."""
    tables = payers(
        ("Desktop", "Female", START_DATE, 81, 87),
        ("Desktop", "Male", START_DATE, 234, 270),
        ("Mobile", "Female", START_DATE, 192, 263),
        ("Mobile", "Male", START_DATE, 55, 80),
    )
    assert_rows_equal(
        run("gender_effect_within_device", tables),
        [(700, 0.7483, 1.4468, 2.4339, 0.1187)],
        tolerance=5e-4,
    )


def test_alert_baseline_uses_inclusive_14_day_lookback(run):
    daily_segments = [
        ("Mobile", "Male", START_DATE + n * DAY, num_completers, 100)
        for n, num_completers in ((0, 90), (1, 50), (15, 30))
    ]
    assert_rows_equal(
        run("payment_dropoff_alerts", payers(*daily_segments)).drop(
            "device", "payers", "completers"
        ),
        [
            (START_DATE, None, None, False),
            (START_DATE + DAY, 0.9, -0.4 / 0.03, True),
            (START_DATE + 15 * DAY, 0.5, -4.0, True),
        ],
    )


def test_followup_sample_size(run):
    tables = payers(
        ("Desktop", "Male", START_DATE, 10, 100),
        ("Mobile", "Male", START_DATE + DAY, 4, 4),
    )
    # 2.8016 ** 2 = 7.84896; multiplying by 0.1879 / 0.0001 gives 14748.2, and by 0.1956 / 0.0004 gives 3838.1.
    expected_desktop = [
        ("desktop", 1, 100, 0.1, 14749, 589.96),
        ("desktop", 2, 100, 0.1, 3839, 153.56),
    ]
    expected_mobile = [("mobile", lift, 4, 1.0, None, None) for lift in (1, 2)]
    assert_rows_equal(
        run("followup_sample_size", tables), expected_desktop + expected_mobile
    )


def test_segment_gap_and_opportunity(run):
    tables = payers(
        ("Desktop", "Male", START_DATE, 1, 30),
        ("Mobile", "Female", START_DATE, 2, 10),
        (None, None, START_DATE, 5, 5),
    )
    high_dropoff = (30, 75.0, 96.67, 16.67)
    low_dropoff = (10, 25.0, 80.0, 0.0)
    assert_rows_equal(
        run("segment_gap", tables),
        [("Device", "desktop", *high_dropoff), ("Device", "mobile", *low_dropoff)]
        + [("Gender", "male", *high_dropoff), ("Gender", "female", *low_dropoff)],
    )
    expected = [
        ("desktop", 30, 0.75, 310_500.0, 6210.0),
        ("mobile", 10, 0.25, 103_500.0, 2070.0),
    ]
    assert_rows_equal(run("opportunity_size", tables), expected)


def test_segment_rollups_in_long_format(run):
    metric_names = ("payment_reach_pct", "purchase_rate_pct", "payment_dropoff_pct")
    rates_by_gender = {"female": (33.33, 0.0, 100.0), "male": (66.67, 33.33, 50.0)}
    expected = [
        (gender, *pair)
        for gender, rates in rates_by_gender.items()
        for pair in zip(metric_names, rates, strict=True)
    ]
    assert_rows_equal(run("segment_metrics_long", SAMPLE_TABLES), expected)
    counts_by_device = {"desktop": (3, 3, 2, 1), "mobile": (3, 1, 1, 0)}
    expected = [
        (device, STEPS[n], n + 1, step_counts[n])
        for device, step_counts in counts_by_device.items()
        for n in range(4)
    ]
    assert_rows_equal(run("segment_steps_long", SAMPLE_TABLES), expected)


def test_segment_report_is_sorted_by_device_and_gender(run):
    segments = [
        (device, gender)
        for device in ("desktop", "mobile")
        for gender in ("female", "male")
    ]
    assert [row[:2] for row in run("ordered_report", SAMPLE_TABLES).collect()] == [
        *segments,
        ("unknown", "unknown"),
    ]


def test_purchase_after_midnight_counts_toward_next_user_day(run):
    events = [
        (1, MONDAY, "signup"),
        (1, MONDAY + timedelta(hours=1), "purchase"),
        (None, MONDAY, "view"),
    ]
    events += [
        (2, MONDAY, event_type)
        for event_type in ("purchase", "signup", "click", "click")
    ] + [(3, MONDAY, "View")]
    step_metrics = [
        (4, 0, 0.0, 100.0),
        (1, 3, 75.0, 25.0),
        (2, -1, -100.0, 50.0),
        (1, 1, 50.0, 25.0),
    ]
    assert_rows_equal(
        run("event_day_funnel", {catalog.EVENTS: events}),
        [(STEPS[n], n + 1, *step_metrics[n]) for n in range(4)],
    )


def test_path_patterns(run):
    paths = {"1000": (2, True), "1100": (2, True), "1110": (1, True), "1111": (2, True)}
    paths |= {"1010": (1, False), "0100": (1, False)}
    expected = [
        (*(bit == "1" for bit in path), n, 100 * n / 9, is_sequential)
        for path, (n, is_sequential) in paths.items()
    ]
    assert_rows_equal(run("funnel_path_patterns", SAMPLE_TABLES), expected)


def test_key_coverage(run):
    expected = [
        ("search_page_table", "home_page_table", 6, 1),
        ("payment_page_table", "search_page_table", 4, 1),
        ("payment_confirmation_table", "payment_page_table", 2, 0),
        ("home_page_table", "user_table", 8, 2),
        ("user_table", "home_page_table", 7, 1),
        ("ab_data", "countries", 7, 3),
        ("countries", "ab_data", 4, 0),
    ]
    assert_rows_equal(
        run("key_coverage_audit", SAMPLE_TABLES),
        [(*row, 100 * row[3] / row[2]) for row in expected],
    )


def test_delivery_audit(run):
    csv_text = '﻿"uid",country,note\r\n\r\n1,US,x\n2,UK,y'
    files = [
        (5, "countries", csv_text),
        (3, "countries", csv_text),
        (4, "other", csv_text),
        (6, "countries", ""),
    ]
    expected = [
        (3, "countries", "user_id", "note,uid", 2, None),
        (4, "other", "page,user_id", "country,note,uid", 2, None),
        (5, "countries", "user_id", "note,uid", 2, 3),
        (6, "countries", "country,user_id", "", 0, None),
    ]
    assert_rows_equal(run("csv_delivery_audit", {catalog.CSV_FILES: files}), expected)


def test_cleaning_rule_sensitivity(run):
    expected = [
        ("standard", 2, 2, 1, 1, 0.0, 1.0),
        (
            "first_touch",
            3,
            2,
            1,
            1,
            100 / 6,
            two_sided_p_value(1 / 6 / math.sqrt(0.24 * 5 / 6)),
        ),
        (
            "any_conversion",
            2,
            2,
            1,
            2,
            50.0,
            two_sided_p_value(0.5 / math.sqrt(3 / 16)),
        ),
        ("per_row", 3, 4, 1, 3, 500 / 12, two_sided_p_value(5 / 12 / math.sqrt(1 / 7))),
    ]
    assert_rows_equal(run("cleaning_rule_sensitivity", SAMPLE_TABLES), expected)


def test_assignment_mismatch(run):
    exposures = [
        (None, MONDAY, CONTROL, page, None)
        for page in ("old_page", "old_page", "new_page", "Old_page", None)
    ]
    exposures += [
        make_exposure(1, MONDAY + DAY, TREATMENT),
        make_exposure(1, None, TREATMENT),
        (2, MONDAY, "holdout", "old_page", 0),
    ]
    expected = [
        (START_DATE, CONTROL, 5, 2, 1, 2, 60.0),
        (START_DATE + DAY, TREATMENT, 1, 1, 0, 0, 0.0),
    ]
    assert_rows_equal(
        run("assignment_mismatch_by_day", {catalog.EXPOSURES: exposures}), expected
    )


def test_mart_changes(run):
    early_ts = datetime(2023, 1, 1)
    late_ts = datetime(2025, 1, 1)
    incremental_rows = [
        make_exposure(1, early_ts, CONTROL, 1),
        make_exposure(2, late_ts, CONTROL),
    ]
    incremental_rows += [
        make_exposure(3, late_ts, TREATMENT, 1),
        make_exposure(4, early_ts, CONTROL),
    ]
    incremental_rows += [
        make_exposure(5, late_ts, TREATMENT, 1),
        SAMPLE_TABLES[catalog.EXPOSURES][-2],
    ]
    expected = [
        (1, "update", CONTROL, 0, 1),
        (2, "delete", TREATMENT, 1, None),
        (3, "insert", TREATMENT, None, 1),
    ]
    assert_rows_equal(
        run(
            "experiment_mart_changes",
            {**SAMPLE_TABLES, catalog.INCREMENTAL_EXPOSURES: incremental_rows},
        ),
        expected,
    )


def test_daily_readout_excludes_users_from_crossover_date(run):
    exposures = make_arm_exposures(range(4), CONTROL, 0) + make_arm_exposures(
        range(4, 8), TREATMENT, 4, MONDAY + DAY
    )
    exposures += make_arm_exposures(range(4), TREATMENT, 0, MONDAY + 3 * DAY)
    expected = [
        (START_DATE, 4, 0, 0, 0, None, None, None, "NO-GO"),
        (
            START_DATE + DAY,
            4,
            4,
            0,
            4,
            100.0,
            math.sqrt(8),
            two_sided_p_value(math.sqrt(8)),
            "GO",
        ),
        (START_DATE + 3 * DAY, 0, 4, 0, 4, None, None, None, "NO-GO"),
    ]
    assert_rows_equal(
        run("readout_as_of_each_day", {catalog.EXPOSURES: exposures}), expected
    )


def test_exposure_week_ends_168_hours_after_earliest_raw_row(run):
    exposures = [
        (None, MONDAY, None, None, None),
        make_exposure(9, MONDAY + 7 * DAY, CONTROL),
    ]
    exposures += make_arm_exposures(
        (1, 2), CONTROL, 1, MONDAY + DAY
    ) + make_arm_exposures((3, 4), TREATMENT, 2, MONDAY + 7 * DAY - TICK)
    half_width = 196 * math.sqrt(0.125)
    expected = [
        (1, 2, 2, 1, 2, 50.0, 50 - half_width, 50 + half_width),
        (2, 1, 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(
        run("lift_by_exposure_week", {catalog.EXPOSURES: exposures}), expected
    )


def test_sample_ratio_mismatch_by_country_and_day(run):
    exposures = (
        make_arm_exposures(range(9), CONTROL, 0)
        + make_arm_exposures((9, 20), TREATMENT, 0)
        + [make_exposure(21, None, CONTROL)]
    )
    tables = {
        catalog.EXPOSURES: exposures,
        catalog.USER_COUNTRIES: [(user_id, "MX") for user_id in range(10)],
    }
    expected = [
        ("MX", START_DATE, 9, 1, 6.4, two_sided_p_value(6.4**0.5), True),
        ("Unknown", START_DATE, 0, 1, 1.0, two_sided_p_value(1), False),
    ]
    assert_rows_equal(run("srm_by_country_day", tables), expected)


def test_retention_windows_use_inclusive_calendar_days(run):
    gaps = [
        timedelta(hours=1) - TICK,
        timedelta(hours=1),
        2 * DAY,
        7 * DAY,
        8 * DAY,
        30 * DAY,
        31 * DAY,
        timedelta(0),
    ]
    exposures = [
        make_exposure(user_id, ts, CONTROL)
        for user_id, gap in enumerate(gaps)
        for ts in (MONDAY, MONDAY + gap)
    ]
    expected = [
        (CONTROL, 1, 8, 1, 12.5),
        (CONTROL, 7, 8, 3, 37.5),
        (CONTROL, 30, 8, 5, 62.5),
    ]
    assert_rows_equal(run("retention_by_arm", {catalog.EXPOSURES: exposures}), expected)


def test_sequential_p_value_requires_100_users_per_arm_and_never_increases(run):
    exposures = make_arm_exposures(range(100), CONTROL, 10) + make_arm_exposures(
        range(100, 199), TREATMENT, 90
    )
    exposures += make_arm_exposures(
        [199], TREATMENT, 0, MONDAY + DAY
    ) + make_arm_exposures(range(200, 900), TREATMENT, 0, MONDAY + 2 * DAY)
    p_value = math.sqrt(19 / 18) * math.exp(-1e-4 * 0.64 / (2 * 0.0018 * 0.0019))
    daily_results = [(99, 1.0, False), (100, p_value, True), (800, p_value, True)]
    expected = [
        (7, START_DATE + day_offset * DAY, 100, *result)
        for day_offset, result in enumerate(daily_results)
    ]
    assert_rows_equal(
        run(
            "portfolio_sequential_test",
            {catalog.PORTFOLIO_EXPOSURES: with_experiment_id(7, exposures)},
        ),
        expected,
    )


def test_country_effect_is_not_significant_after_multiple_testing_correction(run):
    exposures = make_arm_exposures(range(100), CONTROL, 42) + make_arm_exposures(
        range(100, 200), TREATMENT, 58
    )
    tables = {
        catalog.PORTFOLIO_EXPOSURES: with_experiment_id(1, exposures)
        + with_experiment_id(2, exposures[1:]),
        catalog.USER_COUNTRIES: [(user_id, "UK") for user_id in range(200)],
    }
    # z = 0.16 / sqrt(0.005) = 2.263.
    assert_rows_equal(
        run("portfolio_country_effects", tables),
        [(1, "UK", 100, 100, 16.0, 0.0237, True, False)],
    )


def test_injected_interaction_is_detected_only_for_affected_experiment(run):
    followup_rows, portfolio_rows = [], []
    cells = (
        (CONTROL, CONTROL, 20),
        (TREATMENT, CONTROL, 20),
        (CONTROL, TREATMENT, 20),
        (TREATMENT, TREATMENT, 60),
    )
    for i, (followup_arm, portfolio_arm, num_conversions) in enumerate(cells):
        users = range(100 * i, 100 * i + 100)
        followup_rows += with_experiment_id(
            9, make_arm_exposures(users, followup_arm, num_conversions)
        )
        portfolio_rows += with_experiment_id(
            3, make_arm_exposures(users, portfolio_arm, 50)
        )
    z = 0.4 / math.sqrt((3 * 0.16 + 0.24) / 100)
    assert_rows_equal(
        run(
            "portfolio_interaction_effects",
            {
                catalog.FOLLOWUP_EXPOSURES: followup_rows,
                catalog.PORTFOLIO_EXPOSURES: portfolio_rows,
            },
        ),
        [
            (9, 3, 400, 0.0, 40.0, 40.0, z, two_sided_p_value(z), True),
            (3, 9, 400, 0.0, 0.0, 0.0, 0.0, 1.0, False),
        ],
    )


def test_kaplan_meier_handles_censoring_and_day_boundaries(run):
    exposures = [make_exposure(user_id, MONDAY, CONTROL) for user_id in range(4)] + [
        make_exposure(4, MONDAY + 4 * DAY, CONTROL)
    ]
    exposures += [
        make_exposure(user_id, ts, CONTROL, 1)
        for user_id, ts in enumerate((MONDAY + DAY - TICK, MONDAY + 2 * DAY, None))
    ]
    exposures += [
        make_exposure(9, MONDAY, TREATMENT, 1),
        (None, MONDAY + 5 * DAY, None, None, None),
    ]
    day0_estimate = (20.0, 80 * math.sqrt(1 / 20))
    day2_estimate = (700 / 15, 800 / 15 * math.sqrt(1 / 20 + 1 / 6))
    control_rows = [
        (0, 5, 1, 0, *day0_estimate),
        (1, 4, 0, 1, *day0_estimate),
        (2, 3, 1, 0, *day2_estimate),
        (5, 2, 0, 2, *day2_estimate),
    ]
    expected = [
        *((CONTROL, *row) for row in control_rows),
        (TREATMENT, 0, 1, 1, 0, 100.0, None),
    ]
    assert_rows_equal(
        run("time_to_conversion", {catalog.EXPOSURES: exposures}), expected
    )


def test_complier_effect_is_twice_the_lift_at_50_percent_compliance(run):
    noncompliers = [
        (user_id, MONDAY, TREATMENT, "old_page", int(user_id < 155))
        for user_id in range(150, 200)
    ]
    exposures = (
        make_arm_exposures(range(100), CONTROL, 10)
        + make_arm_exposures(range(100, 150), TREATMENT, 15)
        + noncompliers
    )
    exposures.append((99, MONDAY - DAY, "holdout", "new_page", 1))
    # After subtracting the 0.2 page effect, compliers and noncompliers both have mean 0.1, with variances 0.21 and 0.09.
    expected = (1, 100, 100, 50, 10.0, 0.5, 20.0, 200 * math.sqrt((0.09 + 0.15) / 100))
    assert_rows_equal(
        run(
            "complier_page_effect",
            {catalog.PORTFOLIO_EXPOSURES: with_experiment_id(1, exposures)},
        ),
        [expected],
    )


def test_adjusted_lift_is_zero_when_history_perfectly_predicts_conversion(run):
    exposures = make_arm_exposures(range(100), CONTROL, 10) + make_arm_exposures(
        range(100, 200), TREATMENT, 30
    )
    history = [
        (user_id, START_DATE - DAY) for user_id, *_, converted in exposures if converted
    ] * 2
    history += [
        (50, START_DATE),
        (51, START_DATE - 271 * DAY),
        (52, None),
        (None, date(2025, 1, 1)),
    ]
    tables = {
        catalog.FOLLOWUP_EXPOSURES: with_experiment_id(1, exposures),
        catalog.CONVERSION_HISTORY: history,
    }
    (row,) = run("returning_customer_lift", tables).collect()
    assert tuple(row) == pytest.approx((1, 20, 270, 0, 0, 0), abs=1e-5)
