"""Tests for exposure log cleaning."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from liftworks.operators import cleaning, diagnostics, experiment
from liftworks.operators.joins import JoinLimits
from liftworks.operators.staging import stage_experiment
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    STG_EXPERIMENT,
    EXPERIMENT_KEYS,
    Models,
    stage_portfolio,
)
from liftworks.queries.cleaning import HEAVY_USER_REPORT_SQL
from liftworks.sources.catalog import EXPOSURES, PORTFOLIO_EXPOSURES
from liftworks.sources.readers import create_local_df, scan_parquet
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import SAMPLE_TABLES

NOON = datetime(2025, 3, 3, 12)


def test_each_cleaning_rule_removes_expected_rows(models_of):
    models = models_of(SAMPLE_TABLES)
    assert_rows_equal(
        models[EXPERIMENT_RESULTS],
        [
            (1, "control", "old_page", 0, "US"),
            (2, "treatment", "new_page", 1, "UK"),
            (5, "treatment", "new_page", 0, "CA"),
            (6, "control", "old_page", 1, "Unknown"),
        ],
    )
    assert_rows_equal(
        diagnostics.cleaning_waterfall(models[STG_EXPERIMENT]).drop("fate_order"),
        [
            ("unusable", 0, 0, 0),
            ("mismatched", 3, 3, 1),
            ("contaminated", 2, 1, 1),
            ("repeat", 1, 1, 1),
            ("kept", 4, 4, 2),
        ],
    )


def test_duration_counts_elapsed_days_of_the_uncleaned_log(models_of):
    assert (
        experiment.experiment_duration(models_of(SAMPLE_TABLES)[STG_EXPERIMENT])
        .first()
        .test_days
        == 21
    )


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        ([(None, 0), (NOON, 1)], (NOON, 1)),
        ([(NOON, 1), (NOON, 0)], (NOON, 0)),
        ([(None, 1), (None, 0)], (None, 0)),
        ([(None, 1)], (None, 1)),
        ([(NOON, 2), (NOON + timedelta(days=1), 1)], (NOON + timedelta(days=1), 1)),
    ],
)
def test_deduplication_keeps_first_valid_exposure(spark, visits, expected):
    exposures_df = create_local_df(
        spark,
        [(1, ts, "control", "old_page", converted) for ts, converted in visits],
        EXPOSURES.schema,
    )
    assert_rows_equal(
        cleaning.clean_users(stage_experiment(exposures_df)).select(
            "event_timestamp", "converted"
        ),
        [expected],
    )


def test_expected_pages_are_configurable(spark):
    exposures_df = create_local_df(
        spark,
        [(1, NOON, "control", "blue", 0), (2, NOON, "control", "old_page", 0)],
        EXPOSURES.schema,
    )
    clean_df = cleaning.clean_users(
        stage_experiment(exposures_df),
        expected_pages={"control": "blue", "treatment": "green"},
    )
    assert_rows_equal(clean_df, [(1, NOON, "control", "blue", 0)])


def test_single_aggregation_matches_applying_rules_sequentially(spark, odd_dir):
    exposures_df = stage_portfolio(scan_parquet(spark, odd_dir, PORTFOLIO_EXPOSURES))
    valid_df = cleaning.filter_valid_assignments(exposures_df)
    uncontaminated_df = cleaning.exclude_contaminated(
        valid_df,
        cleaning.find_contaminated_users(valid_df, EXPERIMENT_KEYS),
        EXPERIMENT_KEYS,
    )
    assert_rows_equal(
        cleaning.clean_users(exposures_df, EXPERIMENT_KEYS),
        cleaning.get_first_exposure(uncontaminated_df, EXPERIMENT_KEYS).collect(),
    )


def test_cleaning_is_idempotent_and_ignores_duplicates_and_partitioning(spark, odd_dir):
    exposures_df = Models.from_parquet(spark, odd_dir)[STG_EXPERIMENT]
    expected = cleaning.clean_users(exposures_df).collect()
    assert_rows_equal(
        cleaning.clean_users(cleaning.clean_users(exposures_df)), expected
    )
    assert_rows_equal(
        cleaning.clean_users(exposures_df.union(exposures_df).repartition(7)), expected
    )


def test_peak_rows_window_end_is_exclusive(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    rows = [
        (1, NOON),
        (1, NOON),
        (1, NOON + hour),
        (2, NOON + microsecond),
        (2, NOON + hour),
        (2, NOON + hour),
        (3, None),
    ]
    exposures_df = create_local_df(
        spark, rows, "user_id long, event_timestamp timestamp_ntz"
    )
    assert_rows_equal(
        diagnostics.peak_rows_per_window(exposures_df, hour), [(1, 2), (2, 3)]
    )


def test_heavy_users_match_sql_above_broadcast_limit(spark, odd_dir):
    limits = JoinLimits(broadcast_rows=0, rows_per_salt=100)
    heavy_users_df = diagnostics.find_heavy_users(
        Models.from_parquet(spark, odd_dir)[STG_EXPERIMENT], limits=limits
    )
    assert_matches_sql(heavy_users_df, HEAVY_USER_REPORT_SQL, odd_dir)
