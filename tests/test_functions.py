"""Tests for column expressions against reference values computed in Python."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.functions import clock, distributions, rates
from liftworks.sources.readers import create_local_df
from tests.compare import assert_rows_equal


def test_normal_p_value_is_accurate_in_far_tails(spark):
    grid_df = spark.range(-3700, 3701).select((F.col("id") / 100).alias("z"))
    for z, p in grid_df.select(
        "z", distributions.normal_two_sided_p_value(F.col("z"))
    ).collect():
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0)


def test_normal_p_value_handles_null_and_extreme_inputs(spark):
    df = create_local_df(spark, [(None,), (0.0,), (1e200,), (-math.inf,)], "z double")
    assert_rows_equal(
        df.select(distributions.normal_two_sided_p_value(F.col("z"))),
        [(None,), (1.0,), (0.0,), (0.0,)],
    )


# The 5% critical values of the chi-square distribution.
@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (3, 7.814728), (6, 12.591587)],
)
def test_chi_square_p_value_at_critical_values(spark, degrees, critical):
    df = create_local_df(spark, [(critical,), (0.0,), (None,)], "x double")
    assert_rows_equal(
        df.select(distributions.chi_square_p_value(F.col("x"), degrees)),
        [(0.05,), (1.0,), (None,)],
        1e-6,
    )


def test_mart_and_report_percent_round_ties_differently(spark):
    df = create_local_df(
        spark, [(1, 32), (-1, 32), (97, 4000), (1, 0)], "part long, whole long"
    )
    numerator = F.col("part")
    denominator = F.col("whole")
    assert_rows_equal(
        df.select(
            rates.mart_percent(numerator, denominator),
            rates.report_percent(numerator, denominator),
        ),
        [
            (3.13, 3.12),
            (-3.13, -3.12),
            (2.42, float(np.round(97 / 4000 * 100, 2))),
            (None, None),
        ],
    )


def test_report_percent_matches_numpy_rounding(spark):
    grid_df = spark.range(8001).select(
        "id", rates.report_percent(F.col("id"), F.lit(8000))
    )
    assert all(
        percent == np.round(numerator / 8000 * 100, 2)
        for numerator, percent in grid_df.collect()
    )


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps = (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 2, 45, 0, 500000))
    df = create_local_df(spark, [timestamps], "a timestamp_ntz, b timestamp_ntz")
    start, end = F.col("a"), F.col("b")
    result_df = df.select(
        clock.full_days_between(start, end),
        clock.seconds_between(start, end),
        clock.start_of_hour(start),
        clock.epoch_minutes(end) - clock.epoch_minutes(start),
    )
    assert_rows_equal(result_df, [(1, 87300.5, datetime(2025, 3, 9, 2), 1455)])
