"""Tests for how each type of data quality check counts failures."""

from __future__ import annotations

from collections import Counter

import pytest

from liftworks.operators import quality
from liftworks.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    quality_report,
    validate_rows,
)
from liftworks.plans.checks import (
    DECLARED_CHECKS,
    FailedChecks,
    parse_checks,
    require_checks,
)
from liftworks.sources.readers import create_local_df
from tests.compare import assert_rows_equal, get_executed_plan

CHECKS = parse_checks("""
[users]
not_null = ["user_id", "device"]
unique = ["user_id"]
accepted_values.device = ["mobile"]
""")
ROWS = [
    (1, "tablet"),
    (1, "tablet"),
    (1, "mobile"),
    (2, None),
    (None, "mobile"),
    (None, "mobile"),
    (3, "mobile"),
]


@pytest.fixture
def users(spark):
    return create_local_df(spark, ROWS, "user_id long, device string")


def test_warehouse_declares_43_checks():
    assert Counter(check.kind for check in set(DECLARED_CHECKS)) == {
        NOT_NULL: 29,
        UNIQUE: 10,
        ACCEPTED_VALUES: 4,
    }


def test_rejects_unknown_check_type():
    with pytest.raises(ValueError, match="unknown check 'uniq'"):
        parse_checks('[users]\nuniq = ["user_id"]')


def test_not_null_counts_rows_and_other_checks_count_distinct_values(users):
    assert_rows_equal(
        quality_report({"users": users}, CHECKS).drop("model", "passed"),
        [
            ("user_id", NOT_NULL, 2, 7),
            ("device", NOT_NULL, 1, 7),
            ("user_id", UNIQUE, 1, 7),
            ("device", ACCEPTED_VALUES, 1, 7),
        ],
    )


def test_validate_rows_flags_row_once_per_failed_check(users):
    result = validate_rows(users, CHECKS)
    assert_rows_equal(result.passing, [(3, "mobile")])
    assert Counter(
        (row.check_name, row.user_id) for row in result.failing.collect()
    ) == {
        (UNIQUE, 1): 3,
        (ACCEPTED_VALUES, 1): 2,
        (NOT_NULL, 2): 1,
        (NOT_NULL, None): 2,
    }


def test_unique_check_supports_composite_keys(users):
    unique_per_device = [Check("users", "user_id", UNIQUE, within=("device",))]
    require_checks(users.distinct(), unique_per_device)
    with pytest.raises(FailedChecks, match="unique on users.user_id has 1 failures"):
        require_checks(users, unique_per_device)


def test_column_profile_is_exact_without_expanding_rows_per_column(spark):
    df = spark.range(-200, 200).selectExpr(
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id = 1 THEN -9223372036854775808 ELSE id DIV 2 END AS user_id",
        "if(id < 0, NULL, timestamp_seconds(id % 150)) AS seen",
        "if(id % 4 = 0, NULL, string(abs(id) % 3)) AS label",
        "id > 0 AS flag",
        "int(NULL) AS unknown",
    )
    counts = [
        ("user_id", 40, 200),
        ("seen", 200, 150),
        ("label", 100, 3),
        ("flag", 0, 2),
        ("unknown", 400, 0),
    ]
    expected = [
        ("full", column, 400, null_count, distinct_count)
        for column, null_count, distinct_count in counts
    ]
    expected += [("empty", column, 0, 0, 0) for column in df.columns]
    assert_rows_equal(
        quality.column_profile({"full": df, "empty": df.filter("flag IS NULL")}),
        expected,
    )
    plan = get_executed_plan(quality.column_profile({"full": df}))
    expand_projections = (
        [line for line in plan.splitlines() if "Expand [[" in line][-1]
        .partition("]]")[0]
        .split("], [")
    )
    assert len(expand_projections) < len(df.columns)
