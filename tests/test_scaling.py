"""Tests for query plan properties that matter on a cluster: shuffles, pushdown, broadcasts and data skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftworks.operators.cleaning import attach_country
from liftworks.operators.joins import (
    KeyCounts,
    JoinLimits,
    build_bloom_filter,
    join_aggregates,
)
from liftworks.queries import all_queries
from liftworks.queries.cleaning import HEAVY_USER_REPORT_SQL, heavy_user_report
from liftworks.queries.portfolio import PORTFOLIO_OVERLAP_SQL, portfolio_overlap
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    simulate_executor_loss,
)

NO_BROADCAST = JoinLimits(broadcast_rows=0, rows_per_salt=100)


@pytest.fixture
def large_inputs(spark):
    """Disable auto-broadcast and AQE to simulate inputs too large to broadcast or coalesce."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    ("name", "by_user"),
    [
        ("funnel_metrics", 1),
        ("funnel_segments", 2),
        ("ship_verdict", 1),
        ("experiment_results", 2),
        ("exposure_cleaning_waterfall", 1),
        ("cleaning_rule_sensitivity", 1),
        ("readout_as_of_each_day", 1),
        ("retention_by_arm", 1),
        ("portfolio_ship_verdicts", 1),
        ("approx_heavy_users", 0),
    ],
)
def test_each_input_is_shuffled_by_user_at_most_once(
    spark, odd_dir, large_inputs, name, by_user
):
    plan = get_executed_plan(all_queries()[name](spark, odd_dir)).splitlines()
    shuffles = [
        index
        for index, line in enumerate(plan)
        if "Exchange hashpartitioning" in line and "user_id" in line
    ]
    assert len(shuffles) == by_user
    assert all("partial_" in plan[index + 1] for index in shuffles)
    assert not any("Broadcast" in line for line in plan)


def test_mart_changes_broadcast_only_bloom_filter_and_shuffle_each_batch_once(
    spark, odd_dir, large_inputs
):
    plan = get_executed_plan(
        all_queries()["experiment_mart_changes"](spark, odd_dir)
    ).splitlines()
    shuffle_inputs = [
        plan[index + 1]
        for index, line in enumerate(plan)
        if "Exchange hashpartitioning(user_id" in line
    ]
    assert ["partial_" in line for line in shuffle_inputs] == [True, True]
    assert [
        "_bits" in plan[index + 1]
        for index, line in enumerate(plan)
        if "BroadcastExchange" in line
    ] == [True]


def test_cleaning_avoids_sort_and_pushes_down_filters(spark, odd_dir, large_inputs):
    plan = get_executed_plan(all_queries()["ship_verdict"](spark, odd_dir))
    assert "Sort" not in plan
    assert "In(converted, [0,1])" in plan and "EqualTo(landing_page,old_page)" in plan


def test_scans_prune_unused_columns_and_tables(spark, odd_dir, large_inputs):
    plan = get_executed_plan(all_queries()["device_gap_test"](spark, odd_dir))
    assert (
        "page:string" not in plan
        and "sex:string" not in plan
        and "search_page_table" not in plan
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (heavy_user_report, HEAVY_USER_REPORT_SQL),
        (portfolio_overlap, PORTFOLIO_OVERLAP_SQL),
    ],
    ids=["heavy users", "overlap"],
)
def test_partially_computed_result_survives_executor_loss(spark, odd_dir, query, sql):
    result = query(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result, sql, odd_dir)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are exact duplicates with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9000)
    return spark.range(30_000, numPartitions=60).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, large_inputs, how):
    counts = skewed.groupBy("key").count().filter("count > 3")
    salted = KeyCounts(counts, ["key"], "count", NO_BROADCAST).join(skewed, how)
    assert_rows_equal(salted, skewed.join(counts.select("key"), "key", how).collect())


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_spreads_hot_key_across_partitions(skewed, large_inputs, hot_key):
    df = skewed.replace(0, hot_key)
    joined = KeyCounts(df.groupBy("key").count(), ["key"], "count", NO_BROADCAST).join(
        df, "left"
    )
    partition_counts = (
        joined.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 30_000 / 5


def test_user_in_every_experiment_is_spread_across_partitions(spark, large_inputs):
    hot_user = spark.range(100_000).selectExpr("id AS experiment_id", "0L AS user_id")
    users = hot_user.union(spark.range(1, 50_001).selectExpr("id % 100", "id"))
    countries = spark.range(50_000).selectExpr("id AS user_id", "'US' AS country")
    joined = attach_country(users, countries, ["experiment_id"])
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("country"))
        .collect()
    )
    assert [sum(column) for column in zip(*partition_counts, strict=True)][1:] == [
        150_000,
        149_999,
    ]
    assert max(row_count for _, row_count, _ in partition_counts) < 30_000


def test_broadcast_depends_on_measured_size(spark, large_inputs):
    df = spark.range(1000).selectExpr("string(id) AS key")

    def is_shuffled(keys):
        key_counts = KeyCounts(
            keys.groupBy("key").count(),
            ["key"],
            "count",
            JoinLimits(broadcast_rows=100),
        )
        return "SortMergeJoin" in get_executed_plan(key_counts.join(df, "inner"))

    few_keys = df.limit(10)
    many_keys = df.limit(101)
    long_keys = df.limit(2).selectExpr("repeat(key, 10000) AS key")
    assert [is_shuffled(keys) for keys in (few_keys, many_keys, long_keys)] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1, 100_000), (100, 20_000), (1_000_000, 1010)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_rows):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 100)
    matched_ids = {
        row.id
        for row in df.transform(
            build_bloom_filter(keys, JoinLimits(broadcast_rows=words))
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 100)) and len(matched_ids) <= most_rows


def test_join_aggregates_is_null_safe_and_keeps_only_left_groups(spark):
    left_df = create_local_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_local_df(spark, [(None, 3), ("b", 4)], "key string, y int")
    assert_rows_equal(
        join_aggregates(left_df, right_df, ["key"]), [(None, 1, 3), ("a", 2, None)]
    )
