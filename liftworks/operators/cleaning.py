"""Clean and deduplicate a staged exposure log to one row per experiment user.

The rules are applied in this order, and the order affects the result:

1. A row is valid if it has a user id, an outcome of 0 or 1, and the expected page for its arm.
2. A user with valid rows in both arms is contaminated and excluded. Invalid rows never cause contamination.
3. Only a user's earliest valid row (the first exposure) is kept, so later conversions are ignored. Null
   timestamps sort last, and ties go to the lower outcome.

`clean_users` applies rules 2 and 3 in one aggregation, using a small, mergeable summary per user.
`find_contaminated_users`, `exclude_contaminated` and `get_first_exposure` apply them as separate steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import (
    ARMS,
    CONTROL,
    EXPECTED_PAGES,
    TREATMENT,
    UNKNOWN_COUNTRY,
)
from liftworks.operators.joins import KeyCounts, find_hot_keys, salted_join
from liftworks.sources.workspace import checkpoint_as_table

SUMMARY_COLUMNS = ("in_control", "in_treatment", "event_timestamp", "converted")
RESULT_COLUMNS = ("user_id", "experiment_group", "landing_page", "converted", "country")


def in_arm(arm: str) -> Column:
    """Return whether a row's experiment group exactly matches `arm`."""
    return F.col("experiment_group") == arm


def is_usable() -> Column:
    """Return whether a row has a user id and an outcome of 0 or 1. Treat a null result as false."""
    return F.col("user_id").isNotNull() & F.col("converted").isin(0, 1)


def has_expected_page(expected_pages: Mapping[str, str] = EXPECTED_PAGES) -> Column:
    """Return whether a row has the expected landing page for its arm. Treat a null result as false."""
    control, treatment = (
        in_arm(arm) & (F.col("landing_page") == expected_pages[arm])
        for arm in (CONTROL, TREATMENT)
    )
    return control | treatment


def filter_valid_assignments(
    log: DataFrame, expected_pages: Mapping[str, str] = EXPECTED_PAGES
) -> DataFrame:
    """Return the valid rows of a staged log. Matching is case- and whitespace-sensitive."""
    return log.filter(is_usable() & has_expected_page(expected_pages))


def first_outcome(condition: Column | None = None) -> Column:
    """Return an aggregate for the outcome of a group's first exposure, among valid rows matching `condition`.

    Uses three scalar `min` aggregates because `min` over a struct would force a sort of the log.
    """
    condition = F.lit(True) if condition is None else condition
    time = F.col("event_timestamp")
    outcome = F.col("converted")
    first_ts = F.min(F.when(condition, time))
    first_unconverted_ts = F.min(F.when(condition & (outcome == 0), time))
    return (
        F.when(first_ts.isNull(), F.min(F.when(condition, outcome)))
        .when(first_unconverted_ts == first_ts, 0)
        .otherwise(1)
    )


def arms_seen() -> list[Column]:
    """Return the aggregates `in_control` and `in_treatment`, which flag whether a group has a row in each arm."""
    return [F.bool_or(in_arm(arm)).alias(f"in_{arm}") for arm in ARMS]


def user_summaries(
    valid_log: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Summarise each user's arms and first exposure (timestamp and outcome), including contaminated users.

    The aggregation state is fixed-width, so partial aggregation reduces a bot's rows to one per task before
    the shuffle. Also supports streaming input. The per-user minimum of each `carry` column is included.
    """
    first_exposure = (
        F.min("event_timestamp").alias("event_timestamp"),
        first_outcome().alias("converted"),
    )
    return valid_log.groupBy(*by, "user_id").agg(
        *arms_seen(), *first_exposure, *(F.min(c).alias(c) for c in carry)
    )


def is_clean() -> Column:
    """Return whether a summarised user appears in exactly one arm."""
    return F.col("in_control") != F.col("in_treatment")


def summary_arm() -> Column:
    """Return the arm of a clean user's summary."""
    return F.when(F.col("in_treatment"), TREATMENT).otherwise(CONTROL)


def clean_users_from_summaries(
    summaries: DataFrame, expected_pages: Mapping[str, str] = EXPECTED_PAGES
) -> DataFrame:
    """Filter `summaries` to clean users and replace the arm flags with `experiment_group` and `landing_page`."""
    page = F.when(F.col("in_treatment"), expected_pages[TREATMENT]).otherwise(
        expected_pages[CONTROL]
    )
    return (
        summaries.filter(is_clean())
        .withColumns({"experiment_group": summary_arm(), "landing_page": page})
        .drop("in_control", "in_treatment")
    )


def clean_users(
    log: DataFrame,
    by: Sequence[str] = (),
    expected_pages: Mapping[str, str] = EXPECTED_PAGES,
) -> DataFrame:
    """Return the first valid exposure of each clean user in a staged log, using a single shuffle."""
    users = clean_users_from_summaries(
        user_summaries(filter_valid_assignments(log, expected_pages), by),
        expected_pages,
    )
    return users.select(
        *by,
        "user_id",
        "event_timestamp",
        "experiment_group",
        "landing_page",
        "converted",
    )


def find_contaminated_users(valid_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return users with valid rows in both arms, with their row counts per arm and first and last timestamps."""
    return (
        valid_log.groupBy(*by, "user_id")
        .agg(
            F.count_if(in_arm(CONTROL)).alias("control_rows"),
            F.count_if(in_arm(TREATMENT)).alias("treatment_rows"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
        .filter((F.col("control_rows") > 0) & (F.col("treatment_rows") > 0))
    )


def exclude_contaminated(
    valid_log: DataFrame, contaminated: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop all rows of the users from `find_contaminated_users`, who often include bots that skew the join."""
    row_counts = contaminated.withColumn(
        "rows", F.col("control_rows") + F.col("treatment_rows")
    )
    return KeyCounts(row_counts, [*by, "user_id"], "rows").join(valid_log, "left_anti")


def get_first_exposure(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each user's earliest row with all its columns.

    Spark keeps only one row per user in each task before the shuffle.
    """
    order = (
        F.asc_nulls_last(name)
        for name in ("event_timestamp", "converted", "experiment_group", "landing_page")
    )
    row_number = F.row_number().over(Window.partitionBy(*by, "user_id").orderBy(*order))
    return (
        log.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def deduplicate_countries(countries: DataFrame) -> DataFrame:
    """Keep each user's alphabetically first country, so that joining on `user_id` never duplicates users."""
    return (
        countries.dropna(subset=["user_id", "country"])
        .groupBy("user_id")
        .agg(F.min("country").alias("country"))
    )


def join_per_user(
    users: DataFrame, attributes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join `attributes`, which has one row per user, to the users of each `by` group.

    Both sides grow with the number of users, so neither is broadcast. Without `by`, they are already
    partitioned by user and need no further shuffle. With `by`, a monitoring account has a row in every
    group, so hot keys are salted.
    """
    if not by:
        return users.join(attributes.hint("merge"), "user_id", "left")
    checkpointed = checkpoint_as_table(users)
    return salted_join(
        checkpointed,
        attributes,
        ["user_id"],
        find_hot_keys(checkpointed, ["user_id"]),
        "left",
    )


def attach_country(
    users: DataFrame, countries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each user's country from the staged lookup table, or null if there is no match."""
    return join_per_user(users, deduplicate_countries(countries), by).select(
        *users.columns, "country"
    )


def experiment_results(
    clean: DataFrame, missing: str = UNKNOWN_COUNTRY, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the per-user mart: the `keep` columns, then `RESULT_COLUMNS`, with null countries set to `missing`."""
    return clean.withColumn("country", F.coalesce("country", F.lit(missing))).select(
        *keep, *RESULT_COLUMNS
    )


def filter_arm_cohort(
    results: DataFrame, arm: str, country: str | None = None
) -> DataFrame:
    """Return the users in one arm, optionally filtered to one country."""
    cohort = results.filter(in_arm(arm))
    return cohort if country is None else cohort.filter(F.col("country") == country)
