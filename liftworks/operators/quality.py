"""Declarative data quality checks, with failure counts and row-level validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.functions.rates import percent
from liftworks.functions.rows import aggregate_into_rows, record, total, union_all
from liftworks.operators.joins import KeyCounts, hot_keys, salted_join

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a model. Empty strings count as null, as in a CSV file.

    - not_null counts one failure per null row.
    - unique counts one failure per duplicated non-null value in each group of the `within` columns.
    - accepted_values counts one failure per distinct non-null value not in `values`.
    """

    model: str
    column: str
    kind: str
    values: tuple = ()
    within: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(
                f"unknown check {self.kind!r} on {self.model}.{self.column}"
            )

    @property
    def label(self) -> dict[str, str]:
        """The column values that identify this check in a report."""
        return {
            "model": self.model,
            "column_name": self.column,
            "check_name": self.kind,
        }


def group_checks_by_model(checks: Iterable[Check]) -> dict[str, list[Check]]:
    """Group checks by model name."""
    grouped: dict[str, list[Check]] = {}
    for check in checks:
        grouped.setdefault(check.model, []).append(check)
    return grouped


def _is_missing(df: DataFrame, column: str) -> Column:
    value = F.col(column)
    return (
        value.isNull() | (value == "")
        if dict(df.dtypes)[column] == "string"
        else value.isNull()
    )


def _is_unaccepted_value(df: DataFrame, column: str, values: Sequence) -> Column:
    return ~_is_missing(df, column) & ~F.col(column).isin(list(values))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null or an empty string."""
    return df.filter(_is_missing(df, column))


def check_unique(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their row counts in `n_records`."""
    counts = (
        df.filter(~_is_missing(df, column))
        .groupBy(*within, column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the non-null values of `column` that are not in `values`, with their row counts in `n_records`."""
    return (
        df.filter(_is_unaccepted_value(df, column, values))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def quality_report(
    tables: Mapping[str, DataFrame],
    checks: Iterable[Check],
    repeats: Mapping[Check, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its `failures`, whether it `passed`, and its model's `row_count`.

    `repeats` maps checks to `check_unique` results that the caller already computes, so they can be reused.
    """
    report = union_all(
        _run_model_checks(tables[model], model_checks, repeats or {})
        for model, model_checks in group_checks_by_model(checks).items()
    )
    return report.select(
        "model",
        "column_name",
        "check_name",
        "failures",
        (F.col("failures") == 0).alias("passed"),
        "row_count",
    )


def _run_model_checks(
    df: DataFrame, checks: Sequence[Check], repeats: Mapping[Check, DataFrame]
) -> DataFrame:
    """Run all checks for one model in a single scan, using one grouping set per check that counts values."""
    num_grouping_sets = max(
        sum(check.kind != NOT_NULL and check not in repeats for check in checks), 1
    )
    keys, null_counts, failures = {}, [], []

    def sum_group_counts(count_col: str) -> Column:
        # Each row is counted once per grouping set, so divide by the number of sets.
        return (total(count_col) / num_grouping_sets).cast("long")

    for index, check in enumerate(checks):
        key, null_count_col, value = (
            f"key_{index}",
            f"nulls_{index}",
            F.col(check.column),
        )
        null_counts.append(
            F.count_if(_is_missing(df, check.column)).alias(null_count_col)
        )
        if check.kind == NOT_NULL:
            failures.append(sum_group_counts(null_count_col))
        elif check in repeats:
            failures.append(repeats[check].agg(F.count("*")).scalar())
        elif check.kind == UNIQUE:
            # Grouping by the plain column avoids a shuffle if the model is already partitioned by it.
            keys[key] = F.struct(*check.within, value) if check.within else value
            non_null_count = F.col("rows") - F.col(null_count_col)
            failures.append(F.count_if(F.col(key).isNotNull() & (non_null_count > 1)))
        else:
            keys[key] = F.when(
                _is_unaccepted_value(df, check.column, check.values), value
            )
            failures.append(F.count(key))

    keyed_df = df.withColumns(keys)
    grouped = (
        keyed_df.groupingSets([[key] for key in keys], *keys)
        if num_grouping_sets > 1
        else keyed_df.groupBy(*keys)
    )
    results = F.array(
        *(
            record(check.label | {"failures": n})
            for check, n in zip(checks, failures, strict=True)
        )
    )
    return (
        grouped.agg(F.count("*").alias("rows"), *null_counts)
        .agg(sum_group_counts("rows").alias("row_count"), results.alias("results"))
        .select("row_count", F.inline("results"))
    )


@dataclass(frozen=True)
class ValidationResult:
    """A model's passing and failing rows. `failing` has one labelled row per input row and failed check."""

    passing: DataFrame
    failing: DataFrame


def _fails_row_level_check(df: DataFrame, check: Check) -> Column:
    """Return whether a row fails a check that is independent of other rows (any kind except `unique`)."""
    return (
        _is_missing(df, check.column)
        if check.kind == NOT_NULL
        else _is_unaccepted_value(df, check.column, check.values)
    )


def exclude_quarantined_rows(
    df: DataFrame,
    checks: Sequence[Check],
    get_quarantined_rows: Callable[[Check], DataFrame],
) -> DataFrame:
    """Lazily rebuild the `passing` rows of an earlier `validate_rows` call, given each check's quarantined rows."""
    for check in checks:
        if check.kind == UNIQUE:
            join_keys = [*check.within, check.column]
            duplicates_df = check_unique(
                get_quarantined_rows(check), check.column, check.within
            )
            skewed_keys = hot_keys(duplicates_df, join_keys, "n_records")
            df = salted_join(
                df, duplicates_df, join_keys, skewed_keys, "left_anti"
            ).select(df.columns)
        else:
            df = df.filter(~_fails_row_level_check(df, check))
    return df


def validate_rows(
    df: DataFrame,
    checks: Sequence[Check],
    repeats: Mapping[Check, DataFrame] | None = None,
) -> ValidationResult:
    """Split rows into passing and failing. Every row with a duplicated value fails `unique`.

    `repeats` maps checks to precomputed `check_unique` results, so they can be reused.
    """
    annotated_df, failure_conditions = df, []
    for index, check in enumerate(checks):
        if check.kind == UNIQUE:
            count_col = f"_copies_{index}"
            duplicates_df = (repeats or {}).get(check) or check_unique(
                df, check.column, check.within
            )
            join_keys = [*check.within, check.column]
            key_counts = KeyCounts(
                duplicates_df.withColumnRenamed("n_records", count_col),
                join_keys,
                count_col,
            )
            annotated_df = key_counts.join(annotated_df, "left", add=[count_col])
            failure_conditions.append(F.col(count_col).isNotNull())
        else:
            failure_conditions.append(_fails_row_level_check(df, check))

    is_invalid = F.greatest(*failure_conditions, F.lit(False))
    labels = F.array(
        *(
            F.when(failed, record(check.label))
            for check, failed in zip(checks, failure_conditions, strict=True)
        )
    )
    return ValidationResult(
        passing=annotated_df.filter(~is_invalid).select(*df.columns),
        failing=annotated_df.filter(is_invalid)
        .select(F.inline(labels), *df.columns)
        .dropna(subset="check_name"),
    )


def find_unique_failures(
    tables: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return the duplicated values for every `unique` check. These would cause fan-out in a join."""
    return union_all(
        check_unique(tables[check.model], check.column, check.within).select(
            F.lit(check.model).alias("model"), "*"
        )
        for check in checks
        if check.kind == UNIQUE
    )


def find_accepted_values_failures(
    tables: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return all invalid values for every `accepted_values` check, with their row counts."""
    return union_all(
        check_accepted_values(tables[check.model], check.column, check.values).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("bad_value"),
            "n_records",
        )
        for check in checks
        if check.kind == ACCEPTED_VALUES
    )


def compute_key_coverage(
    tables: Mapping[str, DataFrame],
    pairs: Sequence[tuple[str, str]],
    key: str = "user_id",
) -> DataFrame:
    """For each (child, parent) pair of tables, count the distinct child keys missing from the parent.

    Each table is scanned once, and all pairs share one shuffle.
    """
    table_names = list(dict.fromkeys(name for pair in pairs for name in pair))
    membership_df = (
        union_all(
            tables[name].select(key, F.lit(index).alias("origin"))
            for index, name in enumerate(table_names)
        )
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *(
                F.bool_or(F.col("origin") == index).alias(f"in_{name}")
                for index, name in enumerate(table_names)
            )
        )
    )
    coverage = (
        {
            "child_table": child,
            "parent_table": parent,
            "child_ids": F.count_if(f"in_{child}"),
            "missing_ids": F.count_if(F.col(f"in_{child}") & ~F.col(f"in_{parent}")),
        }
        for child, parent in pairs
    )
    missing_pct = percent(F.col("missing_ids"), F.col("child_ids"))
    return aggregate_into_rows(membership_df, coverage).withColumn(
        "missing_pct", missing_pct
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact non-null distinct count of each column, in one scan per table."""
    return union_all(_profile_model(model, df) for model, df in tables.items())


def _profile_model(model: str, df: DataFrame) -> DataFrame:
    """Profile one model, pre-aggregating because distinct counts would expand every row once per column.

    IDs and timestamps tend to have high cardinality, so each such column gets its own grouping set. IDs
    are bucketed into bitmaps of 64 consecutive values. All other columns share one grouping set.
    """
    dtypes = dict(df.dtypes)
    key_names = {column: f"key_{index}" for index, column in enumerate(dtypes)}
    id_cols = [column for column, dtype in dtypes.items() if dtype == "bigint"]
    high_cardinality_cols = [
        *id_cols,
        *(column for column, dtype in dtypes.items() if dtype.startswith("timestamp")),
    ]
    low_cardinality_cols = [
        column for column in dtypes if column not in high_cardinality_cols
    ]
    grouping_sets = [
        [key_names[column] for column in columns]
        for columns in (*zip(high_cardinality_cols), low_cardinality_cols)
        if columns
    ]

    def to_bitmask(column: str) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int")
        )

    keyed_df = df.select(
        *(
            (F.shiftright(column, 6) if column in id_cols else F.col(column)).alias(
                key_names[column]
            )
            for column in dtypes
        ),
        *(to_bitmask(column).alias(f"{key_names[column]}_bits") for column in id_cols),
    )
    aggregated_df = keyed_df.groupingSets(grouping_sets, *key_names.values()).agg(
        F.count("*").alias("rows"),
        (F.grouping(grouping_sets[0][0]) == 0).alias("in_first_set"),
        *(
            F.bit_or(f"{key_names[column]}_bits").alias(f"{key_names[column]}_bits")
            for column in id_cols
        ),
    )
    row_count = total(F.when(F.col("in_first_set"), F.col("rows")))

    def build_column_stats(column: str) -> dict[str, object]:
        has_value = F.col(key_names[column]).isNotNull()
        if column in id_cols:
            distinct_count = total(
                F.when(has_value, F.bit_count(f"{key_names[column]}_bits"))
            )
        else:
            distinct_count = (
                F.count(key_names[column])
                if column in high_cardinality_cols
                else F.count_distinct(key_names[column])
            )
        return {
            "model": model,
            "column_name": column,
            "row_count": row_count,
            "null_rows": row_count - total(F.when(has_value, F.col("rows"))),
            "distinct_values": distinct_count,
        }

    return aggregate_into_rows(aggregated_df, map(build_column_stats, dtypes))
