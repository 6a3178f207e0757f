"""Helpers for aggregating and reshaping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct of named fields, each a column or a literal."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Unlike a union, this scans the input once."""
    return F.inline(F.array(*(record(fields) for fields in records)))


def aggregate_into_rows(
    df: DataFrame,
    records: Iterable[Mapping[str, object]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and record, where each record's fields are aggregates or literals.

    Unlike grouping by a label, this shuffles one row per group and keeps records with no matching rows.
    """
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*map(record, records)).alias("_records"))
        .select(*group_cols, F.inline("_records"))
    )


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the columns in order, nulls last, and exposes each as a named field."""
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
