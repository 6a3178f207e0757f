"""Skew-resistant alternatives to window functions, for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))


def aggregate_with_salts(
    rows: DataFrame, key: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by `key` and collect each key's salts for use by `join_salted_summary`."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return rows.groupBy(*key).agg(
        *agg_exprs, F.collect_set(_salt(salt_by)).alias(f"{salt_by}_salts")
    )


def join_salted_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Join rows to their group summary with a salted join on a non-null `key`.

    A hot key's rows are split across up to 1,024 salts by `salt_by`. Summaries are replicated only for
    salts that occur, so rare keys add no overhead and hot keys need not be known in advance. The
    replicated side can have as many rows as the input, which Spark underestimates, so it is never broadcast.
    """
    replicated = summary.withColumn("salt", F.explode(f"{salt_by}_salts")).drop(
        f"{salt_by}_salts"
    )
    return (
        rows.withColumn("salt", _salt(salt_by))
        .join(replicated.hint("merge"), [*key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row."""
    return join_salted_summary(
        rows, aggregate_with_salts(rows, key, salt_by, **aggregates), key, salt_by
    )


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add `position`, a zero-based row number within each group, ordered by `block_col` and then `order_by`.

    Each block is numbered independently and offset by the total size of the preceding blocks. One row
    per (group, block) pair is broadcast, so the caller must bound the number of pairs.
    """
    block_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(block_col)
    block_sizes = rows.groupBy(*group_cols, block_col).count()
    offsets = block_sizes.select(
        *group_cols,
        block_col,
        (F.sum("count").over(block_window) - F.col("count")).alias("shift"),
    )
    position_in_block = (
        F.row_number().over(
            Window.partitionBy(*group_cols, block_col).orderBy(*order_by)
        )
        - 1
    )
    numbered = rows.withColumn("position", position_in_block).join(
        F.broadcast(offsets), [*group_cols, block_col]
    )
    return numbered.withColumn("position", F.col("shift") + F.col("position")).drop(
        "shift"
    )
