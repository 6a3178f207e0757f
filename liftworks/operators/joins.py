"""Join helpers for large tables and skewed keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftworks.functions.rows import total, union_all
from liftworks.sources.workspace import checkpoint


@dataclass(frozen=True)
class JoinLimits:
    """Size thresholds that select the join strategy. They never affect the result."""

    # A million rows with a few numeric columns produce a hash table of tens of megabytes.
    broadcast_rows: int = 1_000_000
    rows_per_salt: int = 100_000
    # Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
    hot_keys: int = 10_000


DEFAULT_LIMITS = JoinLimits()
# For keys that cause skew even at low row counts, such as a user enrolled in every experiment.
FINE_SALTING = JoinLimits(rows_per_salt=1_000)


def _fits_broadcast(df: DataFrame, limits: JoinLimits) -> bool:
    """Check whether `df` is small enough to broadcast. Every 16 bytes of string data count as an extra row."""
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.agg(total(sum(string_bytes, F.lit(16.0)) / 16)).first()[0]
        <= limits.broadcast_rows
    )


def build_bloom_filter(
    keys: DataFrame, limits: JoinLimits = DEFAULT_LIMITS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that pre-filters a large table to rows that may match `keys`, without shuffling it.

    The Bloom filter uses a single hash and is broadcast as at most `limits.broadcast_rows` 64-bit words,
    regardless of the number of keys. It has no false negatives. The false positive rate is 1.5% at
    a million keys and 14% at ten million, so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(max(limits.broadcast_rows, 1)))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return lambda df: df.join(bitmap, may_match, "left_semi")


def hot_keys(
    counts: DataFrame,
    key: Sequence[str],
    count_col: str,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return up to `limits.hot_keys` of the most skewed keys, each with its salt count for `salted_join`."""
    return (
        counts.filter(F.col(count_col) > limits.rows_per_salt)
        .orderBy(F.desc(count_col), *key)
        .limit(limits.hot_keys)
        .select(
            *key,
            F.ceil(F.col(count_col) / limits.rows_per_salt).cast("int").alias("_salts"),
        )
    )


def find_hot_keys(
    df: DataFrame, key: Sequence[str], limits: JoinLimits = FINE_SALTING
) -> DataFrame:
    """Count rows per key and return the `hot_keys`. This takes an extra scan, so `df` should be materialized."""
    return hot_keys(df.groupBy(*key).count(), key, "count", limits)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], hot_df: DataFrame, how: str
) -> DataFrame:
    """Run `df.join(lookup, key, how)`, salting the keys in `hot_df` to spread their rows across tasks.

    In a 'right' join, a hot key's lookup row is also emitted unmatched for each salt with no rows in `df`.
    """
    key, hot_df, num_salts = (
        list(key),
        F.broadcast(hot_df),
        F.coalesce("_salts", F.lit(1)),
    )
    # Null keys never match, so their rows can go to any partition.
    has_null_key = F.greatest(*(F.col(name).isNull() for name in key), F.lit(False))
    # Include the partition ID in the salt, since it is all that distinguishes exact duplicates.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    salted = (
        df.withColumn("_salt", F.hash(F.spark_partition_id(), *hashable_cols))
        .join(hot_df, key, "left")
        .withColumn(
            "_salt",
            F.when(has_null_key, F.col("_salt")).otherwise(F.pmod("_salt", num_salts)),
        )
    )
    replicated = lookup.join(hot_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


class KeyCounts:
    """Per-key row counts that can be joined back to their source rows.

    This join is inherently skewed, since the keys of interest include the most frequent ones. The
    counts are checkpointed once, then broadcast if they are small enough or joined with salting otherwise.
    """

    def __init__(
        self,
        counts: DataFrame,
        key: Sequence[str],
        count_col: str,
        limits: JoinLimits = DEFAULT_LIMITS,
    ):
        self.counts = checkpoint(counts)
        self._key = list(key)
        self._limits = limits
        self._hot = (
            None
            if _fits_broadcast(self.counts, limits)
            else hot_keys(self.counts, key, count_col, limits)
        )

    def join(self, df: DataFrame, how: str, add: Sequence[str] = ()) -> DataFrame:
        """Join `df` to the keys, appending the `add` columns. `how` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        lookup = self.counts.select(*self._key, *add)
        if self._hot is None:
            joined = df.join(F.broadcast(lookup), self._key, how)
        else:
            if how in ("inner", "left_semi"):
                df = df.transform(
                    build_bloom_filter(lookup.select(*self._key), self._limits)
                )
            joined = salted_join(df, lookup, self._key, self._hot, how)
        return joined.select(*df.columns, *add)


def join_aggregates(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join two aggregates that each have at most one row per `by` group.

    The join is null-safe and also works when `by` is empty.
    """
    value_cols = [name for name in (*left.columns, *right.columns) if name not in by]
    return (
        union_all([left.withColumn("_in_main", F.lit(True)), right])
        .groupBy(*by)
        .agg(*(F.max(name).alias(name) for name in ("_in_main", *value_cols)))
        .filter("_in_main")
        .drop("_in_main")
    )
