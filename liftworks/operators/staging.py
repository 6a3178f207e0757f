"""Staging transformations that cast and rename raw columns. No rows are filtered or deduplicated.

`keep` lists additional columns to pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _user_id() -> Column:
    return F.col("user_id").cast("long").alias("user_id")


def _text(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def stage_step(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage the IDs of users who viewed one funnel step."""
    return raw.select(*keep, _user_id())


def stage_users(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage visitor profiles, lowercasing device and gender and converting their empty strings to null."""
    return raw.select(
        *keep,
        _user_id(),
        F.col("session_date").cast("date").alias("signup_date"),
        F.lower(_text("device")).alias("device"),
        F.lower(_text("sex")).alias("gender"),
    )


def stage_experiment(
    raw: DataFrame, keep: Sequence[str] = (), arms: Mapping[str, str] | None = None
) -> DataFrame:
    """Stage the exposure log. Arm and page values are left unchanged to allow predicate pushdown.

    If the source uses other arm names, `arms` maps them to 'control' and 'treatment'.
    """
    staged_df = raw.select(
        *keep,
        _user_id(),
        F.col("ts").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("grp").alias("experiment_group"),
        "landing_page",
        F.col("converted").cast("int").alias("converted"),
    )
    return (
        staged_df.replace(dict(arms), subset="experiment_group") if arms else staged_df
    )


def stage_countries(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage each experiment user's country, converting empty strings to null."""
    return raw.select(*keep, _user_id(), _text("country").alias("country"))
