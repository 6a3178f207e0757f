"""Incremental table loads. Every load is idempotent and safe to interrupt."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import Step
from liftworks.functions.rows import union_all
from liftworks.operators import cleaning, journey, revisions, trends
from liftworks.operators.joins import build_bloom_filter
from liftworks.plans.models import EXPERIMENT_RESULTS
from liftworks.sources.tables import StoredTable, write_mart
from liftworks.sources.workspace import cached

USER_SUMMARIES = "user_summaries"


def _build_mart_rows(enriched_summaries_df: DataFrame) -> DataFrame:
    return cleaning.experiment_results(
        cleaning.clean_users_from_summaries(enriched_summaries_df)
    )


def replace_experiment_mart(
    results_df: DataFrame,
    summaries_df: DataFrame,
    output_dir: str,
    validator: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the per-user mart and write the summaries needed for later merges; return the written mart.

    Each full build writes its own summaries table, whose path is committed atomically with the mart.
    Even if a build is interrupted, the mart therefore never references another build's summaries.
    """
    summaries_subdir = f"{USER_SUMMARIES}/{uuid.uuid4().hex}"
    StoredTable(results_df.sparkSession, f"{output_dir}/{summaries_subdir}").replace(
        summaries_df
    )
    return write_mart(
        results_df,
        f"{output_dir}/{EXPERIMENT_RESULTS}",
        validator,
        note=summaries_subdir,
    )


def update_experiment_mart(
    mart: StoredTable, enriched_summaries_df: DataFrame, version: int | None = None
) -> None:
    """Upsert clean users and delete contaminated users, given cached summaries with a `country` column."""
    contaminated_df = enriched_summaries_df.filter(~cleaning.is_clean()).select(
        "user_id"
    )
    changes_df = union_all([_build_mart_rows(enriched_summaries_df), contaminated_df])
    is_deleted = F.col("experiment_group").isNull()
    mart.upsert(changes_df, ["user_id"], delete_where=is_deleted, version=version)


def merge_delivery(
    exposures_df: DataFrame, countries: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a staged delivery of exposures into the per-user mart; return the updated mart.

    The mart may come from any full build; if it does not exist, the first delivery creates it. Its
    `user_summaries` hold the state needed for later merges, including contaminated users, so no
    delivery is reprocessed and only changed users are written. The result equals a full build from
    all deliveries, in any order. A mart that was written without summaries does not support merges.
    """
    mart = StoredTable(exposures_df.sparkSession, f"{output_dir}/{EXPERIMENT_RESULTS}")
    if mart.exists() and not mart.note():
        raise FileNotFoundError(
            f"the mart in {output_dir} has no {USER_SUMMARIES}; rebuild it before merging"
        )
    with cached(
        cleaning.user_summaries(cleaning.filter_valid_assignments(exposures_df))
    ) as incoming_df:
        if not mart.exists():
            return replace_experiment_mart(
                _build_mart_rows(cleaning.attach_country(incoming_df, countries)),
                incoming_df,
                output_dir,
            )

        summaries_table = StoredTable(
            exposures_df.sparkSession, f"{output_dir}/{mart.note()}"
        )
        bloom_filter = build_bloom_filter(incoming_df.select("user_id"))
        updated_df = revisions.get_changed_summaries(
            summaries_table.read(narrow=bloom_filter), incoming_df
        ).select("user_id", "after.*")
        with cached(
            cleaning.attach_country(updated_df, bloom_filter(countries))
        ) as enriched_df:
            # Write the mart first: after a failure between the writes, a retry derives the same changes from the old summaries.
            update_experiment_mart(mart, enriched_df)
            summaries_table.upsert(enriched_df.drop("country"), ["user_id"])
    return mart.read()


def _get_visitors_in_date_range(
    step_dfs: Mapping[Step, DataFrame],
    users: DataFrame,
    in_date_range: Callable[[str], Column],
) -> DataFrame:
    """Return visitors whose deduplicated profile is in the date range. A Bloom filter drops most others before the shuffle."""
    bloom_filter = build_bloom_filter(
        users.filter(in_date_range("signup_date")).select("user_id")
    )
    # Keep all profiles of these users, since an earlier profile would assign the user to a different date.
    flags_df = journey.step_flags(
        {step: bloom_filter(ids_df) for step, ids_df in step_dfs.items()}
    )
    return journey.build_visitors(flags_df, bloom_filter(users), ["device"]).filter(
        in_date_range("session_date")
    )


def load_daily_funnel(
    step_dfs: Mapping[Step, DataFrame],
    users: DataFrame,
    path: str,
    load_no: int,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Overwrite a date range in the table of funnel counts per day and device; return the full table.

    `step_dfs` and `users` are the staged ids and profiles. Both bounds are inclusive, and an omitted
    bound leaves the range open-ended. Only dates in the range are written, with each row tagged with
    `load_no`. Existing rows in the range that no longer have visitors are deleted.
    """

    def in_date_range(column: str) -> Column:
        day = F.col(column)
        return day.between(first_date or day, last_date or day)

    counts_df = trends.count_daily_steps(
        _get_visitors_in_date_range(step_dfs, users, in_date_range)
    ).withColumn("load_no", F.lit(load_no))
    table = StoredTable(users.sparkSession, path)
    key_cols = ["session_date", "device"]
    if table.exists():
        counts_df = counts_df.join(
            table.read().filter(in_date_range("session_date")).select(*key_cols),
            key_cols,
            "full",
        )
    table.upsert(counts_df, key_cols, delete_where=F.col("load_no").isNull())
    return table.read()
