"""Export user audiences as plain Parquet files for downstream tools."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame

from liftworks.definitions import ARMS
from liftworks.operators.cleaning import filter_arm_cohort
from liftworks.operators.payments import payment_abandoners
from liftworks.sources.folders import Folder

# Parquet readers ignore names that start with an underscore.
REPLACED_DIR = "_replaced"
_EXPORT_FILE_PATTERN = re.compile(r"export-[0-9a-f]{32}-[0-9]+\.parquet")


def export_rows(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to the directory `path` as plain Parquet, replacing any previous export; return the written rows.

    The previous export stays in place until the new one is fully written. Its files are then moved to
    the `_replaced` subdirectory. Other files are left untouched, and no existing file is deleted.
    An interrupted export is safe to retry.
    """
    folder = Folder(df.sparkSession, path)
    export_id = uuid.uuid4().hex
    temp_dir = f"_incoming-{export_id}"
    try:
        df.write.parquet(folder.child(temp_dir))
        for name in filter(_EXPORT_FILE_PATTERN.fullmatch, folder.names_in(".")):
            folder.move(name, f"{REPLACED_DIR}/{name}")
        part_files = sorted(
            name for name in folder.names_in(temp_dir) if name.endswith(".parquet")
        )
        export_files = [
            f"export-{export_id}-{index:05d}.parquet"
            for index in range(len(part_files))
        ]
        for part_file, name in zip(part_files, export_files, strict=True):
            folder.move(f"{temp_dir}/{part_file}", name)
    finally:
        folder.remove(temp_dir)
    return df.sparkSession.read.schema(df.schema).parquet(
        *map(folder.child, export_files)
    )


def export_arm_cohort(
    results_df: DataFrame, path: str, arm: str, country: str | None = None
) -> DataFrame:
    """Export the clean users of one arm, optionally filtered by country."""
    if arm not in ARMS:
        raise ValueError(f"arm must be one of {ARMS}, got {arm!r}")
    return export_rows(filter_arm_cohort(results_df, arm, country), path)


def export_payment_abandoners(visitors_df: DataFrame, path: str) -> DataFrame:
    """Export the visitors who reached payment and never confirmed."""
    return export_rows(payment_abandoners(visitors_df), path)
