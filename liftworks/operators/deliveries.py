"""Parse and audit delivered CSV files, stored one per row as `file_id`, `source_name` and `csv_text`.

Headers and data errors vary between files, so each file is parsed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import HOME
from liftworks.functions.csv_text import (
    field_text,
    split_lines,
    split_record,
    strict_cast,
)
from liftworks.functions.rows import is_true
from liftworks.operators.joins import hot_keys, salted_join
from liftworks.sources.catalog import STEP_SOURCES, WAREHOUSE_SOURCES, Field, Source
from liftworks.sources.workspace import checkpoint

_FILE_KEY_COLUMNS = ("file_id", "source_name")


def parse_records(
    files: DataFrame,
    fields: Sequence[Field],
    sources: Sequence[Source] = (),
    spread: bool = False,
) -> DataFrame:
    """Parse each data record into a row with the typed `fields` and a `reject_reason`, which is null if valid.

    The reason is the first that applies: 'header' if the header does not list each field exactly once,
    'quoting', 'field_count', or 'malformed <column>'. `record_no` is the 1-based record number within
    the file, and `record` holds the raw text of rejected records.

    Pass `sources` to parse files from several sources in one scan. Each file then requires only the
    fields in its source's schema, and the rest are null. By default a file is parsed in the task that
    reads it. For a few very large files, set `spread` to repartition the lines across the cluster first.
    """
    lines = _extract_record_lines(files, fields, sources)
    records = (
        (lines.repartition("file_id", "record_no") if spread else lines)
        .withColumn("cells", split_record(F.col("record")))
        .withColumns(
            {
                f"{field.name}_text": field_text(
                    F.get("cells", f"{field.name}_position")
                )
                for field in fields
            }
        )
        .withColumns(
            {
                field.name: strict_cast(F.col(f"{field.name}_text"), field.data_type)
                for field in fields
            }
        )
    )
    reason = (
        F.when(~F.col("header_is_sound"), "header")
        .when(F.col("cells").isNull(), "quoting")
        .when(F.size("cells") != F.col("width"), "field_count")
    )
    for field in fields:
        is_malformed = (
            F.col(f"{field.name}_text").isNotNull() & F.col(field.name).isNull()
        )
        reason = reason.when(is_malformed, f"malformed {field.header}")
    return records.withColumn("reject_reason", reason).select(
        *_FILE_KEY_COLUMNS,
        "record_no",
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("record")).alias("record"),
        *(field.name for field in fields),
    )


def _extract_record_lines(
    files: DataFrame, fields: Sequence[Field], sources: Sequence[Source]
) -> DataFrame:
    """Explode files into data lines, each with its header's validity, column count and field positions."""
    header = F.col("header")

    def is_not_in_source(field: Field) -> Column:
        return F.col("source_name").isin(
            [source.name for source in sources if field not in source.fields]
        )

    def has_valid_header(field: Field) -> Column:
        return is_not_in_source(field) | (
            F.size(header) - F.size(F.array_remove(header, field.header)) == 1
        )

    def field_index(field: Field) -> Column:
        position = F.when(is_not_in_source(field), 0).otherwise(
            F.array_position(header, field.header)
        )
        return (position - 1).cast("int").alias(f"{field.name}_position")

    return (
        files.select(*_FILE_KEY_COLUMNS, split_lines(F.col("csv_text")).alias("lines"))
        .withColumn("header", F.transform(split_record(F.get("lines", 0)), field_text))
        .select(
            *_FILE_KEY_COLUMNS,
            "lines",
            is_true(reduce(and_, map(has_valid_header, fields))).alias(
                "header_is_sound"
            ),
            F.size(header).alias("width"),
            *map(field_index, fields),
        )
        .select(
            "*",
            F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("index", "record"),
        )
        .withColumn("record_no", F.col("index") + 1)
        .drop("lines", "index")
    )


def _expected_headers(source: Source) -> Column:
    return F.lit([field.header for field in source.fields])


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, its data line count, and the first file it duplicates.

    Files from an unlisted source are checked against the funnel step schema. Duplicates are detected
    by the SHA-256 digest of the file contents.
    """
    expected = F.coalesce(
        *(
            F.when(F.col("source_name") == source.name, _expected_headers(source))
            for source in WAREHOUSE_SOURCES
        ),
        _expected_headers(STEP_SOURCES[HOME]),
    )
    actual = F.coalesce(
        F.split(F.replace(F.get("lines", 0), F.lit('"')), ","), F.array()
    )

    def format_column_diff(names: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, exclude)), ",")

    join_keys = ["source_name", "digest"]
    audits = checkpoint(
        files.withColumn("lines", split_lines(F.col("csv_text"))).select(
            *_FILE_KEY_COLUMNS,
            format_column_diff(expected, exclude=actual).alias("missing_columns"),
            format_column_diff(actual, exclude=expected).alias("extra_columns"),
            F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("data_lines"),
            F.unhex(F.sha2("csv_text", 256)).alias("digest"),
        )
    )
    duplicates = (
        audits.groupBy(*join_keys)
        .agg(F.min("file_id").alias("first_file"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return salted_join(
        audits, duplicates, join_keys, hot_keys(duplicates, join_keys, "copies"), "left"
    ).select(
        *_FILE_KEY_COLUMNS,
        "missing_columns",
        "extra_columns",
        "data_lines",
        F.when(F.col("first_file") < F.col("file_id"), F.col("first_file")).alias(
            "resend_of"
        ),
    )
