"""Readers for the raw sources. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftworks.functions.csv_text import strict_cast
from liftworks.sources.catalog import Field, Source
from liftworks.sources.folders import Folder

# Spark's CSV reader accepts `2025` or `2025-03-04 junk` as a date, so these types are read as strings first.
_LENIENT_TYPES = ("date", "timestamp_ntz")

# By default, the file stream source silently skips files more than a week older than the newest file.
_MAX_FILE_AGE = "365000d"


def scan_parquet(spark: SparkSession, root: str, source: Source) -> DataFrame:
    """Read `<root>/<name>.parquet`."""
    return spark.read.schema(source.schema).parquet(f"{root}/{source.name}.parquet")


def scan_csv(
    spark: SparkSession, root: str, source: Source, multiline: bool = False
) -> DataFrame:
    """Read `<root>/<name>.csv`, matching columns by header name in any order and ignoring extra columns.

    A missing column, a malformed value, or a header mismatch between files fails the job; use
    `read_raw_csv_files` to ingest files that may have these problems. Set `multiline` if quoted
    values contain line breaks, but note that it prevents Spark from splitting a file across
    tasks.
    """
    path = f"{root}/{source.name}.csv"
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    headers = reader.csv(path).columns
    declared_types = {
        field.header: field.data_type
        for field in source.fields
        if field.data_type not in _LENIENT_TYPES
    }
    if missing_columns := [
        field.header for field in source.fields if field.header not in headers
    ]:
        raise ValueError(
            f"{path} lacks the columns {missing_columns}; its header is {headers}"
        )

    # Spark applies a CSV schema by position, so build it in header order.
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {declared_types.get(name, 'string')}"
        for name in headers
    )
    return (
        reader.schema(schema)
        .csv(path)
        .select(*(_cast_field(field).alias(field.name) for field in source.fields))
    )


def _cast_field(field: Field) -> Column:
    value = F.col(field.header)
    if field.data_type not in _LENIENT_TYPES:
        return value
    parse_error = F.raise_error(F.concat(F.lit(f"malformed {field.header}: "), value))
    return F.when(
        value != "", F.coalesce(strict_cast(value, field.data_type), parse_error)
    )


def read_raw_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each `<root>/<source name>/*.csv` file into a single row for `operators.deliveries`.

    `file_id` is a hash of the file's `path`, so it is stable across runs but implies no ordering. Spark's
    readers skip zero-byte files, so those are added from a directory listing with an empty `csv_text`.
    """
    pattern, path = "*/*.csv", F.col("path")
    files_df = spark.read.text(f"{root}/{pattern}", wholetext=True)
    contents_df = files_df.select(F.col("_metadata.file_path").alias("path"), "value")
    empty_file_rows = [(uri, "") for uri in Folder(spark, root).empty_files(pattern)]
    empty_files_df = create_local_df(
        spark, empty_file_rows, "path string, value string"
    )
    return contents_df.unionByName(empty_files_df).select(
        F.xxhash64(path).alias("file_id"),
        F.element_at(F.split(path, "/"), -2).alias("source_name"),
        F.col("value").alias("csv_text"),
        path,
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, source: Source, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, oldest first, regardless of file age."""
    reader = spark.readStream.schema(source.schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows on the driver, such as a job status report."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
