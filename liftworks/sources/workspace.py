"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

from __future__ import annotations

import secrets
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from liftworks.session import scoped_settings
from liftworks.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Identifies the folders created by this process, which are the only ones it ever deletes.
RUN_ID = secrets.token_hex(8)
_RUN_FOLDER = f"liftworks/run-{RUN_ID}"

# A materialized table's shuffle files are never reread, but would otherwise remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Let AQE coalesce a cached plan's shuffle partitions; otherwise writing from the cache produces many small files.
_CACHE_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SETTINGS_LOCK = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Where none is named, a local session gets a temporary one. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    context = spark.sparkContext
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="liftworks-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete every `new_scratch_path` of this process, invalidating any DataFrames that read from them."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        Folder(spark, checkpoint_dir).remove(_RUN_FOLDER)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that repeated reads do not recompute them."""
    context = rows.sparkSession.sparkContext
    shared_dir = get_shared_folder(rows.sparkSession)
    # Spark reads this setting only at startup, but it may have been set on the session later.
    if urlsplit(shared_dir).path not in (context.getCheckpointDir() or ""):
        context.setCheckpointDir(shared_dir)
    # Without new expression IDs, Spark may fail to join a checkpoint back to its source DataFrame.
    return rows.checkpoint().toDF(*rows.columns)


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Checkpoint user-scale data as Parquet, which is far smaller than `checkpoint` and allows column pruning."""
    return _materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession, "intermediate")
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, keep_shuffles: bool = False
) -> Iterator[Materializer]:
    """Yield a function like `checkpoint_as_table` whose tables are deleted when the `with` block exits.

    Inside the block, shuffle files are deleted as soon as each query finishes. Jobs that cache data
    should set `keep_shuffles`, since lost cache partitions are recomputed from those files.
    """
    parent, _, name = new_scratch_path(spark, "scratch").rpartition("/")
    try:
        with scoped_settings(spark, {} if keep_shuffles else _SHUFFLE_CLEANUP_CONF):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{parent}/{name}/{uuid.uuid4().hex}"
            )
    finally:
        Folder(spark, parent).remove(name)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the length of a `with` block. What a lost executor held is computed again.

    Rows that are cached already stay so after it.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    with _SETTINGS_LOCK, scoped_settings(rows.sparkSession, _CACHE_REPARTITION_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
