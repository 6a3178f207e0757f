"""Exact top-k search by integer inner product.

Vectors and queries are both hash-partitioned into blocks of bounded size, and each pair of blocks forms
a tile processed by one task. The task builds an impact-ordered index of the tile's vectors and finds each
query's exact top k within it. Only those k rows per query and tile are then shuffled and merged. Nothing
is broadcast, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.llm.impact_index import ImpactIndex
from liftworks.sources.workspace import checkpoint_as_table

_MAX_ACCUMULATORS = 500_000
_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query_digest", "vec_id", "score")}
)


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or any component is null, NaN or infinite.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(scaled, lambda x: F.floor(x)))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    levels: int = 10,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top k vectors by inner product as `(query_id, rank, vec_id, score)`.

    Both inputs need an integer id column and an integer array column. Ties go to the smaller id. With
    `exclude_self`, a query skips vectors with the same id. A query with fewer than k candidates returns
    all of them. `levels` (the number of impact levels) and `block_rows` affect only speed and memory.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated. Different
    vectors that share an id are treated as separate candidates or queries. Shorter vectors are
    zero-padded. Vectors large enough for a score to risk 64-bit overflow raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (vectors, vector_blocks), (queries, query_blocks) = (
        _assign_blocks(df, id_col, vector_col, block_rows) for df in (vectors, queries)
    )

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
    ) -> DataFrame:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        return df.withColumnRenamed("block", block_col).withColumn(
            other_block_col, other_block_ids
        )

    # Tiles are small but compute-heavy, so fix the partition count to stop Spark coalescing them by size.
    num_tasks = min(
        vector_blocks * query_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    keys = ["vector_block", "query_block"]
    vector_tiles = (
        replicate_to_tiles(vectors, *keys, query_blocks)
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
    )
    query_tiles = (
        replicate_to_tiles(queries, *reversed(keys), vector_blocks)
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
    )
    hits = vector_tiles.cogroup(query_tiles).applyInArrow(
        lambda vector_table, query_table: _search_tile(
            vector_table, query_table, k, exclude_self, levels
        ),
        ", ".join(f"{name} long" for name in _HITS_SCHEMA.names),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_digest").orderBy(
            F.desc("score"), "vec_id"
        )
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Assign each distinct valid row to a `block`, and return the rows and the number of blocks.

    The hash includes the id, so identical vectors are distributed across blocks.
    """
    typed = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    valid = checkpoint_as_table(
        typed.dropna().filter(F.forall("vector", lambda x: x.isNotNull())).distinct()
    )
    num_blocks = max(math.ceil(valid.count() / block_rows), 1)
    digest = F.xxhash64("id", "vector")
    return (
        valid.withColumns(
            {"digest": digest, "block": F.pmod(digest, F.lit(num_blocks)).cast("int")}
        ),
        num_blocks,
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to the same width."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors, row_lengths in zip(
        matrices, list_arrays, lengths, strict=True
    ):
        matrix[np.arange(width) < row_lengths[:, None]] = vectors.flatten().to_numpy()
    return matrices


def _search_tile(
    vectors: pa.Table, queries: pa.Table, k: int, exclude_self: bool, levels: int
) -> pa.Table:
    if not (len(vectors) and len(queries)):
        return _HITS_SCHEMA.empty_table()
    vectors = vectors.sort_by("id")
    ids = vectors["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    matrix, query_matrix = _to_matrices(vectors, queries)
    index = ImpactIndex(matrix, levels)
    batch_size = max(_MAX_ACCUMULATORS // len(ids), 1)

    results = []
    for start in range(0, len(queries), batch_size):
        excluded = (
            ids[:, None] == query_ids[start : start + batch_size]
        ) & exclude_self
        for hits in index.search(query_matrix[start : start + batch_size], k, excluded):
            results.append(
                (np.full(len(hits.rows), start + hits.query), hits.rows, hits.scores)
            )
    query_idx, vec_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        [
            query_ids[query_idx],
            queries["digest"].to_numpy()[query_idx],
            ids[vec_idx],
            scores,
        ],
        schema=_HITS_SCHEMA,
    )
