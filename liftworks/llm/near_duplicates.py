"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment
differs by at most one bit. For d = 3 this gives two 32-bit segments instead of four 16-bit ones, so
unrelated documents rarely collide. A segment's signatures are the segment itself and every variant with
one bit cleared as a wildcard. When two segments differ by one bit, one is therefore a signature of the
other, and an equi-join finds the pair. Candidates are then verified on the full fingerprints.

Fingerprints are deduplicated first, and signatures are generated once per distinct segment. Fingerprints
that share a segment are compared in tiles of bounded size, and only a spanning forest of each batch's
edges is shuffled downstream.

Every table here grows with the corpus, so all joins are sort-merge joins. Spark estimates the size of
the signatures from the compressed segments they are derived from, and would otherwise broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.llm.components import connected_components
from liftworks.llm.frames import (
    bit_block_masks,
    bounded_slices,
    document_key,
    map_texts,
    pack_row,
    unpack_row,
)
from liftworks.llm.skew import (
    join_salted_summary,
    aggregate_with_salts,
    with_group_aggregates,
)
from liftworks.session import scoped_settings
from liftworks.sources.workspace import (
    Materializer,
    checkpoint_as_table,
    scratch_tables,
)

_SHINGLE_SEED = 42
_COMPARISONS_PER_BATCH = 500_000
# Each task holds a batch of full texts outside Spark-managed memory, and in local mode all tasks share one process.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lower-cased. Repeated shingles are counted each time.
    Text shorter than `shingle_words` forms a single shingle. Text with no words has fingerprint 0.
    """

    def compute_fingerprint(raw: bytes) -> int:
        words = raw.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])

    return map_texts(compute_fingerprint, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `fingerprint` and `component_id`.

    Documents are connected when their fingerprints are within Hamming distance `max_distance`. The
    component id is the smallest document id in the connected component, and is null only if all its ids
    are null. Texts with no words get no special handling, so they all fall into the same component.
    """
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = _compute_fingerprints(docs, shingle_words, doc_id, text, store)
        clustered = join_salted_summary(
            fingerprints,
            _select_canonical_docs(fingerprints, max_distance, store),
            ["fingerprint"],
            "place",
        )
        result = clustered.select(
            F.col("doc.id").alias(doc_id),
            "fingerprint",
            F.col("keeper.id").alias("component_id"),
        )
        return checkpoint_as_table(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id (nulls last), even with duplicate rows or ids."""
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = _compute_fingerprints(docs, shingle_words, doc_id, text, store)
        canonical = _select_canonical_docs(fingerprints, max_distance, store).filter(
            F.col("first") == F.col("keeper")
        )
        canonical = checkpoint_as_table(canonical.select(F.col("keeper").alias("doc")))
    distinct_docs = pack_row(docs, doc=document_key(docs, doc_id, text)).dropDuplicates(
        ["doc"]
    )
    return unpack_row(distinct_docs.join(canonical.hint("merge"), "doc", "left_semi"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    store: Materializer,
    tile_size: int = 512,
) -> DataFrame:
    """Return `(node, other)` edges between distinct fingerprints that give the same components as all close pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    segment_values = F.array(
        *(
            F.col("fingerprint").bitwiseAND(mask)
            for mask in bit_block_masks(max_distance // 2 + 1)
        )
    )
    segments = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias("segment", "value")
    )
    with_counts = with_group_aggregates(
        segments, ["segment", "value"], "fingerprint", sharing=F.count("*")
    )
    tile = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("sharing") / tile_size)
    ).alias("tile")
    tiles = store(
        with_counts.groupBy("segment", "value", "sharing", tile).agg(
            F.collect_list("fingerprint").alias("prints")
        )
    )

    value = F.col("value")
    # Wildcard 0 leaves the segment unchanged, so it is only needed when several fingerprints share the segment.
    variants = (
        tiles.withColumn("wildcard", F.explode(F.lit([0, *bit_block_masks(64)])))
        .filter(
            (value.bitwiseAND(F.col("wildcard")) != 0)
            | ((F.col("wildcard") == 0) & (F.col("sharing") > 1))
        )
        .select(
            value.bitwiseXOR(F.col("wildcard")).alias("signature"),
            "segment",
            "value",
            "tile",
        )
    )
    index = tiles.select(
        value.alias("signature"),
        "segment",
        F.col("tile").alias("other_tile"),
        F.col("prints").alias("other_prints"),
    )
    tile_pairs = (
        variants.join(index.hint("merge"), ["signature", "segment"])
        .filter((F.col("signature") != value) | (F.col("tile") <= F.col("other_tile")))
        .join(tiles.hint("merge"), ["value", "segment", "tile"])
        .select("prints", "other_prints")
    )
    return tile_pairs.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, other long",
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str, store: Materializer
) -> DataFrame:
    """Materialise `(doc, fingerprint, place)`, where `place` is a row id that is unique even for duplicate rows."""
    fingerprints = docs.select(
        document_key(docs, doc_id, text).alias("doc"),
        simhash(F.col(text), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("place"),
    )
    with scoped_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return store(fingerprints)


def _select_canonical_docs(
    fingerprints: DataFrame, max_distance: int, store: Materializer
) -> DataFrame:
    """Return each distinct fingerprint's `first` document, and the first document of its component as `keeper`."""
    distinct = store(
        aggregate_with_salts(fingerprints, ["fingerprint"], "place", first=F.min("doc"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance, store), store
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    return with_group_aggregates(
        with_roots, ["root"], "fingerprint", keeper=F.min("first")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for chunk in bounded_slices(left_sizes * right_sizes, _COMPARISONS_PER_BATCH):
            left_tiles, right_tiles = (column[chunk] for column in batch.columns)
            tile_indices = np.repeat(np.arange(len(left_tiles)), left_sizes[chunk])
            left = np.repeat(
                left_tiles.flatten().to_numpy(), right_sizes[chunk][tile_indices]
            )
            right = right_tiles.take(tile_indices).flatten().to_numpy()
            is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(_spanning_forest(left[is_close], right[is_close])),
                names=["node", "other"],
            )


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
