"""Read and write token ids as compact binary files, ordered by document id.

Token ids are replaced by their corpus-wide frequency rank, so that most fit in one byte, and encoded
with Stream VByte. Directory layout:

    format.json        the end-of-document id, and `ids_by_rank` to map ranks back to ids
    <part>.control     the control bytes of consecutive documents
    <part>.data        their data bytes
    index/             Parquet, one row per document: doc_id, start, n_tokens, part, control_at, data_at, data_size

Part names sort in document order. Each document starts on a new control byte, which allows random
access. Each task attempt writes to unique file names and Spark commits the index last, so orphaned
files from a lost executor are never indexed or read.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftworks.llm.frames import bounded_slices, broadcast_model
from liftworks.llm.stream_vbyte import control_size, decode, encode
from liftworks.llm.tokenization import BatchEncoder
from liftworks.session import scoped_settings
from liftworks.sources.folders import Folder
from liftworks.sources.workspace import scratch_tables

_FORMAT_FILE, _INDEX = "format.json", "index"
_ENCODED_SCHEMA = "doc_id long, range int, place long, offset long, n_tokens long, ids binary, counts map<long, long>"
_INDEX_SCHEMA = pa.schema(
    (name, pa.string() if name == "part" else pa.int64())
    for name in (
        "doc_id",
        "start",
        "n_tokens",
        "part",
        "control_at",
        "data_at",
        "data_size",
    )
)
_TEXT_BYTES_PER_BATCH = 20_000_000
_TOKENS_PER_BATCH = 2_000_000
_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document, append `end_id`, and write to the new directory `path` in ascending id order.

    The tokenizer file is read on the driver. `path` may be on any file system accessible to both Spark
    and PyArrow. Null or empty text is encoded as just `end_id`. Null document ids sort last; rows with
    duplicate ids are all kept and ordered by text hash. Invalid UTF-8 is encoded as U+FFFD.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names_in("."):
        raise FileExistsError(f"{path} is not empty")
    encoder = BatchEncoder(os.fspath(tokenizer_path))
    id_limit = max(encoder.id_limit, end_id + 1)
    broadcast_encoder = broadcast_model(spark, encoder)
    uri = folder.uri

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    sort_cols = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    # Use the source partition as a tiebreaker so that duplicate rows can be split across range partitions.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_cols, "origin"
    )
    sorted_df = partitioned.drop("origin").sortWithinPartitions(*sort_cols)
    tokenized = sorted_df.mapInArrow(
        lambda batches: _tokenize(batches, broadcast_encoder.value, end_id, id_limit),
        _ENCODED_SCHEMA,
    )
    # Each row holds several kilobytes of ids, so a default-sized reader batch would be tens of megabytes.
    with scratch_tables(spark) as materialize, scoped_settings(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": "512"}
    ):
        encoded = materialize(tokenized)
        ids_by_rank = _rank_ids_by_frequency(encoded, id_limit)
        starts = _compute_range_offsets(encoded)
        folder.create(
            _FORMAT_FILE,
            json.dumps({"end_id": end_id, "ids_by_rank": ids_by_rank.tolist()}),
        )
        ranks = np.argsort(ids_by_rank).astype(np.uint32)
        write = partial(_write_parts, uri=uri, ranks=ranks, starts=starts)
        encoded.drop("counts").mapInArrow(
            write, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(folder.child(_INDEX))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of a token file directory. `start` is the total token count of all preceding documents."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        Folder(spark, path).child(_INDEX)
    )


def read_token_files(
    spark: SparkSession, path: str, index: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Decode `(doc_id, start, ids)` for every document, or only for the given rows from `read_token_index`.

    `ids` is an array, or a binary column of little-endian uint32 values if `packed` is set.
    """
    folder = Folder(spark, path)
    uri = folder.uri
    ids_by_rank = np.array(
        json.loads(folder.read_text(_FORMAT_FILE))["ids_by_rank"], "<u4"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tokens(batches):
            ids = [
                ids_by_rank.take(ranks) for ranks in _read_ranks(uri, batch.to_pylist())
            ]
            column = (
                pa.array([row.tobytes() for row in ids])
                if packed
                else pa.array(ids, pa.list_(pa.int32()))
            )
            yield batch.select(["doc_id", "start"]).append_column("ids", column)

    # The index is much smaller than the data it references, so Spark must not size partitions based on it.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = read_token_index(spark, path) if index is None else index
    partitioned = index_df.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return partitioned.mapInArrow(
        decode_batches,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _rebatch_by_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in bounded_slices(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH)
        )


def _id_dtype(id_limit: int) -> str:
    return "<u2" if id_limit <= 1 << 16 else "<u4"


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: BatchEncoder, end_id: int, id_limit: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize one sorted range partition. The first row of each output batch holds the batch's token id counts."""
    partition_id = TaskContext.get().partitionId()
    id_dtype = _id_dtype(id_limit)
    doc_offset = token_offset = 0
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            id_lists = encoder.encode(batch["text"][chunk])
            lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                id_lists.flatten().to_numpy().astype(id_dtype),
                np.cumsum(lengths),
                end_id,
            )
            ends, num_docs = np.cumsum(lengths + 1), len(id_lists)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "range": np.full(num_docs, partition_id, np.int32),
                    "place": doc_offset + np.arange(num_docs),
                    "offset": token_offset + ends - lengths - 1,
                    "n_tokens": lengths + 1,
                    "ids": [row.tobytes() for row in np.split(ids, ends[:-1])],
                    "counts": pa.array(
                        [_counts(ids, id_limit)] + [None] * (num_docs - 1),
                        pa.map_(pa.int64(), pa.int64()),
                    ),
                }
            )
            doc_offset = doc_offset + num_docs
            token_offset = token_offset + len(ids)


def _counts(ids: np.ndarray, id_limit: int) -> list[tuple[int, int]]:
    chunks = np.array_split(ids, len(ids) // _TOKENS_PER_BATCH + 1)
    counts = sum(np.bincount(chunk, minlength=id_limit) for chunk in chunks)
    return list(
        zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist(), strict=True)
    )


def _rank_ids_by_frequency(encoded: DataFrame, id_limit: int) -> np.ndarray:
    """Return all token ids by descending frequency, then ascending id. Collects up to one row per vocabulary id."""
    batch_counts = encoded.select(F.explode("counts").alias("id", "count"))
    totals = batch_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _compute_range_offsets(encoded: DataFrame) -> dict[int, int]:
    """Return the starting token offset of each range partition. Collects one row per shuffle partition."""
    sizes = dict(sorted(encoded.groupBy("range").sum("n_tokens").collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))


def _write_parts(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    ranks: np.ndarray,
    starts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Write control and data files for each contiguous run of documents, yielding its index after closing them."""
    fs, root = FileSystem.from_uri(uri)
    rows = enumerate(
        chain.from_iterable(batch.to_pylist() for batch in _rebatch_by_tokens(batches))
    )
    for _, run in groupby(
        rows, key=lambda item: (item[1]["range"], item[1]["place"] - item[0])
    ):
        index_rows, part, control_offset, data_offset = [], None, 0, 0
        with ExitStack() as stack:
            for _, row in run:
                start = starts[row["range"]] + row["offset"]
                if part is None:
                    part = f"{start:020d}-{uuid.uuid4().hex}"
                    control_file, data_file = (
                        stack.enter_context(
                            fs.open_output_stream(
                                f"{root}/{part}.{extension}", None, _BUFFER_BYTES
                            )
                        )
                        for extension in ("control", "data")
                    )
                control, data = encode(
                    ranks.take(np.frombuffer(row["ids"], _id_dtype(len(ranks))))
                )
                index_rows.append(
                    (
                        row["doc_id"],
                        start,
                        row["n_tokens"],
                        part,
                        control_offset,
                        data_offset,
                        len(data),
                    )
                )
                control_offset += control_file.write(control)
                data_offset += data_file.write(data)
        yield pa.record_batch(list(zip(*index_rows, strict=True)), schema=_INDEX_SCHEMA)


def _read_ranks(uri: str, index_rows: Iterable[Mapping]) -> Iterator[np.ndarray]:
    """Decode the documents in `index_rows`, coalescing adjacent documents into one read per file."""
    fs, root = FileSystem.from_uri(uri)

    def read_chunks(filename: str, offset: int, sizes: list[int]) -> list[np.ndarray]:
        with fs.open_input_file(f"{root}/{filename}") as file:
            return np.split(
                np.frombuffer(file.read_at(sum(sizes), offset), np.uint8),
                np.cumsum(sizes)[:-1],
            )

    runs: list[list[Mapping]] = []
    for row in index_rows:
        prev = runs[-1][-1] if runs else None
        if prev and (row["part"], row["start"]) == (
            prev["part"],
            prev["start"] + prev["n_tokens"],
        ):
            runs[-1].append(row)
        else:
            runs.append([row])
    for run in runs:
        first, counts = run[0], [row["n_tokens"] for row in run]
        controls = read_chunks(
            f"{first['part']}.control",
            first["control_at"],
            [control_size(count) for count in counts],
        )
        data = read_chunks(
            f"{first['part']}.data", first["data_at"], [row["data_size"] for row in run]
        )
        yield from map(decode, controls, data, counts)
