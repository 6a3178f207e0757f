"""Detect and remove benchmark contamination in training text.

Benchmark items are indexed in a generalised suffix automaton. A single pass over a document's words
gives the longest benchmark match ending at each word. A match qualifies when it reaches the minimum
length, or covers enough of a short item.

The automata are built on executors and written to shared storage. Each scan task loads only the one it needs.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftworks.functions.rows import union_all
from liftworks.llm.frames import broadcast_model, map_texts, pack_row, unpack_row
from liftworks.llm.suffix_automaton import SuffixAutomaton
from liftworks.sources.folders import Folder
from liftworks.sources.workspace import checkpoint_as_table, new_scratch_path

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# Byte-level equivalent of _WORD_PATTERN: a translation table that lower-cases A-Z and maps non-word bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_MATCH_RESULT_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>, word_ranges array<array<int>>,
    spans array<struct<start: int, end: int>>, remainder string, remainder_is_hit boolean
"""
_ITEM_BLOCKS = 256
_CHUNK_BYTES = 250_000


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds. A match qualifies at `min_words` consecutive words, or `item_coverage` of the item's words.

    `automaton_bytes` caps the item text indexed by one automaton, which needs about 70 times that much memory
    in each Python worker. A larger benchmark costs one extra scan per automaton and gives the same result.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4_000_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and item_coverage above 0 and at most 1"
            )

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return min(
            self.min_words, math.ceil(round(self.item_coverage * n_item_words, 9))
        )


DEFAULT_LIMITS = MatchLimits()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = DEFAULT_LIMITS,
    text: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark (item_id, text)`.

    - `n_words`, `n_hit`: the total and matched word counts; `contaminated` is true if any word matched.
    - `item_ids`: the matched items, as sorted distinct strings. An item with a null id matches but is not listed.
    - `spans`: the matched passages, as code point offsets with an exclusive end.

    Items and documents without words match nothing. Duplicate documents each get their own result.
    """
    scanned = _scan(
        pack_row(docs, text=F.col(text)), _build_matchers(benchmark, limits)
    )
    outputs = {
        name: F.col("found")[name] for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return unpack_row(scanned, **outputs, contaminated=F.col("found.n_hit") > 0)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = DEFAULT_LIMITS,
    max_hit_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Remove benchmark passages from the documents. Uncontaminated documents are returned unchanged.

    A document is dropped if more than `max_hit_share` of its words match, or if removing a passage
    joins the surrounding words into a new match.
    """
    matchers = _build_matchers(benchmark, limits)
    result = F.col("found")
    scanned = _scan(pack_row(docs, text=F.col(text)), matchers)
    cleaned = scanned.filter(
        (result["n_hit"] <= max_hit_share * result["n_words"])
        & ~result["remainder_is_hit"]
    )
    cleaned = cleaned.select(
        "row",
        F.coalesce(result["remainder"], "text").alias("text"),
        (result["n_hit"] > 0).alias("cut"),
    )
    if len(matchers) > 1:
        # Only the last automaton has checked the remaining text of modified documents, so rescan with the others.
        cleaned = checkpoint_as_table(cleaned)
        rescanned = _scan(cleaned.filter("cut"), matchers[:-1])
        cleaned = cleaned.filter(~F.col("cut")).unionByName(
            rescanned.filter(result["n_hit"] == 0).select(*cleaned.columns)
        )
    return unpack_row(cleaned, **{text: F.col("text")})


class _Matcher:
    """A suffix automaton over benchmark items, with each state annotated by the match windows that can end there."""

    def __init__(
        self, items: Sequence[tuple[str | None, list[bytes]]], limits: MatchLimits
    ):
        self._automaton = automaton = SuffixAutomaton(words for _, words in items)
        ids_by_state: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            size, state = limits.window(len(words)), 0
            for end, word in enumerate(words, 1):
                state = automaton.moves[state][word]
                while automaton.depth[automaton.link[state]] >= size:
                    state = automaton.link[state]
                if end >= size:
                    ids_by_state[state][size].add(item_id)

        # Each state inherits windows through its suffix link. It has at most one window of each size.
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(
            automaton.depth
        )
        interned_ids: dict[frozenset, frozenset] = {}
        for state in sorted(
            range(1, len(automaton.depth)), key=automaton.depth.__getitem__
        ):
            ids_by_size = (
                (size, frozenset(ids - {None}))
                for size, ids in ids_by_state.pop(state, {}).items()
            )
            state_windows = tuple(
                (size, interned_ids.setdefault(ids, ids)) for size, ids in ids_by_size
            )
            self._windows[state] = state_windows + self._windows[automaton.link[state]]

    def match(self, words: Sequence[bytes]) -> tuple[list[list[int]], set[str]]:
        """Return the word ranges of all matching windows, and the ids of the matched items."""
        windows = self._windows
        ranges = []
        matched_id_sets = set()
        for end, state, length in self._automaton.stream(words):
            for size, item_ids in windows[state]:
                if length >= size:
                    ranges.append([end - size, end])
                    matched_id_sets.add(item_ids)
        return ranges, set().union(*matched_id_sets)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _match_document(
    matcher: _Matcher, text: bytes, prior_matches: dict | None = None
) -> tuple:
    words = _split_words(text)
    ranges, item_ids = matcher.match(words)
    if prior_matches:
        ranges += prior_matches["word_ranges"]
        item_ids.update(prior_matches["item_ids"])
    if not ranges:
        return len(words), 0, [], [], [], None, False

    ranges, decoded = _merge_ranges(ranges), text.decode(errors="replace")
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(decoded)]
    spans = [(word_spans[start][0], word_spans[end - 1][1]) for start, end in ranges]
    boundaries = [0, *(offset for span in spans for offset in span), len(decoded)]
    remainder = "".join(
        decoded[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    remainder_matches, _ = matcher.match(_split_words(remainder.encode()))
    n_hit = sum(end - start for start, end in ranges)
    return (
        len(words),
        n_hit,
        sorted(item_ids),
        ranges,
        spans,
        remainder,
        bool(remainder_matches),
    )


def _group_items_by_size(benchmark: DataFrame, max_bytes: int) -> DataFrame:
    """Return `(item_id, text, group)`, where each group holds at most `max_bytes` of text or a single item."""
    size = F.octet_length("text")
    block = F.pmod(F.hash("item_id", "text"), F.lit(_ITEM_BLOCKS))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items = items.filter(size > 0).withColumn("block", block)
    block_sizes, max_item_size = [0] * _ITEM_BLOCKS, 0
    for block_id, block_size, block_max in (
        items.groupBy("block").agg(F.sum(size), F.max(size)).collect()
    ):
        block_sizes[block_id], max_item_size = block_size, max(max_item_size, block_max)

    # Bucket items by cumulative byte offset. The stride leaves room for a group's last item;
    # an item that still overflows gets its own group.
    stride = max(
        max_bytes if sum(block_sizes) <= max_bytes else max_bytes - max_item_size,
        max_bytes // 2,
        1,
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("item_id", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.lit([0, *accumulate(block_sizes)])[F.col("block")] + F.sum(size).over(
        running_window
    )
    start = F.col("end") - size
    group_start = start - start % stride
    group = F.when(F.col("end") - group_start <= max_bytes, group_start).otherwise(
        start
    )
    return items.withColumn("end", end).select("item_id", "text", group.alias("group"))


def _build_matchers(benchmark: DataFrame, limits: MatchLimits) -> list[Broadcast]:
    """Build and broadcast one matcher per group of items, or a single empty matcher if there are no items."""

    def build_matcher_chunks(group: pa.Table) -> pa.Table:
        items = zip(
            group["item_id"].to_pylist(),
            map(_split_words, group["text"].to_pylist()),
            strict=True,
        )
        pickled = cloudpickle.dumps(_Matcher(list(items), limits))
        offsets = range(0, len(pickled), _CHUNK_BYTES)
        chunks = [pickled[offset : offset + _CHUNK_BYTES] for offset in offsets]
        return pa.table(
            {
                "group": [group["group"][0].as_py()] * len(chunks),
                "start": offsets,
                "piece": chunks,
            }
        )

    spark = benchmark.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "automata"))
    groups = _group_items_by_size(benchmark, limits.automaton_bytes).groupBy("group")
    matcher_chunks = groups.applyInArrow(
        build_matcher_chunks, "group long, start long, piece binary"
    )
    matcher_chunks.write.partitionBy("group").parquet(folder.path, compression="zstd")
    partition_paths = [
        folder.child(name)
        for name in sorted(folder.names_in("."))
        if name.startswith("group=")
    ]
    return [_share(spark, path) for path in partition_paths] or [
        broadcast_model(spark, _Matcher([], limits))
    ]


def _deserialize_matcher(pieces: pa.Table) -> _Matcher:
    return pickle.loads(b"".join(pieces.sort_by("start")["piece"].to_pylist()))


def _load_matcher(uri: str) -> _Matcher:
    filesystem, path = FileSystem.from_uri(uri)
    return _deserialize_matcher(
        pq.read_table(path, filesystem=filesystem, partitioning=None, use_threads=False)
    )


class _CallOnUnpickle:
    """Defer a function call until unpickling, so that its result becomes the broadcast value on each worker."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def _share(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a stored matcher's URI, or its serialised bytes if only Spark can read its file system."""
    uri = Folder(spark, path).uri
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return broadcast_model(
            spark,
            _CallOnUnpickle(_deserialize_matcher, spark.read.parquet(path).toArrow()),
        )
    return broadcast_model(spark, _CallOnUnpickle(_load_matcher, uri))


def _apply_matcher(matcher: Broadcast, *prior_matches: Column) -> Column:
    return map_texts(
        lambda *row: _match_document(matcher.value, *row),
        _MATCH_RESULT_SCHEMA,
        F.col("text"),
        *prior_matches,
    )


def _scan(packed: DataFrame, matchers: Sequence[Broadcast]) -> DataFrame:
    """Add the match result as the `found` column.

    A single matcher needs no shuffle. With several, the typically few matches from the others are
    joined on a hash of the text and passed to the last.
    """
    *other_matchers, last_matcher = matchers
    if not other_matchers:
        return packed.withColumn("found", _apply_matcher(last_matcher))
    keyed = packed.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    results = union_all(
        keyed.select("digest", _apply_matcher(matcher).alias("found"))
        for matcher in other_matchers
    )
    agg_exprs = (
        F.flatten(F.collect_set(F.col("found")[name])).alias(name)
        for name in ("word_ranges", "item_ids")
    )
    prior_matches = (
        results.filter(F.col("found.n_hit") > 0)
        .groupBy("digest")
        .agg(F.struct(*agg_exprs).alias("earlier"))
    )
    # Checkpointing gives Spark size statistics: it broadcasts the matches if small, and splits skewed keys otherwise.
    joined = keyed.join(checkpoint_as_table(prior_matches), "digest", "left")
    return joined.withColumn("found", _apply_matcher(last_matcher, F.col("earlier")))
