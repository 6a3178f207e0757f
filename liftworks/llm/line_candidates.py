"""Candidate generation for a word-level edit-distance self-join of lines, using only DataFrame operations.

One edit changes at most q of a line's n-grams of q words. Under a global n-gram ordering, two similar
lines therefore share an n-gram within a short prefix of each (prefix filter; Xiao et al., 2008). The
prefix n-grams are the line's blocking keys. Any ordering finds all similar pairs, but putting rare
n-grams first yields few false positives. Long n-grams also matter: the number of unrelated pairs that
share a short one grows quadratically with corpus size. With e extra keys per line, similar lines share
e + 1 keys, which few other pairs do (Wang et al., 2012).

Most lines share too few n-grams with the whole corpus to be similar to any other line. They are pruned
first by a count filter, which is much cheaper than generating their keys.

Lines that quote the same passage all share its n-grams, whatever else they contain, which creates hot
keys. Such a hot-key group (the `crowd` column) is not joined on n-grams. Instead, the prefix filter is
applied to single words, ordered rarest first within the group, so the passage's words become keys only
for lines that contain little else. Each line belongs to at most a few groups, however many passages
it quotes.

Lines have the schema `(node, size, words)`: a unique numeric id, the word count, and the space-joined words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.functions.rows import total, union_all
from liftworks.llm.components import connected_components
from liftworks.llm.frames import hash_to_uniform
from liftworks.operators.joins import JoinLimits, find_hot_keys, build_bloom_filter
from liftworks.session import scoped_settings
from liftworks.sources.workspace import Materializer

_MAX_RUN_WORDS = 4
# Tuning parameters for n-gram ordering and for task and pass sizes. They do not affect results.
_SAMPLED_LINES = 20_000
_COMMON_RUNS = JoinLimits(rows_per_salt=3)
_CROWD_LINES = 32
_CROWDS_PER_LINE = 4
_TILE_LINES = 500
_KEY_PASSES = 3
_MAX_PASS_SHARE = 0.62
# Keep input partitions small to avoid spills: each task sorts its lines' n-grams, about 30x the lines' stored size.
_SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "8m"}
_TASK_RUNS = 1_000_000
_BUCKET_RUNS = 100_000
_TAG_BITS = 36


def max_edit_distance(size: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines when the longer one has `size` words."""
    return F.floor((1 - min_similarity) * size + 1e-9).cast("int")


def prune_isolated_lines(
    lines: DataFrame,
    min_similarity: float,
    materialize: Materializer,
    words_per_pass: int = 1,
) -> DataFrame:
    """Drop lines that share fewer n-grams with similar-sized lines than must survive the allowed edits.

    N-grams and lines are identified by short hashes. A collision can only increase a count, so no match is lost.
    """
    if not (run_words := _max_ngram_size(min_similarity)):
        return lines
    spark, size = lines.sparkSession, F.col("size")
    tagged = lines.withColumn(
        "tag", F.shiftrightunsigned(F.xxhash64("node"), 64 - _TAG_BITS)
    )
    frequent_keys = _find_frequent_ngrams(lines, min_similarity)
    pass_counts = []
    for size_filter, num_words, key_filter in _plan_passes(
        lines, min_similarity, words_per_pass
    ):
        num_tasks = num_words // _TASK_RUNS + 1
        num_buckets = num_words // _BUCKET_RUNS + 1
        # Buckets are hash-aggregated in memory without sorting, so cap the task size on both sides of the shuffle.
        settings = {
            "spark.sql.shuffle.partitions": str(num_tasks),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * _TASK_RUNS),
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                num_buckets + 1
            ),
        }
        signatures = _ngram_signatures(
            tagged.filter(size_filter).repartition(num_tasks, "tag"),
            min_similarity,
            frequent_keys,
        ).filter(key_filter)
        with scoped_settings(spark, settings):
            pass_counts.append(
                materialize(_count_shared_ngrams(signatures, num_buckets))
            )
    shared_counts = (
        union_all(pass_counts).groupBy("tag").agg(F.sum("count").alias("shared"))
    )
    # The bound also holds against a longer line: each extra word adds more n-grams than the extra edits it allows can change.
    min_shared = size * (1 - run_words * (1 - min_similarity)) + (run_words - 1) - 1e-6
    line_counts = tagged.select("node", "size", "tag").join(
        shared_counts.hint("merge"), "tag"
    )
    candidate_nodes = materialize(
        line_counts.filter(F.col("shared") >= min_shared).select("node")
    )
    return materialize(
        lines.transform(build_bloom_filter(candidate_nodes)).join(
            candidate_nodes.hint("merge"), "node", "left_semi"
        )
    )


def assign_leaders(
    lines: DataFrame,
    min_similarity: float,
    materialize: Materializer,
    words_per_pass: int = 1,
) -> DataFrame:
    """Pick a leader line per key and return `(key, node, size, rank, copies)` for the rest, with the leader as `other_*`.

    The keys are larger than the text, so inputs of more than `words_per_pass` words are shuffled in a few
    passes. Each pass picks its own leaders, and only shared keys are materialized.
    """
    with scoped_settings(lines.sparkSession, _SMALL_SCANS):
        return union_all(
            materialize(_pair_with_leaders(keys))
            for keys in _build_keys_per_pass(lines, min_similarity, words_per_pass)
        )


def leader_candidate_pairs(followers: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct line-leader pairs `(node, size, other_node)` that pass the position filter."""
    is_candidate = _passes_position_filter(
        min_similarity, F.lit(_max_ngram_size(min_similarity))
    )
    return (
        followers.filter(is_candidate).select("node", "size", "other_node").distinct()
    )


def find_unresolved_keys(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the follower rows, with their `root`, of keys that span multiple components in `roots (node, root)`."""
    with_roots = followers.join(roots.hint("merge"), "node", "left")
    return _filter_multi_root_keys(
        with_roots.select(
            "key",
            "node",
            "size",
            "rank",
            "copies",
            F.coalesce("root", "node").alias("root"),
        )
    )


def split_hot_keys(
    unresolved_keys: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    materialize: Materializer,
) -> DataFrame:
    """Replace the hot n-gram keys in the output of `find_unresolved_keys` with single-word keys.

    Adds each key's n-gram size as `run_words`. A line's hot n-grams are counted in `credit` and assumed
    to be shared with any line it joins on another n-gram. If they alone could produce a match, the line
    is also assigned to their hot-key groups.
    """
    run_words = _max_ngram_size(min_similarity)
    key = F.col("key")
    node_window = Window.partitionBy("node")
    is_hot = (F.col("holders") > _CROWD_LINES) & F.lit(run_words > 0)
    hot_ngram_count = F.sum(F.when(is_hot, F.col("copies")).otherwise(0)).over(
        node_window
    )
    annotated = materialize(
        unresolved_keys.withColumns(
            {
                "credit": hot_ngram_count,
                "crowd": F.min(F.when(is_hot, key)).over(node_window),
            }
        )
    )

    min_match_size = F.col("size") - max_edit_distance(F.col("size"), min_similarity)
    with_extra_keys = annotated.withColumn(
        "spare", _extra_key_count(min_match_size, min_similarity)
    )
    crowds = _assign_hot_key_groups(
        with_extra_keys.filter(is_hot & (F.col("credit") > F.col("spare"))),
        lines,
        materialize,
    )
    word_keys = materialize(_filter_multi_root_keys(_word_keys(crowds, min_similarity)))
    ngram_keys = (
        annotated.filter(~is_hot)
        .drop("crowd")
        .withColumn("run_words", F.lit(run_words))
    )
    return ngram_keys.unionByName(
        word_keys.withColumns({"credit": F.lit(0), "run_words": F.lit(1)})
    )


def remaining_candidate_pairs(
    unresolved_keys: DataFrame,
    min_similarity: float,
    materialize: Materializer,
    pairs_per_pass: int,
) -> DataFrame:
    """Return candidates `(node, size, other_node)` that share a `split_hot_keys` key but are in different components.

    Lines are joined to aggregated lists of lines from other components, so pairs within a component are
    never generated. Skewed keys are salted into tiles that are joined separately. Pairs are generated and
    materialized in passes of at most roughly `pairs_per_pass`, and those sharing too few keys are dropped.
    """
    root, num_tiles = F.col("root"), F.col("tiles")
    left = unresolved_keys.filter(root < F.col("highest")).withColumn(
        "tile", F.pmod(F.hash("node"), num_tiles)
    )
    right = (
        unresolved_keys.filter(root > F.col("lowest"))
        .groupBy(
            "key",
            "tiles",
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("root", "size", "rank", "credit")
            ),
        )
        .agg(F.collect_list("node").alias("others"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .drop("tiles")
    )

    def generate_pairs(batch: DataFrame) -> DataFrame:
        joined = batch.join(right.hint("merge"), ["key", "tile"])
        cross_component = joined.filter(
            (root < F.col("other_root"))
            & _passes_position_filter(min_similarity, F.col("run_words"))
        )
        extra_keys = _extra_key_count(
            F.least("size", "other_size"), min_similarity
        ) - F.least("credit", "other_credit")
        pairs = cross_component.select(
            "node",
            "size",
            extra_keys.alias("spare"),
            "copies",
            F.explode("others").alias("other_node"),
        )
        pair_counts = pairs.groupBy("node", "size", "other_node").agg(
            (F.sum("copies") - F.min("spare")).alias("excess")
        )
        return materialize(pair_counts.filter(F.col("excess") > 0).drop("excess"))

    num_passes = _count_cross_group_pairs(unresolved_keys) // pairs_per_pass + 1
    assigned_pass = F.pmod(F.xxhash64("node"), F.lit(num_passes))
    return union_all(
        generate_pairs(left.filter(assigned_pass == pass_index))
        for pass_index in range(num_passes)
    )


def _filter_multi_root_keys(keys: DataFrame) -> DataFrame:
    """Keep the rows of keys whose lines have multiple roots, adding each key's line count as `holders`."""
    key_stats = {
        "lowest": F.min("root"),
        "highest": F.max("root"),
        "holders": F.count("*"),
    }
    return (
        keys.withColumns(
            {
                name: value.over(Window.partitionBy("key"))
                for name, value in key_stats.items()
            }
        )
        .filter(F.col("lowest") < F.col("highest"))
        .withColumn("tiles", F.ceil(F.col("holders") / _TILE_LINES).cast("int"))
    )


def _assign_hot_key_groups(
    hot_key_rows: DataFrame, lines: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each line with its `root` once per hot-key group (`crowd`), up to `_CROWDS_PER_LINE` rows per line.

    Two lines have a group in common if they share more hot n-grams than either line's `spare` count. If a
    line would exceed the limit, the groups containing most of its n-grams are merged for all their members.
    """
    # All lines with a given n-gram must be in one group. Taking the minimum id usually maps a passage's n-grams to the same one.
    labeled = hot_key_rows.withColumn(
        "crowd", F.min("crowd").over(Window.partitionBy("key"))
    )
    ngram_counts = (
        labeled.repartition("node")
        .groupBy("node", "root", "spare", "crowd")
        .agg(F.sum("copies").alias("runs"))
    )
    fewest_ngrams_first = Window.partitionBy("node").orderBy("runs", "crowd")
    # Two lines still share an n-gram even if each drops up to half its `spare` count.
    required_groups = ngram_counts.withColumn(
        "so_far", F.sum("runs").over(fewest_ngrams_first)
    ).filter(2 * F.col("so_far") > F.col("spare"))
    merge_target = F.nth_value("crowd", _CROWDS_PER_LINE).over(fewest_ngrams_first)
    members = materialize(
        required_groups.select("node", "root", "crowd", merge_target.alias("other"))
    )
    merge_edges = members.filter(F.col("crowd") != F.col("other")).select(
        F.col("crowd").alias("node"), "other"
    )
    with_merged_ids = members.join(
        connected_components(merge_edges, materialize).toDF("crowd", "merged"),
        "crowd",
        "left",
    )
    merged = with_merged_ids.select(
        "node", "root", F.coalesce("merged", "crowd").alias("crowd")
    )
    prefiltered_lines = lines.transform(build_bloom_filter(members.select("node")))
    return (
        merged.repartition("node")
        .distinct()
        .join(prefiltered_lines.hint("merge"), "node")
    )


def _word_keys(crowds: DataFrame, min_similarity: float) -> DataFrame:
    """Return `(key, node, size, rank, copies, root)` for each line's rarest words in its group, keeping only shared words."""
    size, copies = F.col("size"), F.col("copies")
    words = crowds.select(
        "node", "size", "root", "crowd", F.explode(F.split("words", " ")).alias("word")
    )
    grouped_words = words.groupBy(
        "node", "size", "root", "crowd", F.xxhash64("crowd", "word").alias("key")
    )
    rarest_first = Window.partitionBy("node", "crowd").orderBy("holders", "key")
    return (
        grouped_words.agg(F.count("*").alias("copies"))
        .withColumn("holders", F.count("*").over(Window.partitionBy("key")))
        .withColumn("rank", (F.sum(copies).over(rarest_first) - copies).cast("int"))
        .filter(
            F.col("rank")
            <= max_edit_distance(size, min_similarity)
            + _extra_key_count(size, min_similarity)
        )
        .filter(F.col("holders") > 1)
        .select("key", "node", "size", "rank", "copies", "root")
    )


def _count_cross_group_pairs(unresolved_keys: DataFrame) -> int:
    """Count pairs of lines from different components, once for each key they share."""
    count = F.col("count")
    ordered_pair_count = (F.sum(count) * F.sum(count) - F.sum(count * count)).alias(
        "twice"
    )
    per_key = (
        unresolved_keys.repartition("key")
        .groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(ordered_pair_count)
    )
    return per_key.agg(total("twice")).first()[0] // 2


def _extra_key_count(size: Column, min_similarity: float) -> Column:
    """Return the number of keys beyond the minimum prefix: a quarter of the n-grams that must survive the allowed edits."""
    run_words = _max_ngram_size(min_similarity)
    intact_fraction = 1 - run_words * (1 - min_similarity) if run_words else 0
    return F.floor(size * (intact_fraction / 4)).cast("int")


def _pair_with_leaders(keys: DataFrame) -> DataFrame:
    key_window = Window.partitionBy("key")
    # Any line can represent its near-duplicates, but only a short line can represent those that add words to a passage.
    precedence = F.when(F.col("key").bitwiseAND(1) == 0, F.col("node")).otherwise(
        F.col("size")
    )
    leader_cols = {
        "other_node": F.min_by("node", precedence).over(key_window),
        "other_size": F.min_by("size", precedence).over(key_window),
        "other_rank": F.min("rank").over(key_window),
    }
    followers = (
        keys.repartition("key")
        .withColumns(leader_cols)
        .filter(F.col("node") != F.col("other_node"))
    )
    return followers.groupBy("key", *leader_cols, "node", "size").agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )


def _ngram_signatures(
    lines: DataFrame, min_similarity: float, frequent_keys: Sequence[int]
) -> DataFrame:
    """Return `(key, mark)` for each n-gram, where `mark` is a bit-packed signature.

    The high bits hold the n-gram hash plus the line's size class, and the low bits hold the line's `tag`.
    Size classes of similar lines differ by at most one, and so do their high bits for the same n-gram.
    N-grams in `frequent_keys` have zero high bits. They count as shared in any bucket, so their keys are
    rehashed to avoid skew.
    """
    key = F.col("key")
    tag = F.col("tag")
    is_frequent = F.col("is_common")
    size_class = F.floor(F.log("size") / (1e-3 - math.log(min_similarity)))
    with_base = lines.withColumn("base", F.shiftleft(size_class, _TAG_BITS) + tag)
    high_bits = F.shiftleft(F.shiftright(F.xxhash64(key), _TAG_BITS + 1), _TAG_BITS)
    ngrams = _explode_ngrams(with_base, _max_ngram_size(min_similarity)).withColumn(
        "is_common", _key_isin(frequent_keys)
    )
    return ngrams.select(
        F.when(is_frequent, F.xxhash64(tag, "start")).otherwise(key).alias("key"),
        F.when(is_frequent, tag).otherwise(high_bits + F.col("base")).alias("mark"),
    )


def _count_shared_ngrams(signatures: DataFrame, num_buckets: int) -> DataFrame:
    """Count shared `_ngram_signatures` as `(tag, count)`. Shuffling and sorting them as arrays is much cheaper than as rows."""
    bucketed = signatures.groupBy(F.pmod(F.hash("key"), F.lit(num_buckets))).agg(
        F.collect_list("mark").alias("marks")
    )
    # Sort in a separate step so the values are primitives in generated code, not boxed objects as in the aggregation.
    sorted_buckets = bucketed.select(
        F.explode(F.array(F.sort_array("marks"))).alias("marks")
    )
    exploded = sorted_buckets.select(
        "marks", F.posexplode_outer("marks").alias("place", "mark")
    )
    previous, current, following = (
        F.shiftright(F.get("marks", F.col("place") + offset), _TAG_BITS)
        for offset in (-1, 0, 1)
    )
    shared = exploded.filter(
        (current - previous <= 1) | (following - current <= 1) | (current == 0)
    )
    return shared.groupBy(
        F.col("mark").bitwiseAND(2**_TAG_BITS - 1).alias("tag")
    ).count()


def _plan_passes(
    lines: DataFrame, min_similarity: float, words_per_pass: int
) -> list[tuple[Column, int, Column]]:
    """Split the work into a few passes, each a tuple of (`size` filter, word count of matching lines, `key` filter).

    For every key that two similar lines share, some pass includes both. Similar lines are close in size,
    so passes cover overlapping size ranges. If any range would be too large, each pass instead generates
    all keys and keeps one hash partition of them.
    """
    # Safe to collect: a corpus of n words has at most sqrt(2 n) distinct line sizes.
    words_by_size = dict(
        sorted(lines.groupBy("size").agg(F.sum("size")).collect())
    ) or {1: 1}
    sizes = list(words_by_size)
    cumulative_words = list(accumulate(words_by_size.values()))
    num_passes = min(math.ceil(cumulative_words[-1] / words_per_pass), _KEY_PASSES)
    split_points = (
        sizes[
            bisect_right(
                cumulative_words, cumulative_words[-1] * pass_index / num_passes
            )
        ]
        for pass_index in range(1, num_passes)
    )
    boundaries = sorted(
        {
            0,
            sizes[-1],
            *(
                min(int(2 * point / (1 + min_similarity)), sizes[-1])
                for point in split_points
            ),
        }
    )
    ranges = [
        (int(min_similarity * (prev_max_size + 1)), max_size)
        for prev_max_size, max_size in pairwise(boundaries)
    ]
    words_by_range = {
        (low, high): sum(
            count for size, count in words_by_size.items() if low <= size <= high
        )
        for low, high in ranges
    }
    if max(words_by_range.values()) <= max(
        _MAX_PASS_SHARE * cumulative_words[-1], words_per_pass
    ):
        return [
            (F.col("size").between(*bounds), count, F.lit(True))
            for bounds, count in words_by_range.items()
        ]
    return [
        (
            F.lit(True),
            cumulative_words[-1],
            F.pmod("key", F.lit(num_passes)) == pass_index,
        )
        for pass_index in range(num_passes)
    ]


def _build_keys_per_pass(
    lines: DataFrame, min_similarity: float, words_per_pass: int = 1
) -> list[DataFrame]:
    """Build the blocking keys for each pass from `_plan_passes`."""
    frequent_keys = _find_frequent_ngrams(lines, min_similarity)
    passes = _plan_passes(lines, min_similarity, words_per_pass)
    return [
        _build_blocking_keys(
            lines.filter(size_filter), min_similarity, frequent_keys
        ).filter(key_filter)
        for size_filter, _, key_filter in passes
    ]


def _max_ngram_size(min_similarity: float) -> int:
    """Return the largest n for which some n-gram must survive the allowed edits, or 0 if similar lines may share no word."""
    return next(
        n for n in range(_MAX_RUN_WORDS, -1, -1) if n * (1 - min_similarity) < 1 - 1e-6
    )


def _find_frequent_ngrams(lines: DataFrame, min_similarity: float) -> list[int]:
    """Return the keys of a bounded number of frequent n-grams, estimated from a sample of lines."""
    if not (run_words := _max_ngram_size(min_similarity)):
        return []
    sample = lines.filter(
        hash_to_uniform(F.col("node")) * lines.count() < _SAMPLED_LINES
    )
    return [
        row.key
        for row in find_hot_keys(
            _explode_ngrams(sample, run_words), ["key"], _COMMON_RUNS
        ).collect()
    ]


def _build_blocking_keys(
    lines: DataFrame, min_similarity: float, frequent_keys: Sequence[int] = ()
) -> DataFrame:
    """Return `(node, size, rank, key)`, where at least `rank` of the line's n-grams precede the key and `frequent_keys` sort last."""
    size = F.col("size")
    run_words = _max_ngram_size(min_similarity)
    if not run_words:
        return lines.select(
            "node", "size", F.lit(0).alias("rank"), F.lit(0).alias("key")
        )
    # A line too short to allow one edit, even with a word added, cannot be similar to any other line.
    eligible_lines = lines.filter(max_edit_distance(size + 1, min_similarity) > 0)
    ngrams = _explode_ngrams(eligible_lines, run_words)
    if frequent_keys:
        ngrams = ngrams.withColumn(
            "key",
            F.when(_key_isin(frequent_keys), F.bitwise_not("key")).otherwise(
                F.col("key")
            ),
        )

    # A line's n-grams occupy the same rows of the partition before and after the sort, so ranking needs no window function.
    row_number = F.monotonically_increasing_id
    with_first_row = ngrams.select(
        (row_number() - F.col("start")).alias("first_row"), "key", "node", "size"
    )
    ranked = with_first_row.sortWithinPartitions("first_row", "key").withColumn(
        "rank", row_number() - F.col("first_row")
    )
    max_changed_ngrams = run_words * ((1 - min_similarity) * size + 1e-8)
    prefixes = ranked.filter(
        F.col("rank") <= max_changed_ngrams + _extra_key_count(size, min_similarity)
    )
    return prefixes.select("node", "size", F.col("rank").cast("int"), "key")


def _explode_ngrams(lines: DataFrame, run_words: int) -> DataFrame:
    """Return one row per n-gram with its `start` and `key`. Keys are negative and lowest for long n-grams, which tend to be rare."""
    # Pad both ends with empty words so that every word appears in the same number of n-grams.
    padding = F.lit(" " * (run_words - 1))
    padded = lines.withColumn(
        "words", F.split(F.concat(padding, "words", padding), " ")
    )
    ngram = [F.col("words")[F.col("start") + offset] for offset in range(run_words)]
    byte_length = F.least(sum(map(F.octet_length, ngram)), F.lit(127)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(*ngram), 8) - F.shiftleft(byte_length, 56)
    exploded = padded.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") + run_words - 2))
    )
    return exploded.withColumn("key", key).drop("words")


def _key_isin(keys: Sequence[int]) -> Column:
    """Build an `isin` predicate on the `key` column without making a JVM call per value."""
    return (
        F.expr(f"key IN ({', '.join(f'{key}L' for key in keys)})")
        if keys
        else F.lit(False)
    )


def _passes_position_filter(min_similarity: float, run_words: Column) -> Column:
    """Build a predicate that similar lines satisfy at their first shared keys: edits must account for all earlier unshared n-grams."""
    min_size = F.least("size", "other_size")
    max_size = F.greatest("size", "other_size")
    max_edits = max_edit_distance(max_size, min_similarity)
    min_suffix_len = F.least(
        F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank")
    )
    max_changed_ngrams = F.greatest(run_words, F.lit(1)) * max_edits
    return (min_size >= max_size - max_edits) & (
        min_suffix_len + _extra_key_count(min_size, min_similarity)
        >= max_size - max_changed_ngrams
    )
