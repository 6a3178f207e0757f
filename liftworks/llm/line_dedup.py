"""Exact and near-duplicate line removal for a corpus, using only DataFrame operations.

Each line is normalised to its lower-cased runs of letters and digits. Two lines are connected by an
edge when their word-level edit distance is small. Each connected component keeps its first occurrence.

Exact duplicates are collapsed before any join. Candidate lines share a blocking key; see
`line_candidates`. To limit edit distance computations, lines are first compared with one leader per
key. Only lines that remain in different components are then compared directly, so no match is missed.

Callers can also set a maximum Hamming distance between the SimHash fingerprints of the lines'
distinct words. The fingerprints then serve as blocking keys, and close pairs are found using the
pigeonhole principle: if d bits differ across b blocks, at least b - d blocks match exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.functions.rows import total, union_all
from liftworks.llm.components import connected_components
from liftworks.llm.frames import (
    bit_block_masks,
    document_key,
    pack_row,
    hash_to_uniform,
    unpack_row,
)
from liftworks.llm.line_candidates import (
    max_edit_distance,
    find_unresolved_keys,
    leader_candidate_pairs,
    remaining_candidate_pairs,
    assign_leaders,
    split_hot_keys,
    prune_isolated_lines,
)
from liftworks.llm.skew import (
    join_salted_summary,
    aggregate_with_salts,
    with_group_aggregates,
)
from liftworks.operators.joins import (
    JoinLimits,
    find_hot_keys,
    hot_keys,
    build_bloom_filter,
)
from liftworks.sources.workspace import (
    Materializer,
    checkpoint,
    checkpoint_as_table,
    scratch_tables,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Match any word separator except a single space. Listing a-z first skips the slower Unicode checks for most letters.
_NO_WORD = r"[^a-z\p{L}\p{M}\p{N}]"
_ODD_GAP = rf"{_NO_WORD}(?:{_NO_WORD}++|(?<! ))"
_MAX_AGREEING_BLOCKS = 5
_STRETCH_WORDS = 250
_MIN_PASS_WORDS = 10_000_000


def deduplicate_lines(
    docs: DataFrame,
    max_distance: int | None = None,
    min_similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each document's text and add `n_lines` and `n_removed` columns.

    Two lines match when `1 - word edit distance / word count of the longer line` is at least
    `min_similarity`. The retained occurrence has the smallest document id (nulls last), then the
    lowest line number. Among duplicate rows, only one keeps its lines.

    If `max_distance` is set, the lines' 64-bit fingerprints must also be within that Hamming distance.
    Small values are faster but miss many near-duplicates, especially short lines.

    Lines are split on line feeds. Lines with no letters or digits are always retained. Null text stays
    null and counts as zero lines. A document whose lines are all removed is returned with empty text.
    """
    if not 0 <= (max_distance or 0) < 32 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_distance must lie between 0 and 31, and min_similarity between 0 and 1"
        )
    texts = docs.select(
        document_key(docs, doc_id, text).alias("doc"), F.col(text).alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        if max_distance is None:
            canonical_lines = _dedup_by_similarity(texts, min_similarity, store)
        else:
            canonical_lines = _dedup_by_fingerprint(
                texts, max_distance, min_similarity, store
            )
        kept_lines = checkpoint_as_table(
            canonical_lines.groupBy("node.doc").agg(
                F.collect_list("node.line").alias("kept")
            )
        )
    return _rebuild_texts(docs, kept_lines, doc_id, text)


def line_fingerprints(texts: DataFrame) -> DataFrame:
    """Map `(doc, text)` to `(doc, line, digest, fingerprint)` for each line that contains a word.

    Line numbers are zero-based, and `digest` is a hash of the normalised line. No text is shuffled.
    SimHash votes are counted in generated code with packed counters, so one addition covers many bits:
    4-bit lanes for each chunk of seven words, and 32-bit lanes for the whole line.
    """
    # Include the partition id in the grouping key so that duplicate rows, however many, cannot overflow a lane.
    group_cols = ("partition", "no_id", "id", "digest", "line", "line_digest")
    mask4 = f"{0x1111_1111_1111_1111}L"
    mask32 = f"{2**32 + 1}L"
    # The hashes are sorted, so comparing each with its predecessor gives every distinct word one vote.
    is_new = (
        f"coalesce(word_{n + 1} != word_{n}, word_{n + 1} IS NOT NULL) AS new_{n}"
        for n in range(7)
    )
    distinct_count = " + ".join(f"int(new_{n})" for n in range(7)) + " AS voters"
    hashes = (f"if(new_{n}, word_{n + 1}, 0L) AS hash_{n}" for n in range(7))
    chunk_votes = (
        " + ".join(f"((hash_{n} >> {bit}) & {mask4})" for n in range(7))
        + f" AS few_{bit}"
        for bit in range(4)
    )
    line_votes = (
        f"sum((few_{bit % 4} >> {bit - bit % 4}) & (15 * {mask32})) AS votes_{bit}"
        for bit in range(32)
    )
    # After adding the bias, bit 30 of a lane is set if and only if more than half of the words voted for it.
    bias = f"({2**30 - 1} - (sum(voters) >> 1)) * {mask32} AS bias"
    majority_bits = " | ".join(
        f"((((votes_{bit} + bias) >> 30) & {mask32}) << {bit})" for bit in range(32)
    )
    return (
        texts.select("doc.*", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .withColumns(
            {"partition": F.spark_partition_id(), "words": _word_hashes(F.col("text"))}
        )
        .withColumns(
            {"line_digest": F.xxhash64("words"), "words": F.sort_array("words")}
        )
        .selectExpr(
            *group_cols,
            "words",
            "explode_outer(sequence(0, greatest(size(words) - 1, 0), 7)) AS first",
        )
        .filter(F.col("first") < F.size("words"))
        .selectExpr(
            *group_cols, *(f"get(words, first + {n - 1}) AS word_{n}" for n in range(8))
        )
        .selectExpr("*", *is_new)
        .selectExpr(*group_cols, distinct_count, *hashes)
        .selectExpr(*group_cols, "voters", *chunk_votes)
        .groupBy(*group_cols)
        .agg(*map(F.expr, (bias, *line_votes)))
        .selectExpr(
            "struct(no_id, id, digest) AS doc",
            "line",
            "line_digest AS digest",
            f"{majority_bits} AS fingerprint",
        )
    )


def find_close_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    agreeing_blocks: int | None = None,
    tile_size: int = 4096,
) -> DataFrame:
    """Return the unique `(fingerprint, other)` pairs of distinct fingerprints within Hamming distance `max_distance`.

    `agreeing_blocks` does not affect the result. Higher values replicate each fingerprint more often but
    make the join keys more selective. The default is just high enough for about one fingerprint per key.
    Keys with more than `tile_size` fingerprints are split into tiles, and each tile pair is joined separately.
    """
    agreeing_blocks = agreeing_blocks or _choose_agreeing_blocks(
        fingerprints.count(), max_distance
    )
    masks = [
        sum(blocks)
        for blocks in combinations(
            bit_block_masks(max_distance + agreeing_blocks), agreeing_blocks
        )
    ]
    keyed = fingerprints.withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
    keyed = keyed.select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"),
    )

    # A 1% sample is enough to detect hot keys, since tiling does not affect the result.
    key_sizes = (
        keyed.filter(hash_to_uniform(F.col("fingerprint")) < 0.01)
        .groupBy("key")
        .agg(F.sum(F.lit(100)).alias("size"))
    )
    skewed_keys = F.broadcast(
        hot_keys(key_sizes, ["key"], "size", JoinLimits(rows_per_salt=tile_size)).toDF(
            "key", "tiles"
        )
    )
    n_tiles = F.coalesce("tiles", F.lit(1))
    other_tile = F.col("partner")
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    join_key = F.xxhash64(
        "key", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    tiled = keyed.join(skewed_keys, "key", "left").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tiled = tiled.select("fingerprint", join_key.alias("cell"))

    left = F.col("own.fingerprint")
    right = F.col("other.fingerprint")
    pairs = tiled.alias("own").join(tiled.alias("other").hint("merge"), "cell")
    close_pairs = pairs.filter(
        (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    return close_pairs.select(left, right.alias("other")).distinct()


def _dedup_by_similarity(
    texts: DataFrame, min_similarity: float, store: Materializer
) -> DataFrame:
    """Return the first occurrence `(doc, line)` in each cluster of similar lines, as `node`."""
    lines = store(_normalised_lines(texts))
    corpus_words = max(lines.agg(total("size")).first()[0], _MIN_PASS_WORDS)
    # A key takes about three times as much space as a word.
    key_pass_words = max(corpus_words // 3, _MIN_PASS_WORDS)
    candidates = prune_isolated_lines(lines, min_similarity, store, key_pass_words)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(
            F.explode(F.array("node", "other_node")).alias("node")
        ).distinct()
        paired_lines = candidates.transform(build_bloom_filter(nodes)).join(
            nodes.hint("merge"), "node", "left_semi"
        )
        encoded = store(
            paired_lines.select(
                "node", _encode_words_as_chars(F.col("words")).alias("spelling")
            )
        ).hint("merge")
        # Each pair shuffles a copy of its line, so limit each pass to about the size of the corpus.
        n_passes = pairs.agg(total("size")).first()[0] // corpus_words + 1
        pass_id = F.pmod(F.xxhash64("node", "other_node"), F.lit(n_passes))
        partial_batches = (
            pairs.filter(pass_id == i).join(encoded, "node") for i in range(n_passes)
        )
        batches = (
            batch.join(_prefix_other_columns(encoded), "other_node")
            for batch in partial_batches
        )
        return union_all(store(_similar(batch, min_similarity)) for batch in batches)

    with_leaders = assign_leaders(candidates, min_similarity, store, key_pass_words)
    roots = connected_components(
        verify_pairs(store(leader_candidate_pairs(with_leaders, min_similarity))), store
    )
    unresolved = split_hot_keys(
        find_unresolved_keys(with_leaders, roots), candidates, min_similarity, store
    )
    missed_edges = verify_pairs(
        remaining_candidate_pairs(unresolved, min_similarity, store, corpus_words)
    )
    if not missed_edges.isEmpty():
        roots = connected_components(
            missed_edges.unionByName(roots.withColumnRenamed("root", "other")), store
        )
    clusters = lines.join(roots.hint("merge"), "node", "left").groupBy(
        F.coalesce("root", "node")
    )
    return clusters.agg(F.min("first").alias("node")).select("node")


def _dedup_by_fingerprint(
    texts: DataFrame, max_distance: int, min_similarity: float, store: Materializer
) -> DataFrame:
    """Deduplicate like `_dedup_by_similarity`, but only match lines with close fingerprints."""
    lines = store(_distinct_lines(texts))
    fingerprint_counts = store(lines.groupBy("fingerprint").count())
    close_pairs = store(
        find_close_fingerprint_pairs(
            fingerprint_counts.select("fingerprint"), max_distance
        )
    )
    candidates = store(
        _find_candidate_lines(texts, lines, fingerprint_counts, close_pairs)
    )
    duplicates = _cluster_candidates(candidates, close_pairs, min_similarity, store)
    return lines.select("node").join(duplicates, "node", "left_anti")


def _normalised_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's `words`, word count (`size`), `first` occurrence and unique id (`node`)."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    normalised = lines.select(
        F.trim(F.regexp_replace(F.lower("text"), _ODD_GAP, " ")).alias("words"),
        "doc",
        "line",
    )
    distinct = normalised.groupBy("words").agg(
        F.min(F.struct("doc", "line")).alias("first")
    )
    # Assign ids before filtering to block predicate pushdown, which would normalise every line twice.
    with_ids = distinct.withColumn("node", F.monotonically_increasing_id()).filter(
        F.col("words") != ""
    )
    return with_ids.withColumn(
        "size",
        F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "))) + 1,
    )


def _choose_agreeing_blocks(count: int, max_distance: int) -> int:
    sufficient = (
        blocks
        for blocks in range(1, _MAX_AGREEING_BLOCKS)
        if count <= 2 ** (64 / (max_distance / blocks + 1))
    )
    return next(sufficient, _MAX_AGREEING_BLOCKS)


def _split_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def _word_hashes(line: Column) -> Column:
    return F.transform(_split_words(line), lambda word: F.xxhash64(word))


def _encode_words_as_chars(line: Column) -> Column:
    """Hash each word to one of 2**20 characters so that `levenshtein` computes word-level edit distance."""
    code_points = F.transform(
        _word_hashes(line),
        lambda h: F.lpad(F.hex(F.pmod(h, F.lit(2**20)) + 2**16), 8, "0"),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised line's fingerprint and its first occurrence `(doc, line)` as `node`."""
    first_occurrence = F.min(F.struct("doc", "line")).alias("node")
    return (
        line_fingerprints(texts)
        .groupBy("digest", "fingerprint")
        .agg(first_occurrence)
        .drop("digest")
    )


def _find_candidate_lines(
    texts: DataFrame, lines: DataFrame, counts: DataFrame, close_pairs: DataFrame
) -> DataFrame:
    """Return `(fingerprint, node, spelling)` for lines whose fingerprint is equal or close to another line's."""
    paired = close_pairs.select(
        F.explode(F.array("fingerprint", "other")).alias("fingerprint")
    )
    candidate_keys = (
        counts.filter(F.col("count") > 1)
        .select("fingerprint")
        .unionByName(paired)
        .distinct()
    )
    candidates = lines.transform(build_bloom_filter(candidate_keys)).join(
        candidate_keys, "fingerprint", "left_semi"
    )
    per_doc = candidates.groupBy("node.doc").agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("wanted")
    )
    candidate_docs = (
        texts.transform(build_bloom_filter(per_doc.select("doc")))
        .dropDuplicates(["doc"])
        .join(per_doc, "doc")
    )
    encoded = F.transform(
        "wanted",
        lambda line: line.withField(
            "spelling", _encode_words_as_chars(F.col("lines")[line.node.line])
        ),
    )
    return candidate_docs.select(F.split("text", "\n").alias("lines"), "wanted").select(
        F.inline(encoded)
    )


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(
        *("other" if name == "fingerprint" else f"other_{name}" for name in df.columns)
    )


def _similar(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return `(node, other)` edges for the line pairs that meet `min_similarity`."""
    left = F.col("spelling")
    right = F.col("other_spelling")
    max_length = F.greatest(F.length(left), F.length(right))
    max_edits = max_edit_distance(max_length, min_similarity)

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + F.levenshtein(
            *(F.substring(line, start, _STRETCH_WORDS) for line in (left, right))
        )

    # Per-chunk distances sum to an upper bound. If it is within the limit, very long lines skip the quadratic search.
    upper_bound = F.aggregate(
        F.sequence(F.lit(1), max_length, F.lit(_STRETCH_WORDS)),
        F.lit(0),
        add_chunk_distance,
    )
    is_similar = F.when(
        (max_length > 4 * _STRETCH_WORDS) & (upper_bound <= max_edits), True
    ).otherwise(F.call_function("levenshtein", left, right, max_edits) >= 0)
    similar_pairs = pairs.filter((F.col("node") != F.col("other_node")) & is_similar)
    return similar_pairs.select("node", F.col("other_node").alias("other"))


def _cluster_candidates(
    candidates: DataFrame,
    close_pairs: DataFrame,
    min_similarity: float,
    store: Materializer,
) -> DataFrame:
    """Return `(node, root)` for each line in the same connected component as an earlier line."""
    leaders = store(
        aggregate_with_salts(
            candidates,
            ["fingerprint"],
            "node",
            leader=F.min(F.struct("node", "spelling")),
        )
    )
    with_leaders = join_salted_summary(candidates, leaders, ["fingerprint"], "node")
    member_pairs = with_leaders.select(
        "node",
        "spelling",
        *(F.col("leader")[n].alias(f"other_{n}") for n in ("node", "spelling")),
    )
    leader_lines = leaders.select("fingerprint", "leader.*")
    leader_pairs = (
        close_pairs.join(leader_lines, "fingerprint")
        .join(_prefix_other_columns(leader_lines), "other")
        .select(*member_pairs.columns)
    )
    roots = connected_components(
        _similar(member_pairs.unionByName(leader_pairs), min_similarity), store
    )

    clustered = store(
        candidates.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    missed_edges = store(
        _similar(_cross_group_pairs(clustered, close_pairs), min_similarity)
    )
    if missed_edges.isEmpty():
        return roots
    return connected_components(
        missed_edges.unionByName(roots.withColumnRenamed("root", "other")), store
    )


def _cross_group_pairs(clustered: DataFrame, close_pairs: DataFrame) -> DataFrame:
    """Return pairs of lines that have equal or close fingerprints but are in different components.

    Lines are bucketed by fingerprint and component. Buckets are paired first, so lines in the same
    component are never paired with each other. Large buckets are salted to avoid skew.
    """
    buckets = aggregate_with_salts(clustered, ["fingerprint", "root"], "node")
    unresolved = buckets.groupBy("fingerprint").count().filter(F.col("count") > 1)
    key_pairs = close_pairs.unionByName(
        unresolved.select("fingerprint", F.col("fingerprint").alias("other"))
    )
    root = F.col("root")
    other_root = F.col("other_root")
    is_cross_group = F.when(
        F.col("fingerprint") == F.col("other"), root < other_root
    ).otherwise(root != other_root)
    bucket_pairs = (
        key_pairs.join(buckets, "fingerprint")
        .join(_prefix_other_columns(buckets), "other")
        .filter(is_cross_group)
    )
    partial_pairs = join_salted_summary(
        clustered, bucket_pairs, ["fingerprint", "root"], "node"
    )
    return join_salted_summary(
        _prefix_other_columns(clustered),
        partial_pairs,
        ["other", "other_root"],
        "other_node",
    )


def _join_kept_lines(
    docs: DataFrame, kept: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Return `(row, kept)`, populating `kept` for only one of the rows that share an id and text.

    Such rows are shuffled to the same task, so rows with a hot id are deduplicated before the join.
    """

    def join_kept(df: DataFrame) -> DataFrame:
        is_first_copy = (
            F.row_number().over(Window.partitionBy("doc").orderBy("doc")) == 1
        )
        return df.join(kept, "doc", "left").select(
            "row", F.when(is_first_copy, F.col("kept")).alias("kept")
        )

    packed = pack_row(
        docs, doc=document_key(docs, doc_id, text), id_hash=F.xxhash64(doc_id)
    )
    hot_ids = checkpoint(find_hot_keys(packed, ["id_hash"]))
    if hot_ids.isEmpty():
        return join_kept(packed)
    hot_rows, other_rows = (
        packed.join(F.broadcast(hot_ids), "id_hash", how)
        for how in ("left_semi", "left_anti")
    )
    with_row_ids = checkpoint_as_table(
        hot_rows.withColumn("place", F.monotonically_increasing_id())
    )
    with_first = with_group_aggregates(
        with_row_ids, ["doc"], "place", first=F.min("place")
    )
    is_first = F.col("place") == F.col("first")
    rows_to_join = other_rows.unionByName(
        with_first.filter(is_first).select(*other_rows.columns)
    )
    return join_kept(rows_to_join).unionByName(
        with_first.filter(~is_first).select("row"), allowMissingColumns=True
    )


def _rebuild_texts(
    docs: DataFrame, kept: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Rebuild each text from its `kept` lines and any lines that contain no words."""
    lines = F.col("lines")
    empty_array = F.array().cast("array<int>")
    wordless_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~line.rlike(_WORD), i))
    )
    with_lines = (
        _join_kept_lines(docs, kept, doc_id, text)
        .withColumn("lines", F.split(F.col("row")[text], "\n"))
        .withColumn(
            "staying",
            F.sort_array(F.concat(F.coalesce("kept", empty_array), wordless_indices)),
        )
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "staying")
    )
    rebuilt_text = F.array_join(F.transform("staying", lambda i: lines[i]), "\n")
    return unpack_row(
        with_lines,
        **{text: rebuilt_text},
        n_lines=n_lines,
        n_removed=n_lines - n_retained,
    )
