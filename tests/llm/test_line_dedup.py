"""Tests for fuzzy line deduplication, with a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from liftworks.llm import line_candidates, line_dedup
from liftworks.llm.line_dedup import find_close_fingerprint_pairs, deduplicate_lines
from liftworks.llm.queries import deduplicated_lines
from liftworks.session import scoped_settings
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import scratch_tables
from tests.compare import assert_rows_equal, stored_plans
from tests.llm.brute_force import (
    hamming_distance,
    bitwise_majority,
    find_connected_components,
)
from tests.llm.made_up import (
    generate_clustered_fingerprints,
    replace_random_words,
    read_rows,
    words,
)


def normalise_line(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_similarity(left: tuple, right: tuple) -> float:
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_word != right_word),
                )
            )
    return 1 - costs[-1] / max(len(left), len(right))


def find_word_overlap_pairs(
    lines: list[tuple], min_similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs with enough word overlap to reach `min_similarity`, as each unshared word costs an edit."""
    inverted_index = defaultdict(list)
    sizes = np.array([len(line) for line in lines])
    for i, line in enumerate(lines):
        overlap = np.zeros(i)
        for word, count in Counter(line).items():
            for occurrence in range(count):
                overlap[inverted_index[word, occurrence]] += 1
                inverted_index[word, occurrence].append(i)
        is_candidate = (
            overlap >= min_similarity * np.maximum(sizes[:i], len(line)) - 1e-6
        )
        yield from ((i, j) for j in np.flatnonzero(is_candidate))


def with_close_fingerprints(
    lines: list[tuple], max_distance: int
) -> Iterator[tuple[int, int]]:
    word_hashes = (
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(line)]
        for line in lines
    )
    fingerprints = np.array(
        [bitwise_majority(hashes) for hashes in word_hashes], np.uint64
    )
    for i, fingerprint in enumerate(fingerprints):
        yield from (
            (i, j)
            for j in np.flatnonzero(
                np.bitwise_count(fingerprints[:i] ^ fingerprint) <= max_distance
            )
        )


def brute_force_dedup(
    documents: list[tuple], max_distance: int | None = None, similarity: float = 0.8
) -> list[tuple]:
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in sorted(documents)
    }
    first_occurrence = {}
    for doc_id, doc_lines in lines_by_doc.items():
        for line_number, line in enumerate(doc_lines):
            first_occurrence.setdefault(normalise_line(line), (doc_id, line_number))
    distinct_lines = [line for line in first_occurrence if line]
    if max_distance is None:
        candidate_pairs = find_word_overlap_pairs(distinct_lines, similarity)
    else:
        candidate_pairs = with_close_fingerprints(distinct_lines, max_distance)
    edges = [
        (first_occurrence[distinct_lines[i]], first_occurrence[distinct_lines[j]])
        for i, j in candidate_pairs
        if edit_similarity(distinct_lines[i], distinct_lines[j]) >= similarity - 1e-12
    ]
    roots = set(
        find_connected_components(
            map(first_occurrence.get, distinct_lines), edges
        ).values()
    )
    retained_lines = {
        doc_id: [
            line
            for line_number, line in enumerate(doc_lines)
            if (doc_id, line_number) in roots or not normalise_line(line)
        ]
        for doc_id, doc_lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]) if doc_lines else None,
            len(doc_lines),
            len(doc_lines) - len(retained_lines[doc_id]),
        )
        for doc_id, doc_lines in lines_by_doc.items()
    ]


def test_deduplicated_lines_match_brute_force(spark, corpus_dir):
    expected = brute_force_dedup(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert_rows_equal(deduplicated_lines(spark, corpus_dir), expected)


def test_removes_lines_with_up_to_20_percent_of_words_changed_at_any_length(docs_of):
    texts, expected = [], []
    for size in (5, 6, 9, 10, 14, 15, 20, 39, 40, 80, 111):
        for num_edits in {1, size // 5, size // 5 + 1}:
            line = [f"w{len(texts)}x{pos}" for pos in range(size)]
            edit_positions = [*range(2, size, 5), 0][:num_edits]
            texts += [
                " ".join(line),
                " ".join(
                    "other" if n in edit_positions else word
                    for n, word in enumerate(line)
                ),
            ]
            expected += [0, int(num_edits <= size // 5)]
    assert_rows_equal(
        deduplicate_lines(docs_of(texts)).select("doc_id", "n_removed"),
        enumerate(expected),
    )


@pytest.mark.parametrize("similarity", [0, 0.4, 0.6, 0.8, 1])
def test_duplicates_depend_only_on_edit_similarity(docs_of, monkeypatch, similarity):
    monkeypatch.setattr(line_candidates, "_TILE_LINES", 4)
    rng, lines = random.Random(5), []
    vocabulary = ["w" * rng.randint(1, 5) + str(index) for index in range(25)]
    for _ in range(60):
        original = rng.choices(vocabulary, k=rng.randint(1, 26))
        for _ in range(6):
            line = list(original)
            for _ in range(rng.randint(1, len(line) // 4 + 1)):
                pos = rng.randint(0, len(line))
                line[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=rng.randint(0, 1)
                )
            lines.append(" ".join(line))
    rng.shuffle(lines)
    expected = brute_force_dedup(list(enumerate(lines)), similarity=similarity)
    assert_rows_equal(
        deduplicate_lines(docs_of(lines), min_similarity=similarity), expected
    )


def _create_lines_df(spark, texts: list[str]):
    rows = [(node, len(text.split()), text) for node, text in enumerate(texts)]
    return create_local_df(spark, rows, "node long, size int, words string")


@pytest.mark.parametrize("sizes", [[20] * 50, [10] * 60 + [30] * 20 + [100] * 10])
def test_each_pass_shuffles_under_two_thirds_of_blocking_keys(spark, sizes):
    lines_df = _create_lines_df(
        spark,
        [
            " ".join(f"w{n}x{pos}" for pos in range(size))
            for n, size in enumerate(sizes)
        ],
    )
    key_counts = [
        keys_df.count()
        for keys_df in line_candidates._build_keys_per_pass(lines_df, 0.8)
    ]
    assert (
        1.5 * max(key_counts)
        < line_candidates._build_blocking_keys(lines_df, 0.8).count()
        <= sum(key_counts)
    )


def test_lines_sharing_only_three_words_are_not_candidates(spark):
    lines_df = _create_lines_df(
        spark,
        [
            f"a{n} b{n} c{n} kind{n // 3} regards everybody d{n} e{n} f{n} g{n}"
            for n in range(30)
        ],
    )
    with scratch_tables(spark) as store:
        assert line_candidates.assign_leaders(lines_df, 0.8, store).isEmpty()


def test_finds_all_duplicates_across_multiple_passes(docs_of, monkeypatch):
    monkeypatch.setattr(line_candidates, "_MAX_PASS_SHARE", 1)
    monkeypatch.setattr(line_dedup, "_MIN_PASS_WORDS", 1)
    lines = [
        " ".join(f"w{size}x{pos}" for pos in range(start, size))
        for size in range(10, 60)
        for start in (0, 1, size // 5)
    ]
    passage = " ".join(f"quotation{pos}" for pos in range(14))
    lines += [
        " ".join([passage, *(f"v{n // 2}x{pos}" for pos in range(8)), f"u{n}"])
        for n in range(30)
    ]
    with stored_plans() as plans:
        result_df = deduplicate_lines(docs_of(lines))
    assert sum("levenshtein" in plan for plan in plans) > 2
    assert_rows_equal(result_df, brute_force_dedup(list(enumerate(lines))))


def test_finds_all_duplicates_when_dissimilar_lines_share_a_fingerprint(docs_of):
    """Reordered lines share a fingerprint without being similar, so the first line cannot represent the group."""
    rng, lines = random.Random(7), []
    for _ in range(4):
        vocabulary = words(rng, 60)
        for _ in range(3):
            shuffled = rng.sample(vocabulary, 60)
            lines += [
                " ".join(shuffled),
                " ".join(shuffled[2:] + shuffled[:2]),
                " ".join(shuffled[7:] + shuffled[:7]),
            ]
            lines += [
                replace_random_words(rng, " ".join(shuffled), rng.randint(1, 2))
                for _ in range(5)
            ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::20]) for start in range(20)]
    expected = brute_force_dedup(list(enumerate(texts)), max_distance=4)
    assert 24 < sum(num_removed for *_, num_removed in expected) < 84
    assert_rows_equal(deduplicate_lines(docs_of(texts), max_distance=4), expected)


@pytest.mark.parametrize(
    ("max_distance", "agreeing_blocks"),
    [(0, None), (1, 1), (3, None), (3, 2), (3, 4), (5, 2)],
)
def test_finds_each_close_pair_once_for_any_block_count(
    spark, max_distance, agreeing_blocks
):
    fingerprints = sorted(generate_clustered_fingerprints(random.Random(9)))
    pairs_df = find_close_fingerprint_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        agreeing_blocks,
    )
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ],
    )


def test_tiled_join_on_hot_key_finds_all_pairs(spark):
    fingerprints = range(1024)
    pairs_df = find_close_fingerprint_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), 2, tile_size=100
    )
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ],
    )


def test_long_lines_are_compared_without_truncation(docs_of):
    rng = random.Random(3)
    line = words(rng, 3000)
    variants = [
        line,
        line[1:] + line[:1],
        line[200:] + line[:200],
        line[:1500] + rng.sample(line[1500:], 1500),
    ]
    result_df = deduplicate_lines(docs_of(map(" ".join, variants)))
    assert_rows_equal(result_df.select("doc_id", "n_removed"), enumerate([0, 1, 1, 0]))


def test_handles_case_punctuation_blank_lines_and_duplicate_rows(spark):
    rows = [
        (None, "Read more\nOwn"),
        (2, "READ, more!\r\n\n---\nAgain\nagain\n---"),
        *[(3, "Twice\n")] * 2,
        (4, None),
    ]
    expected = [
        (None, "Own", 2, 1),
        (2, "READ, more!\r\n\n---\nAgain\n---", 6, 1),
        (3, "Twice\n", 2, 0),
        (3, "", 2, 1),
    ]
    assert_rows_equal(
        deduplicate_lines(create_local_df(spark, rows, "doc_id long, text string")),
        [*expected, (4, None, 0, 0)],
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0 AND id > 0, 'Page not found\\n--', concat('line', id)) AS text",
        "id AS place",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    result_df = deduplicate_lines(docs_df)
    with scoped_settings(spark, settings):
        rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.place for row in rows) == list(range(6000))
    duplicate_counts = Counter(
        row.text for row in rows if row.text != f"line{row.place}"
    )
    assert duplicate_counts == {"Page not found\n--": 1, "--": 1998}
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_shared_passage_does_not_cause_all_pairs_comparison(docs_of, monkeypatch):
    passage = [f"quotation{pos}" for pos in range(30)]
    lines = [
        " ".join([*passage, *(f"v{n // 2}x{pos}" for pos in range(19)), f"u{n}"])
        for n in range(200)
    ]
    pair_counts = []
    original_similar = line_dedup._similar

    def spy_similar(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, min_similarity)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    assert_rows_equal(
        deduplicate_lines(docs_of(lines)).select("doc_id", "n_removed"),
        [(n, n % 2) for n in range(200)],
    )
    assert sum(pair_counts) < 10 * len(lines)


@pytest.mark.parametrize(("crowd_lines", "similarity"), [(0, 0.8), (4, 0.8), (6, 0.6)])
def test_finds_all_duplicates_within_and_across_oversized_buckets(
    docs_of, monkeypatch, crowd_lines, similarity
):
    monkeypatch.setattr(line_candidates, "_CROWD_LINES", crowd_lines)
    rng, lines = random.Random(11), []
    vocabulary = ["w" * rng.randint(1, 5) + str(index) for index in range(150)]
    passages = [rng.choices(vocabulary, k=rng.randint(4, 25)) for _ in range(8)]
    for _ in range(150):
        parts = [
            *rng.sample(passages, rng.randint(1, 2)),
            rng.choices(vocabulary, k=rng.randint(0, 20)),
        ]
        line = [word for part in rng.sample(parts, len(parts)) for word in part]
        for _ in range(3):
            lines.append(" ".join(line))
            for _ in range(round(len(line) * (1 - similarity))):
                pos, (num_deleted, num_inserted) = rng.randrange(len(line)), rng.choice(
                    [(1, 1), (0, 1), (1, 0)]
                )
                line[pos : pos + num_deleted] = rng.choices(vocabulary, k=num_inserted)
    rng.shuffle(lines)
    expected = brute_force_dedup(list(enumerate(lines)), similarity=similarity)
    assert_rows_equal(
        deduplicate_lines(docs_of(lines), min_similarity=similarity), expected
    )


def _generate_overlapping_lines() -> list[str]:
    """Generate many short lines for each of 12 shared passages, plus pairs of long lines containing all 12."""
    passages = [[f"passage{n}x{pos}" for pos in range(20)] for n in range(12)]
    lines = [
        [
            *passages[n % 12],
            *(f"m{n % 12}x{pos}" for pos in range(8)),
            *(f"v{n}x{pos}" for pos in range(12)),
        ]
        for n in range(480)
    ]
    passage_words = [word for passage in passages for word in passage]
    lines += [
        [f"u{n}", *passage_words, *(f"w{n // 2}x{pos}" for pos in range(100))]
        for n in range(10)
    ]
    return [" ".join(line) for line in lines]


def test_tokenizations_per_line_are_bounded_regardless_of_shared_passages(
    docs_of, monkeypatch
):
    tokenization_counts = Counter()
    original_word_keys = line_candidates._word_keys

    def spy_word_keys(buckets_df, min_similarity):
        tokenization_counts.update(
            row.node for row in buckets_df.select("node").collect()
        )
        return original_word_keys(buckets_df, min_similarity)

    monkeypatch.setattr(line_candidates, "_word_keys", spy_word_keys)
    result_df = deduplicate_lines(docs_of(_generate_overlapping_lines()))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"),
        [(n, n % 2 if n >= 480 else 0) for n in range(490)],
    )
    assert max(tokenization_counts.values()) <= 4


@pytest.mark.parametrize("sizes", [[20] * 20, range(5, 60)])
def test_prunes_only_lines_with_too_few_shared_ngrams(spark, monkeypatch, sizes):
    monkeypatch.setattr(line_candidates, "_BUCKET_RUNS", 5)
    monkeypatch.setattr(line_candidates, "_TASK_RUNS", 500)
    similar_lines, isolated_lines = [], []
    for n, size in enumerate(sizes):
        substitution_base, deletion_base, copy_base, unique_words = (
            [f"{prefix}{n}x{pos}" for pos in range(size)] for prefix in "abcd"
        )
        edit_positions = range(2, size - 2, 5)
        similar_lines += [
            substitution_base,
            [
                "other" if pos in edit_positions else word
                for pos, word in enumerate(substitution_base)
            ],
        ]
        similar_lines += [
            deletion_base,
            [
                word
                for pos, word in enumerate(deletion_base)
                if pos not in edit_positions
            ],
        ]
        similar_lines += [[*copy_base[:-1], f"copy{index}"] for index in range(5)]
        isolated_lines.append([substitution_base[0], *unique_words[1:]])
    lines_df = _create_lines_df(
        spark, [" ".join(line) for line in similar_lines + isolated_lines]
    )
    with scratch_tables(spark) as store:
        assert_rows_equal(
            line_candidates.prune_isolated_lines(lines_df, 0.8, store).select("node"),
            zip(range(len(similar_lines))),
        )
