"""Tests for benchmark contamination detection and removal, with a brute-force n-gram lookup as the reference."""

from __future__ import annotations

import hashlib
import pickle
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm import decontamination
from liftworks.llm.decontamination import MatchLimits, decontaminate, find_contamination
from liftworks.llm.queries import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
    read_table,
)
from liftworks.llm.suffix_automaton import SuffixAutomaton
from liftworks.sources.folders import Folder
from liftworks.sources.readers import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm.brute_force import tokenize_alphanumeric
from tests.llm.made_up import read_rows, words


def create_benchmark_df(spark, *texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_reports_longest_match_at_each_position(items, text):
    match_lengths = {
        end: length for end, _, length in SuffixAutomaton(items).stream(text)
    }
    for end in range(1, len(text) + 1):
        longest = max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in item for item in items)
            ),
            default=0,
        )
        assert match_lengths.get(end, 0) == longest


def test_contamination_matches_brute_force_ngram_lookup(spark, corpus_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus_dir, "benchmark", "item_id", "text"):
        item_tokens = tokenize_alphanumeric(text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + 10])].add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        doc_tokens, matched_positions, matched_ids = (
            tokenize_alphanumeric(text),
            set(),
            set(),
        )
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(doc_tokens) - size + 1)
        ):
            if (ngram := tuple(doc_tokens[start : start + size])) in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc_tokens),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    result_df = benchmark_contamination(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, corpus_dir)


def test_splitting_benchmark_across_automata_gives_same_result(spark, odd_corpus):
    docs_df, benchmark_df = (
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    unsplit_df, split_df = (
        find_contamination(docs_df, benchmark_df, MatchLimits(automaton_bytes=size))
        for size in (10**6, 400)
    )
    assert unsplit_df.filter("contaminated").count() >= 5
    assert_rows_equal(split_df, unsplit_df.collect())


def test_does_not_collect_items_or_broadcast_automata(spark, docs_of, monkeypatch):
    items = [" ".join(f"i{item}w{word}" for word in range(100)) for item in range(200)]
    benchmark_df = create_benchmark_df(spark, *items)
    broadcast_sizes = []

    def spy_broadcast(value, original_broadcast=spark.sparkContext.broadcast):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(
        type(benchmark_df),
        "toLocalIterator",
        lambda *_: pytest.fail("the items left the executors"),
    )
    result_df = find_contamination(
        docs_of(items), benchmark_df, MatchLimits(automaton_bytes=60_000)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(item, 100, [str(item)]) for item in range(200)],
    )
    assert len(broadcast_sizes) == 3 and max(broadcast_sizes) < 10_000


def test_grouping_respects_size_limit_and_preserves_all_items(spark):
    sizes = [*range(1, 130), 700, 700]
    rows = decontamination._group_items_by_size(
        create_benchmark_df(spark, *("x" * size for size in sizes)), 100
    ).collect()
    sizes_by_group = defaultdict(list)
    for row in rows:
        sizes_by_group[row.group].append(len(row.text))
    assert sorted(len(row.text) for row in rows) == sizes
    assert all(
        sum(group) <= 100 or len(group) == 1 for group in sizes_by_group.values()
    )


def test_supports_shared_folder_readable_only_by_spark(spark, docs_of, monkeypatch):
    monkeypatch.setattr(Folder, "uri", "unknown://folder")
    assert (
        find_contamination(
            docs_of(["so one two three"]), create_benchmark_df(spark, "one two three")
        )
        .first()
        .n_hit
        == 3
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 1])
def test_removes_contaminated_spans_and_keeps_clean_documents(
    spark, docs_of, automaton_bytes
):
    first_item, second_item = (
        " ".join(f"{prefix}{n}" for n in range(12)) for prefix in "qz"
    )
    filler = " ".join(words(random.Random(0), 30))
    head = " ".join(first_item.split()[:6])
    tail = " ".join(first_item.split()[6:])
    texts = [
        f"É {filler}: «x» {first_item.upper()}! {filler} {second_item}",
        f"{filler} {head}",
        f"Mostly {first_item}",
        f"{filler} {head} {second_item} {tail}",
        None,
        "",
    ]
    limits = MatchLimits(automaton_bytes=automaton_bytes)
    cleaned_df = decontaminate(
        docs_of(texts).union(docs_of(texts[:1])),
        create_benchmark_df(spark, first_item, second_item),
        limits,
    )
    assert_rows_equal(
        cleaned_df,
        [(0, f"É {filler}: «x» ! {filler} ")] * 2 + [(1, texts[1]), (4, None), (5, "")],
    )


def test_item_coverage_flags_partial_match_and_spans_use_code_points(spark, docs_of):
    docs_df = docs_of(["😀 What is two, plus four?"])
    benchmark_df = create_benchmark_df(spark, "what is two plus three")
    assert not find_contamination(docs_df, benchmark_df).first().contaminated
    row = find_contamination(
        docs_df, benchmark_df, MatchLimits(item_coverage=0.8)
    ).first()
    assert (row.n_hit, row.item_ids, [tuple(span) for span in row.spans]) == (
        4,
        ["0"],
        [(2, 19)],
    )
