"""Tests for secret scanning. All credentials are fake, either hard-coded or generated with a seeded RNG."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.llm import format_automata
from liftworks.llm.format_automata import FormatAutomata, learn_automaton
from liftworks.llm.queries import document_secrets
from liftworks.llm.secrets import (
    common_format_examples,
    label_by_rules,
    learn_formats,
    redact,
    scan_secrets,
)
from tests.llm.made_up import generate_random_text, read_rows

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
NON_SECRET_STRINGS = """
    internationalization Donaudampfschifffahrtsgesellschaft getElementsByClassName AbstractSingletonProxyFactoryBean
    MAXIMUM_CONNECTION_TIMEOUT www.example.org/news/2024/summer-holidays.html usr/share/zoneinfo/Europe/Berlin
    4111111111111111 2024-03-05-12-30-45 123e4567-e89b-12d3-a456-426614174000 state-of-the-art-equipment
    org.apache.spark.sql.functions annual_report_2023_final.pdf
""".split()


@pytest.fixture(scope="module")
def formats(spark):
    return learn_formats(common_format_examples(spark))


def test_rule_spans_match_reference_regexes(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in document_secrets(spark, corpus_dir).collect()
    }
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert len(rows_by_id) == len(documents)
    for doc_id, text in documents:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans, row = [span for _, _, span in spans], rows_by_id[doc_id]
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans) for kind, *_ in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format_")
        ] == expected_spans
        assert expected_spans or not row.spans


def test_assignment_span_starts_at_keyword(spark, docs_of, tmp_path):
    # Fake credential for testing.
    docs_of([f"😀 Token = '{'0a' * 12}' secret: short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = document_secrets(spark, str(tmp_path)).collect()
    assert row[1:5] == (1, 0, 1, hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest())


def test_state_merging_preserves_prefix_and_collapses_suffix_into_loop():
    rng = random.Random(2)
    examples = ["key_" + generate_random_text(rng, 20, "01234567") for _ in range(400)]
    transitions, bits = learn_automaton(examples)
    assert len(transitions) == 4 + 1 + 1
    assert np.exp2(-bits).sum(axis=1) == pytest.approx(1)
    assert np.array_equal(learn_automaton(reversed(examples))[1], bits)

    unseen = generate_random_text(rng, 20, "01234567")
    costs = FormatAutomata({"key": (transitions, bits)}).bits(
        [f"key_{unseen}", f"kex_{unseen}", f"key_{unseen[:-1]}z"]
    )[:, 0]
    assert costs[0] == pytest.approx(20 * 3, abs=7) and min(costs[1:]) > costs[0] + 10


def test_chunked_scoring_of_long_values_matches_sequential_scoring(monkeypatch):
    rng = random.Random(4)
    transitions, bits = learn_automaton(
        "key_" + generate_random_text(rng, 20, "01234567") for _ in range(400)
    )
    # This automaton is a modular counter, so its current state always depends on its start state.
    cyclic_transitions = (
        np.zeros_like(transitions) + np.roll(np.arange(len(transitions)), -1)[:, None]
    )
    automata = FormatAutomata(
        {"key": (transitions, bits), "counting": (cyclic_transitions, bits)}
    )
    values = [
        "key_" + generate_random_text(rng, length - 4, "01234567key_")
        for length in (24, 16_383, 16_384, 16_385, 50_000)
    ]
    chunked_costs = automata.bits(values)
    monkeypatch.setattr(format_automata, "_STRETCH", 10**9)
    assert chunked_costs == pytest.approx(automata.bits(values), rel=1e-10)


def test_detects_credentials_by_format_without_keyword(docs_of, formats):
    rng = random.Random(99)
    generators = {
        "github_token": lambda: "ghp_" + generate_random_text(rng, 36),
        "aws_access_key": lambda: "ASIA"
        + generate_random_text(rng, 16, string.ascii_uppercase + "234567"),
        "stripe_key": lambda: "sk_live_" + generate_random_text(rng, 24),
        "upper_hex_key": lambda: generate_random_text(rng, 40, "0123456789ABCDEF"),
        "base64_key": lambda: generate_random_text(rng, 43) + "=",
    }
    credentials = [
        (kind, generate()) for kind, generate in generators.items() for _ in range(40)
    ]
    rows = scan_secrets(
        docs_of(f"Voilà, {value}. End" for _, value in credentials), formats
    ).collect()
    for kind in generators:
        hits = [
            [tuple(span[:3]) for span in row.secrets]
            == [(f"format_{kind}", 7, 7 + len(value))]
            for row, (credential_kind, value) in zip(rows, credentials, strict=True)
            if credential_kind == kind
        ]
        assert sum(hits) >= 38, kind


def test_long_non_secret_tokens_are_not_flagged(docs_of, formats):
    rows = scan_secrets(docs_of([*NON_SECRET_STRINGS, None, ""]), formats).collect()
    assert [row.text for row in rows if row.secrets != []] == []


def test_learns_new_format_from_corpus(spark, docs_of, formats):
    rng = random.Random(3)
    values = [
        f"acme-{generate_random_text(rng, 12, string.digits)}" for _ in range(200)
    ]
    labelled_df = label_by_rules(docs_of(f"password: {value}" for value in values[1:]))
    no_keyword_df = docs_of([f"try {values[0]} first"])
    assert scan_secrets(no_keyword_df, formats).first().secrets == []
    (span,) = (
        scan_secrets(
            no_keyword_df,
            learn_formats(labelled_df.union(common_format_examples(spark))),
        )
        .first()
        .secrets
    )
    assert tuple(span[:3]) == ("format_assign_value", 4, 21)


@pytest.mark.parametrize("length", [6, 15])
def test_learns_and_detects_short_format_without_keyword(spark, docs_of, length):
    rng = random.Random(length)
    # Fake credentials for testing.
    values = [f"k7Q{generate_random_text(rng, length - 3)}" for _ in range(340)]
    labelled_df = label_by_rules(docs_of(f"password: {value}" for value in values[40:]))
    assert {row.value for row in labelled_df.collect() if row.is_secret} == set(
        values[40:]
    )

    benign_text = "Several well-known words, 123456 of them, on 2024-03-05 in README.md and 10.0.0.12, getName or Windows11"
    texts = [f"try {value} first" for value in values[:40]] + [
        benign_text,
        *NON_SECRET_STRINGS,
    ]
    rows = scan_secrets(
        docs_of(texts), learn_formats(labelled_df.union(common_format_examples(spark)))
    ).collect()
    detected_spans = [[tuple(span[:3]) for span in row.secrets] for row in rows]
    assert detected_spans[:40].count([("format_assign_value", 4, 4 + length)]) >= 38
    assert not any(detected_spans[40:])


def test_redaction_merges_overlapping_spans(docs_of, formats):
    key = generate_random_text(random.Random(4), 40, "0123456789abcdef")
    scanned_df = scan_secrets(
        docs_of([f"é token={key} and passwd: letmein!", key, "clean", None]), formats
    )
    redacted = [
        text
        for (text,) in scanned_df.select(
            redact(F.col("text"), F.col("secrets"))
        ).collect()
    ]
    assert redacted == [
        "é token=[SECRET] and passwd: [SECRET]!",
        "[SECRET]",
        "clean",
        None,
    ]


def test_learn_formats_requires_secret_and_non_secret_examples(spark):
    with pytest.raises(ValueError, match="harmless"):
        learn_formats(common_format_examples(spark, 3).filter("is_secret"))
