"""Tests for the license scan, with a brute-force comparison of every block and template as the reference."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from liftworks.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from liftworks.llm.licenses import scan_licenses
from liftworks.llm.queries import document_licenses
from liftworks.sources.readers import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.brute_force import tokenize_alphanumeric
from tests.llm.made_up import read_rows


def brute_force_license_matches(
    text: str | None, templates: dict, threshold: float, ngram_size: int = 2
) -> list[tuple]:
    def extract_ngrams(passage: str) -> set[tuple]:
        words = tokenize_alphanumeric(passage)
        return set(zip(*(words[offset:] for offset in range(ngram_size)), strict=False))

    blocks = re.split(r"(?<=[.!?])\r?\n|\n[ \t\r]*\n", text or "")
    labelled_ngrams = [
        (label, extract_ngrams(template))
        for label, texts in templates.items()
        for template in texts
    ]
    return sorted(
        (block_index, label, len(template_ngrams & block_ngrams) / len(template_ngrams))
        for block_index, block_ngrams in enumerate(map(extract_ngrams, blocks))
        for label, template_ngrams in labelled_ngrams
        if template_ngrams & block_ngrams
        and Fraction(len(template_ngrams & block_ngrams), len(template_ngrams))
        >= Fraction(str(threshold))
    )


def test_phrases_and_labels_match_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        words = tokenize_alphanumeric(text)
        phrase_hits = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts, phrase_labels = [start for start, _ in phrase_hits], {
            label for _, label in phrase_hits
        }
        matches = brute_force_license_matches(text, LICENSE_TEMPLATES, 0.8)
        labels = [
            ",".join(sorted(label_set))
            for label_set in (
                phrase_labels,
                phrase_labels | {label for _, label, _ in matches},
            )
        ]
        score = max((containment for _, _, containment in matches), default=0.0)
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(phrase_hits),
                first_start,
                last_start,
                *labels,
                score,
            )
        )
    assert_rows_equal(document_licenses(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("threshold", "token_words"), [(0.3, 1), (0.7, 1), (1.0, 1), (0.4, 2), (0.1, 3)]
)
def test_candidate_filters_preserve_all_matches(docs_of, threshold, token_words):
    rng = random.Random(threshold)

    def generate_sentence(max_words: int) -> str:
        return " ".join(
            f"w{int(rng.expovariate(0.15))}" for _ in range(rng.randint(0, max_words))
        )

    templates = {
        f"label{index}": [generate_sentence(12), generate_sentence(5)]
        for index in range(10)
    }
    texts = ["\n\n".join(generate_sentence(25) for _ in range(4)) for _ in range(100)]
    rows = (
        scan_licenses(docs_of(texts), templates, threshold, token_words)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        brute_force_license_matches(text, templates, threshold, token_words)
        for text in texts
    ]
    assert [list(map(tuple, row.matches)) for row in rows] == expected
    assert any(row.matches for row in rows)


def test_detects_wrapped_and_reworded_notice_in_duplicate_rows(spark):
    notice = "Intro.\n# Redistribution and use in source or binary form, with or without\n# modification, are permitted"
    notice += " provided that the following conditions are met:"
    docs_df = create_local_df(
        spark,
        [(1, notice, 0), (1, notice, 0), (None, "Plain.", 0)],
        "doc_id long, text string, doc int",
    )
    assert_rows_equal(
        scan_licenses(docs_df).select("doc_id", "labels"),
        [(1, ["bsd"]), (1, ["bsd"]), (None, [])],
    )


def test_standard_notices_match_only_their_own_license_variant(docs_of):
    notices = {
        "cc-by": "This work is licensed under the Creative Commons Attribution 4.0 International License",
        "cc-by-nc": "Photo: CC BY-NC 2.0",
        "cc-by-nd": "Available under the Creative Commons Attribution-NoDerivs 3.0 Unported License",
        "cc-by-sa": "This file is licensed under the Creative Commons Attribution-Share Alike 3.0 Unported license",
        "agpl": "SPDX-License-Identifier: AGPL-3.0-or-later",
    }
    rows = scan_licenses(docs_of(notices.values())).orderBy("doc_id").collect()
    assert [{match.label for match in row.matches} for row in rows] == [
        {label} for label in notices
    ]


def test_detects_notices_from_published_packages(docs_of):
    """These notices are quoted from packages' copyright files. None was used to write a template."""
    notices = [
        (
            "cc-by",
            "and is licensed under the Creative Commons Attribution 3.0 license (CC-BY-3.0).",
        ),
        (
            "cc0",
            "A Work made available under CC0 may be protected by copyright and related or neighboring rights",
        ),
        (
            "lgpl",
            "Parts of this work are licensed under the terms of the GNU Library General Public License.",
        ),
        (
            "lgpl",
            "including gutf8.c and gunidecomp.c, all licensed under LGPL and copyright hold by:",
        ),
        ("gpl", "The documentation is licensed under the GPLv2 (or later), see below."),
        (
            "mpl",
            "except where explicitly noted otherwise is released under the Mozilla Public License v 2.0.",
        ),
        (
            "mpl",
            "The Source Code of this file is available under the Mozilla Public License, v. 2.0",
        ),
    ]
    rows = (
        scan_licenses(docs_of(text for _, text in notices)).orderBy("doc_id").collect()
    )
    for (label, text), row in zip(notices, rows, strict=True):
        assert label in {match.label for match in row.matches}, text


def test_reordered_notice_words_do_not_match(docs_of):
    assert (
        scan_licenses(docs_of(["The rights of all who reserved a seat."]))
        .first()
        .labels
        == []
    )


def test_empty_templates_and_phrases_return_no_matches(docs_of):
    assert_rows_equal(
        scan_licenses(docs_of(["MIT License"]), {}, phrases={}),
        [(0, 2, [], [], [], 0.0)],
    )
