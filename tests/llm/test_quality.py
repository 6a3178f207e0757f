"""Test the additive model on synthetic data and the quality classifier on held-out documents."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from liftworks.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from liftworks.llm.quality import (
    FEATURES,
    explain_model,
    fit_quality_model,
    score_quality,
    text_features,
)
from liftworks.llm.queries import document_quality, read_table
from tests.compare import assert_rows_equal
from tests.llm import made_up


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_is_high_for_both_classes(spark, corpus_dir):
    rows = document_quality(spark, corpus_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        made_up.read_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    labels = dict(made_up.read_rows(corpus_dir, "labels", "doc_id", "quality"))
    for label in (0, 1) if rows else ():
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, odd_corpus, tmp_path
):
    tables = made_up.generate_corpus()
    tables["labels"] = [
        (doc_id, int(not label) if is_held_out(doc_id) else label)
        for doc_id, label in tables["labels"]
    ]
    tables["documents"] = [
        (doc_id, text, "xx", "other", 0)
        for doc_id, text, *_ in reversed(tables["documents"])
    ]
    modified_dir = made_up.write_tables(tmp_path, tables)
    assert_rows_equal(
        document_quality(spark, modified_dir),
        document_quality(spark, odd_corpus).collect(),
    )


def test_pairwise_terms_learn_xor_interaction():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(pairs: int) -> tuple[AdditiveModel, float]:
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probability(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.95 > 0.75 > fit_and_evaluate(pairs=0)[1]
    )
    assert np.array_equal(
        AdditiveModel.from_json(model.to_json()).probability(features),
        model.probability(features),
    )


def test_predictions_approximate_true_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(1 - features[:, 0] ** 2))
    model = fit_additive_model(
        features,
        (rng.random(20_000) < true_probs).astype(float),
        BoostingParams(pairs=0),
    )
    assert np.abs(model.probability(features) - true_probs).mean() < 0.03


def test_text_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, text_features(b"Go go go #1!\n\nGo go go #1!\nend"), strict=True)
    )
    expected = {
        "upper_case_share": 2 / 30,
        "symbol_share": 2 / 30,
        "words": 9,
        "words_per_line": 3,
        "distinct_word_share": 4 / 9,
        "doubled_word_share": 2 / 9,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert text_features(b"") == [0] * len(FEATURES)


def test_training_caps_sample_size_and_defaults_to_even_odds_without_labels(
    spark, odd_corpus
):
    docs, labels = (
        read_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    single_class_model = fit_quality_model(
        docs.union(docs), labels.filter("quality = 1"), max_examples=20
    )
    assert (single_class_model.intercept, single_class_model.terms) == (
        pytest.approx(math.log(21)),
        (),
    )
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}
    assert (
        explain_model(spark, fit_quality_model(docs, labels)).count()
        == len(FEATURES) + BoostingParams().pairs
    )
