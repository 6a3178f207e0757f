"""Document quality classifier based only on text features.

Each text is reduced to a small set of features that apply to any whitespace-delimited language. An
additive model is fitted to a bounded sample of labelled documents. Scoring takes a single pass with no
shuffle, and `explain_model` reports each feature's contribution to the score.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from liftworks.llm.frames import map_texts, pack_row, hash_to_uniform, unpack_row
from liftworks.sources.readers import create_local_df

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')

FEATURES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "vocabulary_growth",
    "top_word_share",
    "doubled_word_share",
    "repeated_line_share",
    "sentence_line_share",
)
DEFAULT_BOOSTING = BoostingParams()


def text_features(text: bytes) -> list[float]:
    """Compute the `FEATURES` vector for a full text. Zero denominators are replaced with 1, so empty shares are 0."""
    words = text.split()
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    word_counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ).tolist(),
        len(words),
        len(text) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / n_lines,
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 100_000,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    doc_id: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit a model that predicts `labels[label]` (1 for high quality, 0 for low quality) from text features.

    At most `max_examples` labelled documents are sampled by id hash, which bounds both the broadcast
    labels and the feature rows collected to the driver. Other label values, null ids and labels with no
    matching document are ignored. With no training examples, every score is 0.5.
    """
    doc_key = F.col(doc_id).cast("string").alias("doc")
    valid_labels = (
        labels.select(doc_key, F.col(label).cast("double").alias("label"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
    )
    draw = hash_to_uniform(F.col("doc"))
    # Downsample the labels first so that each task contributes few rows to the limit.
    sampled_labels = (
        valid_labels.filter(draw * valid_labels.count() <= 2 * max_examples)
        .distinct()
        .orderBy(draw, "label")
        .limit(max_examples)
    )
    examples = docs.select(doc_key, F.col(text).alias("text")).join(
        F.broadcast(sampled_labels), "doc"
    )
    examples = examples.select(
        "doc",
        "label",
        map_texts(text_features, "array<double>", F.col("text")).alias("values"),
    )
    sample = (
        examples.distinct()
        .orderBy(draw, "label", "values")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability that a document is high quality. Null text is scored as empty."""
    return unpack_row(_pack_with_score(docs, model, text), score=F.col("score"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return unpack_row(
        _pack_with_score(docs, model, text).filter(F.col("score") >= min_score)
    )


def explain_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return each model term's features and its minimum and maximum contribution to the log-odds."""
    rows = [
        ([FEATURES[i] for i in term.features], term.table.min(), term.table.max())
        for term in model.terms
    ]
    return create_local_df(
        spark, rows, "features array<string>, lowest double, highest double"
    )


def _pack_with_score(docs: DataFrame, model: AdditiveModel, text: str) -> DataFrame:
    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(value.as_py() or b"") for value in texts])
        return pa.array(model.probability(features.reshape(-1, len(FEATURES))))

    # Mark the UDF nondeterministic, or Spark would inline it into the filter on its result and evaluate it twice.
    return pack_row(
        docs,
        score=F.arrow_udf(score_batch, "double").asNondeterministic()(
            F.col(text).cast("binary")
        ),
    )
