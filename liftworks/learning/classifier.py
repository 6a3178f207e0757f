"""Logistic regression classifier for categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.functions.rows import union_all
from liftworks.operators.joins import KeyCounts
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import checkpoint

# Feature hashing bounds the model size, even for dirty, free-text features.
_NUM_HASH_FEATURES = 2**14
_MIN_PROBABILITY = 1e-12


def aggregate_examples(examples_df: DataFrame) -> DataFrame:
    """Group examples by all columns except `user_id`, with each group's row count as `users`."""
    return checkpoint(
        examples_df.groupBy(examples_df.drop("user_id").columns).agg(
            F.count("*").alias("users")
        )
    )


def fit_classifier(
    counts_df: DataFrame, features: Sequence[str], label: str, l2_penalty: float = 1.0
) -> PipelineModel:
    """Train on the output of `aggregate_examples` to predict the binary `label` from string `features`.

    `l2_penalty` is the precision of a normal prior on each weight: it shrinks the weights of rare
    values and matters less as data grows. A pseudo-count of 0.5 is added for each label, so that
    even empty or single-class data can be fitted.
    """
    prior_df = create_local_df(
        counts_df.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, users double"
    )
    train_df = union_all(
        [
            counts_df.select(
                *features, F.col(label).cast("double").alias("label"), "users"
            ),
            prior_df,
        ]
    )
    # Rebalance to avoid unnecessary tasks in each iteration; sort to make the fit reproducible.
    train_df = checkpoint(
        train_df.hint("rebalance", *features).sortWithinPartitions(*features, "label")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="users",
        regParam=l2_penalty / train_df.agg(F.sum("users")).first()[0],
        standardization=False,
        tol=1e-8,
        maxIter=200,
        rawPredictionCol="",
        predictionCol="",
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(train_df))])


def with_probability(
    counts_df: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.least(probability, F.lit(1 - _MIN_PROBABILITY)), F.lit(_MIN_PROBABILITY)
    )
    return model.transform(counts_df).select(
        *counts_df.columns, clipped.alias(output_col)
    )


def attach_scores(
    examples_df: DataFrame,
    scored_counts_df: DataFrame,
    features: Sequence[str],
    score_cols: Sequence[str],
) -> DataFrame:
    """Join `score_cols` from the scored aggregates to each example, using its non-null `features` as the key.

    A lookup in generated code is much cheaper than running model inference for every user.
    """
    lookup_df = scored_counts_df.groupBy(*features).agg(
        F.sum("users").alias("users"), *(F.max(name).alias(name) for name in score_cols)
    )
    return KeyCounts(lookup_df, features, "users").join(
        examples_df, "inner", add=score_cols
    )


def data_split(is_test: Column) -> Column:
    """Return 'test' where the condition is true, and 'train' where it is false or null."""
    return F.when(is_test, "test").otherwise("train").alias("data_split")


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named `data_split`."""
    return F.col("data_split") == name
