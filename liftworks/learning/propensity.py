"""Purchase propensity model based on device, gender and the weekday of the visit."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import CONFIRMATION, DIMENSIONS, UNKNOWN_SEGMENT
from liftworks.learning.classifier import (
    data_split,
    fit_classifier,
    in_split,
    attach_scores,
    with_probability,
)

FEATURES = (*DIMENSIONS, "weekday")


def build_purchase_examples(visitors_df: DataFrame, test_start_date: date) -> DataFrame:
    """Build features and label from `journey.build_visitors`. Visits on or after `test_start_date` are held out."""
    return visitors_df.select(
        "user_id",
        data_split(F.col("session_date") >= test_start_date),
        F.col(CONFIRMATION.flag).alias("purchased"),
        *DIMENSIONS,
        F.coalesce(F.dayname("session_date"), F.lit(UNKNOWN_SEGMENT)).alias("weekday"),
    )


def fit_propensity(counts_df: DataFrame) -> PipelineModel:
    """Fit the propensity model on the training split of the aggregated examples."""
    return fit_classifier(counts_df.filter(in_split("train")), FEATURES, "purchased")


def score_visitors(
    examples_df: DataFrame, counts_df: DataFrame, model: PipelineModel
) -> DataFrame:
    """Return each example with its predicted purchase probability as `score`."""
    return attach_scores(
        examples_df, with_probability(counts_df, model, "score"), FEATURES, ["score"]
    ).drop(*FEATURES)


def evaluate_propensity(counts_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute the visitor count, purchase rate, mean score and log loss for each data split."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("users")) / F.sum("users")

    purchased = F.col("purchased")
    score = F.col("score")
    return (
        with_probability(counts_df, model, "score")
        .groupBy("data_split")
        .agg(
            F.sum("users").alias("visitors"),
            weighted_mean(purchased.cast("int")).alias("purchase_rate"),
            weighted_mean(score).alias("mean_score"),
            weighted_mean(-F.log(F.when(purchased, score).otherwise(1 - score))).alias(
                "log_loss"
            ),
        )
    )
