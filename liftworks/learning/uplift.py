"""Uplift modelling: predict each user's conversion probability under control and treatment.

A single logistic regression interacts the experiment arm with country, weekday and day part. Every
user is then scored twice, once under each arm.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, UNKNOWN_SEGMENT
from liftworks.learning.classifier import (
    data_split,
    fit_classifier,
    in_split,
    attach_scores,
    with_probability,
)
from liftworks.operators.experiment import ARM_COUNTS, arm_counts, with_interval

_HOURS_PER_DAY_PART = 6
_COVARIATES = ("country", "weekday", "day_part")
_FEATURES = ("arm", *(f"arm_{name}" for name in _COVARIATES))


def build_conversion_examples(users: DataFrame, test_start_date: date) -> DataFrame:
    """Select the covariates and conversion label of cleaned users enriched with a country.

    Users exposed on or after `test_start_date` form the test split.
    """
    exposure_time = F.col("event_timestamp")
    return users.select(
        "user_id",
        "experiment_group",
        "country",
        "converted",
        data_split(F.to_date(exposure_time) >= test_start_date),
        F.dayname(exposure_time).alias("weekday"),
        F.floor(F.hour(exposure_time) / _HOURS_PER_DAY_PART)
        .cast("string")
        .alias("day_part"),
    ).fillna(UNKNOWN_SEGMENT, _COVARIATES)


def _with_arm_features(examples: DataFrame, arm: Column) -> DataFrame:
    return examples.withColumns(
        {"arm": arm}
        | {f"arm_{name}": F.concat_ws("/", arm, name) for name in _COVARIATES}
    )


def fit_uplift(example_counts: DataFrame) -> PipelineModel:
    """Fit the model on the training split of the aggregated examples, using each example's observed arm."""
    return fit_classifier(
        _with_arm_features(
            example_counts.filter(in_split("train")), F.col("experiment_group")
        ),
        _FEATURES,
        "converted",
    )


def _score_cells(example_counts: DataFrame, model: PipelineModel) -> DataFrame:
    for arm in ARMS:
        example_counts = with_probability(
            _with_arm_features(example_counts, F.lit(arm)), model, f"p_{arm}"
        )
    return example_counts.withColumn(
        "uplift_pp", (F.col("p_treatment") - F.col("p_control")) * 100.0
    )


def score_uplift(
    examples: DataFrame, example_counts: DataFrame, model: PipelineModel
) -> DataFrame:
    """Add `p_control`, `p_treatment` and their difference in percentage points, `uplift_pp`, to every example."""
    score_cols = ["p_control", "p_treatment", "uplift_pp"]
    return attach_scores(
        examples, _score_cells(example_counts, model), _COVARIATES, score_cols
    ).drop("weekday", "day_part")


def lift_by_band(
    example_counts: DataFrame, model: PipelineModel, band_pp: float = 0.5
) -> DataFrame:
    """Compute the observed lift on the test split for each band of predicted uplift.

    In a good model, observed lift increases with predicted uplift.
    """
    test_scores = _score_cells(example_counts.filter(in_split("test")), model)
    banded = test_scores.withColumn("band", F.floor(F.col("uplift_pp") / band_pp))
    return with_interval(arm_counts(banded, ["band"], weight=F.col("users"))).select(
        (F.col("band") * band_pp).alias("predicted_from_pp"),
        ((F.col("band") + 1) * band_pp).alias("predicted_to_pp"),
        *ARM_COUNTS,
        "lift_pp",
        "ci_low_pp",
        "ci_high_pp",
    )
