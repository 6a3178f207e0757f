"""Queries that fit machine learning models to the funnel and experiment data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftworks.definitions import CONFIRMATION, HOME
from liftworks.learning.adjusted_effect import fit_logistic_effects
from liftworks.learning.rules import learn_abandonment_rules
from liftworks.plans import scoring
from liftworks.plans.models import EXPERIMENT_RESULTS, Models
from liftworks.sources.workspace import new_scratch_path


def conversion_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of conversion on arm and country to estimate the country-adjusted effect."""
    return fit_logistic_effects(
        Models.from_parquet(spark, data_dir)[EXPERIMENT_RESULTS]
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor's purchase probability with a model trained on visits before April 2025."""
    visitors = Models.from_parquet(spark, data_dir).visitors([HOME, CONFIRMATION])
    return scoring.score_purchase_propensity(
        visitors, new_scratch_path(spark, "propensity"), test_from=date(2025, 4, 1)
    )


def conversion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned user's conversion probability under both arms, training on users exposed before 21 March 2025."""
    users = Models.from_parquet(spark, data_dir).timed_results()
    return scoring.score_conversion_uplift(
        users, new_scratch_path(spark, "uplift"), test_from=date(2025, 3, 21)
    )


def abandonment_driver_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a few interpretable rules for the segments with the highest payment abandonment, validated on a holdout set."""
    return learn_abandonment_rules(Models.from_parquet(spark, data_dir).visitors())
