"""Train a model on a time-based split, score all users, and evaluate it on the holdout set."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from liftworks.learning import propensity, uplift
from liftworks.learning.classifier import aggregate_examples
from liftworks.sources.readers import create_local_df
from liftworks.sources.tables import read_mart, write_mart
from liftworks.sources.workspace import checkpoint_as_table

logger = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a new model version, and only then update the `current` pointer that `load_model` reads."""
    version_name = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{version_name}")
    write_mart(
        create_local_df(spark, [(version_name,)], "name string"), f"{path}/current"
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved at `path`."""
    return PipelineModel.load(
        f"{path}/{read_mart(spark, f'{path}/current').first().name}"
    )


def score_purchase_propensity(
    visitors_df: DataFrame, output_dir: str, test_from: date
) -> DataFrame:
    """Store `propensity_model` and its `propensity_quality`; return the stored model's scores."""
    spark = visitors_df.sparkSession
    examples_df = checkpoint_as_table(
        propensity.build_purchase_examples(visitors_df, test_from)
    )
    aggregated_df = aggregate_examples(examples_df)
    save_model(
        spark,
        propensity.fit_propensity(aggregated_df),
        f"{output_dir}/propensity_model",
    )

    model = load_model(spark, f"{output_dir}/propensity_model")
    for row in write_mart(
        propensity.evaluate_propensity(aggregated_df, model),
        f"{output_dir}/propensity_quality",
    ).collect():
        logger.info(
            "log loss on %d %s visitors: %.6f",
            row.visitors,
            row.data_split,
            row.log_loss,
        )
    return propensity.score_visitors(examples_df, aggregated_df, model)


def score_conversion_uplift(
    users: DataFrame, output_dir: str, test_from: date
) -> DataFrame:
    """Write the lift observed on the holdout set to `uplift_bands`, and return uplift scores for all clean users."""
    examples_df = checkpoint_as_table(
        uplift.build_conversion_examples(users, test_from)
    )
    aggregated_df = aggregate_examples(examples_df)
    model = uplift.fit_uplift(aggregated_df)
    write_mart(uplift.lift_by_band(aggregated_df, model), f"{output_dir}/uplift_bands")
    return uplift.score_uplift(examples_df, aggregated_df, model)
