"""Bootstrap, A/A and Bayesian cross-checks of the z-test and its normal approximation.

The pandas UDFs are closures, so executors need NumPy but not this package. Each UDF receives only
the four aggregated arm counts per row, never user-level data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, CONTROL, MIN_ARM_USERS, PRACTICAL_LIFT_PP
from liftworks.functions.distributions import normal_two_sided_p_value
from liftworks.functions.proportions import ProportionComparison, Sample
from liftworks.functions.rows import total, union_all
from liftworks.operators.cleaning import in_arm
from liftworks.operators.experiment import ARM_COUNTS, EFFECT, filter_min_arm_size

_SPLITS_PER_DRAW = 8


def compute_bootstrap_interval(
    counts: DataFrame,
    resamples: int = 1000,
    min_n: int = MIN_ARM_USERS,
    min_outcomes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the lift and its 95% percentile bootstrap interval for each row of arm counts.

    Sampling n users with replacement from an arm where x of n converted gives Binomial(n, x/n)
    conversions, so each resample takes two exact binomial draws instead of a scan of the users.
    Rows are dropped unless both arms have at least `min_n` users and `min_outcomes` of each outcome.
    """

    @F.pandas_udf("ci_low_pp double, ci_high_pp double")
    def bootstrap_interval_udf(pdf: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for n_control, n_treatment, conv_control, conv_treatment in pdf.itertuples(
            index=False
        ):
            rng = np.random.default_rng(
                [seed, n_control, n_treatment, conv_control, conv_treatment]
            )
            control_rates = (
                rng.binomial(n_control, conv_control / n_control, resamples) / n_control
            )
            treatment_rates = (
                rng.binomial(n_treatment, conv_treatment / n_treatment, resamples)
                / n_treatment
            )
            bounds.append(
                np.percentile((treatment_rates - control_rates) * 100, [2.5, 97.5])
            )
        return pd.DataFrame(bounds, columns=["ci_low_pp", "ci_high_pp"])

    rarest_outcome_count = F.least(
        *(F.col(f"conv_{arm}") for arm in ARMS),
        *(F.col(f"n_{arm}") - F.col(f"conv_{arm}") for arm in ARMS),
    )
    keys = [name for name in counts.columns if name not in ARM_COUNTS]
    return (
        filter_min_arm_size(counts, min_n)
        .where(rarest_outcome_count >= min_outcomes)
        .withColumn("interval", bootstrap_interval_udf(F.struct(*ARM_COUNTS)))
        .select(*keys, EFFECT.difference_pp.alias("lift_pp"), "interval.*")
    )


def run_aa_tests(
    results: DataFrame, splits: int = 200, arm: str = CONTROL, seed: int = 0
) -> DataFrame:
    """Run A/A tests on `splits` random 50/50 splits of one arm. About 5% should be significant.

    Each split assigns users by one bit of a hash of their ID, so reruns and task retries are deterministic.
    Users are pre-aggregated by eight such bits at a time, and only those counts are exploded into
    individual splits. This takes an eighth of the work of generating one row per user and split.
    """
    num_draws = -(-splits // _SPLITS_PER_DRAW)
    assignment_bits = F.xxhash64(F.lit(seed), "draw", "user_id").bitwiseAND(
        2**_SPLITS_PER_DRAW - 1
    )
    bucket_counts_df = (
        results.where(in_arm(arm))
        .select(
            "user_id",
            "converted",
            F.explode(F.lit(list(range(num_draws)))).alias("draw"),
        )
        .groupBy("draw", assignment_bits.alias("sides"))
        .agg(F.count("*").alias("users"), F.sum("converted").alias("conversions"))
    )
    # Ensure one output row per split even if the arm is empty.
    all_draws_df = results.sparkSession.range(num_draws, numPartitions=1).select(
        F.col("id").cast("int").alias("draw")
    )
    in_group_a = F.getbit("sides", F.col("bit")) == 1
    comparison = ProportionComparison(Sample("n_a", "conv_a"), Sample("n_b", "conv_b"))
    return (
        union_all([bucket_counts_df, all_draws_df])
        .withColumn("bit", F.explode(F.lit(list(range(_SPLITS_PER_DRAW)))))
        .groupBy(
            (F.col("draw") * _SPLITS_PER_DRAW + F.col("bit") + 1).alias("split_no")
        )
        .agg(
            total("users").alias("users"),
            total("conversions").alias("conversions"),
            total(F.when(in_group_a, F.col("users"))).alias("n_a"),
            total(F.when(in_group_a, F.col("conversions"))).alias("conv_a"),
        )
        .where(F.col("split_no") <= splits)
        .withColumns(
            {
                "n_b": F.col("users") - F.col("n_a"),
                "conv_b": F.col("conversions") - F.col("conv_a"),
            }
        )
        .withColumn("z_stat", comparison.z_stat)
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
        .drop("n_b", "conv_b", "z_stat")
    )


def add_probability_to_beat(
    counts: DataFrame, threshold_pp: float = PRACTICAL_LIFT_PP, num_bins: int = 400
) -> DataFrame:
    """Add the posterior probabilities that the true lift exceeds zero and that it exceeds `threshold_pp`.

    Each rate has a uniform prior, hence a Beta posterior. Each posterior is discretised into `num_bins`
    bins over its own range, and the two are integrated numerically. The result is accurate to about 0.001
    for arms of one user to a billion. Rows without users in both arms are dropped.
    """

    def discretise_posterior(
        users: np.ndarray, conversions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bin width, bin centres and probability masses, with one row per experiment."""
        mean = (conversions + 1) / (users + 2)
        half_range = 10 * np.sqrt(mean * (1 - mean) / (users + 3))
        lower_bound = np.maximum(mean - half_range, 0.0)
        bin_width = (np.minimum(mean + half_range, 1.0) - lower_bound) / num_bins
        centres = lower_bound + bin_width * (np.arange(num_bins) + 0.5)
        log_density = conversions * np.log(centres) + (users - conversions) * np.log1p(
            -centres
        )
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        return bin_width, centres, mass / mass.sum(axis=1, keepdims=True)

    def compute_exceedance_probability(
        narrow: tuple, wide: tuple, margin: float
    ) -> np.ndarray:
        """Return P(narrow > wide + margin), assuming the `wide` posterior is smooth across the bins of `narrow`."""
        (_, points, weights), (bin_width, centres, mass) = narrow, wide
        position = np.clip(
            (points - margin - centres[:, :1]) / bin_width + 0.5, 0, num_bins
        )
        bin_index = np.minimum(position.astype(int), num_bins - 1)
        cumulative_mass, bin_mass = (
            np.take_along_axis(values, bin_index, axis=1)
            for values in (mass.cumsum(axis=1), mass)
        )
        return (
            weights * (cumulative_mass - (bin_index + 1 - position) * bin_mass)
        ).sum(axis=1)

    @F.pandas_udf("better double, meaningful double")
    def probability_to_beat_udf(pdf: pd.DataFrame) -> pd.DataFrame:
        control, treatment = (
            discretise_posterior(pdf[[f"n_{arm}"]].values, pdf[[f"conv_{arm}"]].values)
            for arm in ARMS
        )
        is_treatment_narrower = (treatment[0] <= control[0]).ravel()
        probabilities = {
            name: np.where(
                is_treatment_narrower,
                compute_exceedance_probability(treatment, control, margin),
                1 - compute_exceedance_probability(control, treatment, -margin),
            )
            for name, margin in (("better", 0.0), ("meaningful", threshold_pp / 100))
        }
        return pd.DataFrame(probabilities).clip(0.0, 1.0)

    return (
        filter_min_arm_size(counts)
        .withColumn("chances", probability_to_beat_udf(F.struct(*ARM_COUNTS)))
        .withColumns(
            {
                "prob_better": F.col("chances.better"),
                "prob_meaningful": F.least("chances.better", "chances.meaningful"),
            }
        )
        .drop("chances")
    )
