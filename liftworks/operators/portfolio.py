"""Multiple testing correction and lift shrinkage across experiments.

Both operators take the output of `experiment.arm_counts`, one row per experiment. The number of
experiments grows with the data, so these rows are never collected to the driver or ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, MIN_ARM_USERS
from liftworks.operators.experiment import EFFECT, filter_min_arm_size, with_ztest
from liftworks.operators.joins import hot_keys, salted_join
from liftworks.sources.workspace import checkpoint

# P-values are bucketed into equal-width blocks on a log scale for ranking. A double spans 745 log units,
# so there are fewer than 200,000 blocks, each holding at most 0.4% of uniformly distributed p-values.
_BLOCKS_PER_LOG_UNIT = 256
_LOG_OF_ZERO = -746.0

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12


def adjust_p_values(
    counts: DataFrame, by: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Return each testable experiment's p-value with its Bonferroni and Benjamini-Hochberg adjustments."""
    tests = checkpoint(
        with_ztest(counts.filter(EFFECT.z_stat.isNotNull())).select(*by, "p_value")
    )
    test_count = tests.count()
    p_value_counts = tests.groupBy("p_value").agg(F.count("*").alias("ties"))
    q_values = _compute_q_values(p_value_counts, test_count)
    return salted_join(
        tests,
        q_values,
        ["p_value"],
        hot_keys(p_value_counts, ["p_value"], "ties"),
        "inner",
    ).select(
        *by,
        "p_value",
        F.least(F.col("p_value") * test_count, F.lit(1.0)).alias("p_bonferroni"),
        "q_value",
        (F.col("q_value") < alpha).alias("is_discovery"),
    )


def _compute_q_values(p_value_counts: DataFrame, test_count: int) -> DataFrame:
    """Compute each distinct p-value's q-value: the minimum `p * test_count / rank` at or above it.

    The rank and the minimum are both cumulative over all p-values. Each is computed within a block,
    then combined with a summary of the other blocks. Only the summaries, one row per block and so
    bounded in size, go through a single-partition window and are broadcast.
    """
    log_p = F.coalesce(F.log("p_value"), F.lit(_LOG_OF_ZERO))
    bucketed = p_value_counts.withColumn("block", F.floor(log_p * _BLOCKS_PER_LOG_UNIT))
    block_window = Window.partitionBy("block")
    lower_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    higher_blocks = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    offsets = bucketed.groupBy("block").agg(
        F.sum(F.sum("ties")).over(lower_blocks).alias("below")
    )
    rank = F.coalesce("below", F.lit(0)) + F.sum("ties").over(
        block_window.orderBy("p_value")
    )
    scaled = bucketed.join(F.broadcast(offsets), "block").withColumn(
        "scaled", F.col("p_value") * test_count / rank
    )

    min_above = scaled.groupBy("block").agg(
        F.min(F.min("scaled")).over(higher_blocks).alias("above")
    )
    q_value = F.least(
        F.min("scaled").over(block_window.orderBy(F.desc("p_value"))),
        F.col("above"),
        F.lit(1.0),
    )
    return scaled.join(F.broadcast(min_above), "block").select(
        "p_value", q_value.alias("q_value")
    )


def shrink_lifts(
    counts: DataFrame, by: Sequence[str], min_n: int = MIN_ARM_USERS
) -> DataFrame:
    """Apply empirical Bayes shrinkage to each lift, pulling noisier estimates closer to the pooled mean.

    `tau2` is the Paule-Mandel estimate of the variance of the true lifts, and `pooled_lift_pp` estimates
    their mean. Experiments with zero variance or fewer than `min_n` users in either arm are excluded.
    """
    effects = checkpoint(
        filter_min_arm_size(counts, min_n)
        .select(
            *by,
            EFFECT.difference_pp.alias("lift_pp"),
            (EFFECT.variance * 10_000.0).alias("variance"),
        )
        .filter(F.col("variance") > 0)
    )
    pooled_lift, tau2 = _fit_paule_mandel(effects)
    variance = F.col("variance")
    return effects.select(
        *by,
        "lift_pp",
        F.lit(pooled_lift).alias("pooled_lift_pp"),
        F.lit(tau2).alias("tau2"),
        ((tau2 * F.col("lift_pp") + variance * pooled_lift) / (tau2 + variance)).alias(
            "shrunk_lift_pp"
        ),
    )


def _fit_paule_mandel(effects: DataFrame) -> tuple[float, float]:
    """Return the weighted mean lift and the `tau2` at which Q, the weighted sum of squared residuals, is k - 1.

    Each iteration runs one aggregation that returns a few sums. 1/Q is concave and nearly linear in
    `tau2`, so Newton's method on it converges monotonically from 0 in a few iterations.
    """
    mean = tau2 = 0.0
    for _ in range(_MAX_ITERATIONS):
        weight, residual = 1.0 / (F.col("variance") + tau2), F.col("lift_pp") - mean
        moments = [
            F.sum(weight**order * residual**power)
            for order in (1, 2)
            for power in (0, 1, 2)
        ]
        count, sum_w, sum_wr, sum_wr2, sum_w2, sum_w2r, sum_w2r2 = effects.agg(
            F.count("*"), *moments
        ).first()
        if count == 0:
            return mean, tau2
        shift = sum_wr / sum_w
        mean += shift
        q = sum_wr2 - shift * sum_wr
        if count == 1 or q <= (count - 1) * (1 + _TOLERANCE):
            return mean, tau2
        neg_derivative = sum_w2r2 - 2 * shift * sum_w2r + shift * shift * sum_w2
        tau2 += q * (q - (count - 1)) / ((count - 1) * neg_derivative)
    raise ArithmeticError(
        f"the variance between experiments did not settle in {_MAX_ITERATIONS} iterations"
    )
