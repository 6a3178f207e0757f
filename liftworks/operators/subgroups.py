"""Treatment effects within planned subgroups, such as countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, COUNTRIES, MIN_ARM_USERS
from liftworks.functions.distributions import chi_square_p_value
from liftworks.functions.rates import round_half_even
from liftworks.functions.rows import aggregate_into_rows, is_true, total
from liftworks.operators.experiment import (
    ARM_COUNTS,
    EFFECT,
    arm_counts,
    filter_min_arm_size,
    with_ztest,
)

OVERALL_SCOPE = "All"


def count_arms_by_subgroup(
    results: DataFrame,
    dim: str = "country",
    values: Sequence[str] = COUNTRIES,
    min_n: int = MIN_ARM_USERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return arm counts for each planned subgroup that has at least `min_n` users in both arms."""
    return filter_min_arm_size(
        arm_counts(results.filter(F.col(dim).isin(*values)), (*by, dim)), min_n
    )


def count_arms_by_scope(
    results: DataFrame, dim: str = "country", values: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return arm counts per `scope` in one pass: 'All' and each planned subgroup, including empty ones."""
    scope_filters = {OVERALL_SCOPE: F.lit(True)} | {
        value: F.col(dim) == value for value in values
    }
    subgroups_df = results.withColumn(dim, F.when(F.col(dim).isin(*values), F.col(dim)))
    scope_aggregates = (
        {"scope": scope}
        | {name: total(F.when(in_scope, F.col(name))) for name in ARM_COUNTS}
        for scope, in_scope in scope_filters.items()
    )
    return aggregate_into_rows(arm_counts(subgroups_df, [dim]), scope_aggregates)


def effect_report_columns() -> list[Column]:
    """Return the `experiment.with_ztest` columns formatted for a report. Significance uses the unrounded p-value."""
    return [
        F.col("n_control"),
        F.col("n_treatment"),
        round_half_even(EFFECT.baseline.rate * 100.0, 3).alias("cr_control_pct"),
        round_half_even(EFFECT.sample.rate * 100.0, 3).alias("cr_treatment_pct"),
        round_half_even(EFFECT.difference_pp, 3).alias("lift_pp"),
        round_half_even(F.col("p_value"), 4).alias("p_value"),
        F.when(F.col("significant"), "Yes").otherwise("No").alias("significant"),
    ]


def compute_subgroup_effects(
    results: DataFrame,
    dim: str = "country",
    values: Sequence[str] = COUNTRIES,
    min_n: int = MIN_ARM_USERS,
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a z-test at `alpha` on each planned subgroup that meets `min_n`, without multiple testing correction."""
    return with_ztest(
        count_arms_by_subgroup(results, dim, values, min_n, by), alpha
    ).select(*by, dim, *effect_report_columns())


def compute_bonferroni_effects(
    results: DataFrame,
    dim: str = "country",
    values: Sequence[str] = COUNTRIES,
    min_n: int = MIN_ARM_USERS,
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `compute_subgroup_effects` with `alpha` divided by the number of planned tests, including skipped ones."""
    return compute_subgroup_effects(
        results, dim, values, min_n, alpha / len(values), by
    )


def compare_subgroup_significance(
    results: DataFrame,
    dim: str = "country",
    values: Sequence[str] = COUNTRIES,
    min_n: int = MIN_ARM_USERS,
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each subgroup's lift with both uncorrected and Bonferroni-corrected significance."""
    return with_ztest(
        count_arms_by_subgroup(results, dim, values, min_n, by), alpha
    ).select(
        *by,
        dim,
        "n_control",
        "n_treatment",
        round_half_even(EFFECT.difference_pp, 3).alias("lift_pp"),
        round_half_even(F.col("p_value"), 4).alias("p_value"),
        "significant",
        is_true(F.col("p_value") < alpha / len(values)).alias("significant_corrected"),
    )


def _familywise_error_rate(num_tests: Column, alpha: float) -> Column:
    return 1.0 - F.pow(F.lit(1.0 - alpha), num_tests)


def familywise_error(
    effects: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of tests run and the uncorrected probability of at least one false positive."""
    num_tests = F.count("*")
    return effects.groupBy(*by).agg(
        num_tests.alias("tests"),
        _familywise_error_rate(num_tests, alpha).alias("familywise_error"),
    )


def with_familywise_error(
    effects: DataFrame, alpha: float = ALPHA, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `familywise_error` column. Each window partition has at most one row per planned test."""
    num_tests = F.count("*").over(Window.partitionBy(*by))
    return effects.withColumn(
        "familywise_error", _familywise_error_rate(num_tests, alpha)
    )


def compute_stratified_lift(
    results: DataFrame,
    dim: str = "country",
    values: Sequence[str] = COUNTRIES,
    min_n: int = MIN_ARM_USERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the lift with the same stratum weights in both arms, and Cochran's Q test for heterogeneity.

    The test result is null if there are fewer than two strata or any stratum has zero variance.
    """
    size = F.col("size")
    lift = F.col("lift")
    variance = F.col("variance")
    precision = F.try_divide(F.lit(1.0), variance)
    # Each window partition has at most one row per planned stratum.
    strata_window = Window.partitionBy(*by)
    pooled_lift = F.try_divide(
        F.sum(precision * lift).over(strata_window),
        F.sum(precision).over(strata_window),
    )
    is_testable = (F.count("*") >= 2) & (F.min(variance) > 0)
    return (
        count_arms_by_subgroup(results, dim, values, min_n, by)
        .withColumns(
            {
                "size": EFFECT.size.cast("double"),
                "lift": EFFECT.difference,
                "variance": EFFECT.variance,
            }
        )
        .withColumn("deviation", lift - pooled_lift)
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("strata"),
            (100.0 * F.sum(size * lift) / F.sum(size)).alias("lift_pp"),
            (100.0 * F.sqrt(F.sum(size * size * variance)) / F.sum(size)).alias(
                "se_pp"
            ),
            F.when(is_testable, F.sum(precision * F.col("deviation") ** 2)).alias(
                "cochran_q"
            ),
        )
        .withColumn(
            "heterogeneity_p",
            chi_square_p_value(F.col("cochran_q"), F.col("strata") - 1),
        )
    )
