"""Payment abandonment analysis: segment significance tests and sample sizes for follow-up experiments.

All operators take the output of `journey.build_visitors`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import (
    CONFIRMATION,
    DEVICES,
    DIMENSIONS,
    GENDERS,
    PAYMENT,
    Z_95,
    Z_POWER_80,
)
from liftworks.functions.distributions import (
    chi_square_p_value,
    normal_two_sided_p_value,
)
from liftworks.functions.proportions import ProportionComparison, Sample
from liftworks.functions.rows import total
from liftworks.sources.workspace import checkpoint


def is_payer() -> Column:
    """Return whether a visitor reached payment."""
    return F.col(PAYMENT.flag)


def is_completer() -> Column:
    """Return whether a visitor reached both payment and confirmation."""
    return is_payer() & F.col(CONFIRMATION.flag)


def is_abandoner() -> Column:
    """Return whether a visitor reached payment but not confirmation."""
    return is_payer() & ~F.col(CONFIRMATION.flag)


def count_payers(visitors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count payers and completers per group."""
    return visitors.groupBy(*by).agg(
        F.count_if(is_payer()).alias("payers"),
        F.count_if(is_completer()).alias("completers"),
    )


def payment_abandoners(
    visitors: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the visitors who reached payment but not confirmation."""
    return visitors.filter(is_abandoner()).select("user_id", *dims, "session_date")


def run_abandonment_gap_test(
    visitors: DataFrame,
    dim: str = "device",
    segments: tuple[str, str] = DEVICES,
    z_crit: float = Z_95,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a two-sided z-test on the difference in abandonment rate, first segment minus second."""
    aggs = []
    for segment in segments:
        in_segment = F.col(dim) == segment
        aggs.append(F.count_if(in_segment & is_payer()).alias(f"{segment}_payers"))
        aggs.append(
            F.count_if(in_segment & is_abandoner()).alias(f"{segment}_abandoners")
        )
    gap = ProportionComparison(
        *(Sample(f"{segment}_payers", f"{segment}_abandoners") for segment in segments)
    )
    return (
        visitors.filter(is_payer())
        .groupBy(*by)
        .agg(*aggs)
        .withColumns(
            {
                "gap_pp": gap.difference_pp,
                "ci_low_pp": gap.difference_pp - gap.half_width_pp(z_crit),
                "ci_high_pp": gap.difference_pp + gap.half_width_pp(z_crit),
                "z_stat": gap.z_stat,
            }
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
    )


def run_stratified_completion_test(
    visitors: DataFrame,
    dim: str = "gender",
    segments: tuple[str, str] = GENDERS,
    stratify_by: str = "device",
    strata: Sequence[str] = DEVICES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Test whether `dim` is associated with payment completion, controlling for `stratify_by`.

    Returns the crude and Mantel-Haenszel adjusted odds ratios of the first segment over the second, and
    the Cochran-Mantel-Haenszel test without continuity correction. Strata with fewer than two payers
    are excluded.
    """
    is_first = F.col(dim) == segments[0]
    completed = F.col(CONFIRMATION.flag)
    cells = {
        "a": is_first & completed,
        "b": is_first & ~completed,
        "c": ~is_first & completed,
        "d": ~is_first & ~completed,
    }
    # Cast cell counts to double because a product of four counts can overflow a 64-bit integer.
    contingency_tables = (
        visitors.filter(
            is_payer() & F.col(dim).isin(*segments) & F.col(stratify_by).isin(*strata)
        )
        .groupBy(*by, stratify_by)
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(cell).cast("double").alias(name)
                for name, cell in cells.items()
            ),
        )
        .filter(F.col("n") >= 2)
    )
    a, b, c, d = map(F.col, cells)
    n = F.col("n").cast("double")
    deviation = F.sum((a * d - b * c) / n)
    variance = F.sum(
        F.try_divide((a + b) * (c + d) * (a + c) * (b + d), n * n * (n - 1))
    )
    return (
        contingency_tables.groupBy(*by)
        .agg(
            total("n").alias("payers"),
            F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
                "crude_odds_ratio"
            ),
            F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias(
                "adjusted_odds_ratio"
            ),
            F.try_divide(deviation * deviation, variance).alias("chi2"),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi2")))
    )


def followup_sample_size(
    visitors: DataFrame,
    dim: str = "device",
    segments: Sequence[str] = DEVICES,
    lifts_pp: Sequence[int] = (1, 2),
    z_alpha: float = Z_95,
    z_power: float = Z_POWER_80,
) -> DataFrame:
    """Estimate the users per arm and days of traffic each segment needs to detect a lift in completion rate.

    Daily traffic is the segment's payer count divided by the number of dates with any visitor. Both
    estimates are null if the lift would take the completion rate above 100%.
    """
    daily_counts = checkpoint(count_payers(visitors, [dim, "session_date"]))
    scenarios = (
        daily_counts.filter(F.col(dim).isin(*segments) & (F.col("payers") > 0))
        .groupBy(dim)
        .agg(
            F.sum("payers").alias("payers"),
            (F.sum("completers") / F.sum("payers")).alias("baseline_rate"),
        )
        .withColumn("days", daily_counts.agg(F.count_distinct("session_date")).scalar())
        .withColumn("lift_pp", F.explode(F.lit(list(lifts_pp))))
    )
    baseline = F.col("baseline_rate")
    lift = F.col("lift_pp") / 100.0
    target = baseline + lift
    sample_size = (
        (z_alpha + z_power) ** 2
        * (baseline * (1 - baseline) + target * (1 - target))
        / (lift * lift)
    )
    days_needed = F.when(
        F.col("days") > 0,
        2.0 * F.col("users_per_arm") * F.col("days") / F.col("payers"),
    )
    return scenarios.withColumn(
        "users_per_arm", F.when(target <= 1, F.ceil(sample_size))
    ).select(
        dim,
        "lift_pp",
        "payers",
        "baseline_rate",
        "users_per_arm",
        days_needed.alias("days_needed"),
    )
