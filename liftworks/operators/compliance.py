"""Estimate the page effect under non-compliance, where some users were served the other arm's page.

Dropping those users biases the lift if they differ from the rest. Instead, they stay in their assigned
arm, and assignment is used as an instrumental variable for the page served (Imbens and Angrist, 1994).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import (
    ARMS,
    CONTROL,
    EXPECTED_PAGES,
    MIN_ARM_USERS,
    TREATMENT,
)
from liftworks.functions.rows import record
from liftworks.operators.cleaning import arms_seen, is_clean, is_usable


def complier_page_effect(
    log: DataFrame,
    min_n: int = MIN_ARM_USERS,
    by: Sequence[str] = (),
    expected_pages: Mapping[str, str] = EXPECTED_PAGES,
) -> DataFrame:
    """Estimate the complier average causal effect (CACE) of the new page, per group with users in both arms.

    Uses each user's earliest row with either page, and excludes users who have such rows in both arms.
    `assigned_lift_pp` is the intention-to-treat lift, and `uptake_gap` is the difference between the arms
    in the share of users who saw the new page. `page_effect_pp` is their ratio and `se_pp` its standard
    error. Both are null unless the gap is positive and each arm has at least `min_n` users.
    """
    time = F.col("event_timestamp")
    page = F.col("landing_page")
    saw_new = (page == expected_pages[TREATMENT]).cast("int")
    visit = record(
        {
            "is_untimed": time.isNull(),
            "time": time,
            "converted": F.col("converted"),
            "saw_new": saw_new,
        }
    )
    users = (
        log.filter(
            is_usable()
            & F.col("experiment_group").isin(*ARMS)
            & page.isin(*expected_pages.values())
        )
        .groupBy(*by, "user_id")
        .agg(*arms_seen(), F.min(visit).alias("first"))
        .filter(is_clean())
    )

    def arm_sums(arm: str) -> Column:
        converted = F.col("first.converted")
        new_page = F.col("first.saw_new")
        terms = {
            "users": F.lit(1),
            "converted": converted,
            "new": new_page,
            "both": converted * new_page,
        }
        return record(
            {
                name: F.sum(F.when(F.col(f"in_{arm}"), term))
                for name, term in terms.items()
            }
        ).alias(arm)

    def mean(arm: str, name: str) -> Column:
        return F.col(arm)[name] / F.col(arm)["users"]

    def variance_of_mean(arm: str) -> Column:
        """Return the variance of the arm's mean residual, `converted - effect * saw_new`.

        Summing squared deviations over the four (converted, saw_new) cells keeps the result non-negative.
        """
        n, n_conv, n_new, n_both = (
            F.col(arm)[name] for name in ("users", "converted", "new", "both")
        )
        effect = F.col("page_effect_pp") / 100
        mean_residual = mean(arm, "converted") - effect * mean(arm, "new")
        cells = (
            (n_both, 1 - effect),
            (n_conv - n_both, 1),
            (n_new - n_both, -effect),
            (n - n_conv - n_new + n_both, 0),
        )
        return (
            sum(count * (residual - mean_residual) ** 2 for count, residual in cells)
            / n
            / n
        )

    control = F.col(CONTROL)
    treatment = F.col(TREATMENT)
    gap = F.col("uptake_gap")
    is_estimable = (gap > 0) & (F.least(control["users"], treatment["users"]) >= min_n)
    return (
        users.groupBy(*by)
        .agg(*map(arm_sums, ARMS))
        .filter((control["users"] > 0) & (treatment["users"] > 0))
        .withColumn(
            "assigned_lift_pp",
            (mean(TREATMENT, "converted") - mean(CONTROL, "converted")) * 100,
        )
        .withColumn("uptake_gap", mean(TREATMENT, "new") - mean(CONTROL, "new"))
        .withColumn(
            "page_effect_pp", F.when(is_estimable, F.col("assigned_lift_pp") / gap)
        )
        .select(
            *by,
            *(F.col(arm)["users"].alias(f"n_{arm}") for arm in ARMS),
            (control["new"] + treatment["users"] - treatment["new"]).alias(
                "wrong_page_users"
            ),
            "assigned_lift_pp",
            "uptake_gap",
            "page_effect_pp",
            F.try_divide(
                100 * F.sqrt(variance_of_mean(CONTROL) + variance_of_mean(TREATMENT)),
                gap,
            ).alias("se_pp"),
        )
    )
