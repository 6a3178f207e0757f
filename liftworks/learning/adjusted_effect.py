"""Treatment effect adjusted for one categorical covariate, estimated by logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, COUNTRIES, TREATMENT
from liftworks.functions.rows import explode_records
from liftworks.operators.cleaning import in_arm


def fit_logistic_effects(
    results_df: DataFrame,
    dim: str = "country",
    levels: Sequence[str] = COUNTRIES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Regress conversion on arm and `dim`, unregularised, with control and the first level as baselines.

    Returns one row per group and term, with its coefficient, standard error and odds ratio. These are
    null unless every combination of arm and level has both outcomes, which ensures finite estimates.
    Groups are fitted in parallel, each from its counts per combination.
    """
    cells = list(product(ARMS, levels))
    terms = [
        "intercept",
        TREATMENT,
        *(f"{dim}_{level.lower()}" for level in levels[1:]),
    ]
    design_matrix = np.array(
        [
            [1, arm == TREATMENT, *(level == other for other in levels[1:])]
            for arm, level in cells
        ],
        float,
    )

    cell_conditions = [in_arm(arm) & (F.col(dim) == level) for arm, level in cells]
    counts_df = results_df.groupBy(*group_cols).agg(
        F.array(*(F.count_if(in_cell) for in_cell in cell_conditions)).alias("users"),
        F.array(
            *(
                F.count_if(in_cell & (F.col("converted") == 1))
                for in_cell in cell_conditions
            )
        ).alias("conversions"),
    )
    fit = F.col("fit")
    estimates = explode_records(
        {
            "term": term,
            "coefficient": fit["coefficients"][index],
            "std_error": fit["errors"][index],
        }
        for index, term in enumerate(terms)
    )
    return (
        counts_df.withColumn(
            "fit", _make_mle_udf(design_matrix)("users", "conversions")
        )
        .select(*group_cols, estimates)
        .withColumn("odds_ratio", F.exp("coefficient"))
    )


def _make_mle_udf(
    design_matrix: np.ndarray, max_iter: int = 200
) -> Callable[..., Column]:
    """Build a pandas UDF that fits a logistic regression on `design_matrix` by Newton's method.

    The UDF is a closure, so executors do not need to import this package.
    """

    def solve(
        users: np.ndarray, conversions: np.ndarray
    ) -> tuple[np.ndarray | None, np.ndarray | None]:
        if not np.all((conversions > 0) & (conversions < users)):
            return None, None
        coefficients = np.zeros(design_matrix.shape[1])
        for _ in range(max_iter):
            probability = 1 / (1 + np.exp(-design_matrix @ coefficients))
            covariance = np.linalg.inv(
                (design_matrix.T * (users * probability * (1 - probability)))
                @ design_matrix
            )
            step = covariance @ design_matrix.T @ (conversions - users * probability)
            # A full Newton step can overshoot far from the optimum, so cap each log-odds change at 1.
            max_logit_change = np.abs(design_matrix @ step).max()
            coefficients += step / max(max_logit_change, 1.0)
            if max_logit_change < 1e-10:
                return coefficients, np.sqrt(np.diag(covariance))
        raise ArithmeticError(
            f"the logistic regression did not converge in {max_iter} steps"
        )

    @F.pandas_udf("coefficients array<double>, errors array<double>")
    def fit(users: pd.Series, conversions: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(solve, users, conversions), columns=["coefficients", "errors"]
        )

    return fit
