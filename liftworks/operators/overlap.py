"""Test overlapping experiments for independent assignment and interaction effects.

A user's breadth is the number of experiments they are in, and a user is wide if it exceeds
`narrow_limit`. Most users are in only a few experiments, but a monitoring account is in all of them,
so generating its experiment pairs would take quadratic time.

Prefix filtering avoids this while keeping the result exact. If two experiments share at least k users,
the shared user with the lowest breadth is not in the top k - 1 by breadth of either experiment. Each
experiment therefore defers its top k - 1 wide users, and candidate pairs are generated from the
remaining users. The deferred users are then joined back only for candidates that can still reach k.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, MIN_ARM_USERS, TREATMENT
from liftworks.functions.distributions import (
    chi_square_p_value,
    normal_two_sided_p_value,
)
from liftworks.functions.proportions import ProportionComparison, Sample
from liftworks.functions.rows import explode_records, is_true, union_all
from liftworks.operators.cleaning import in_arm
from liftworks.operators.joins import KeyCounts, find_hot_keys, salted_join
from liftworks.sources.workspace import checkpoint, checkpoint_as_table

_SIDES = ("a", "b")
_PAIR = ("experiment_a", "experiment_b")


def compute_experiment_overlap(
    clean_df: DataFrame, min_shared: int = 20, narrow_limit: int = 16
) -> DataFrame:
    """Return every pair of experiments that shares at least `min_shared` users in the cleaned data.

    `chi2` is Pearson's statistic for the 2x2 contingency table of their arms. It is null if either
    experiment has all shared users in one arm. Users in at most `narrow_limit` experiments are cheap
    to pair and are never deferred; the limit affects performance only.
    """
    treated_a = F.col("treated_a")
    treated_b = F.col("treated_b")
    conditions = {
        "in_a": treated_a,
        "in_b": treated_b,
        "in_both": treated_a & treated_b,
    }
    assignments = clean_df.select(
        "user_id", "experiment_id", in_arm(TREATMENT).alias("treated")
    )
    shared, in_a, in_b, in_both = map(F.col, ("shared_users", *conditions))
    n, a, b, both = (column.cast("double") for column in (shared, in_a, in_b, in_both))
    return (
        _count_shared_users(assignments, conditions, min_shared, narrow_limit)
        .select(
            *_PAIR,
            shared,
            (shared - in_a - in_b + 2 * in_both).alias("same_arm_users"),
            F.try_divide(n * (n * both - a * b) ** 2, a * (n - a) * b * (n - b)).alias(
                "chi2"
            ),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi2")))
    )


def compute_interaction_effects(
    clean_df: DataFrame,
    min_shared: int = 20,
    min_n: int = MIN_ARM_USERS,
    alpha: float = ALPHA,
    narrow_limit: int = 16,
) -> DataFrame:
    """For each ordered pair of overlapping experiments, test whether the first's lift depends on the other's arm.

    Shared users are split into four cells by their two arms. `interaction_pp` is the first experiment's
    lift in the other's treatment arm minus its lift in the other's control arm. The z-test uses unpooled
    variances and requires at least `min_n` users in every cell. `significant` is Bonferroni-corrected.
    """
    cells = list(product((0, 1), repeat=2))
    conditions = {}
    for a, b in cells:
        in_cell = (F.col("treated_a") == bool(a)) & (F.col("treated_b") == bool(b))
        conditions[f"users_{a}{b}"] = in_cell
        conditions |= {
            f"conv_{side}_{a}{b}": in_cell & (F.col(f"converted_{side}") == 1)
            for side in _SIDES
        }

    def build_pair_record(side: str, other_side: str) -> dict[str, Column]:
        row = {
            "experiment_id": F.col(f"experiment_{side}"),
            "other_experiment_id": F.col(f"experiment_{other_side}"),
        }
        for arm, other_arm in cells:
            cell = f"{arm}{other_arm}" if side == "a" else f"{other_arm}{arm}"
            row |= {
                f"n_{arm}{other_arm}": F.col(f"users_{cell}"),
                f"x_{arm}{other_arm}": F.col(f"conv_{side}_{cell}"),
            }
        return row

    in_control, in_treatment = (
        ProportionComparison(
            *(Sample(f"n_{arm}{other}", f"x_{arm}{other}") for arm in (1, 0))
        )
        for other in (0, 1)
    )
    interaction = in_treatment.difference_pp - in_control.difference_pp
    z_stat = F.try_divide(
        interaction / 100, F.sqrt(in_control.variance + in_treatment.variance)
    )
    assignments = clean_df.select(
        "user_id", "experiment_id", in_arm(TREATMENT).alias("treated"), "converted"
    )
    results = checkpoint(
        _count_shared_users(assignments, conditions, min_shared, narrow_limit)
        .select(
            explode_records(
                build_pair_record(*sides) for sides in permutations(_SIDES)
            ),
            "shared_users",
        )
        .select(
            "experiment_id",
            "other_experiment_id",
            "shared_users",
            in_control.difference_pp.alias("lift_in_control_pp"),
            in_treatment.difference_pp.alias("lift_in_treatment_pp"),
            interaction.alias("interaction_pp"),
            F.when(
                F.least(in_control.smaller_size, in_treatment.smaller_size) >= min_n,
                z_stat,
            ).alias("z_stat"),
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
    )
    test_count = results.dropna(subset="p_value").count()
    return results.withColumn(
        "significant", is_true(F.col("p_value") < alpha / max(test_count, 1))
    )


def _count_shared_users(
    assignments: DataFrame,
    conditions: Mapping[str, Column],
    min_shared: int,
    narrow_limit: int,
) -> DataFrame:
    """Return the pairs with at least `min_shared` users, with `shared_users` and a count per condition.

    `conditions` refer to the additional columns of `assignments` as `<name>_a` and `<name>_b`.
    """
    aggs = {"shared_users": F.count("*")} | {
        name: F.count_if(condition) for name, condition in conditions.items()
    }

    def count_by_pair(shared_users: DataFrame) -> DataFrame:
        return shared_users.groupBy(*_PAIR).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )

    assignments = checkpoint_as_table(assignments)
    breadths = assignments.groupBy("user_id").agg(F.count("*").alias("breadth"))
    wide_users = KeyCounts(
        breadths.filter(F.col("breadth") > narrow_limit), ["user_id"], "breadth"
    )
    wide = checkpoint(wide_users.join(assignments, "inner", add=["breadth"]))

    breadth_rank = F.row_number().over(
        Window.partitionBy("experiment_id").orderBy(F.desc("breadth"), "user_id")
    )
    deferred = wide.withColumn("position", breadth_rank).filter(
        F.col("position") < min_shared
    )
    prefix = [
        wide_users.join(assignments, "left_anti"),
        wide.join(deferred, ["experiment_id", "user_id"], "left_anti"),
    ]
    pair_counts = checkpoint(
        count_by_pair(_generate_experiment_pairs(union_all(prefix), narrow_limit))
    )
    candidates = checkpoint(_filter_candidate_pairs(pair_counts, deferred, min_shared))
    return (
        union_all([candidates, count_by_pair(_join_wide_users(candidates, wide))])
        .groupBy(*_PAIR)
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .filter(F.col("shared_users") >= min_shared)
    )


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    df = df.drop("breadth").withColumnRenamed("experiment_id", "experiment")
    return df.toDF(
        *(
            name if name in ("user_id", "tile") else f"{name}_{side}"
            for name in df.columns
        )
    )


def _generate_experiment_pairs(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Self-join assignments into experiment pairs per user, splitting wide users into tiles to avoid skew."""
    num_tiles = F.coalesce(F.ceil(F.col("breadth") / tile_size), F.lit(1))
    tiled = _add_side_suffix(
        assignments.withColumn("tile", F.pmod(F.xxhash64("experiment_id"), num_tiles)),
        "a",
    )
    replicated = _add_side_suffix(
        assignments.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))),
        "b",
    )
    return tiled.join(replicated.hint("merge"), ["user_id", "tile"]).filter(
        F.col(_PAIR[0]) < F.col(_PAIR[1])
    )


def _filter_candidate_pairs(
    counts: DataFrame, deferred: DataFrame, min_shared: int
) -> DataFrame:
    """Keep the pairs that would reach `min_shared` if every user deferred by either experiment were shared.

    A site-wide experiment pairs with nearly every other, so the joins here and in `_join_wide_users` are salted.
    """
    # Each collected list is bounded: it has fewer than `min_shared` users.
    user_lists = deferred.groupBy("experiment_id").agg(F.collect_list("user_id"))
    joined = counts
    for side, key in zip(_SIDES, _PAIR, strict=True):
        joined = salted_join(
            joined,
            user_lists.toDF(key, f"aside_{side}"),
            [key],
            find_hot_keys(counts, [key]),
            "left",
        )
    deferred_ids = F.array_union(
        *(F.coalesce(f"aside_{side}", F.array()) for side in _SIDES)
    ).alias("aside")
    return joined.select(*counts.columns, deferred_ids).filter(
        F.col("shared_users") + F.size("aside") >= min_shared
    )


def _join_wide_users(candidates: DataFrame, wide: DataFrame) -> DataFrame:
    """Return the deferred users who are in both experiments of each candidate pair."""
    shared = deferred = candidates.select(*_PAIR, F.explode("aside").alias("user_id"))
    for side in _SIDES:
        key = [f"experiment_{side}", "user_id"]
        shared = salted_join(
            shared,
            _add_side_suffix(wide, side),
            key,
            find_hot_keys(deferred, key),
            "inner",
        )
    return shared
