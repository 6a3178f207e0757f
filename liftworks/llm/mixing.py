"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Finds the document sampling rates that meet each source's token target while minimising KL divergence
from the corpus. Upweighting a source also shifts correlated attributes, such as language, so the
token shares of additional columns can be constrained. Each value of such a column is a stratum.

The solution is an exponential tilt of each document's sampling rate:

    rate = min(max_copies, exp(source multiplier + sum of stratum multipliers))

The Lagrange multipliers minimise a convex dual and are found with Newton's method. Each task solves
for its own sources' multipliers and returns a partial gradient and Hessian with respect to the stratum
multipliers. Spark sums the partial results, so the driver collects only a small matrix regardless of
the number of sources. Finally, the rates are rounded to integer copy counts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.functions.rows import total
from liftworks.llm.frames import pack_row, hash_to_uniform, unpack_row
from liftworks.llm.skew import with_position
from liftworks.operators.joins import KeyCounts, find_hot_keys
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import checkpoint_as_table, scratch_tables

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
_ROUNDING_BLOCK = 1024


@dataclass(frozen=True)
class MixConfig:
    """Target size and constraints for a data mix.

    The mix contains `volume` times the corpus's tokens, subject to at most `max_copies` per document.
    Values of the `keep_shares` columns define the strata. The `max_traits` largest strata are constrained
    to their original token shares; smaller ones are unconstrained. Source and stratum targets can
    conflict, so source targets are hard constraints, while each stratum target is relaxed by `slack`
    times its multiplier.
    """

    volume: float = 1.0
    max_copies: int = 2
    keep_shares: Sequence[str] = ()
    max_traits: int = 64
    slack: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.slack <= 0:
            raise ValueError(
                "volume must not be negative, and max_copies and slack must be positive"
            )


DEFAULT_MIX = MixConfig()


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def cyclic_source_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Build weights for `plan_mix` by assigning `cycle` round-robin to the sorted sources, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = (
        docs.select(F.col(source).alias("source")).distinct().repartitionByRange(order)
    )
    blocks = checkpoint_as_table(sources.withColumn("block", F.spark_partition_id()))
    ranked = with_position(blocks, [], "block", [order])
    weight = F.lit([float(value) for value in cycle])[
        (F.col("position") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = DEFAULT_MIX,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each document's sampling `rate` and integer `copies`, plus its source's `source_size` and `target` in tokens.

    `size` is the token count column, and `weights` has columns `(source, weight)`. The token budget is
    allocated by weight, and any source's shortfall is redistributed to the others. Null is treated as its
    own source. Sources without a positive weight and documents without tokens get no copies.

    A source's rounding error is less than its longest document per thousand documents, and usually less
    than its shortest document. Duplicate rows count as separate documents. Results are reproducible.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weights = create_local_df(
            spark, weights.items(), "source string, weight double"
        )
    packed = pack_row(
        docs,
        source=_null_safe_key(F.col(source)),
        traits=F.array(
            *(_null_safe_key(F.lit(name), F.col(name)) for name in config.keep_shares)
        ).cast("array<string>"),
        size=F.greatest(F.col(size).cast("long"), F.lit(0)),
        id_hash=F.xxhash64(doc_id),
        draw=hash_to_uniform(F.lit(config.seed), F.col(doc_id), F.col(size)),
    )
    weights = weights.groupBy(_null_safe_key(F.col("source")).alias("source")).agg(
        F.sum("weight").alias("weight")
    )

    with scratch_tables(spark) as store:
        cells = store(
            packed.groupBy("source", "traits").agg(
                F.sum("size").alias("tokens"), F.count("*").alias("docs")
            )
        )
        strata = _top_strata(cells, config.max_traits) if config.keep_shares else {}
        sources = store(
            _nest_cells_by_source(cells, list(strata)).join(weights, "source", "left")
        )
        sources, volume_ratio = _with_targets(sources, config)
        multipliers = _solve_dual(
            sources, volume_ratio * np.array(list(strata.values()), float), config
        )
        scales = sources.select(
            "source",
            "source_size",
            "target",
            "docs",
            _source_scale(multipliers, config.max_copies).alias("scale"),
        )
        per_source = KeyCounts(scales, ["source"], "docs")

    joined = per_source.join(
        packed, "left", add=["source_size", "target", "docs", "scale"]
    )
    multiplier_lookup = F.lit([0.0, *multipliers.tolist()])
    tilt = F.aggregate(
        _index_strata(list(strata)),
        F.lit(0.0),
        lambda acc, i: acc + multiplier_lookup[i],
    )
    rate = F.when(
        F.col("size") > 0,
        F.least(F.col("scale") * F.exp(tilt), F.lit(float(config.max_copies))),
    ).otherwise(0.0)
    rounded = _with_copies(
        joined.withColumn("rate", rate).drop("traits", "scale"),
        find_hot_keys(packed, ["id_hash"]),
    )
    return unpack_row(
        rounded,
        **{name: F.col(name) for name in ("source_size", "target", "rate", "copies")},
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Replicate each row of the `plan_mix` output `copies` times, adding a zero-based `copy` index."""
    sampled = plan.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _null_safe_key(*values: Column) -> Column:
    """Encode the values as a single non-null string for use as a join key."""
    return F.to_json(F.array(*(value.cast("string") for value in values)))


def _top_strata(cells: DataFrame, limit: int) -> dict[str, int]:
    exploded = cells.filter(F.col("tokens") > 0).select(
        F.explode("traits").alias("trait"), "tokens"
    )
    token_counts = exploded.groupBy("trait").agg(F.sum("tokens").alias("tokens"))
    return dict(token_counts.orderBy(F.desc("tokens"), "trait").limit(limit).collect())


def _index_strata(strata: Sequence[str]) -> Column:
    """Map a row's `traits` to their one-based indices in `strata`. Unconstrained strata map to 0."""
    strata_array = F.lit(list(strata)).cast("array<string>")
    return F.transform(
        "traits", lambda stratum: F.array_position(strata_array, stratum).cast("int")
    )


def _nest_cells_by_source(cells: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return one row per source, with one cell per combination of stratum indices to bound the array size."""
    sums = [F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs")]
    indexed = cells.groupBy("source", _index_strata(strata).alias("traits")).agg(*sums)
    nested = F.sort_array(F.collect_list(F.struct("traits", "tokens"))).alias("cells")
    return (
        indexed.groupBy("source")
        .agg(*sums, nested)
        .withColumnRenamed("tokens", "source_size")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return the sources with a `target` column, and the ratio of total target tokens to corpus tokens.

    Uses water-filling: tokens per unit of weight increase until sources with spare capacity cover the shortfall.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * config.max_copies).otherwise(0)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        sums = (
            total("source_size"),
            total(F.when(is_capped, capacity)),
            total(F.when(~is_capped, weight)),
        )
        corpus_tokens, capped_tokens, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (config.volume * corpus_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            volume_ratio = (capped_tokens + level * uncapped_weight) / max(
                corpus_tokens, 1
            )
            return (
                sources.withColumn("target", F.least(weight * level, capacity)),
                volume_ratio,
            )
        level = next_level


def _fit_source(
    source: dict, multipliers: np.ndarray, cap: int
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Solve for the scale, exp(source multiplier), that meets a source's token target.

    Returns the scale and the cells' stratum indicators, token counts and sampling rates. The sampled
    token count is concave and piecewise linear in the scale, so Newton's method converges exactly.
    """
    tokens = np.array([cell["tokens"] for cell in source["cells"]], float)
    indicators = np.array(
        [
            np.bincount([0, *cell["traits"]], minlength=len(multipliers) + 1)[1:]
            for cell in source["cells"]
        ]
    )
    base_rates = np.exp(indicators @ multipliers)
    scale = 0.0
    while (slope := (tokens * base_rates)[scale * base_rates < cap].sum()) > 0:
        next_scale = (
            source["target"] - cap * tokens[scale * base_rates >= cap].sum()
        ) / slope
        if next_scale <= scale:
            break
        scale = next_scale
    return scale, indicators, tokens, np.minimum(scale * base_rates, cap)


def _source_scale(multipliers: np.ndarray, cap: int) -> Column:
    def compute_scales(sources: pa.Array) -> pa.Array:
        return pa.array(
            [_fit_source(source.as_py(), multipliers, cap)[0] for source in sources],
            pa.float64(),
        )

    return F.arrow_udf(compute_scales, "double")(F.struct("target", "cells"))


def _compute_dual_terms(
    sources: DataFrame, multipliers: np.ndarray, cap: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the dual objective, gradient and Hessian over all sources, with the source multipliers eliminated."""
    n_strata = len(multipliers)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        objective = 0.0
        gradient = np.zeros(n_strata)
        hessian = np.zeros((n_strata, n_strata))
        for source in (row for batch in batches for row in batch.to_pylist()):
            _, indicators, tokens, rates = _fit_source(source, multipliers, cap)
            sampled_tokens = tokens * rates
            objective += sampled_tokens @ (
                indicators @ multipliers - np.log(np.where(rates > 0, rates, 1))
            )
            gradient += sampled_tokens @ indicators
            if (uncapped := np.where(rates < cap, sampled_tokens, 0)).any():
                by_stratum = uncapped @ indicators
                hessian += (indicators.T * uncapped) @ indicators - np.outer(
                    by_stratum, by_stratum
                ) / uncapped.sum()
        sums = np.concatenate([[objective], gradient, hessian.ravel()])
        yield pa.record_batch([np.arange(len(sums)), sums], names=["entry", "amount"])

    partial_sums = sources.select("target", "cells").mapInArrow(
        aggregate_partition, "entry long, amount double"
    )
    sums = np.array(
        [
            amount
            for _, amount in sorted(
                partial_sums.groupBy("entry").sum("amount").collect()
            )
        ]
    )
    return (
        sums[0],
        sums[1 : n_strata + 1],
        sums[n_strata + 1 :].reshape(n_strata, n_strata),
    )


def _solve_dual(
    sources: DataFrame, targets: np.ndarray, config: MixConfig
) -> np.ndarray:
    """Solve for the stratum multipliers with Newton's method, halving any step that increases the dual objective."""
    multipliers = np.zeros(len(targets))
    step = np.zeros(len(targets))
    best_objective = np.inf
    if not targets.any():
        return multipliers
    l2_penalty = config.slack * targets
    for _ in range(_MAX_NEWTON_STEPS):
        trial = multipliers + step
        objective, sampled_tokens, hessian = _compute_dual_terms(
            sources, trial, config.max_copies
        )
        objective += l2_penalty @ trial**2 / 2 - targets @ trial
        gradient = sampled_tokens - targets + l2_penalty * trial
        if np.abs(gradient).max() <= _TOLERANCE * targets.sum():
            # Spark's summation order can change the last digits, so round to keep the rates reproducible.
            return trial.round(8)
        if objective > best_objective:
            step /= 2
        else:
            multipliers = trial
            best_objective = objective
            step = -np.linalg.solve(hessian + np.diag(l2_penalty), gradient)
            step /= max(1, np.abs(step).max() / 4)
    logging.getLogger(__name__).warning(
        "the shares to keep have not settled; the sources still meet their targets"
    )
    return multipliers.round(8)


def _with_copies(df: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """Round rates to `copies` in per-source blocks of about a thousand documents, so hot sources are split.

    Rows with a hot id could all hash to the same block, so they are assigned by input partition instead.
    Any block that is still too large is split before it is passed to Python.
    """
    flagged = df.join(
        F.broadcast(hot_ids.select("id_hash", F.lit(True).alias("is_hot"))),
        "id_hash",
        "left",
    )
    hash_block = F.pmod(F.xxhash64("draw"), F.ceil(F.col("docs") / _ROUNDING_BLOCK))
    block = F.when(F.col("is_hot"), -1 - F.spark_partition_id()).otherwise(hash_block)
    # Hot-id blocks are similar and would all round the same way with one draw. Golden-ratio offsets decorrelate them.
    draw = F.when(
        F.col("is_hot"), (F.col("draw") + 0.618034 * F.spark_partition_id()) % 1
    ).otherwise(F.col("draw"))
    row_number = F.row_number().over(
        Window.partitionBy("source", "block").orderBy("draw")
    )
    blocks = flagged.withColumns({"block": block, "draw": draw})
    blocks = blocks.withColumn("piece", F.floor(row_number / (2 * _ROUNDING_BLOCK)))
    schema = blocks.withColumn("copies", F.lit(None).cast("int")).schema
    return blocks.groupBy("source", "block", "piece").applyInArrow(_round_block, schema)


def _round_block(block: pa.Table) -> pa.Table:
    """Stochastically round each rate, longest documents first, carrying the token error forward.

    The random choice is overridden only when the remaining documents could not compensate for it.
    """
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes, rates, draws = (block[name].to_numpy() for name in ("size", "rate", "draw"))
    copies = np.floor(rates).astype(np.int32)
    residuals = (rates - copies) * sizes
    fractional_indices = np.flatnonzero(residuals > 0)
    carry = 0.0
    deficit = residuals.sum()
    remaining_tokens = sizes[fractional_indices].sum()
    for index in fractional_indices:
        carry = carry + residuals[index]
        remaining_tokens = remaining_tokens - sizes[index]
        excess_if_up = max(sizes[index] - deficit, 0)
        shortfall_if_down = max(deficit - remaining_tokens, 0)
        random_round_up = (
            excess_if_up == shortfall_if_down and draws[index] * sizes[index] < carry
        )
        if random_round_up or excess_if_up < shortfall_if_down:
            copies[index] += 1
            carry = carry - sizes[index]
            deficit = deficit - sizes[index]
    return block.append_column("copies", pa.array(copies))
