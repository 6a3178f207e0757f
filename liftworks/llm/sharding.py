"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard. Scores
are independent of other shards, so adding a shard or raising its weight only moves records into that
shard, and removing one only moves its own records. Expected shard size is proportional to weight.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.llm.frames import pack_row, hash_to_uniform, unpack_row
from liftworks.llm.skew import with_position
from liftworks.operators.joins import DEFAULT_LIMITS, JoinLimits, find_hot_keys
from liftworks.sources.workspace import checkpoint, checkpoint_as_table

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

_BLOCKS_PER_PARTITION = 16
_LAST_BLOCKS = 1024


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    shuffle_cols: Sequence[str] = (),
    seed: int = 0,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based position within the shard.

    The shard depends only on the key's string value, the shard spec and the seed. Slots are ordered by
    key hash, so reading in slot order returns shuffled rows. No task has to sort an entire shard.

    Rows with the same key (including null) share a shard. They are shuffled within it if they differ
    in `shuffle_cols`, and otherwise get consecutive slots in arbitrary order. Groups of more than
    `limits.rows_per_salt` such rows are salted across tasks and placed at the end of their shard.
    """
    num_blocks = _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_cols = [F.col(name).cast("string") for name in (key, *shuffle_cols)]
    assigned = pack_row(
        df,
        winner=_rendezvous_winner(F.col(key), shards, seed),
        draw=hash_to_uniform(F.lit(seed), *sort_cols),
        order=F.array(*sort_cols),
    ).withColumns(
        # Split each shard in proportion to its weight, giving at most `num_blocks` blocks plus one per shard.
        {
            "shard": F.col("winner.shard"),
            "block": F.floor(F.col("draw") * F.col("winner.share") * num_blocks),
        }
    )
    hot_keys = checkpoint(find_hot_keys(assigned, ["draw"], limits))
    if not hot_keys.isEmpty():
        # Hot rows differ only by physical position. Checkpoint so the salt is stable across both numbering passes.
        salted_block = num_blocks + F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(_LAST_BLOCKS)
        )
        block = F.when(F.col("is_hot"), salted_block).otherwise(F.col("block"))
        flagged = assigned.join(
            F.broadcast(hot_keys.select("draw", F.lit(True).alias("is_hot"))),
            "draw",
            "left",
        )
        assigned = checkpoint_as_table(flagged.withColumn("block", block))
    numbered = with_position(
        assigned, ["shard"], "block", [F.col("draw"), F.col("order")]
    )
    return unpack_row(numbered, shard=F.col("shard"), slot=F.col("position"))


def shard_for_key(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard that `assign_shards` assigns to a key, using one hash per shard and no shuffle."""
    return _rendezvous_winner(key, shards, seed)["shard"]


def plan_resharding(
    df: DataFrame, old: ShardSpec, new: ShardSpec, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return the rows that move when resharding from `old` to `new`, with `old_shard` and `new_shard` columns."""
    assigned = pack_row(
        df,
        old=shard_for_key(F.col(key), old, seed),
        new=shard_for_key(F.col(key), new, seed),
    )
    return unpack_row(
        assigned.filter(F.col("old") != F.col("new")),
        old_shard=F.col("old"),
        new_shard=F.col("new"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to the new directory `path`, partitioned as `shard=<n>/` and sorted by slot."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rendezvous_winner(key: Column, shards: ShardSpec, seed: int) -> Column:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not (
        total := sum(weights.values())
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    candidates = [
        {"shard": n, "weight": weight, "share": weight / total}
        for n, weight in weights.items()
        if weight
    ]

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        score = candidate["weight"] / -F.log(
            hash_to_uniform(key_hash, candidate["shard"])
        )
        return F.struct(
            score.alias("amount"),
            candidate["shard"].alias("shard"),
            candidate["share"].alias("share"),
        )

    # Hash the key as a string so that assignments stay stable if the column type changes.
    key_hashes = F.array_repeat(
        F.xxhash64(F.lit(seed), key.cast("string")), len(candidates)
    )
    shard_array = F.from_json(
        F.lit(json.dumps(candidates)),
        "array<struct<shard: int, weight: double, share: double>>",
    )
    return F.array_max(F.zip_with(key_hashes, shard_array, score_shard))
