"""Per-key state change detection across micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.functions.rows import is_true, record

# Bit widths for epoch milliseconds up to the year 2109, and for the count of their zero bits.
_TIME_BITS, _COUNT_BITS = 42, 6


def track_state_changes(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    flags: Mapping[str, Column],
    min_columns: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the aggregated state `before` and `after` the current batch for each key in that batch.

    Both are structs with a boolean per entry in `flags` (true once any row has matched) and the running
    minimum of each number in `min_columns`. For each column in `carry`, the key's single non-null value
    is kept in state and returned as well. Use update output mode. Unlike `dropDuplicates` or a stateful
    Python function, an aggregation combines a hot key's rows before the shuffle and stays in the JVM.
    A batch reads only the state of its own keys.

    Each row is tagged with the batch timestamp, which Spark records and reuses on replay. A flag was
    already set if and only if its minimum or maximum timestamp differs from this batch's, so the clock
    need not be monotonic. Each minimum is stored in 48 slots, of which each batch writes a subset. Every
    earlier batch has written a slot that this one does not, so those slots hold the previous minimum.
    """
    batch_time, min_columns = F.current_timestamp(), min_columns or {}
    flag_timestamps = {
        name: F.when(condition, F.col("_batch_time"))
        for name, condition in flags.items()
    }
    slots = {
        name: [
            f"_{name}_{slot_index}" for slot_index in range(_TIME_BITS + _COUNT_BITS)
        ]
        for name in min_columns
    }

    def is_slot_written(slot_index: int) -> Column:
        return F.col("_slots").bitwiseAND(1 << slot_index) != 0

    state_df = (
        stream_df.withColumns(
            {
                "_batch_time": batch_time,
                "_slots": _encode_berger_code(batch_time),
                **min_columns,
            }
        )
        .groupBy(*key_columns)
        .agg(
            *(
                F.min(timestamp).alias(f"_first_{name}")
                for name, timestamp in flag_timestamps.items()
            ),
            *(
                F.max(timestamp).alias(f"_last_{name}")
                for name, timestamp in flag_timestamps.items()
            ),
            *(
                F.min(F.when(is_slot_written(slot_index), F.col(name))).alias(slot)
                for name, slot_columns in slots.items()
                for slot_index, slot in enumerate(slot_columns)
            ),
            *(F.min(name).alias(name) for name in carry),
        )
        .withColumn("_slots", _encode_berger_code(batch_time))
    )
    before = {
        name: is_true(
            (F.col(f"_first_{name}") != batch_time)
            | (F.col(f"_last_{name}") != batch_time)
        )
        for name in flags
    }
    after = {name: F.col(f"_first_{name}").isNotNull() for name in flags}
    for name, slot_columns in slots.items():
        before[name] = F.least(
            *(
                F.when(~is_slot_written(slot_index), F.col(slot))
                for slot_index, slot in enumerate(slot_columns)
            )
        )
        after[name] = F.least(*slot_columns)
    return state_df.select(
        *key_columns,
        *carry,
        record(before).alias("before"),
        record(after).alias("after"),
    )


def _encode_berger_code(batch_time: Column) -> Column:
    """Encode the time as a slot bitmask: its bits, then their zero count. No mask is a subset of another (Berger, 1961)."""
    millis = F.unix_millis(batch_time)
    return F.shiftleft(millis, _COUNT_BITS) + (_TIME_BITS - F.bit_count(millis))
