"""Helpers for passing input columns through an operator and applying Python functions to text columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def pack_row(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add the working columns beside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unpack_row(packed: DataFrame, /, **outputs: Column) -> DataFrame:
    """Restore the input columns and append `outputs`. An output replaces any input column with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in outputs.items()}
    return packed.select(*columns.values())


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a non-null key that sorts documents by id, nulls last, and distinguishes texts that share an id."""
    doc_id, ((_, id_type),) = F.col(id_column), docs.select(id_column).dtypes
    # Match the key's type after a Parquet round trip. A join that had to cast the key would shuffle twice.
    stored_type = f"struct<no_id: boolean, id: {id_type}, digest: long>"
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_column)).cast(stored_type)


def hash_to_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def map_texts(
    func: Callable, result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text and the same row's `extra_columns`.

    Only these columns are sent to Python, in Arrow batches, and texts are deserialised one at a time.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    # Spark would inline a deterministic UDF into any filter on its result and evaluate it twice.
    udf = F.arrow_udf(apply, data_type).asNondeterministic()
    return udf(F.coalesce(text, F.lit("")).cast("binary"), *extra_columns)


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices that each cost less than `budget`, excluding their last row."""
    slice_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(costs)]))


def bit_block_masks(n_blocks: int) -> list[int]:
    """Return bitmasks that split 64 bits into `n_blocks` blocks of nearly equal width, as signed longs for Spark."""
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    unsigned_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()
