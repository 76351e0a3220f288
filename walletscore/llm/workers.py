"""Helpers for running vectorised Python UDFs on executors in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from walletscore.llm.ragged import balanced_slices

MEGABYTE = 2**20
# Fixed per-row overhead, so that batches of empty texts are also bounded.
ROW_BYTES = 128

Tool = TypeVar("Tool")


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_resource() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = cloudpickle.loads(state["build"])()
        return state["tool"]

    return get_resource


def bounded_slices(*columns: pa.Array, batch_bytes: int = MEGABYTE) -> list[slice]:
    """Return row slices of about ``batch_bytes`` string bytes or list elements each. Rows are never split."""
    sizes = (
        col.value_lengths() if pa.types.is_list(col.type) else pc.binary_length(col)
        for col in columns
    )
    return balanced_slices(
        sum(size.fill_null(0).to_numpy() for size in sizes) + ROW_BYTES, batch_bytes
    )


def apply_batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column,
    batch_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` as a UDF to string, binary or array ``inputs``, passed in batches as Arrow arrays."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in bounded_slices(*columns, batch_bytes=batch_bytes):
                yield func(*(column[row_slice] for column in columns))

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names."""
    tmp_col = f"fields_{uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length NumPy or Arrow arrays."""
    return pa.record_batch(fields).to_struct_array()
