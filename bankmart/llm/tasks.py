"""Shared utilities for operators that run Python code on executors."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An expensive object, such as a tokenizer, built once per Python worker and reused by tasks.

    ``source`` is plain, fixed-size data. It is broadcast, and each worker caches the built object
    in its local copy of the broadcast value.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], source: Any
    ):
        self._build = factory
        self._copy = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        cache = self._copy.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def with_computed_columns(
    df: DataFrame,
    source: str,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns declared in ``fields_ddl``, replacing existing columns of the same name.

    ``compute`` receives the ``source`` column in slices of about ``SLICE_BYTES`` and returns one
    array per field. All other columns are also serialized to Python, so prune unused ones first.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    replaced_names = {name.lower() for name in added_schema.names}
    source_index = df.columns.index(source)
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in replaced_names
    ]
    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    schema = StructType(
        [positional_df.schema[index] for index in passthrough_indices]
        + added_schema.fields
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_index):
            columns = [
                *batch.select(passthrough_indices).columns,
                *compute(batch[source_index]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    output_names = [
        df.columns[index] for index in passthrough_indices
    ] + added_schema.names
    return positional_df.mapInArrow(append_columns, schema).toDF(*output_names)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: int | str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to about ``size`` bytes or list elements of ``column`` each."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_ranges_by_size(
            length_fn(values).fill_null(0).to_numpy(), size
        ):
            yield batch[start:stop]


def split_ranges_by_size(lengths: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges that each total under ``size``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(lengths)]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def decode_text_column(column: pa.Array) -> list[str]:
    """Decode a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    encoded = (
        column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def to_int_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more integer arrays to an ``array<int>`` column."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows).astype(np.int32, copy=False)
    )
