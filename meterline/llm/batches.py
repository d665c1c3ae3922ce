"""Utilities for running vectorised functions over a text column in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Approximate amount of text a task processes per batch. A longer text is never split.
BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, which caps the row count of a batch of short texts.
_ROW_BYTES = 512


class BatchTextUDF:
    """Arrow UDF wrapper for a function that maps a batch of texts to one array per output field.

    ``compute`` receives valid UTF-8, with null texts replaced by empty strings. Any additional
    columns are passed through unchanged after the texts.
    """

    def __init__(self, compute: Callable[..., Iterable], **fields: pa.DataType):
        result_type = pa.struct(fields)

        def apply(*columns: pa.Array) -> pa.Array:
            texts = columns[0].cast(pa.large_string()).fill_null("")
            results = [pa.array([], result_type)]
            for batch in bounded_slices(
                pc.binary_length(texts).to_numpy() + _ROW_BYTES
            ):
                values = compute(
                    texts[batch], *(column[batch] for column in columns[1:])
                )
                arrays = [
                    pa.array(v, f.type)
                    for v, f in zip(values, result_type, strict=True)
                ]
                results.append(
                    pa.StructArray.from_arrays(arrays, fields=list(result_type))
                )
            return pa.concat_arrays(results)

        self._names = list(fields)
        self._udf = F.arrow_udf(apply, from_arrow_type(result_type))

    def __call__(self, text: Column | str, *extra_cols: Column | str) -> Column:
        """Return the output fields as a single struct column."""
        return self._udf(F.make_valid_utf8(text), *extra_cols)

    def add_to(
        self, df: DataFrame, text: Column | str, *extra_cols: Column | str
    ) -> DataFrame:
        """Add one column per output field, replacing existing columns of the same name."""
        # Use inline: a filter on a projected field would be pushed down and run the UDF twice.
        fields = F.inline(F.array(self(text, *extra_cols)))
        return df.select(*columns_except(df, self._names), fields)


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"`{name}`") for name in escaped_names]


def bounded_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one entry per position."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def group_values_by_row(
    row_idx: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_idx`` holds each value's row, sorted ascending."""
    offsets = np.searchsorted(row_idx, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


class WordCache:
    """Memory-bounded cache of values computed per word.

    Frequent words appear early, so a full cache stops admitting entries instead of evicting. It is
    reset only after enough misses to fill it many times over, in case the vocabulary has drifted.
    """

    _CAPACITY_BYTES = 32 << 20
    _ENTRY_BYTES = 130
    _REFILL_AFTER = 32

    def __init__(self):
        self._known: dict[bytes, object] = {}
        self._computed_bytes = 0

    def look_up(
        self, words: pa.Array, compute: Callable[[list[str]], Iterable]
    ) -> list:
        """Return the value for each of the distinct ``words``, calling ``compute`` for misses."""
        if self._computed_bytes > self._REFILL_AFTER * self._CAPACITY_BYTES:
            self._known, self._computed_bytes = {}, 0
        keys = words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, keys))
        miss_idx = [i for i, value in enumerate(values) if value is None]
        if miss_idx:
            misses = [keys[i] for i in miss_idx]
            computed = list(compute([word.decode() for word in misses]))
            for i, value in zip(miss_idx, computed, strict=True):
                values[i] = value
            if self._computed_bytes < self._CAPACITY_BYTES:
                self._known.update(zip(misses, computed))
            self._computed_bytes += self._ENTRY_BYTES * len(misses) + 3 * sum(
                map(len, misses)
            )
        return values
