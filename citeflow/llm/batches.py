"""Arrow batches of texts as NumPy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About how many bytes of text a task works on at once.
PIECE_BYTES = 4 << 20


_held: dict[Hashable, Any] = {}


def forget_values() -> None:
    """Drop what ``worker_value`` holds in this Python worker, for tasks that need none of it."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()


def worker_value(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key`` in this Python worker.

    Workers live on from one job to the next. Only the latest key's value is held, so that the memories of
    several operators never add up.
    """
    if key not in _held:
        forget_values()
        _held[key] = make()
    return _held[key]


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def id_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)``, a null text read as empty; all other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 (or raw) bytes of a column as one array, and where each row starts in it."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column`` and at most ``rows`` rows, one at least.

    Arrow keeps freed memory for itself, so it is given back to the machine after each slice.
    """
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1)
            high = min(high, low + rows)
            yield batch.slice(low, high - low)
            pa.default_memory_pool().release_unused()
            low = high


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` is ``data[offsets[i]:offsets[i + 1]]`` (offsets in items of ``data``)."""
    data = np.ascontiguousarray(data)
    at = (offsets * data.itemsize).astype(np.int64)
    rows = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data.view(np.uint8))])
    return rows.cast(pa.binary())
