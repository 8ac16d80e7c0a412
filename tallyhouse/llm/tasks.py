"""Shared utilities for Python tasks: shipping the package to executors, size-limited batches and ragged arrays."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import create_scratch_dir, scratch_scope

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

if TaskContext.get():
    # Arrow's default allocator retains freed memory, even in idle workers. The system pool lets NumPy reuse it.
    pa.set_memory_pool(pa.system_memory_pool())


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in this application's tasks, even if it is not installed on the executors."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            SharedPath(spark, create_scratch_dir(spark, "code"))
            / "tallyhouse-modules.zip"
        )
        zip_path.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_to.add(spark.sparkContext)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that also deletes each step's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as retain:
            yield retain
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in `column`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[
            1
        ]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each `values[offsets[i]:offsets[i + 1]]` as a binary value, which Spark transfers faster than an array."""
    if values.nbytes >= 1 << 31:
        raise OverflowError("a batch of binary values has to be under 2 GB")
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its offsets. Inverse of `to_blobs`."""
    blobs = to_contiguous_array(blobs).cast(pa.large_binary())
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    return (
        np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
