"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siltline.llm.columns import sanitize_text

# Approximate amount of text a task processes at once. Each input byte needs about 50 bytes of working arrays. Use the
# larger size to amortize a fixed per-slice cost. A slice exceeds the limit only if a single text does.
SLICE_BYTES = 1 << 20
LARGE_SLICE_BYTES = 4 << 20
_BYTES_PER_ROW = 64

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir() and sc.applicationId not in _shipped_app_ids:
        archive_base = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid4().hex}",
        )
        sc.addPyFile(
            shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
        )
        _shipped_app_ids.add(sc.applicationId)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. The texts it receives are never split or null."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])
                # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts_by_bytes(
    texts: pa.Array, slice_bytes: int = LARGE_SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        slice_bytes,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that small groups are combined and no key spans batches. Equal keys must be adjacent."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        last_group_start = (
            int(run_starts(batch[key].to_numpy())[-1]) if batch.num_rows else 0
        )
        if last_group_start and buffered_rows + last_group_start >= min_rows:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run, returning 0 for empty runs. ``offsets`` must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the run that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a contiguous byte array and offsets."""
    _, offsets_buffer, data_buffer = (
        binary_array := texts.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into a contiguous value array and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
