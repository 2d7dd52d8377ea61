"""Helpers for running NumPy and Arrow code over text batches with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Target slice size, independent of the session's Arrow batch size. A slice may exceed it by one text.
SLICE_BYTES = 2 << 20


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a null-free batch into contiguous slices of whole texts, then release unused Arrow memory."""
    slice_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from `func`, which takes a slice of texts and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts, slice_bytes):
                yield func(texts[batch_slice])

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(process_batches, from_arrow_type(result_type)).asNondeterministic()


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a `value` of bounded size and return a getter for the current Python worker's copy.

    The copy is deserialised once per worker and outlives the task, so later tasks reuse anything it caches.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        worker_cache = broadcast.value
        if "unpacked" not in worker_cache:
            worker_cache["unpacked"] = cloudpickle.loads(worker_cache["packed"])
        return worker_cache["unpacked"]

    return get_worker_copy


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: the start of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and 64-bit `offsets`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()
