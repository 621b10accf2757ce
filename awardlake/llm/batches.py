"""Helpers for running Python functions over text in size-bounded Arrow batches.

Words repeat across texts, so the operators process each distinct word once per batch and map the
results back to every occurrence with NumPy.
"""

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from awardlake.sources import files, scratch

# Target bytes of text per slice; one long text may exceed it. The per-row overhead caps a slice at 2**15 rows.
SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
# Spark's default batches can reach 64 MB, and both the JVM and the Python worker hold off-heap copies.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_sessions_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    if spark.sparkContext in _sessions_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch.new_scratch_path(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    files.create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _sessions_with_package.add(spark.sparkContext)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size unless the session already has one.

    The setting is not restored afterwards because results are evaluated lazily.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Allocators retain it, and Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _with_memory_release(results: Iterator) -> Iterator:
    """Yield ``results``, releasing unused memory before and after iteration."""
    _release_memory()
    yield from results
    _release_memory()


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def map_slices(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` over batch slices bounded by the byte size of the ``sized_by`` column."""
    _configure_session(rows.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_memory_release(
            function(
                batch[row_slice]
                for batch in batches
                for row_slice in _iter_slices(batch[sized_by])
            )
        )

    return rows.mapInArrow(apply_to_slices, schema)


def sliced_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to size-bounded slices of a string or binary column."""
    _configure_session(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(
            function(batch[row_slice])
            for batch in batches
            for row_slice in _iter_slices(batch)
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


class BoundedCache(dict):
    """A memoization cache that is cleared when full to keep worker memory bounded."""

    MAX_ENTRIES = 500_000
    MAX_KEY_LENGTH = 64

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: Hashable):
        value = self.function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch, in order: text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on Unicode whitespace."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )[is_non_empty]
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        text_indices,
        bounds,
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_object_array(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets; the inverse of ``to_binary_array``."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
