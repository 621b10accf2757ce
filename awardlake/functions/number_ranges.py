"""A run-length encoded integer set. Each contiguous range is stored as two values, regardless of its length."""

import sys
import zlib

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NumberRanges:
    def __init__(self, packed: bytes | None = None):
        deltas = np.frombuffer(zlib.decompress(packed) if packed else b"", "<i8")
        self.firsts, self.lasts = np.cumsum(deltas).reshape(-1, 2).T

    def pack(self) -> bytes:
        bounds = np.column_stack([self.firsts, self.lasts]).ravel()
        return zlib.compress(np.diff(bounds, prepend=0).astype("<i8").tobytes())

    def add(self, numbers: np.ndarray) -> np.ndarray:
        """Add ``numbers`` to the set and return the index of the first occurrence of each new value."""
        distinct, first_indices = np.unique(numbers, return_index=True)
        is_new = np.searchsorted(self.firsts, distinct, "right") == np.searchsorted(
            self.lasts, distinct
        )
        firsts, lasts = (
            np.sort(np.append(bounds, distinct[is_new]))
            for bounds in (self.firsts, self.lasts)
        )
        merge_indices = np.flatnonzero(firsts[1:] - 1 == lasts[:-1])
        self.firsts, self.lasts = np.delete(firsts, merge_indices + 1), np.delete(
            lasts, merge_indices
        )
        return first_indices[is_new]
