"""TF-IDF vectors of word shingles, with weighted Jaccard similarity and weighted MinHash."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from awardlake.llm.batches import hash_strings, split_words

# Shingle hashes are truncated so that the text's index within a slice fits in the same 64-bit key.
_HASH_BITS = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    state = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        state = (state ^ column) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


class Shingles(NamedTuple):
    """Sorted shingle hashes and their ``counts``. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Hash each n-gram of ``width`` lowercased words. A text with fewer words becomes a single shingle."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))

    # Pad after each text so that a short text's shingle does not include words from the next one.
    positions = np.arange(len(words.codes)) + (width - 1) * words.owners
    padded = np.zeros(len(positions) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[positions] = word_hashes[words.codes]
    ngram_hashes = _combine_hashes(
        [padded[start : len(padded) - width + 1 + start] for start in range(width)]
    )
    last_start = np.maximum(words.bounds[1:] - width, words.bounds[:-1])
    is_start = np.arange(len(positions)) <= last_start[words.owners]

    hashes = (ngram_hashes[positions[is_start]] >> np.uint64(64 - _HASH_BITS)).astype(
        np.int64
    )
    keys, counts = np.unique(
        words.owners[is_start] << _HASH_BITS | hashes, return_counts=True
    )
    bounds = np.searchsorted(keys >> _HASH_BITS, np.arange(len(texts) + 1))
    return Shingles(keys & (1 << _HASH_BITS) - 1, counts, bounds)


def lookup_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_hashes``, or ``len(sorted_hashes)`` if it is missing."""
    index = np.searchsorted(sorted_hashes, hashes)
    return np.where(
        np.append(sorted_hashes, -1)[index] == hashes, index, len(sorted_hashes)
    )


class Vector(NamedTuple):
    hashes: np.ndarray
    weights: np.ndarray

    def fingerprint(self) -> bytes:
        return xxh3_128_digest(
            self.hashes.tobytes() + self.weights.astype(np.float32).tobytes()
        )

    def similarity(self, other: "Vector") -> float:
        """Return the weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
        intersection = np.minimum(
            self.weights,
            np.append(other.weights, 0)[lookup_indices(other.hashes, self.hashes)],
        ).sum()
        union = self.weights.sum() + other.weights.sum() - intersection
        return intersection / union if union else 1.0


@dataclass(frozen=True)
class TfIdf:
    """Weights each shingle by ``(1 + ln(tf)) * idf``. The last ``idf`` value is the default for rare shingles."""

    width: int
    frequent: np.ndarray
    idf: np.ndarray

    def vectors(
        self, texts: pa.Array, idf_overrides: pa.ListArray | None = None
    ) -> list[Vector]:
        """Vectorize texts. ``idf_overrides`` lists each text's additional (``shingle``, ``idf``) pairs."""
        hashes, counts, bounds = shingle(texts, self.width)
        idf = self.idf[lookup_indices(self.frequent, hashes)]
        if idf_overrides is not None and len(entries := idf_overrides.flatten()):
            override_hashes, first_index = np.unique(
                entries.field("shingle").to_numpy(), return_index=True
            )
            index = lookup_indices(override_hashes, hashes)
            has_override = index < len(override_hashes)
            idf[has_override] = entries.field("idf").to_numpy()[
                first_index[index[has_override]]
            ]
        weights = (1 + np.log(counts)) * idf
        return [
            Vector(hashes[start:end], weights[start:end])
            for start, end in pairwise(bounds.tolist())
        ]


@dataclass(frozen=True)
class WeightedMinHash:
    """Improved consistent weighted sampling (Ioffe, 2010), with ``bands`` LSH bands of ``rows`` samples.

    The probability that two vectors collide on a sample equals their weighted Jaccard similarity.
    """

    bands: int = 20
    rows: int = 6
    seed: int = 0

    @cached_property
    def _variates(self) -> list[np.ndarray]:
        """Sliding-window tables of r, ln c and beta, each indexed by 16 bits of a shingle's hash."""
        num_samples = self.bands * self.rows
        rng = np.random.RandomState(self.seed)
        size = (1 << 16) + num_samples
        variates = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.uniform(size=size),
        )
        return [
            sliding_window_view(values.astype(np.float32), num_samples)
            for values in variates
        ]

    def samples(self, vector: Vector, block_size: int = 256) -> np.ndarray:
        """Return the minimum ``ln a`` per sample, which identifies the shingle and level that produced it."""
        min_log_a = np.full(self.bands * self.rows, np.inf, np.float32)
        table_indices = (
            vector.hashes.astype("<i8").view("<u2").reshape(-1, 4).T.astype(np.intp)
        )
        log_weights = np.log(vector.weights).astype(np.float32)[:, None]
        for start in range(0, len(log_weights), block_size):
            r, log_c, beta = (
                table[indices[start : start + block_size]]
                for table, indices in zip(self._variates, table_indices)
            )
            level = np.floor(log_weights[start : start + block_size] / r + beta)
            np.minimum(
                min_log_a, (log_c - r * (level - beta + 1)).min(axis=0), out=min_log_a
            )
        return min_log_a

    def buckets(self, vectors: list[Vector]) -> np.ndarray:
        """Return one LSH bucket key per vector and band."""
        signatures = np.array([self.samples(vector) for vector in vectors]).view(
            np.uint32
        )
        banded = signatures.reshape(len(vectors), self.bands, self.rows).astype(
            np.uint64
        )
        band_ids = np.broadcast_to(
            np.arange(1, self.bands + 1, dtype=np.uint64), banded.shape[:2]
        )
        return _combine_hashes([band_ids, *np.moveaxis(banded, 2, 0)]).view(np.int64)
