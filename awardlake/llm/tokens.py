"""Shared utilities for byte-level tokenizers: pre-tokenization and encoding each distinct word once.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training jobs read.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from awardlake.llm.batches import to_object_array, to_binary_array, get_binary_buffers

ID_DTYPE = np.dtype("<u4")

# GPT-2 style pre-tokenization pattern. BPE merges never cross the boundary of a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Includes the UTF-8 lead bytes of non-ASCII whitespace characters.
_MAY_START_WHITESPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where ``SPLIT_PATTERN`` starts a new match regardless of context.

    This holds before the last character of a whitespace run, so pre-tokenizing the two sides
    separately gives the same result as pre-tokenizing them together.
    """
    candidates = np.flatnonzero(data[:-1] <= ord(" "))
    return candidates[
        _IS_SPACE[data[candidates]] & ~_MAY_START_WHITESPACE[data[candidates + 1]]
    ]


def encode_by_word(
    texts: pa.Array, encode: Callable[[Sequence[bytes]], list[bytes]]
) -> pa.Array:
    """Return the token ids of each text, calling ``encode`` only on the distinct words.

    Words are split at ``find_safe_split_points`` and before a comma or period that follows an ASCII letter.
    """
    data, offsets = get_binary_buffers(texts)
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[find_safe_split_points(data)] = is_split[
        before_punct[_IS_LETTER[data[before_punct]]] + 1
    ] = is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    words = to_binary_array(data, split_points).dictionary_encode()
    ids, id_offsets = get_binary_buffers(
        pa.array(encode(to_object_array(words.dictionary)), pa.binary()).take(
            words.indices
        )
    )
    return to_binary_array(ids, id_offsets[np.searchsorted(split_points, offsets)])
