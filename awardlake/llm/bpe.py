"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair of tokens is the encoding of
its own bytes. Each byte prefix therefore has exactly one valid last token, which can be derived
from shorter prefixes (van Antwerpen and Neubeck, 2024). Appending bytes only extends the prefix
table, and after an edit the table converges to its previous entries within a few tokens.

Token ids match tiktoken's without special tokens and are packed as ``tokens.ID_DTYPE``. Null text
and null ids are treated as empty. Each row is processed independently and in full. Output columns
overwrite existing columns of the same name. Empty input produces no rows.
"""

import base64
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.llm.batches import (
    BoundedCache,
    to_binary_array,
    get_binary_buffers,
    ship_package,
    sliced_udf,
)
from awardlake.llm.corpus import sanitize_text
from awardlake.llm.tokens import (
    ID_DTYPE,
    SPLIT_PATTERN,
    encode_by_word,
    find_safe_split_points,
)

_PIECE_PATTERN = regex.compile(SPLIT_PATTERN)
_ID_STRUCT = struct.Struct("<I")


class Vocabulary:
    """A mapping from tokens to ranks, which double as token ids. Caches are built lazily per process."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.longest = max(map(len, ranks))

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(line[0]): int(line[1]) for line in lines if line})

    @cached_property
    def _suffixes(self) -> dict[bytes, tuple[tuple[int, bytes], ...]]:
        """Map each token suffix to the (length, id) of every token it ends with, longest first."""
        suffixes = {
            token[start:] for token in self.ranks for start in range(len(token))
        }
        tokens_by_suffix = {b"": ()}
        for suffix in sorted(suffixes, key=len):
            exact_match = (
                ((len(suffix), _ID_STRUCT.pack(self.ranks[suffix])),)
                if suffix in self.ranks
                else ()
            )
            tokens_by_suffix[suffix] = exact_match + tokens_by_suffix[suffix[1:]]
        return tokens_by_suffix

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    @cached_property
    def is_valid_pair(self) -> BoundedCache:
        return BoundedCache(self._merges_into)

    @cached_property
    def _prefix_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_prefix)

    def _merges_into(self, ids: bytes) -> bool:
        """Check that merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        *left, right = (
            self._tokens[rank].as_py() for (rank,) in _ID_STRUCT.iter_unpack(ids)
        )
        left = b"".join(left)
        data, get_rank = left + right, self.ranks.get
        boundaries = list(range(len(data) + 1))
        ranks = [
            get_rank(data[start : start + 2], np.inf) for start in range(len(data) - 1)
        ]
        while ranks and (min_rank := min(ranks)) < np.inf:
            index = ranks.index(min_rank)
            if boundaries.pop(index + 1) == len(left):
                return False
            del ranks[index]
            for neighbour in range(max(index - 1, 0), min(index + 1, len(ranks))):
                ranks[neighbour] = get_rank(
                    data[boundaries[neighbour] : boundaries[neighbour + 2]], np.inf
                )
        return len(boundaries) == 2 + bool(left)

    def ending_tokens(self, data: bytes) -> tuple[tuple[int, bytes], ...]:
        """Return the (length, id) of each token that is a suffix of ``data``, longest first."""
        suffixes, length = self._suffixes, 1
        while length < len(data) and data[-length - 1 :] in suffixes:
            length += 1
        return suffixes[data[-length:]]

    def _encode_prefix(self, prefix: bytes) -> bytes:
        """Encode a prefix by memoised recursion. Words share prefixes, so most steps are cache hits."""
        prefix_cache = self._prefix_ids
        is_valid_pair = self.is_valid_pair
        for length, token_id in self.ending_tokens(prefix):
            preceding_ids = prefix_cache[prefix[:-length]]
            if is_valid_pair[preceding_ids[-_ID_STRUCT.size :] + token_id]:
                return preceding_ids + token_id
        return b""

    def _encode_piece(self, piece: bytes) -> bytes:
        # A piece in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        if piece in self.ranks:
            return _ID_STRUCT.pack(self.ranks[piece])
        return (
            self._prefix_ids[piece]
            if len(piece) <= BoundedCache.MAX_KEY_LENGTH
            else PrefixTable(self, piece).ids()
        )

    def _encode_word(self, word: bytes) -> bytes:
        if word.removeprefix(b" ").isalpha():
            return self._encode_piece(word)
        return b"".join(
            [
                self._encode_piece(piece.encode())
                for piece in _PIECE_PATTERN.findall(word.decode())
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_word(texts, lambda words: list(map(self._encode_word, words)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes. Unknown ids raise an error."""
        data, offsets = get_binary_buffers(ids)
        tokens = self._tokens.take(data.view(ID_DTYPE))
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        decoded, token_offsets = get_binary_buffers(tokens)
        return to_binary_array(decoded, token_offsets[offsets // ID_DTYPE.itemsize])

    def edit(self, ids: bytes, start: int, end: int, replacement: str) -> bytes:
        """Return a text's token ids after replacing its UTF-8 bytes from ``start`` to ``end``.

        Only the affected words are re-encoded. Offsets past the end of the text are clamped to it.
        """
        data, token_offsets = get_binary_buffers(
            self._tokens.take(np.frombuffer(ids, ID_DTYPE))
        )
        splits = find_safe_split_points(data)
        span_start = splits[splits + 1 < start].max(initial=0)
        span_end = splits[splits >= end].min(initial=len(data))
        edited = (
            data[span_start:start].tobytes()
            + replacement.encode()
            + data[max(start, end) : span_end].tobytes()
        )
        ids_start, ids_end = (
            np.searchsorted(token_offsets, [span_start, span_end]) * ID_DTYPE.itemsize
        )
        return ids[:ids_start] + self._encode_word(edited) + ids[ids_end:]


class PrefixTable:
    """A bottom-up table with the (length, id) of the valid last token for each prefix of a piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = data
        self.last = [(0, b"")]
        self._fill(len(data))

    def _fill(self, prefix_length: int) -> None:
        last_tokens = self.last
        vocabulary = self.vocabulary
        for end in range(len(last_tokens), prefix_length + 1):
            for token in vocabulary.ending_tokens(
                self.data[max(end - vocabulary.longest, 0) : end]
            ):
                if vocabulary.is_valid_pair[last_tokens[end - token[0]][1] + token[1]]:
                    last_tokens.append(token)
                    break

    def append(self, data: bytes) -> None:
        self.data += data
        self._fill(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Replace a byte range and update the table incrementally.

        Once a window as long as the longest token matches the old table, the remaining entries are reused.
        """
        old_tokens = self.last
        window = self.vocabulary.longest
        size_delta = len(data) - (end - start)
        self.data, self.last = (
            self.data[:start] + data + self.data[end:],
            old_tokens[: start + 1],
        )
        for window_end in range(start + len(data) + window, len(self.data), window):
            self._fill(window_end)
            if (
                self.last[-window:]
                == old_tokens[
                    window_end - size_delta + 1 - window : window_end - size_delta + 1
                ]
            ):
                self.last += old_tokens[window_end - size_delta + 1 :]
                return
        self._fill(len(self.data))

    def ids(self, length: int | None = None) -> bytes:
        """Return the token ids for the first ``length`` bytes, or for all bytes by default."""
        ids = []
        end = len(self.data) if length is None else length
        while end:
            token_length, token_id = self.last[end]
            ids.append(token_id)
            end -= token_length
        return b"".join(reversed(ids))


class BytePairCodec:
    """Encodes, decodes and edits DataFrame columns using the BPE vocabulary at ``ranks_path``."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        ship_package(spark)
        self.spark = spark
        self.shared = spark.sparkContext.broadcast(Vocabulary.load(ranks_path))

    @staticmethod
    def _ids(column: str) -> Column:
        return F.coalesce(column, F.lit(b""))

    def with_ids(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        broadcast_vocab = self.shared
        encode_udf = sliced_udf(
            self.spark, lambda texts: broadcast_vocab.value.encode(texts), "binary"
        )
        return documents.withColumn("ids", encode_udf(sanitize_text(text)))

    def with_decoded(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """Add a ``decoded`` column. It is binary because truncated ids may not decode to valid UTF-8."""
        broadcast_vocab = self.shared
        decode_udf = sliced_udf(
            self.spark, lambda values: broadcast_vocab.value.decode(values), "binary"
        )
        return df.withColumn("decoded", decode_udf(self._ids(ids)))

    def with_round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``round_trip`` struct column with each text's ``ids`` and their ``decoded`` bytes."""
        broadcast_vocab = self.shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        round_trip_udf = sliced_udf(
            self.spark, encode_and_decode, "struct<ids: binary, decoded: binary>"
        )
        return documents.withColumn("round_trip", round_trip_udf(sanitize_text(text)))

    def with_edit(
        self, df: DataFrame, start: str, end: str, replacement: str, ids: str = "ids"
    ) -> DataFrame:
        """Update ``ids`` by applying one edit per row; see ``Vocabulary.edit``.

        A null ``start`` appends the replacement, and a null ``end`` inserts it at ``start``.
        """
        broadcast_vocab = self.shared

        @F.arrow_udf("binary")
        def apply_edits(*columns: pa.Array) -> pa.Array:
            edits = zip(*[column.to_pylist() for column in columns])
            return pa.array(
                [broadcast_vocab.value.edit(*args) for args in edits], pa.binary()
            )

        start_offset = F.coalesce(start, F.lit(np.iinfo(np.int32).max))
        return df.withColumn(
            ids,
            apply_edits(
                self._ids(ids),
                start_offset,
                F.greatest(start_offset, end),
                sanitize_text(replacement),
            ),
        )
