"""Sequence packing with best-fit decreasing (Ding et al., 2024).

Pieces are placed longest first, each into the open sequence with the least remaining capacity that
fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time. The
algorithm depends only on lengths, so equal-length pieces and equally full sequences are
interchangeable. It therefore runs on the length histogram, one run of pieces at a time, and the
resulting plan is applied to the pieces by their rank within each length. The result matches a
single pass over the whole corpus, and the plan size depends only on the capacity.

A null or empty text becomes a piece containing only the end token. Duplicate rows and null ids are
packed like any other row, and ties are broken by ``doc_id`` and ``piece``. Empty input produces an
empty result.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from awardlake.llm.batches import (
    BoundedCache,
    to_binary_array,
    get_binary_buffers,
    map_slices,
)
from awardlake.llm.corpus import row_struct, sanitize_text
from awardlake.llm.tokens import ID_DTYPE, encode_by_word
from awardlake.operators.groups import with_prefix_sums
from awardlake.sources.scratch import materialize_lookup_table, materialize

SEQUENCE_CAPACITY = 1024

_PARTS_PER_CALL = 256


class _LazyTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer that is initialised on first use."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.definition, self.known = definition, {}
        self.splits_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Treat special token strings inside a document as ordinary text.
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_apart(self, parts: list[bytes]) -> Iterator[bytes]:
        """Yield the token ids of each part. Batching is far cheaper than one tokenizer call per part."""
        for start in range(0, len(parts), _PARTS_PER_CALL):
            texts = [part.decode() for part in parts[start : start + _PARTS_PER_CALL]]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
                * ID_DTYPE.itemsize
            )
            yield from (ids[begin:end] for begin, end in pairwise(offsets.tolist()))

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        if len(self.known) > BoundedCache.MAX_ENTRIES:
            self.known.clear()
        ids = list(map(self.known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses, self._encode_apart([words[index] for index in cache_misses])
        ):
            ids[index] = encoded
            if len(words[index]) <= BoundedCache.MAX_KEY_LENGTH:
                self.known[words[index]] = encoded
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.splits_at_spaces:
            return encode_by_word(texts, self._encode_words)
        return pa.array(
            self._encode_apart(texts.cast(pa.binary()).to_pylist()), pa.binary()
        )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens. Only documents that exceed ``capacity`` are
    split: the first piece holds the remainder and all later pieces are full.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        _LazyTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    end_token = np.array([end_id], ID_DTYPE).tobytes()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_binary_buffers(
                pc.binary_join_element_wise(
                    broadcast_tokenizer.value.encode(batch["text"]), end_token, b""
                )
            )
            lengths = np.diff(offsets) // ID_DTYPE.itemsize
            piece_counts = -(-lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            ends = (
                lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            ids = to_binary_array(
                data,
                np.append(offsets[doc_indices] + starts * ID_DTYPE.itemsize, len(data)),
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                starts,
                ends - starts,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text(text).alias("text")
    )
    return map_slices(
        texts_df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class OpenSequences:
    """Ranges of sequence ids grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.ranges: dict[int, list[range]] = defaultdict(list)

    def _update(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.most_room[node] = remaining if self.ranges[remaining] else 0
        while node := node // 2:
            self.most_room[node] = max(
                self.most_room[2 * node], self.most_room[2 * node + 1]
            )

    def put(self, remaining: int, sequence_ids: range) -> None:
        if remaining and sequence_ids:
            self.ranges[remaining].append(sequence_ids)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of sequences with the smallest remaining capacity that fits ``length``."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        remaining = node - self.leaves
        sequence_ids = self.ranges[remaining].pop()
        self._update(remaining)
        return remaining, sequence_ids


class PlacementRun(NamedTuple):
    """Equal-length pieces, starting at ``first_rank``, assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    each: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Compute a best-fit decreasing packing plan from a histogram of piece lengths."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    runs, open_sequences = [], OpenSequences(capacity)
    open_sequences.put(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            remaining, best_fit = open_sequences.take_tightest(length)
            # Once a sequence receives a piece, it stays the best fit until no more of this length fit.
            per_sequence = min(remaining // length, count - num_placed)
            filled = best_fit[: (count - num_placed) // per_sequence]
            runs.append(
                PlacementRun(
                    length, num_placed, filled.start, per_sequence, capacity - remaining
                )
            )
            open_sequences.put(remaining, best_fit[len(filled) :])
            open_sequences.put(remaining - per_sequence * length, filled)
            num_placed += per_sequence * len(filled)
    return runs


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` based on each piece's ``length``, replacing existing columns.

    The pieces are materialized once, and only their lengths and keys are ranked.
    """
    pieces, spark = pieces.drop("sequence_id", "offset"), pieces.sparkSession
    keyed_df = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("key"),
            row_struct(pieces).alias("row"),
        ),
        "pieces",
    )
    lengths_df = keyed_df.select("key", "row.doc_id", "row.piece", "row.length")

    runs = np.array(
        plan_best_fit(dict(lengths_df.groupBy("length").count().collect()), capacity),
        np.int64,
    )
    plan_df = spark.createDataFrame(
        pa.table(
            list(runs.reshape(-1, len(PlacementRun._fields)).T), PlacementRun._fields
        )
    )
    plan_df = plan_df.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct(*PlacementRun._fields[1:]))).alias("runs")
    )

    ranked_df = with_prefix_sums(
        lengths_df, ["length"], ["doc_id", "piece", "key"], {"rank": F.lit(1)}
    )
    matching_run = F.element_at(
        F.filter("runs", lambda run: run.first_rank <= F.col("rank")), -1
    )
    matched_df = ranked_df.join(F.broadcast(plan_df), "length").select(
        "key", "length", "rank", F.inline(F.array(matching_run))
    )
    assignments_df = matched_df.selectExpr(
        "key",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )
    return keyed_df.join(
        materialize_lookup_table(assignments_df, "places"), "key"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
