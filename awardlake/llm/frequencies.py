"""Compute exact shingle document frequencies and join them back to their documents.

A corpus has about as many shingles as words, so shingles are shuffled in packed blocks rather than
as individual rows. They are partitioned first by shingle hash for counting, then by document. The
number of shards scales with the corpus size so that each shard stays small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.llm.batches import to_binary_array, get_binary_buffers, map_slices
from awardlake.llm.shingles import TfIdf, lookup_indices, shingle

# Approximate bytes of input text per shard.
SHARD_BYTES = 4 << 20

# Number of low-order bytes stored for each 64-bit integer column.
_BYTE_WIDTHS = {"node": 8, "shingle": 6, "df": 6}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pack_blocks(
    keys: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition by ``keys`` and return one row per non-empty ``shard``, with columns packed as bytes."""
    shard_ids = (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(
        num_shards
    )
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    packed = {"shard": shard_ids[starts]}
    for name, values in columns.items():
        data = (
            values[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : _BYTE_WIDTHS[name]]
        )
        packed[name] = to_binary_array(
            data.flatten(), np.append(starts, len(order)) * _BYTE_WIDTHS[name]
        )
    return pa.record_batch(packed)


def _unpack_column(blocks: pa.Table, name: str) -> np.ndarray:
    data = get_binary_buffers(blocks[name].combine_chunks())[0].reshape(
        -1, _BYTE_WIDTHS[name]
    )
    return np.pad(data, ((0, 0), (0, 8 - _BYTE_WIDTHS[name]))).view("<i8").ravel()


def compute_shingle_weights(
    texts: DataFrame, weights: TfIdf, rare_threshold: float
) -> DataFrame:
    """Return a ``joined`` array of (``shingle``, ``idf``) structs for each ``node``.

    Only shingles with a document frequency above ``rare_threshold`` are included. Frequent shingles
    are skipped because ``weights`` already covers them, which also avoids hot keys.
    """
    num_docs, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = (total_bytes or 0) // SHARD_BYTES + 1
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, offsets = shingle(batch["text"], broadcast_weights.value.width)
            nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
            is_infrequent = lookup_indices(
                broadcast_weights.value.frequent, hashes
            ) == len(broadcast_weights.value.frequent)
            yield _pack_blocks(
                hashes[is_infrequent],
                num_shards,
                node=nodes[is_infrequent],
                shingle=hashes[is_infrequent],
            )

    def count_frequencies(blocks: pa.Table) -> pa.Table:
        nodes = _unpack_column(blocks, "node")
        hashes = _unpack_column(blocks, "shingle")
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        selected = np.flatnonzero(counts[inverse] > rare_threshold)
        columns = {
            "node": nodes[selected],
            "shingle": hashes[selected],
            "df": counts[inverse[selected]],
        }
        return pa.table(_pack_blocks(nodes[selected], num_shards, **columns))

    def collect_weights(blocks: pa.Table) -> pa.Table:
        nodes, hashes, counts = (_unpack_column(blocks, name) for name in _BYTE_WIDTHS)
        order = np.lexsort((hashes, nodes))
        # Deduplicate (node, shingle) pairs, since rows that share an id emit the same shingles.
        order = order[
            np.append(
                True, (np.diff(nodes[order]) != 0) | (np.diff(hashes[order]) != 0)
            )
        ]
        unique_nodes, starts = np.unique(nodes[order], return_index=True)
        entries = pa.StructArray.from_arrays(
            [hashes[order], 1 + np.log(num_docs / counts[order])], ["shingle", "idf"]
        )
        entries_by_node = pa.ListArray.from_arrays(
            np.append(starts, len(order)).astype(np.int32), entries
        )
        return pa.table({"node": unique_nodes, "joined": entries_by_node})

    schema = "shard long, node binary, shingle binary"
    counts_df = (
        map_slices(texts, partition_shingles, schema)
        .groupBy("shard")
        .applyInArrow(count_frequencies, f"{schema}, df binary")
    )
    return counts_df.groupBy("shard").applyInArrow(
        collect_weights, "node long, joined array<struct<shingle: long, idf: double>>"
    )
