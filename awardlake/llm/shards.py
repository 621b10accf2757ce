"""Search over an index partitioned into shards of bounded size.

A single shuffle co-locates each shard's entries with the probes routed to it. A task keeps one
shard in memory at a time and streams the probes, so there is no limit on the number of probes.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.llm.batches import ship_package

# Maximum number of probes per search call.
PROBE_BLOCK_SIZE = 512
_SHARDS_PER_CORE = 4

SearchFn = Callable[[pa.RecordBatch], pa.RecordBatch]


def shard_size(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return ``max_size``, reduced towards ``min_size`` to avoid idle cores. Does not affect results."""
    return min(
        max_size,
        max(
            min_size,
            total_size // (_SHARDS_PER_CORE * spark.sparkContext.defaultParallelism),
        ),
    )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield runs of consecutive rows from the same shard that are either all entries or all probes."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_probe = batch["probe"].is_valid().to_numpy(False)
        starts = np.flatnonzero(np.diff(2 * shards + is_probe, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            rows = batch["probe" if is_probe[start] else "entry"][start:end]
            yield shards[start], is_probe[start], pa.RecordBatch.from_struct_array(rows)


def search_shards(
    entries: DataFrame,
    probes: DataFrame,
    load_shard: Callable[[pa.RecordBatch], SearchFn],
    schema: str,
) -> DataFrame:
    """Run each block of ``probes`` against the ``entries`` with the same zero-based ``shard`` id."""
    ship_package(entries.sparkSession)

    def wrap_in_struct(df: DataFrame, name: str) -> DataFrame:
        payload_cols = [column for column in df.columns if column != "shard"]
        return df.select(
            F.col("shard").cast("long"), F.struct(*payload_cols).alias(name)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
            entry_batches, search = [], None
            for _, is_probe, rows in runs:
                if not is_probe:
                    entry_batches.append(rows)
                elif entry_batches:
                    search = search or load_shard(pa.concat_batches(entry_batches))
                    yield from (
                        search(rows.slice(offset, PROBE_BLOCK_SIZE))
                        for offset in range(0, len(rows), PROBE_BLOCK_SIZE)
                    )

    combined = wrap_in_struct(entries, "entry").unionByName(
        wrap_in_struct(probes, "probe"), allowMissingColumns=True
    )
    ordered = combined.repartition("shard").sortWithinPartitions(
        "shard", F.isnotnull("probe")
    )
    return ordered.mapInArrow(search_partition, schema)


def top_k_indices(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores in rank order, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    return order[rank_within_group(groups[order]) < k]


def rank_within_group(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def merge_top_k(candidates: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per ``keys`` with their ``rank``, by descending ``score``, then ``id``.

    Spark applies the limit within each task before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
