"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Each curve applies its own low-dimensional random projection and shift, then orders the vectors by
Hilbert key (Liao, Lopez and Leutenegger, 2001). The keys are split into ranges of roughly equal
size, called *windows*, which Spark uses to partition the rows. A query probes its own window and
the adjacent ones on every curve. The candidates are merged and reranked by exact inner product.

The number of windows to probe depends on the data: one on either side for clustered vectors, and a
large part of each curve for uniformly distributed ones. The search radius (``reach``) is therefore
calibrated: a bounded sample of the queries is answered by brute force, and the smallest radius
that achieves the target recall is used.

Rows are dropped if the id or vector is null, or if the vector is zero, empty or has a null or
non-finite component. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are
zero-padded. Ties are broken by the smaller id. Other columns are ignored, and the result is empty
if either input is empty.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.llm import shards, vectors
from awardlake.llm.batches import ship_package
from awardlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of vector components a task holds in memory at once. Larger windows are split across shards.
SHARD_COMPONENTS = 1 << 21

_KEY_BITS = 62
_MIN_WINDOWS = 32
_SAMPLES_PER_WINDOW = 16
_MAX_SCORES_PER_BATCH = 1 << 22
_RESULT_SCHEMA = "query_id long, id long, score double"


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64, order="C")
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - invert)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * invert

    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the key.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertCurve:
    """A Hilbert ordering of points on the unit sphere, fitted to a ``sample`` and split into windows."""

    def __init__(
        self,
        sample: np.ndarray,
        dimensions: int,
        num_windows: int,
        rng: np.random.Generator,
    ):
        self.axes = np.linalg.qr(rng.normal(size=(sample.shape[1], dimensions)))[0]
        self.bits = min(_KEY_BITS // self.axes.shape[1], 30)
        self.low, high = np.quantile(sample @ self.axes, [0.001, 0.999], axis=0)
        self.extent = max((high - self.low).max(), 1e-9)
        self.shift = rng.random(self.axes.shape[1])
        keys = np.sort(self._keys(sample))
        self.fences = np.unique(
            keys[np.arange(1, num_windows) * len(keys) // num_windows]
        )

    def _keys(self, points: np.ndarray) -> np.ndarray:
        shifted = ((points @ self.axes - self.low) / self.extent + self.shift) / 2
        return hilbert_keys(
            np.clip(shifted * 2**self.bits, 0, 2**self.bits - 1), self.bits
        )

    def windows(self, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.fences, self._keys(points), "right")


class IndexLayout:
    """The curves and their window-to-shard mapping. Its size is bounded by the sample size."""

    def __init__(
        self,
        sample: np.ndarray,
        row_count: int,
        squared_radius: float,
        k: int,
        curves: int,
        dimensions: int,
    ):
        self.width = sample.shape[1]
        self.squared_radius = squared_radius
        rows_per_shard = max(SHARD_COMPONENTS // self.width, 1)
        # Cap the window count so that even the smallest candidate set should yield k results.
        max_windows = min(row_count // (2 * k + 2), len(sample) // _SAMPLES_PER_WINDOW)
        num_windows = max(
            min(max(row_count // rows_per_shard, _MIN_WINDOWS), max_windows), 1
        )
        points = self._points(sample)
        rng = np.random.default_rng(0)
        self.curves = [
            HilbertCurve(points, dimensions, num_windows, rng) for _ in range(curves)
        ]
        sample_counts = np.array(
            [
                np.bincount(curve.windows(points), minlength=num_windows)
                for curve in self.curves
            ]
        )
        self.parts = np.ceil(
            np.maximum(sample_counts, 1) * (row_count / len(sample) / rows_per_shard)
        ).astype(np.int64)
        self.first_shards = np.cumsum(self.parts).reshape(self.parts.shape) - self.parts

    def _points(self, matrix: np.ndarray) -> np.ndarray:
        return vectors.lift_to_sphere(matrix, self.squared_radius) / math.sqrt(
            self.squared_radius
        )

    def row_windows(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's window on each curve, as an array of shape (curves, rows)."""
        points = self._points(matrix)
        return np.array([curve.windows(points) for curve in self.curves])

    def query_windows(self, matrix: np.ndarray) -> np.ndarray:
        directions = vectors.lift_to_sphere(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), 0
        )
        return np.array([curve.windows(directions) for curve in self.curves])

    def _routed(
        self, rows: pa.RecordBatch, windows: np.ndarray, reach: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows once per curve, with the ``first`` and ``last`` shard of the windows within ``reach``."""
        for curve_windows, first_shards, shard_counts in zip(
            windows, self.first_shards, self.parts
        ):
            low = np.maximum(curve_windows - reach, 0)
            high = np.minimum(curve_windows + reach, len(shard_counts) - 1)
            columns = [
                *rows.columns,
                first_shards[low],
                first_shards[high] + shard_counts[high] - 1,
            ]
            yield pa.record_batch(columns, [*rows.column_names, "first", "last"])

    def route_rows(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = vectors.to_padded_matrix(batch["vector"], self.width)
            candidates = vectors.first_duplicate_indices(
                matrix, batch["id"].to_numpy(), k + 1
            )
            yield from self._routed(
                batch.take(candidates), self.row_windows(matrix[candidates]), 0
            )

    def route_queries(
        self, batches: Iterator[pa.RecordBatch], reach: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._routed(
                batch,
                self.query_windows(
                    vectors.to_padded_matrix(batch["vector"], self.width)
                ),
                reach,
            )


class _Reranker:
    """Selects the top ``k`` rows by exact inner product for each query, excluding self-matches."""

    def __init__(self, rows: pa.RecordBatch, width: int, k: int):
        matrix = vectors.to_padded_matrix(rows["vector"], width)
        ids = rows["id"].to_numpy()
        candidates = vectors.first_duplicate_indices(matrix, ids, k + 1)
        self.components = matrix[candidates].T.copy()
        self.ids = ids[candidates]
        self.k = k
        self.rounding = (
            4 * width * np.finfo(float).eps * np.linalg.norm(matrix, axis=1).max()
        )

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        step = max(_MAX_SCORES_PER_BATCH // len(self.ids), 1)
        return pa.concat_batches(
            [
                self._best(queries.slice(start, step))
                for start in range(0, len(queries), step)
            ]
        )

    def _best(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        matrix = vectors.to_padded_matrix(queries["vector"], len(self.components))
        query_ids = queries["id"].to_numpy()
        approx_scores = matrix @ self.components
        kth = max(len(self.ids) - self.k - 1, 0)
        thresholds = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - self.rounding * np.linalg.norm(matrix, axis=1)
        query_indices, row_indices = np.nonzero(approx_scores >= thresholds[:, None])
        not_self = query_ids[query_indices] != self.ids[row_indices]
        query_indices = query_indices[not_self]
        row_indices = row_indices[not_self]
        # Matmul rounding depends on row position. Sum in a fixed order so a pair scores the same in every shard.
        scores = np.zeros(len(row_indices))
        for query_component, row_component in zip(matrix.T, self.components):
            scores += query_component[query_indices] * row_component[row_indices]
        top_k = shards.top_k_indices(
            query_indices, scores, self.ids[row_indices], self.k
        )
        columns = [
            query_ids[query_indices[top_k]],
            self.ids[row_indices[top_k]],
            scores[top_k],
        ]
        return pa.record_batch(columns, ["query_id", "id", "score"])


def _calibrate_search_radius(
    rows: DataFrame, query_sample: pa.Table, layout: IndexLayout, k: int, recall: float
) -> int:
    """Return the number of windows to probe on either side to achieve ``recall`` on ``query_sample``."""
    (queries,), width = query_sample.combine_chunks().to_batches(), layout.width
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(queries)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _Reranker(batch, width, k)(broadcast_queries.value) for batch in batches
        )

    ground_truth_df = shards.merge_top_k(
        rows.mapInArrow(brute_force_search, _RESULT_SCHEMA), ["query_id"], k
    )
    pairs = rows.join(F.broadcast(ground_truth_df), "id").toArrow()
    if not len(pairs):
        return 1
    query_indices = pc.index_in(pairs["query_id"], queries["id"]).to_numpy()
    query_windows = layout.query_windows(
        vectors.to_padded_matrix(queries["vector"], width)
    )[:, query_indices]
    distances = np.abs(
        layout.row_windows(vectors.to_padded_matrix(pairs["vector"], width))
        - query_windows
    ).min(axis=0)
    return max(int(np.quantile(distances, recall, method="higher")), 1)


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    renamed_df = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_nonzero = (F.array_max("vector") != 0) | (F.array_min("vector") != 0)
    return materialize(
        vectors.get_valid_vectors(renamed_df.filter(is_nonzero)), "vectors"
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 4,
    dimensions: int = 8,
    sample_rows: int = 16_384,
    trial_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k`` neighbours.

    Both inputs must have ``id_column`` and ``vector_column``. A query never matches the row with its own id.
    The curves are fitted on at most ``sample_rows`` rows, and the search radius is calibrated for ``recall``
    on at most ``trial_queries`` queries. Regardless of sampling, every row is indexed and every query is run.
    """
    spark = embeddings.sparkSession
    rows_df = _prepare_vectors(embeddings, id_column, vector_column)
    queries_df = _prepare_vectors(queries, id_column, vector_column)
    (row_count, width, squared_radius), (query_count, query_width, _) = map(
        vectors.measure, (rows_df, queries_df)
    )
    if row_count and query_count:
        ship_package(spark)
        width = max(width, query_width)
        sample = vectors.to_padded_matrix(
            vectors.sample_vectors(rows_df, sample_rows)["vector"], width
        )
        layout = IndexLayout(sample, row_count, squared_radius, k, curves, dimensions)
        search_radius = _calibrate_search_radius(
            rows_df,
            vectors.sample_vectors(queries_df, trial_queries),
            layout,
            k,
            recall,
        )
        log.info(
            "A query visits %d of %d windows on either side of its own",
            search_radius,
            layout.parts.shape[1],
        )

        shard_range_schema = "first long, last long"
        routed_rows_df = rows_df.mapInArrow(
            partial(layout.route_rows, k=k),
            f"{rows_df.schema.toDDL()}, {shard_range_schema}",
        )
        routed_queries_df = queries_df.mapInArrow(
            partial(layout.route_queries, reach=search_radius),
            f"{queries_df.schema.toDDL()}, {shard_range_schema}",
        )
        candidates_df = shards.search_shards(
            routed_rows_df.selectExpr(
                "first + pmod(xxhash64(id), last - first + 1) AS shard", "id", "vector"
            ),
            routed_queries_df.selectExpr(
                "explode(sequence(first, last)) AS shard", "id", "vector"
            ),
            partial(_Reranker, width=width, k=k),
            _RESULT_SCHEMA,
        )
    else:
        candidates_df = spark.range(0).selectExpr("id AS query_id", "id", "0D AS score")
    top_k_df = shards.merge_top_k(candidates_df, ["query_id"], k)
    return top_k_df.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
