"""Mine hard negatives: rows with a different label that score almost as high as an anchor's positive.

The search is exact and uses a distributed ``gnat`` tree. Spark partitions the rows by their nearest
root split point and aggregates the root's distance ranges over all rows. Large subtrees are salted
across several shards to limit skew. Each anchor is routed only to the subtrees that the ranges do
not prune, and each task builds and searches the lower tree levels for its shards.

Components are quantised to integers, so scores are exact; ties are broken by the smaller id. Rows
are dropped if the id, label or vector is null, or if any component is null or non-finite. Zero and
empty vectors are kept, and shorter vectors are zero-padded. Duplicate ids are resolved by keeping
the row with the greatest label, then vector. Other columns are ignored, and empty input produces
no rows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlake.llm import gnat, shards, vectors
from awardlake.llm.batches import ship_package
from awardlake.sources.scratch import materialize

ROOT_DEGREE = 32
# Number of vector components that a task holds in memory at a time.
SHARD_COMPONENTS = 1 << 22

# Below this squared norm, doubles represent every score and squared distance exactly.
_MAX_EXACT_SCORE = 2**51
_RESULT_SCHEMA = "anchor_id long, window long, id long, score long"


class _Sphere(NamedTuple):
    width: int
    squared_radius: float

    def points(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return vectors.lift_to_sphere(
            vectors.to_padded_matrix(rows["vector"], self.width), self.squared_radius
        )

    def annuli(self, anchors: pa.RecordBatch) -> gnat.Annuli:
        window_counts = anchors["lows"].value_lengths().to_numpy()
        lows, highs = (
            vectors.to_padded_matrix(anchors[name], window_counts.max())
            for name in ("lows", "highs")
        )
        lows[np.arange(window_counts.max()) >= window_counts[:, None]] = (
            _MAX_EXACT_SCORE
        )
        return gnat.Annuli(
            vectors.to_padded_matrix(anchors["vector"], self.width),
            lows,
            highs,
            self.squared_radius,
        )


class _ShardIndex:
    """A local index holding the lower tree levels for one shard of a root subtree."""

    def __init__(self, rows: pa.RecordBatch, sphere: _Sphere, k: int, same_label: bool):
        points = sphere.points(rows)
        ids = rows["id"].to_numpy()
        labels = rows["label"].to_numpy()
        candidates = vectors.first_duplicate_indices(
            np.column_stack([points.view(np.int64), labels]), ids, k + 1
        )
        self.points = points[candidates]
        self.ids = ids[candidates]
        self.labels = labels[candidates]
        self.tree = gnat.build(self.points, np.arange(len(candidates)))
        self.sphere = sphere
        self.k = k
        self.same_label = same_label

    def __call__(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids = anchors["id"].to_numpy()
        labels = anchors["label"].to_numpy()

        def is_eligible_pair(anchor_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return ((labels[anchor_idx] == self.labels[rows]) == self.same_label) & (
                ids[anchor_idx] != self.ids[rows]
            )

        search = gnat.WindowSearch(
            self.points, self.ids, self.sphere.annuli(anchors), self.k, is_eligible_pair
        )
        search.descend(self.tree, np.arange(len(anchors)))
        anchor_idx, *result_columns = search.found()
        return pa.record_batch(
            [ids[anchor_idx], *result_columns], ["anchor_id", "window", "id", "score"]
        )


def _compute_root_stats(
    rows: DataFrame, sphere: _Sphere, splits: np.ndarray
) -> tuple[gnat.Node, np.ndarray]:
    """Return the root node with distance ranges aggregated over all rows, and the row count per subtree."""
    degree = len(splits)

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, nearest = gnat.Node.over(sphere.points(batch), splits)
            sizes = np.repeat(np.bincount(nearest, minlength=degree), degree)
            columns = [np.arange(degree**2), node.near.ravel(), node.far.ravel(), sizes]
            yield pa.record_batch(columns, ["pair", "near", "far", "size"])

    stats_by_pair = rows.mapInArrow(
        compute_batch_stats, "pair long, near double, far double, size long"
    ).groupBy("pair")
    stats = (
        stats_by_pair.agg(F.min("near"), F.max("far"), F.sum("size"))
        .toArrow()
        .sort_by("pair")
    )
    min_dists, max_dists, sizes = (
        column.to_numpy().reshape(degree, degree) for column in stats.columns[1:]
    )
    return gnat.Node(splits, min_dists, max_dists), sizes[:, 0]


class ScoreIndex:
    """A distributed GNAT index over materialised ``rows`` with ``id``, ``label`` and an integer ``vector``."""

    def __init__(self, rows: DataFrame):
        self.rows, spark = rows, rows.sparkSession
        self.count, width, squared_radius = vectors.measure(rows)
        if squared_radius >= _MAX_EXACT_SCORE:
            raise ValueError(
                "The vectors are too long for exact scores; quantise them with a smaller scale"
            )
        self.sphere = _Sphere(width, squared_radius)
        if self.count:
            ship_package(spark)
            candidates = self.sphere.points(
                vectors.sample_vectors(rows, 3 * ROOT_DEGREE)
            )
            self.root, sizes = _compute_root_stats(
                rows, self.sphere, gnat.select_split_points(candidates, ROOT_DEGREE)
            )
            max_shard_rows = max(SHARD_COMPONENTS // width, 1)
            self.parts = -(
                -sizes
                // shards.shard_size(
                    spark, self.count, 4 * gnat.LEAF_ROWS, max_shard_rows
                )
            )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window of each anchor, excluding the anchor itself.

        Matches share the anchor's label if ``same_label`` is true, and have a different one otherwise.
        ``anchors`` are indexed rows with added ``lows`` and ``highs`` arrays. Returns ``anchor_id``,
        the 0-based ``window``, and each match's ``id``, ``score`` and ``rank``.
        """
        matches_df = (
            self._search(anchors, k, same_label) if self.count else self._nothing()
        )
        return shards.merge_top_k(matches_df, ["anchor_id", "window"], k)

    def _nothing(self) -> DataFrame:
        return self.rows.selectExpr(
            "id AS anchor_id", "0L AS window", "id", "0L AS score"
        )

    def _search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        sphere = self.sphere
        root = self.root
        shard_counts = self.parts
        last_shards = np.cumsum(shard_counts) - 1

        def with_shard_range(
            rows: pa.RecordBatch, subtrees: np.ndarray
        ) -> pa.RecordBatch:
            shard_bounds = [
                last_shards[subtrees] - shard_counts[subtrees] + 1,
                last_shards[subtrees],
            ]
            return pa.record_batch(
                [*rows.columns, *shard_bounds], [*rows.column_names, "first", "last"]
            )

        def assign_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield with_shard_range(
                    batch,
                    gnat.distances(sphere.points(batch), root.splits).argmin(axis=1),
                )

        def route_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                annuli = sphere.annuli(batch)
                anchor_idx = np.arange(len(batch))
                split_dists = gnat.distances(annuli.points, root.splits)
                for subtree in np.flatnonzero(shard_counts):
                    subtree_anchors = batch.filter(
                        annuli.meet(anchor_idx, split_dists, root, subtree)
                    )
                    yield with_shard_range(
                        subtree_anchors, np.full(len(subtree_anchors), subtree)
                    )

        assigned_df = self.rows.mapInArrow(
            assign_rows, f"{self.rows.schema.toDDL()}, first long, last long"
        )
        routed_df = anchors.mapInArrow(
            route_anchors, f"{anchors.schema.toDDL()}, first long, last long"
        )
        return shards.search_shards(
            assigned_df.selectExpr(
                "first + pmod(xxhash64(id), last - first + 1) AS shard",
                *self.rows.columns,
            ),
            routed_df.selectExpr(
                "explode(sequence(first, last)) AS shard", *anchors.columns
            ),
            partial(_ShardIndex, sphere=sphere, k=k, same_label=same_label),
            _RESULT_SCHEMA,
        )


def _floor_percent(score: Column, percent: int) -> Column:
    return F.call_function(
        "div", score * percent - F.pmod(score * percent, F.lit(100)), F.lit(100)
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets for every row where ``is_anchor`` is true.

    Each anchor gets its top ``num_positives`` positives, each with its top ``num_negatives`` negatives.
    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner product
    with the anchor. Positives are other rows with the anchor's integer label. Negatives have a
    different label and score within ``percent_range`` of the positive's score; the upper bound
    excludes likely false negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    input_df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    quantised = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    vectors_df = materialize(
        vectors.get_valid_vectors(input_df).withColumn("vector", quantised), "vectors"
    )
    index = ScoreIndex(vectors_df.drop("is_anchor"))
    anchors_df = vectors_df.filter("is_anchor").drop("is_anchor")

    unbounded_df = anchors_df.withColumns(
        {"lows": F.lit([-_MAX_EXACT_SCORE]), "highs": F.lit([_MAX_EXACT_SCORE])}
    )
    positives_df = index.search(
        unbounded_df, num_positives, same_label=True
    ).selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "id AS positive_id",
        "score AS positive_score",
    )
    positives_df = materialize(positives_df, "positives")

    (min_percent, max_percent), scores = percent_range, F.sort_array(
        F.collect_list("positive_score"), asc=False
    )
    windows_df = positives_df.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(scores, lambda score: -_floor_percent(-score, min_percent)).alias(
            "lows"
        ),
        F.transform(scores, lambda score: _floor_percent(score, max_percent)).alias(
            "highs"
        ),
    )
    negatives_df = index.search(
        anchors_df.join(windows_df, "id"), num_negatives, same_label=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
