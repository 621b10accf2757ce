"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range queries.

Each node has several split points, and each row is assigned to the subtree of the nearest one. Every
split point stores its minimum and maximum distance to the rows of each subtree. Rows lie on a
sphere, so a score window corresponds to an annulus around the anchor. A subtree is pruned when any
split point's distance range cannot intersect that annulus. Leaves are scored exactly.

Vectors are integer-valued, and anchors traverse the tree in batches.
"""

from dataclasses import dataclass, field

import numpy as np

from awardlake.llm import vectors
from awardlake.llm.shards import top_k_indices, rank_within_group

DEGREE = 8
LEAF_ROWS = 512

_CANDIDATES_PER_SPLIT = 3
# Widen distance ranges by this fraction of the sphere's radius to allow for rounding error.
_DISTANCE_TOLERANCE = 1e-5


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between lifted points.

    Integer components are summed separately so that each pair's distance is deterministic.
    """
    height_diffs = left[:, -1:] - right[:, -1]
    left = left[:, :-1]
    right = right[:, :-1]
    squared_dists = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(squared_dists + np.square(height_diffs))


def select_split_points(points: np.ndarray, degree: int) -> np.ndarray:
    """Select up to ``degree`` split points by farthest-first traversal of an evenly spaced sample."""
    candidates = np.unique(
        points[:: max(len(points) // (_CANDIDATES_PER_SPLIT * degree), 1)], axis=0
    )
    pairwise_dists = distances(candidates, candidates)
    selected = [0]
    while len(selected) < min(degree, len(candidates)):
        selected.append(pairwise_dists[selected].min(axis=0).argmax())
    return candidates[selected]


@dataclass
class Node:
    """An internal node. ``near[j, i]`` and ``far[j, i]`` bound distances from split point ``i`` to subtree ``j``."""

    splits: np.ndarray
    near: np.ndarray
    far: np.ndarray
    subtrees: list = field(default_factory=list)

    @classmethod
    def over(cls, points: np.ndarray, splits: np.ndarray) -> tuple["Node", np.ndarray]:
        """Return a node with the distance ranges of ``points``, and each point's subtree index."""
        split_dists = distances(points, splits)
        nearest = split_dists.argmin(axis=1)
        shape = (len(splits), len(splits))
        min_dists = np.full(shape, np.inf)
        max_dists = np.full(shape, -np.inf)
        np.minimum.at(min_dists, nearest, split_dists)
        np.maximum.at(max_dists, nearest, split_dists)
        return cls(splits, min_dists, max_dists), nearest


def build(points: np.ndarray, rows: np.ndarray) -> Node | np.ndarray:
    """Build a tree over the given ``rows`` of ``points``. Leaves are arrays of row indices."""
    if len(rows) <= LEAF_ROWS:
        return rows
    node, nearest = Node.over(points[rows], select_split_points(points[rows], DEGREE))
    # Stop on a heavily skewed split: rows that distances cannot separate would only deepen the tree.
    if np.bincount(nearest).max() > 0.9 * len(rows):
        return rows
    node.subtrees = [
        build(points, rows[nearest == subtree]) for subtree in range(len(node.splits))
    ]
    return node


class Annuli:
    """Anchors and their score windows from ``lows`` to ``highs``, expressed as distance ranges."""

    def __init__(
        self,
        anchors: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        squared_radius: float,
    ):
        self.points = vectors.lift_to_sphere(anchors, 0)
        self.lows = lows
        self.highs = highs
        self._squares = np.square(anchors).sum(axis=1, keepdims=True) + squared_radius
        self._slack = _DISTANCE_TOLERANCE * (1 + np.sqrt(squared_radius))

    def _distance(self, anchors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[anchors] - 2 * scores[anchors], 0))

    def meet(
        self, anchors: np.ndarray, split_dists: np.ndarray, node: Node, subtree: int
    ) -> np.ndarray:
        """Return a mask of the ``anchors`` with an annulus that intersects all of a subtree's ranges."""
        min_dists = node.near[subtree]
        max_dists = node.far[subtree]
        lower = (
            np.maximum(split_dists - max_dists, min_dists - split_dists).max(
                axis=1, keepdims=True
            )
            - self._slack
        )
        upper = (split_dists + max_dists).min(axis=1, keepdims=True) + self._slack
        overlaps = (lower <= self._distance(anchors, self.lows)) & (
            upper >= self._distance(anchors, self.highs)
        )
        return (overlaps & (self.lows[anchors] <= self.highs[anchors])).any(axis=1)


class WindowSearch:
    """Finds the top ``k`` rows in each score window, breaking ties by the smaller id.

    Once a window has ``k`` rows, its lower bound is raised to the lowest of their scores.
    ``pair_filter`` takes arrays of anchor and row indices and returns a mask of the eligible pairs.
    """

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, annuli: Annuli, k: int, pair_filter
    ):
        self.points = points
        self.ids = ids
        self.annuli = annuli
        self.k = k
        self.may_pair = pair_filter
        self.rows = np.zeros((annuli.lows.size, k), np.int64)
        self.scores = np.full((annuli.lows.size, k), -np.inf)
        self.scored_pairs = 0

    def descend(self, tree: Node | np.ndarray, anchors: np.ndarray) -> None:
        if not len(anchors):
            return
        if isinstance(tree, Node):
            split_dists = distances(self.annuli.points[anchors], tree.splits)
            for subtree in np.argsort(split_dists.mean(axis=0)):
                self.descend(
                    tree.subtrees[subtree],
                    anchors[self.annuli.meet(anchors, split_dists, tree, subtree)],
                )
        else:
            for start in range(0, len(tree), LEAF_ROWS):
                self._score(anchors, tree[start : start + LEAF_ROWS])

    def _score(self, anchors: np.ndarray, leaf: np.ndarray) -> None:
        lows, highs = self.annuli.lows, self.annuli.highs
        score_matrix = self.annuli.points[anchors] @ self.points[leaf].T
        self.scored_pairs += score_matrix.size
        min_scores = np.where(
            lows[anchors] <= highs[anchors], lows[anchors], np.inf
        ).min(axis=1, keepdims=True)
        hits = np.nonzero(score_matrix >= min_scores)
        anchors = anchors[hits[0]]
        rows = leaf[hits[1]]
        scores = score_matrix[hits]
        in_window = (lows[anchors] <= scores[:, None]) & (
            scores[:, None] <= highs[anchors]
        )
        pairs, windows = np.nonzero(in_window & self.may_pair(anchors, rows)[:, None])
        self._merge(
            anchors[pairs] * lows.shape[1] + windows, rows[pairs], scores[pairs]
        )

    def _merge(self, windows: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(windows)
        windows = np.append(windows, np.repeat(affected, self.k))
        rows = np.append(rows, self.rows[affected])
        scores = np.append(scores, self.scores[affected])
        top_k = top_k_indices(windows, scores, self.ids[rows], self.k)
        positions = windows[top_k], rank_within_group(windows[top_k])
        self.rows[positions], self.scores[positions] = rows[top_k], scores[top_k]
        self.annuli.lows.flat[affected] = np.maximum(
            self.annuli.lows.flat[affected], self.scores[affected, -1]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor indices, window indices, ids and scores of the top-k results."""
        filled = np.nonzero(self.scores > -np.inf)
        anchors, windows = np.divmod(filled[0], self.annuli.lows.shape[1])
        return (
            anchors,
            windows,
            self.ids[self.rows[filled]],
            self.scores[filled].astype(np.int64),
        )
