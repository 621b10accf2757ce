"""Test hard negative mining and the GNAT index against brute-force references."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from awardlake.llm import gnat, hard_negatives, queries, vectors
from awardlake.llm.corpus import read_corpus
from tests.llm.support import (
    INVALID_VECTORS,
    EMBEDDINGS_SCHEMA,
    to_sorted_tuples,
    generate_clustered_vectors,
    table,
)


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    dimensions = max(len(vector) for _, vector, _ in rows)
    matrix = np.floor(
        256
        * np.array(
            [[*vector, *[0] * (dimensions - len(vector))] for _, vector, _ in rows]
        )
    )
    triplets = []
    for index, (anchor, _, label) in enumerate(rows):
        if anchor % anchor_stride:
            continue
        scores = (matrix @ matrix[index]).astype(int).tolist()
        ranked = sorted(
            (-score, row[0], row[2])
            for score, row in zip(scores, rows)
            if row[0] != anchor
        )
        negatives = [
            (vec_id, -score)
            for score, vec_id, other_label in ranked
            if other_label != label
        ]
        for positive, positive_score in [
            (vec_id, -score)
            for score, vec_id, other_label in ranked
            if other_label == label
        ][:5]:
            in_window = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative, score) in enumerate(in_window[:3], 1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return to_sorted_tuples(triplets)


def test_training_triplets_match_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    result = queries.training_triplets(read_corpus(spark, data_dir, "embeddings"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert to_sorted_tuples(result) == brute_force_triplets(rows, 50) != []


def test_mining_is_exact_with_deep_trees_ties_and_skew(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROOT_DEGREE", 3)
    matrix = (
        np.round(generate_clustered_vectors(3, 9000, 4, clusters=30, spread=0.4) * 8)
        / 256
    )
    matrix[::3] = matrix[1]
    rows = [
        (index - 500, vector, index % 7) for index, vector in enumerate(matrix.tolist())
    ]
    result = hard_negatives.mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 100 == 0
    )
    assert to_sorted_tuples(result) == brute_force_triplets(rows, 100)


def test_distance_ranges_prune_subtrees_on_both_sides_of_annulus(monkeypatch):
    monkeypatch.setattr(gnat, "LEAF_ROWS", 32)
    matrix = generate_clustered_vectors(4, 8000, 3, clusters=8000, spread=0)
    matrix = np.floor(1000 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    squared_radius = np.square(matrix).sum(axis=1).max()
    all_indices = np.arange(len(matrix))
    points = vectors.lift_to_sphere(matrix, squared_radius)
    # Use a narrow score window near zero, so about half of the rows score above it and half below.
    annuli = gnat.Annuli(
        matrix[:50], np.full((50, 1), -20_000.0), np.zeros((50, 1)), squared_radius
    )
    search = gnat.WindowSearch(
        points, all_indices, annuli, 3, lambda anchors, rows: rows >= 0
    )
    search.descend(gnat.build(points, all_indices), np.arange(50))

    scores = matrix[:50] @ matrix.T
    expected = np.argsort(
        np.where(scores <= 0, -scores, np.inf), axis=1, kind="stable"
    )[:, :3]
    assert search.found()[2].tolist() == expected.ravel().tolist()
    assert search.scored_pairs < 0.2 * scores.size


def test_handles_edge_case_invalid_and_duplicate_rows(spark):
    vectors_and_labels = [
        ([1.0, 1.0], 0),
        ([1.0], 0),
        ([0.5, 0.0], 1),
        ([0.4, 0.4], 2),
        ([0.96], 1),
        ([], 1),
    ]
    vectors_and_labels += [
        ([0.0, 0.0], 0),
        ([-1.0, -0.001], 0),
        ([-0.6], 1),
        ([0.49, 0.0], 3),
    ]
    valid_rows = [(vec_id, *row) for vec_id, row in enumerate(vectors_and_labels)]
    ignored_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS, 20)
    ]
    ignored_rows += [
        (30, [0.7], None),
        (None, [0.7], 1),
        (3, [0.1], 2),
        *valid_rows[:3],
    ]
    df = table(spark, valid_rows + ignored_rows, EMBEDDINGS_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["id", "vector", "is_anchor", "shard", "window"], F.lit("clash"))
    )
    assert to_sorted_tuples(
        hard_negatives.mine_hard_negatives(df, F.lit(True))
    ) == brute_force_triplets(valid_rows, 1)


def test_returns_no_triplets_without_rows_or_anchors(spark):
    df = table(spark, [(1, [1.0], 0), (2, [1.0], 0), (3, [0.7], 1)], EMBEDDINGS_SCHEMA)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []
    assert (
        hard_negatives.mine_hard_negatives(df, F.lit(None).cast("boolean")).collect()
        == []
    )


def test_raises_when_scores_would_lose_precision(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        hard_negatives.mine_hard_negatives(
            table(spark, [(1, [1e9], 0)], EMBEDDINGS_SCHEMA), F.lit(True)
        )
