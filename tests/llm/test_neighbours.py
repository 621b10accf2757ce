"""Test Hilbert curve nearest neighbour search against a brute-force reference."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from awardlake.llm import neighbours, queries
from tests.llm.support import (
    INVALID_VECTORS,
    EMBEDDINGS_SCHEMA,
    to_sorted_tuples,
    generate_clustered_vectors,
    table,
)


def embeddings(spark, matrix):
    return table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())],
        EMBEDDINGS_SCHEMA,
    )


def compute_recall(result, matrix: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that the returned neighbours have exact scores and are correctly ranked."""
    rows_by_query, hits = defaultdict(list), 0
    for row in result.orderBy("query_id", "rank").collect():
        rows_by_query[row.query_id].append((row.rank, row.vec_id, row.score))
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        true_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        returned_ids = {vec_id for _, vec_id, _ in rows}
        expected_order = [vec_id for vec_id in true_ranking if vec_id in returned_ids]
        assert rows == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(expected_order, 1)
        ]
        assert len(rows) == k
        hits += len(returned_ids & set(true_ranking[:k]))
    return hits / (k * len(rows_by_query))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = neighbours.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_nearest_embeddings_query_reaches_90_percent_recall(spark, data_dir):
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings_table["embedding"].to_pylist())
    result = queries.nearest_embeddings(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert compute_recall(result, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_clustered_vectors_probe_only_nearest_windows(spark, caplog):
    matrix = generate_clustered_vectors(1, 4000, 32, clusters=100, spread=0.15)
    matrix = (
        (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, matrix)
    with caplog.at_level("INFO", "awardlake"):
        result = neighbours.find_nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 10, trial_queries=50
        )
    assert re.findall(r"visits (\d+) of (\d+) windows", caplog.text) == [("1", "32")]
    assert compute_recall(result, matrix, range(0, 4000, 10), 10) >= 0.9


def test_recall_holds_out_of_sample_with_uneven_norms_and_skew(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 24 * 60)
    matrix = (
        generate_clustered_vectors(2, 3000, 24, clusters=3000, spread=0)
        * 2.0 ** (np.arange(3000) % 4)[:, None]
    )
    matrix[::3] = matrix[3]
    df = embeddings(spark, matrix)
    queries_df = df.filter("vec_id % 10 = 0")
    result = neighbours.find_nearest_neighbours(
        df, queries_df, 5, sample_rows=500, trial_queries=100
    )
    assert compute_recall(result, matrix, range(0, 3000, 10), 5) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (4, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0, 5.0]),
        (3, [-2.0]),
    ]
    invalid_rows = [
        *enumerate([*INVALID_VECTORS, [], [0.0, -0.0]], 10),
        (None, [9.0, 9.0]),
    ]
    df = table(
        spark, [(*row, None) for row in valid_rows + invalid_rows], EMBEDDINGS_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["id", "vector", "shard", "score", "rank"], F.lit("clash"))
    )
    result = neighbours.find_nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    )
    assert to_sorted_tuples(result) == [(1, 1, 2, 3.0), (1, 2, 4, 3.0), (1, 3, 3, -1.0)]


def test_returns_no_neighbours_for_empty_inputs_or_self_match_only(spark):
    single_row_df = table(spark, [(1, [1.0], 0)], EMBEDDINGS_SCHEMA)
    for df, queries_df in [
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ]:
        result = neighbours.find_nearest_neighbours(df, queries_df)
        assert (result.columns, result.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )
