"""Embedding validation and preprocessing for vector search."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.llm.shards import top_k_indices


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with nulls or non-finite ``vector`` components, and deduplicate by ``id``.

    Among rows that share an id, the greatest by struct ordering is kept.
    """
    # Without a NaN, array_contains returns null if any component is null, so those rows are dropped too.
    no_nan_or_null = ~F.array_contains("vector", F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min("vector") > -math.inf) & (
        F.array_max("vector") < math.inf
    )
    valid_df = df.dropna().filter(no_nan_or_null & F.coalesce(is_bounded, F.lit(True)))
    values = F.struct(*[column for column in df.columns if column != "id"])
    return valid_df.groupBy("id").agg(F.max(values).alias("row")).select("id", "row.*")


def measure(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the row count, the maximum ``vector`` dimension and the maximum squared norm."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    count, width, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    return count, width or 1, max_squared_norm or 0.0


def sample_vectors(vectors: DataFrame, count: int) -> pa.Table:
    """Return a deterministic sample of at most ``count`` rows, selected by a hash of ``id``."""
    return vectors.orderBy(F.xxhash64("id"), "id").limit(count).toArrow()


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def lift_to_sphere(matrix: np.ndarray, squared_radius: float) -> np.ndarray:
    """Append a component to each row so that all rows lie on a sphere.

    This reduces maximum inner product search to nearest neighbour search, provided the query's
    extra component is zero (Bachrach et al., 2014).
    """
    residual = squared_radius - np.einsum("ij,ij->i", matrix, matrix)
    return np.column_stack([matrix, np.sqrt(np.maximum(residual, 0))])


def first_duplicate_indices(
    matrix: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` smallest ids per distinct row. Other duplicates lose every tie-break."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    return top_k_indices(
        np.unique(row_bytes, return_inverse=True)[1], np.zeros(len(ids)), ids, count
    )
