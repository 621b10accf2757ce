"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = "ka lo mi ren sto vu pel dra ni sha tor be".split()

# Edge cases for tokenization and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "one",
    "  two  words \n\n and  more\u00a0here \u2003x\u3000 y \x1c z\x85 ",
    "it's we'LL 'tis 12345 a1b2 <|endoftext|>",
    "日本語 のテキスト 한국어 текст 🙂🙂 e\u0301 \x00 ქართული ენა",
    "a" * 3000,
    "same line\nsame line\n\n \nsame line\r\nother",
]

# Vectors that every search must exclude.
INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("inf")],
    [float("-inf"), 0.0],
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_clustered_vectors(
    seed: int, num_vectors: int, width: int, clusters: int, spread: float
) -> np.ndarray:
    """Generate vectors around random centroids, rounded to float32 precision to match a float column."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, width))[
        rng.integers(clusters, size=num_vectors)
    ]
    return (
        (centroids + spread * rng.normal(size=(num_vectors, width)))
        .astype(np.float32)
        .astype(float)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(3)


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def query_duckdb(sql: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return to_sorted_tuples(connection.sql(sql).fetchall())


def write_corpus(corpus_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
