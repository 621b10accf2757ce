import pytest
from pyspark.sql import functions as F

from awardlake.llm import duckdb_sql, exact_dedup, queries
from awardlake.llm.corpus import read_corpus
from awardlake.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from awardlake.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    query_duckdb,
    get_physical_plan,
    generate_text,
    table,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100 + i, generate_text(i % 150, 8)) for i in range(200)],
    *[(1000 + i, "a third of the table") for i in range(100)],
    (4, "one"),
    (None, "one"),
    (None, "only without an id"),
    (2000, "One"),
    (2001, generate_text(1, 200_000)),
    (2002, generate_text(1, 200_000) + "!"),
]


@pytest.mark.parametrize("max_words", [1 << 22, 3])
def test_duplicate_groups_match_duckdb_for_any_bloom_filter_size(spark, max_words):
    documents = table(spark, ROWS).withColumns({"digest": F.lit(1), "kept": F.lit("x")})
    expected = query_duckdb(duckdb_sql.EXACT_COPIES, documents=documents)
    assert (
        to_sorted_tuples(find_exact_duplicates(documents, max_words=max_words))
        == expected
    )


def test_query_matches_duckdb_above_broadcast_threshold(spark, data_dir, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    expected = query_duckdb(
        duckdb_sql.EXACT_COPIES, documents=read_corpus(spark, data_dir, "documents")
    )
    assert to_sorted_tuples(queries.exact_copies(spark, data_dir)) == expected


def test_keeps_one_full_row_per_text(spark):
    documents = table(spark, ROWS).withColumns(
        {"row": F.lit(1), "digest": F.lit("mine"), "a.b": F.lit(2)}
    )
    expected_by_text = {}
    for doc_id, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        expected_by_text[text or ""] = (doc_id, text, 1, "mine", 2)
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        expected_by_text.values()
    )


@pytest.mark.parametrize("max_words, block_words", [(1 << 22, 1 << 18), (200, 1000)])
def test_unique_rows_pass_bloom_filter_without_shuffle(
    spark, monkeypatch, max_words, block_words
):
    monkeypatch.setattr(exact_dedup, "_BLOCK_WORDS", block_words)
    key = F.when(F.col("id") < 1000, F.col("id") % 500).otherwise(F.col("id"))
    digests = spark.range(30_000).select(
        "id", F.sha2(key.cast("string"), 256).alias("digest")
    )
    unique_df, candidates_df = DuplicateBloomFilter(digests, max_words).split(digests)
    assert unique_df.agg(F.min("id")).first()[0] >= 1000
    assert 1000 <= candidates_df.count() < 1000 + 0.02 * 30_000
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)
    assert "Python" not in get_physical_plan(
        unique_df
    ) and "Arrow" not in get_physical_plan(unique_df)


def test_hot_key_is_shuffled_at_most_twice_per_task(spark):
    digests = spark.range(50_000, numPartitions=4).select(
        F.lit("one digest").alias("digest")
    )
    assert [
        word.rows
        for word in exact_dedup._aggregate_counters(digests, 100_001).collect()
    ] == [8]


def test_handles_empty_table(spark):
    assert (
        find_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )
