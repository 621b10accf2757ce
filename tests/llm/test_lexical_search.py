"""Test the stratified BM25 index against brute-force scoring of every document."""

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from awardlake.llm import duckdb_sql, lexical_search, queries
from awardlake.llm.corpus import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    query_duckdb,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    documents: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score(tf: Counter, query_terms: set[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_length
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    ranked = []
    for item_id, text in items:
        top_k = sorted(
            (-score(tf, set(terms(text))), doc_id) for doc_id, tf in term_freqs
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return to_sorted_tuples(ranked)


def test_benchmark_matches_query_agrees_with_duckdb(spark, data_dir):
    tables = {
        name: read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    }
    result = queries.benchmark_matches(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert (
        to_sorted_tuples(result)
        == query_duckdb(duckdb_sql.BENCHMARK_MATCHES, **tables)
        != []
    )


def test_search_is_exact_with_many_shards_skewed_stratum_and_edge_case_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 8000)
    texts = [
        generate_text(seed, 1 + seed % 90) if seed % 3 else generate_text(0, 40)
        for seed in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000) + " Last",
        "ÉCOLE école snake_case A1 it's",
    ]
    documents = [*enumerate(texts, -100), (7, texts[107])]
    query_texts = [
        generate_text(0, 40),
        texts[107],
        "ka",
        "LAST",
        "École CASE a1",
        "absent",
        "?!",
        *EDGE_CASE_TEXTS,
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "length", "shard", "term", "score", "floor"], F.lit("clash")
    )

    index = lexical_search.build_index(
        table(spark, [*documents, (None, "ka")]).withColumns(conflicting_columns)
    )
    items_df = table(
        spark, [*enumerate(query_texts), (2, "lo KA"), (None, "ka")], ITEMS_SCHEMA
    ).withColumns(conflicting_columns)
    merged_items = dict(enumerate(query_texts)) | {2: "ka lo"}
    assert to_sorted_tuples(index.search(items_df)) == brute_force_bm25(
        documents, merged_items.items()
    )

    shard_doc_ids = index.postings.filter("term = ''").select("documents").collect()
    assert (
        sum(
            any(doc_id % 3 == 2 and doc_id < 500 for doc_id in ids)
            for (ids,) in shard_doc_ids
        )
        > 5
    )


def test_search_handles_custom_params_and_empty_tables(spark):
    documents = list(enumerate(generate_text(seed, 5 + seed) for seed in range(30)))
    items = [(1, "ka lo mi")]
    index = lexical_search.build_index(
        table(spark, documents), lexical_search.BM25Params(12, 75)
    )
    assert to_sorted_tuples(
        index.search(table(spark, items, ITEMS_SCHEMA), k=3)
    ) == brute_force_bm25(documents, items, 3, 12, 75)
    assert index.search(table(spark, [], ITEMS_SCHEMA)).collect() == []
    assert (
        lexical_search.build_index(table(spark, []))
        .search(table(spark, items, ITEMS_SCHEMA))
        .collect()
        == []
    )


def test_postings_are_grouped_and_score_bounds_prune_most_strata(spark):
    documents = [
        (doc_id, "word " * (1 + doc_id % 2) + "filler " * (doc_id // 2))
        for doc_id in range(200)
    ]
    index = lexical_search.build_index(table(spark, documents))
    (word_postings,) = index.postings.filter("term = 'word'").collect()
    groups = list(zip(word_postings.normalisers, word_postings.frequencies))
    assert groups == sorted(set(groups), key=lambda group: (group[0], -group[1]))

    (postings,) = index.postings.toArrow().combine_chunks().to_batches()
    shard = lexical_search.StratifiedShard(postings, index.scoring, k=3)
    item = {"item_id": 0, "terms": [{"term": "word", "weight": 1}], "floor": 1}
    assert shard(pa.RecordBatch.from_pylist([item]))["id"].to_pylist() == [1, 3, 5]
    assert shard.visited_strata <= 5 < 90 < shard.stratum_count
