"""End-to-end tests for the corpus pipeline. All insults and addresses are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from awardlake.llm import queries
from awardlake.llm.tokens import get_tokenizer_path
from awardlake.sources.scratch import materialize
from tests.llm.support import replace_random_words, generate_text, table, write_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(200)}
    toxic_ids = set(range(0, 200, 5))
    texts |= {doc_id: f"you zorgle {texts[doc_id]} zorgle" for doc_id in toxic_ids}
    texts |= {
        300: texts[1],
        301: replace_random_words(texts[2], 1, 1),
        302: None,
        303: "",
        304: generate_text(304, 50_000),
    }
    texts[3] += " jo [at] example [dot] com"
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    documents = table(spark, [*rows, rows[4]], SCHEMA).withColumns(
        {"row": F.lit(1), "toxicity": F.lit("mine")}
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)],
        LABELS_SCHEMA,
    )
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=labels)

    docs, dropped_ids = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, corpus_dir), name
        )
        assert docs.dtypes == documents.dtypes
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [toxic_ids, {1, 302}, {301}, set()]

    texts[3] = generate_text(3, 150) + " <EMAIL>"
    output_rows = docs.collect()
    assert all(
        (row.text, row.n_chars, row.toxicity)
        == (texts[row.doc_id], len(row.text), "mine")
        for row in output_rows
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    token_ids = {}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
        .orderBy("piece")
        .collect()
    ):
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert len(token_ids) == len(output_rows)
    assert all(
        token_ids[row.doc_id] == [*tokenizer.encode(row.text).ids, 2]
        for row in output_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=table(spark, [], SCHEMA),
        labels=table(spark, [], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
