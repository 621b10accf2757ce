"""Test PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from awardlake.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    table,
    write_corpus,
)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", match)))

    def is_luhn_valid(match: str) -> bool:
        weighted = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"ab@.-+ _(\n",
    *[
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "+1 ",
        "4111 1111 1111 1111",
        "x.org",
        "🙂",
        "а",
        "４",
        "\u200b",
    ],
    *[" at ", "[at]", " DOT ", "(.)", "four ", "one", "plus "],
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=24).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or pii._prefilter_texts(pa.array([text])) == [text]


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] mail [dot] example [dot] com"),
        ("email", "jo at example dot com"),
        ("email", "jo(AT)example{.}org"),
        ("email", "jo @ example.com"),
        ("email", "jо＠exаmple．com"),
        ("email", "jo\u200b@exam\u00adple.com"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]44"),
        ("card", "four" + " one" * 15),
        ("card", "４１１１ 1111‑1111 111 one"),
        ("phone", "plus one two zero two five five five zero one zero zero"),
        ("phone", "+٤٤ 20 7946 0958"),
    ],
)
def test_obfuscated_pii_maps_back_to_source_offsets(kind, disguised):
    text = f"🙂 ﬁne, two \u200bof us: {disguised}; bye"
    assert [
        (span.kind, text[span.start : span.end]) for span in pii.find_spans(text)
    ] == [(kind, disguised)]
    assert pii.mask_text(text) == text.replace(disguised, f"<{kind.upper()}>")


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at example.com",
        "one or two at noon. Dot the i",
        "999.1.1.1",
        "4111 1111 1111 1112",
        "+1 555",
        "v1.2.3",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert pii.find_spans(text) == []


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "a.", "+1", "one ", "a at ", "a dot ", "a@", " "]
)
def test_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    pii.find_spans(run * 100_000 + "@")
    assert time.process_time() - start_time < 5


TEXTS = [
    *EDGE_CASE_TEXTS,
    "🙂 mail jo@example.com or call +1 (202) 555-0100 from 192.0.2.1, card 4111-1111-1111-1111.",
    "+4111111111119 is a phone and a card",
    "jo [dot] doe@example.com",
    generate_text(1, 300_000) + " jo@example.com",
]


def test_personal_data_query_counts_plain_spans_and_lists_all_spans(spark, tmp_path):
    rows = [*enumerate(TEXTS), (None, TEXTS[-2]), (1, "")]
    documents_df = table(spark, rows).withColumn("personal_data", F.lit(1))

    def format_spans(spans) -> str:
        return ",".join(f"{span[0]}:{span[1]}:{span[2]}" for span in spans)

    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        plain_spans = reference_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in plain_spans) for kind in pii.PII_TYPES
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(plain_spans).encode()).hexdigest(),
            format_spans(pii.find_spans(text)),
        )

    result = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=documents_df)
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )
    assert format_spans(pii.find_spans(TEXTS[-2])) == "email:0:24,email:9:24"


def test_masking_replaces_only_pii(spark):
    masked = dict(pii.mask_pii(table(spark, list(enumerate(TEXTS)))).collect())
    assert [masked[index] for index in range(len(TEXTS))] == [
        *EDGE_CASE_TEXTS,
        "🙂 mail <EMAIL> or call <PHONE> from <IP>, card <CARD>.",
        "<PHONE> is a phone and a card",
        "<EMAIL>",
        generate_text(1, 300_000) + " <EMAIL>",
    ]
    assert pii.with_pii_spans(table(spark, [])).collect() == []


def test_offsets_are_preserved_across_batch_slices(spark):
    rows = [
        (doc_id, "é " * 200_000 * (doc_id % 2) + f"user{doc_id}@example.com")
        for doc_id in range(12)
    ]
    masked_df = pii.mask_pii(table(spark, rows).coalesce(1))
    assert to_sorted_tuples(masked_df) == to_sorted_tuples(
        (doc_id, "é " * 200_000 * (doc_id % 2) + "<EMAIL>") for doc_id in range(12)
    )


def test_masking_detects_pii_hidden_by_adjacent_match():
    # The digits of this synthetic card number run into the IP address, so the first scan misses the card.
    text = "paid 4111 1111 1111 1111 10.0.0.1 today"
    assert [span.kind for span in pii.find_spans(text)] == ["ip"]
    assert pii.mask_text(text) == "paid <CARD> <IP> today"


def test_long_chain_of_hidden_pii_is_masked_in_linear_time(monkeypatch):
    scanned_lengths = []
    original_find_spans = pii.find_spans
    monkeypatch.setattr(
        pii,
        "find_spans",
        lambda text: scanned_lengths.append(len(text)) or original_find_spans(text),
    )
    text = (
        generate_text(1, 50)
        + " "
        + "4111111111111111.1.1.1.1 " * 2000
        + generate_text(2, 50)
    )
    assert pii.mask_text(text) == generate_text(
        1, 50
    ) + " " + "<CARD>.<IP> " * 2000 + generate_text(2, 50)
    assert sum(scanned_lengths) < 10 * len(text)


def test_prose_containing_at_and_dot_is_not_masked_as_email():
    assert (
        pii.mask_text("Meet at the dot com boom, ann at example dot org")
        == "Meet at the dot com boom, <EMAIL>"
    )
