"""Detection and masking of personally identifiable information (PII), including obfuscated forms.

The detectors first run on the raw text. A chain of transducers then normalises homoglyphs,
spelled-out digits and obfuscated "@" and "." characters, each recording an alignment to its input.
The same detectors run on the normalised text, and their spans are mapped back to source offsets.

Offsets are in code points, and end offsets are exclusive. A null or empty text has no spans. Each
row is processed independently and without truncation, and detection and masking take linear time.
An added column replaces any existing column of the same name. Empty input produces an empty result.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.llm.batches import sliced_udf
from awardlake.llm.corpus import sanitize_text

_INITIAL_WINDOW_SIZE = 48


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Pattern and match validator for each PII type. (*SKIP) prevents a long non-matching run from
# being retried at each of its characters.
_DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_TYPES = tuple(_DETECTORS)


def _detect_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


class Alignment:
    """Maps a transducer's output offsets back to input offsets by recording each rewrite."""

    def __init__(self):
        self.starts, self.rewrites = [0], [(0, 0, 0)]

    def add(self, start: int, end: int, source_start: int, source_end: int) -> None:
        self.starts.append(start)
        self.rewrites.append((end, source_start, source_end))

    def _character(self, index: int) -> tuple[int, int]:
        end, source_start, source_end = self.rewrites[
            bisect_right(self.starts, index) - 1
        ]
        source_index = source_end + index - end
        return (
            (source_start, source_end)
            if index < end
            else (source_index, source_index + 1)
        )

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._character(start)[0], self._character(end - 1)[1]


class Transducer(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment, length_delta = Alignment(), 0

        def replace(match: re.Match) -> str:
            nonlocal length_delta
            replacement, start = self.rewrite(match), match.start() + length_delta
            if replacement != match[0]:
                alignment.add(start, start + len(replacement), *match.span())
                length_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(replace, text), alignment


# Cyrillic and Greek letters, dashes and dots that look like ASCII but are not mapped to it by NFKC.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。·", "."),
}
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD_PATTERN = "|".join(_DIGIT_WORDS)

# Any character except ASCII and the accented Latin-1 letters.
_SPECIAL_CHAR_PATTERN = r"[^\x00-\x7f\xc0-\xff]"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _normalize_digit(match: re.Match) -> str:
    return str(_DIGIT_WORDS.index(match[1].lower())) if match[1] else "+"


def _obfuscation_pattern(word: str, symbol: str) -> str:
    return rf" ?{_OPEN} ?(?:{word}|{symbol}) ?{_CLOSE} ?"


_WORD_FLAGS = re.IGNORECASE | re.ASCII
_DOT = rf"{_obfuscation_pattern('dot', '[.]')}|(?<=\w) dot (?=\w)"
# "at" is a common word, so treat it as "@" only if an obfuscated dot follows and the next word is not a determiner.
_DOMAIN = rf"(?!(?:the|an?|this|that|my|your|his|her|its|our|their) )[\w.-]+(?:{_DOT})"
_AT = rf"{_obfuscation_pattern('at', '@')}|(?<=\w) (?:at|@) (?={_DOMAIN})|(?<=\w) @ (?=[\w-]+\.\w)"
_SPELLED_DIGIT_LOOKAHEAD = rf"(?=(?:{_DIGIT_WORD_PATTERN})\b)"
_SPELLED_DIGIT = rf"\b(?:({_DIGIT_WORD_PATTERN})\b(?:(?:, |[ -]){_SPELLED_DIGIT_LOOKAHEAD})?|plus (?:(?=\d)|{_SPELLED_DIGIT_LOOKAHEAD}))"

TRANSDUCERS = (
    Transducer(re.compile(_SPECIAL_CHAR_PATTERN), _normalize_character),
    Transducer(re.compile(_SPELLED_DIGIT, _WORD_FLAGS), _normalize_digit),
    Transducer(re.compile(_AT, _WORD_FLAGS), lambda match: "@"),
    Transducer(re.compile(_DOT, _WORD_FLAGS), lambda match: "."),
)

# Every PII type contains a digit or "@", so texts with nothing that could normalise to one can be skipped.
_PREFILTER_PATTERN = rf"[0-9@]|{_SPECIAL_CHAR_PATTERN}|(?i:dot|{_OPEN} ?at|\b(?:{_DIGIT_WORD_PATTERN})\b)"


def find_spans(text: str) -> list[Span]:
    """Return the plain PII spans and any obfuscated spans that extend past them, sorted by start and kind."""
    plain_spans = _detect_spans(text)
    normalized = text
    alignments = []
    for transducer in TRANSDUCERS:
        normalized, alignment = transducer.apply(normalized)
        alignments.append(alignment)

    spans = list(plain_spans)
    for kind, start, end, _ in _detect_spans(normalized) if normalized != text else []:
        for alignment in reversed(alignments):
            start, end = alignment.source(start, end)
        spans.append(Span(kind, start, end, disguised=True))

    deduplicated = []
    max_end_by_kind = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.disguised)
    ):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            deduplicated.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return deduplicated


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_boundary_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the spans that successive masking exposes at either end of a gap between masked spans.

    Only a window at each end is searched, and only matches in its outer half are accepted, since the
    window boundary may truncate a longer match. The window grows while nothing is found.
    """
    window_size = _INITIAL_WINDOW_SIZE
    while window_size < end - start:
        if spans := [
            span
            for span in find_spans(text[start : start + window_size])
            if span.end <= window_size // 2
        ]:
            offset, start = start, start + max(span.end for span in spans)
        elif spans := [
            span
            for span in find_spans(text[end - window_size : end])
            if span.start >= window_size // 2
        ]:
            offset, end = end - window_size, end - window_size + spans[0].start
        yield from (
            Span(span.kind, span.start + offset, span.end + offset) for span in spans
        )
        window_size = _INITIAL_WINDOW_SIZE if spans else 4 * window_size


def mask_text(text: str) -> str:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, merging overlapping spans.

    A card number adjacent to the digits of an address fails validation until that address is masked,
    so the result is rescanned until no PII remains. From the second pass on, such chains are resolved
    locally, so that a long chain does not need one full scan per identifier.
    """
    is_rescan = False
    while spans := find_spans(text):
        if is_rescan:
            gap_starts = accumulate((span.end for span in spans), max, initial=0)
            gaps = list(zip(gap_starts, [*(span.start for span in spans), len(text)]))
            spans += [span for gap in gaps for span in _find_boundary_spans(text, *gap)]
        text, is_rescan = (
            _replace_spans(text, sorted(spans, key=lambda span: span.start)),
            True,
        )
    return text


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def with_pii_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``personal_data`` column: an array of structs with ``kind``, ``start``, ``end`` and ``disguised``."""
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_spans(text) if text else [] for text in _prefilter_texts(texts)
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(fields)))

    span_type = (
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    find_spans_udf = sliced_udf(documents.sparkSession, find_batch_spans, span_type)
    return documents.withColumn("personal_data", find_spans_udf(sanitize_text(text)))


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Mask PII in the ``text`` column. Null texts and texts without PII are left unchanged."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_text(text) for text in _prefilter_texts(texts)], pa.string()
        )

    mask_udf = sliced_udf(documents.sparkSession, mask_batch, "string")
    return documents.withColumn(text, F.coalesce(mask_udf(sanitize_text(text)), text))
