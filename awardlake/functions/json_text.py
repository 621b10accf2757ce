"""SQL expressions for validating and parsing JSON strings.

Records are stored as the raw text their producer wrote, which preserves unknown fields, key order
and number formatting. Every function here takes and returns a SQL expression string, so the same
definition works on a DataFrame column and inside a lambda over an array.

*Strict* JSON is exactly one RFC 8259 value with no duplicate keys in any object. These functions
are exact unless ``needs_fallback_parser`` is true, in which case ``unusual_json`` parses the text.
"""

from collections.abc import Mapping

from awardlake.functions.quoting import literal

BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
NOT_ARRAY = "not_array"

RECORD_TYPE = "MAP<STRING, VARIANT>"

# These thresholds only select the parser; both parsers give the same result. Spark's parser rejects
# 1,000 nesting levels, 1,000 characters in a number, 50,000 in a key and 20 million in a string.
MAX_REGEX_DEPTH = 32
MAX_SAFE_BYTES = 1_000
MAX_SAFE_KEY_LENGTH = 10_000
_MAX_SAFE_DIGITS = 300
_LARGE_BYTES = 16 << 20

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BARE_LITERAL = r"[-+.\w]++"
_CONTAINER = (
    r'|[\[{](?:[^"\[\]{}]++|' + _STRING
) * MAX_REGEX_DEPTH + r")*+[\]}]" * MAX_REGEX_DEPTH

_VALUE = f"({_STRING}|{_BARE_LITERAL}{_CONTAINER})"
_ARRAY_ELEMENT = rf"\G(?:(?:\A\s*+\[|(?!\A)\s*+,)\s*+{_VALUE}|(?!\A)\s*+\]\s*+\z)"
_MEMBER_VALUE = rf"\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+{_VALUE}"

# Match text within the depth, key length and number length limits, even if it is malformed or truncated.
_SAFE_KEY_OR_STRING_VALUE = rf'"(?:[^"\\]{{0,{MAX_SAFE_KEY_LENGTH}}}+"|(?:[^"\\]|\\.){{0,{MAX_SAFE_KEY_LENGTH}}}+"|(?:[^"\\]++|\\.?)*+"?+(?!\s*+:))'
_FLAT_TOKEN = rf'{_SAFE_KEY_OR_STRING_VALUE}|[^"\[\]{{}}0-9]++|[0-9]{{1,{_MAX_SAFE_DIGITS}}}+(?![0-9])'
# Hex-escape the braces: the pattern ends up in generated code, which Spark cannot print if they are unbalanced.
_BEGIN, _END = r"[\[\x7b]", r"(?:[\]\x7d]|\z)"
_WITHIN_LIMITS_PATTERN = (
    r"(?s)\A"
    + f"(?:{_FLAT_TOKEN}|{_BEGIN}" * MAX_REGEX_DEPTH
    + f"(?:{_FLAT_TOKEN})*+"
    + f"{_END})*+" * MAX_REGEX_DEPTH
    + _END
)


def _exceeds_spark_limits(text: str, precheck: str) -> str:
    is_rejected = (
        f"octet_length({text}) > {_LARGE_BYTES} AND try_parse_json({text}) IS NULL"
    )
    exceeds_limits = f"CASE WHEN {text} NOT RLIKE r'{_WITHIN_LIMITS_PATTERN}' OR {is_rejected} THEN is_valid_utf8({text}) END"
    return f"CASE WHEN {precheck} THEN {exceeds_limits} END"


def is_oversized(text: str, sized_by: str | None = None) -> str:
    """Check whether Spark's parser may reject ``text`` even if it is strict. ``sized_by`` must be at least as long."""
    return _exceeds_spark_limits(
        text, f"octet_length({sized_by or text}) > {MAX_SAFE_BYTES}"
    )


def needs_fallback_parser(text: str) -> str:
    """Check whether ``text`` is oversized or too nested to split by regex. A cheap precheck rules out most rows."""
    bracket_checks = [
        f"substring_index({text}, '{bracket}', {MAX_REGEX_DEPTH // 2 + 1}) <> {text}"
        for bracket in "{["
    ]
    return _exceeds_spark_limits(
        text, " OR ".join([f"octet_length({text}) > {MAX_SAFE_BYTES}", *bracket_checks])
    )


def values(
    text: str, value_type: str = RECORD_TYPE, is_balanced: str | None = None
) -> str:
    """Parse ``text`` into an array, which has exactly one element if the text is strict JSON.

    The variant parser is strict but stops after the first value. Wrapping the text in brackets
    exposes a second value as a second element. Only text containing ``]`` can close the wrapper
    early and needs an extra check, so most records are parsed once, as is any text for which the
    ``is_balanced`` condition holds.
    """
    parsed = (
        f"try_cast(try_parse_json(concat('[', {text}, ']')) AS ARRAY<{value_type}>)"
    )
    is_wrapper_intact = f"json_array_length(concat('[', {text}, ',0]')) = 2"
    is_balanced = is_balanced or f"NOT contains({text}, ']')"
    return f"CASE WHEN {is_balanced} OR {is_wrapper_intact} THEN {parsed} END"


def is_single_value(parsed: str) -> str:
    """Check whether the result of ``values`` came from strict JSON; never null."""
    return f"array_size({parsed}) <=> 1"


def single_value(parsed: str) -> str:
    """Return the only element in the result of ``values``, or null if the JSON is invalid or of another type."""
    return f"IF({is_single_value(parsed)}, get({parsed}, 0), NULL)"


def record_error(text: str) -> str:
    """Return an error code if ``text`` is not a strict JSON object, else null. Does not extract any fields."""
    trimmed = rf"trim(LEADING ' \t\r\n' FROM {text})"
    return (
        f"CASE WHEN NOT {is_single_value(values(text, 'BOOLEAN'))} THEN '{BAD_JSON}' "
        f"WHEN NOT (startswith({text}, '{{') OR startswith({trimmed}, '{{')) THEN '{NOT_OBJECT}' END"
    )


def to_single_line(text: str) -> str:
    """Collapse strict JSON to one line. This is safe because line breaks can only occur between tokens."""
    line_break = literal(r"[\r\n]\s*+")
    return (
        rf"IF(contains({text}, '\n') OR contains({text}, '\r'), "
        f"regexp_replace({text}, {line_break}, ''), {text})"
    )


def field_text(text: str, record: str, key: str) -> str:
    """Extract the value of ``key`` from a parsed ``record``, with strings unquoted and other values verbatim.

    The parser normalizes ``1e3`` to ``1000.0``, which would pass as a valid year, and ``-0`` to ``0``.
    Only the few values that it may have reformatted are re-extracted from the raw ``text``.
    """
    value = f"{record}[{key}]"
    parsed = f"CAST({value} AS STRING)"
    lossless_types = f"'STRING', 'VOID', 'BOOLEAN', IF({parsed} = '0', '', 'BIGINT')"
    position = f"CAST(array_position(json_object_keys({text}), {key}) AS INT) - 1"
    raw_value = f"get({_extract_member_values(text)}, {position})"
    return f"coalesce(IF(schema_of_variant({value}) NOT IN ({lossless_types}), {raw_value}, NULL), {parsed})"


def _extract_member_values(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_MEMBER_VALUE}', 1)"


def extract_array_elements(text: str) -> str:
    """Extract array elements verbatim, plus a trailing empty string if the closing bracket ends the text."""
    return f"regexp_extract_all({text}, r'{_ARRAY_ELEMENT}', 1)"


def rename_keys(text: str, key_mapping: Mapping[str, str | None]) -> str:
    """Rename the keys of a strict JSON object using ``key_mapping``, dropping those mapped to None."""
    if not key_mapping:
        return text
    cases = " ".join(
        f"WHEN {literal(key)} THEN {'NULL' if name is None else literal(name)}"
        for key, name in key_mapping.items()
    )
    member = (
        f"concat(to_json(CAST(CASE key {cases} ELSE key END AS VARIANT)), ':', value)"
    )
    members = f"zip_with(json_object_keys({text}), {_extract_member_values(text)}, (key, value) -> {member})"
    has_mapped_key = f"arrays_overlap(json_object_keys({text}), array({', '.join(map(literal, key_mapping))}))"
    return (
        f"IF({has_mapped_key}, concat('{{', array_join({members}, ','), '}}'), {text})"
    )
