"""Base64 encoding and decoding of the records sent to and from the transform.

As in ``json_text``, these functions take and return SQL expression strings.
"""

from awardlake.functions import json_text

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"


def strip_line_breaks(data: str) -> str:
    """Remove the line breaks that some encoders insert into ``data``."""
    return (
        rf"IF(contains({data}, '\n') OR contains({data}, '\r'), "
        rf"replace(replace({data}, '\r'), '\n'), {data})"
    )


def decoded(base64: str) -> str:
    """Decode single-line base64 to a string without validating UTF-8; null if decoding fails."""
    return f"CAST(try_to_binary({base64}, 'base64') AS STRING)"


def decoding_error(base64: str, text: str) -> str:
    """Return an error code unless ``base64`` is valid padded base64 and its decoded ``text`` is UTF-8.

    Spark's decoder tolerates missing padding and extra whitespace, so length checks detect both.
    """
    is_padded = f"octet_length({base64}) % 4 = 0"
    unpadded_length = f"octet_length(trim(TRAILING '=' FROM {base64}))"
    has_expected_length = f"{unpadded_length} = (4L * octet_length({text}) + 2) DIV 3"
    return (
        f"CASE WHEN {text} IS NULL OR NOT ({is_padded} AND {has_expected_length}) THEN '{BAD_BASE64}' "
        f"WHEN NOT is_valid_utf8({text}) THEN '{BAD_UTF8}' END"
    )


def encode_base64(text: str) -> str:
    """Encode ``text`` as padded, single-line base64."""
    return rf"replace(base64(CAST({text} AS BINARY)), '\r\n')"


def encode_json_line(text: str) -> str:
    """Base64-encode a record as one newline-terminated line of JSON."""
    return encode_base64(rf"concat({json_text.to_single_line(text)}, '\n')")
