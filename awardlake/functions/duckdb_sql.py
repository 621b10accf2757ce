"""DuckDB equivalents of the JSON, base64 and year parsing rules, and subqueries that apply them.

Each package builds its DuckDB reference SQL on these helpers, and the tests compare the two
engines. The input tables must be registered as views under their own names.
"""

_STRING = r'"(?:[^"\\]|\\.)*"'
_BASE64 = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def strict_json(text: str) -> str:
    """Return ``text`` if it is strict JSON, else null. DuckDB accepts NaN, trailing commas and duplicate keys."""
    valid_json = f"CASE WHEN json_valid({text}) THEN {text} END"
    has_lenient_syntax = rf"""regexp_matches(regexp_replace({text}, '{_STRING}', '""', 'g'),
                                  '(?i)nan|inf|,\s*[\]}}]')"""
    has_duplicate_keys = (
        f"SELECT count(*) > count(DISTINCT (parent, key)) FROM json_tree({valid_json})"
    )
    return f"CASE WHEN NOT {has_lenient_syntax} AND NOT ({has_duplicate_keys}) THEN {valid_json} END"


def field(key: str, doc: str = "doc") -> str:
    return f"""json_extract_string({doc}, '$."{key}"')"""


def year_number(year: str = "year") -> str:
    pattern = r"^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$"
    return f"TRY_CAST(regexp_extract({year}, '{pattern}', 1) AS INTEGER)"


def decade_start(year: str = "year") -> str:
    return f"CAST(floor({year_number(year)} / 10) * 10 AS BIGINT)"


def decade(year: str = "year") -> str:
    return f"CAST({decade_start(year)} AS VARCHAR)"


def day(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d')"


def to_single_line(text: str) -> str:
    return rf"regexp_replace({text}, '[\r\n]\s*', '', 'g')"


def normalized_name(name: str) -> str:
    return rf"regexp_replace(replace(lower({name}), ' ', '_'), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')"


def with_json_validation(source: str, text: str) -> str:
    """Validate ``text`` and add ``doc`` (the JSON object) and ``json_error`` columns to ``source``."""
    return f"""(
        SELECT * EXCLUDE (parsed),
               CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc,
               CASE WHEN parsed IS NULL THEN 'bad_json'
                    WHEN json_type(parsed) <> 'OBJECT' THEN 'not_object' END AS json_error
        FROM (SELECT *, {strict_json(text)} AS parsed FROM {source}))"""


def decoded(source: str) -> str:
    """Decode the base64 ``data`` column of ``source`` into ``doc``, reporting any error in ``problem``."""
    decoded_source = f"""(
        SELECT *, try(decode(from_base64(CASE WHEN is_base64 THEN unwrapped END))) AS body
        FROM (SELECT *, replace(replace(data, chr(13), ''), chr(10), '') AS unwrapped,
                     coalesce(regexp_full_match(unwrapped, '{_BASE64}'), false) AS is_base64
              FROM {source}))"""
    return f"""(
        SELECT *, CASE WHEN NOT is_base64 THEN 'bad_base64' WHEN body IS NULL THEN 'bad_utf8'
                       ELSE json_error END AS problem
        FROM {with_json_validation(decoded_source, "body")})"""


def with_known_fields(source: str) -> str:
    """Filter ``source`` to valid records and extract the five known fields as columns."""
    return f"""(
        SELECT *, {field("Year")} AS year, {field("Category")} AS category,
               {field("Full Name")} AS full_name, {field("Sex")} AS sex,
               {field("Birth Country")} AS birth_country
        FROM {source} WHERE doc IS NOT NULL)"""


def summaries(source: str) -> str:
    """Return the union of the gender, decade and country summaries of ``source``."""
    return f"""(
        WITH counted AS MATERIALIZED (SELECT year, category, sex, birth_country FROM {source})
        SELECT 'laureates_by_gender' AS table_name, year AS group_value, category, sex,
               count(*) AS total_laureates
        FROM counted GROUP BY ALL
        UNION ALL
        SELECT 'laureates_by_decadal', {decade()}, category, NULL, count(*) FROM counted GROUP BY ALL
        UNION ALL
        SELECT 'laureates_by_country', birth_country, category, NULL, count(*)
        FROM counted WHERE birth_country <> '' GROUP BY ALL)"""


FILES = f"""(
    SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS elements
    FROM (SELECT *, {strict_json("content")} AS parsed FROM source_files))"""

FILE_RECORDS = with_known_fields(f"""(
    SELECT file_path, modified_at, content, position,
           CASE WHEN json_type(element) = 'OBJECT' THEN element END AS doc
    FROM (SELECT *, unnest(elements) AS element,
                 CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
          FROM {FILES}))""")

ELEMENTS = """(
    SELECT invocation_id, invoked_at, position, element.record_id, element.arrived_at, element.data
    FROM (SELECT *, unnest(records) AS element,
                 CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position
          FROM transform_requests))"""

VALIDATED_ELEMENTS = decoded(ELEMENTS)
MESSAGES = with_json_validation("stream_messages", "payload")
LINES = with_json_validation("raw_lines", "line")

MEMBERS = f"""(
    SELECT file_name, line_number, processing_date, member.key, member.type AS kind,
           member.value ->> '$' AS text
    FROM {LINES}, json_each(doc) AS member)"""


def json_type(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
                    WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower({duckdb_type}) END"""
