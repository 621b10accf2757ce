"""DuckDB reference queries that give the expected results of the batch jobs in tests."""

from awardlake.functions import duckdb_sql as sql


def _or_default(key: str, default: str) -> str:
    return f"CASE WHEN list_contains(json_keys(doc), '{key}') THEN {sql.field(key)} ELSE '{default}' END"


FIELD_DEFAULTS = f"""
SELECT file_path, position, {_or_default("Year", "N/A")} AS year,
       {_or_default("Category", "Unknown")} AS category,
       {_or_default("Full Name", "Unknown")} AS full_name
FROM {sql.FILE_RECORDS}
"""

NEW_AWARD_MESSAGES = f"""
SELECT year, category, full_name, file_path, position, coalesce(category, 'Unknown') AS partition_key
FROM {sql.FILE_RECORDS} AS offered
WHERE NOT EXISTS (
    SELECT 1 FROM laureates AS held
    WHERE held.year IS NOT DISTINCT FROM offered.year
      AND held.category IS NOT DISTINCT FROM offered.category
      AND held.full_name IS NOT DISTINCT FROM offered.full_name)
QUALIFY row_number() OVER (
    PARTITION BY year, category, full_name ORDER BY modified_at, file_path, position) = 1
"""

REQUEST_BATCHES = """
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT date_trunc('minute', arrived_at) AS window_start, sequence_number, strlen(payload) AS size,
           row_number() OVER (PARTITION BY window_start ORDER BY sequence_number) AS place
    FROM (SELECT DISTINCT * FROM stream_messages)
), packed AS (
    SELECT window_start, place, sequence_number, size, 1 AS batch_number, size AS filled
    FROM sized WHERE place = 1
    UNION ALL
    SELECT next.window_start, next.place, next.sequence_number, next.size,
           batch_number + CAST(filled + next.size > 1048576 AS INTEGER),
           CASE WHEN filled + next.size > 1048576 THEN next.size ELSE filled + next.size END
    FROM packed JOIN sized AS next
      ON next.window_start = packed.window_start AND next.place = packed.place + 1
)
SELECT window_start, batch_number, count(*) AS message_count, CAST(sum(size) AS BIGINT) AS payload_bytes,
       min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence
FROM packed GROUP BY ALL
"""

TRANSFORM_RESPONSES = f"""
SELECT invocation_id, position, record_id,
       CASE WHEN problem IS NULL THEN 'Ok' ELSE 'Failed' END AS result,
       CASE WHEN problem IS NULL THEN {sql.day("invoked_at")} END AS processing_date,
       CASE WHEN problem IS NULL THEN to_base64(encode({sql.to_single_line("doc")} || chr(10)))
            ELSE data END AS data
FROM {sql.VALIDATED_ELEMENTS}
"""

CALL_OUTCOMES = f"""
SELECT invocation_id, count(position) AS record_count, count(problem) AS bad_records,
       min(position) FILTER (problem IS NOT NULL) AS first_bad_position,
       CASE WHEN bad_records > 0 THEN 'Failed' ELSE 'Ok' END AS outcome,
       CASE WHEN bad_records > 0 THEN record_count - bad_records ELSE 0 END AS good_records_lost
FROM transform_requests LEFT JOIN {sql.VALIDATED_ELEMENTS} USING (invocation_id)
GROUP BY invocation_id
"""

DECODED_RECORDS = f"""
SELECT invocation_id, position, record_id, year, category, full_name, sex, birth_country,
       CAST(len([key FOR key IN json_keys(doc)
                 IF key NOT IN ('Year', 'Category', 'Full Name', 'Sex', 'Birth Country')])
            AS INTEGER) AS other_keys
FROM {sql.with_known_fields(sql.VALIDATED_ELEMENTS)}
"""

BACKFILLED_COUNTS = f"""
SELECT {sql.day("modified_at")} AS processing_date, category, count(*) AS record_count
FROM {sql.FILE_RECORDS}
WHERE file_path IN (
    SELECT first(file_path ORDER BY modified_at, file_path) FROM source_files GROUP BY content)
GROUP BY ALL
"""

FIRST_DELIVERIES = f"""
SELECT invocation_id, position, record_id, {sql.day("invoked_at")} AS processing_date,
       CASE WHEN record_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY record_id) END AS copies
FROM {sql.VALIDATED_ELEMENTS} WHERE problem IS NULL
QUALIFY record_id IS NULL
     OR row_number() OVER (PARTITION BY record_id ORDER BY invoked_at, invocation_id, position) = 1
"""

_LATEST_FAILURES = """(
    SELECT record_id, failed_at, data,
           count(DISTINCT failed_at) OVER (PARTITION BY record_id) AS failures
    FROM failed_records
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY failed_at DESC, data DESC NULLS LAST) = 1)"""

REPLAY_VERDICTS = f"""
SELECT record_id, coalesce(problem, 'recovered') AS status,
       CASE WHEN problem IS NULL THEN {sql.day("failed_at")} END AS processing_date,
       {sql.field("Full Name")} AS full_name, failures
FROM {sql.decoded(_LATEST_FAILURES)}
"""

GENDER_SUMMARY = "SELECT year, category, sex, count(*) AS total_laureates FROM laureates GROUP BY ALL"

DECADE_SUMMARY = f"""
SELECT {sql.decade()} AS decade, category, count(*) AS total_laureates FROM laureates GROUP BY ALL
"""

COUNTRY_SUMMARY = """
SELECT birth_country, category, count(*) AS total_laureates
FROM laureates WHERE birth_country <> '' GROUP BY ALL
"""

SUMMARY_POSITIONS = f"""
SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name
           ORDER BY group_value NULLS FIRST, category NULLS FIRST, sex NULLS FIRST) AS position,
       group_value, category, sex, total_laureates
FROM {sql.summaries("laureates")}
"""


def _normalized_field(name: str) -> str:
    return f"arg_min(text, key) FILTER ({sql.normalized_name('key')} = '{name}' AND text IS NOT NULL) AS {name}"


NORMALIZED_LINES = f"""
SELECT file_name, line_number, lines.processing_date,
       {", ".join(map(_normalized_field, ["year", "category", "full_name", "sex", "birth_country"]))}
FROM {sql.LINES} AS lines LEFT JOIN {sql.MEMBERS} USING (file_name, line_number)
WHERE doc IS NOT NULL GROUP BY ALL
"""

RAW_ZONE_SUMMARIES = f"SELECT * FROM {sql.summaries(f'({NORMALIZED_LINES})')}"

RECONCILIATION = f"""
SELECT category, count(*) AS input_rows, count(*) AS gender_total, count(*) AS decade_total,
       count(nullif(birth_country, '')) AS country_total,
       count(*) - count({sql.decade()}) AS no_decade,
       count(*) - count(nullif(birth_country, '')) AS no_country, true AS balanced
FROM laureates GROUP BY category
"""


def _key_types(members: str) -> str:
    is_bigint = "kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL"
    return f"""(
        SELECT key AS column_name, count(text) AS filled_rows,
               CASE WHEN filled_rows = 0 THEN 'string'
                    WHEN count(*) FILTER ({is_bigint}) = filled_rows THEN 'bigint'
                    WHEN count(*) FILTER ({sql.json_type("kind")} = 'number') = filled_rows THEN 'double'
                    WHEN count(*) FILTER (kind = 'BOOLEAN') = filled_rows THEN 'boolean'
                    WHEN count(*) FILTER (kind = 'OBJECT') = filled_rows THEN 'struct'
                    WHEN count(*) FILTER (kind = 'ARRAY') = filled_rows THEN 'array'
                    ELSE 'string' END AS data_type
        FROM {members} WHERE key <> 'processing_date' GROUP BY key)"""


RAW_COLUMNS = f"""
WITH found AS (
    SELECT column_name, data_type, false AS is_partition, filled_rows FROM {_key_types(sql.MEMBERS)}
    UNION ALL
    SELECT 'processing_date', 'string', true, count(doc) FROM {sql.LINES})
SELECT *, column_name || coalesce('_' || nullif(row_number() OVER alike, 1), '') AS registered_name
FROM found WINDOW alike AS (PARTITION BY lower(column_name) ORDER BY NOT is_partition, column_name)
"""

_EARLIER_MEMBERS = f"""(
    SELECT * FROM {sql.MEMBERS} WHERE processing_date NOT IN (
        SELECT DISTINCT processing_date FROM raw_lines ORDER BY 1 DESC LIMIT 7))"""

SCHEMA_CHANGES = f"""
SELECT column_name, earlier.data_type AS type_before, later.data_type AS type_after,
       CASE WHEN type_before IS NULL THEN 'added' WHEN type_before <> type_after THEN 'retyped'
            ELSE 'unchanged' END AS change
FROM {_key_types(sql.MEMBERS)} AS later
LEFT JOIN {_key_types(_EARLIER_MEMBERS)} AS earlier USING (column_name)
"""

RECENT_LANDINGS = f"""
SELECT processing_date, category, count(*) AS total_laureates
FROM {sql.with_known_fields(sql.LINES)}
WHERE CAST(processing_date AS DATE) > (SELECT CAST(max(processing_date) AS DATE) - 7 FROM raw_lines)
GROUP BY ALL
"""

PROCESSED_PARTITIONS = f"""
SELECT table_name,
       CASE table_name WHEN 'laureates_by_gender' THEN 'year' WHEN 'laureates_by_decadal' THEN 'decade'
            ELSE 'birth_country' END AS partition_column,
       nullif(group_value, '') AS partition_value, count(*) AS row_count,
       CAST(sum(total_laureates) AS BIGINT) AS total_laureates
FROM {sql.summaries("laureates")} GROUP BY 1, 2, 3
"""

_IS_NEW_DAY = "processing_date = (SELECT max(processing_date) FROM laureates)"

MERGED_COUNTRY_SUMMARY = f"""
SELECT birth_country, category, count(*) FILTER (NOT is_new) AS total_before,
       count(*) FILTER (is_new) AS added, count(*) AS total_laureates,
       CASE WHEN total_before = 0 THEN 'inserted' WHEN added = 0 THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (SELECT *, {_IS_NEW_DAY} AS is_new FROM laureates)
WHERE birth_country <> '' GROUP BY birth_country, category
"""

REFRESHED_YEARS = f"""
SELECT nullif(spelled, '') AS year, bool_or(is_new) AS rewritten,
       count(DISTINCT (spelled, category, sex)) AS row_count, count(*) AS total_laureates
FROM (SELECT year AS spelled, category, sex, {_IS_NEW_DAY} AS is_new FROM laureates) GROUP BY 1
"""

COUNTRY_PARTITIONS = """
SELECT nullif(birth_country, '') AS birth_country, count(*) AS row_count,
       count(DISTINCT full_name) AS distinct_names,
       CAST(coalesce(sum(length(motivation)), 0) AS BIGINT) AS motivation_chars,
       min(processing_date) AS first_date, max(processing_date) AS last_date
FROM laureates GROUP BY 1
"""

FILE_SUMMARIES = f"SELECT * FROM {sql.summaries(sql.FILE_RECORDS)}"

STAGE_COUNTS = f"""
SELECT 'published' AS stage, count(*) AS row_count FROM {sql.FILE_RECORDS}
UNION ALL
SELECT table_name, count(total_laureates)
FROM (VALUES ('laureates_by_gender'), ('laureates_by_decadal'), ('laureates_by_country'))
     AS stages (table_name)
LEFT JOIN {sql.summaries(sql.FILE_RECORDS)} USING (table_name) GROUP BY table_name
"""

ALL_LOADERS_GENDER_SUMMARY = f"""
WITH landed AS (
    SELECT doc FROM {sql.MESSAGES}
    UNION ALL
    SELECT doc FROM {sql.FILE_RECORDS}
    WHERE file_path IN (SELECT min(file_path) FROM source_files GROUP BY content)
    UNION ALL
    SELECT doc FROM {sql.decoded(_LATEST_FAILURES)} WHERE problem IS NULL
    UNION ALL
    (SELECT doc FROM {sql.VALIDATED_ELEMENTS} WHERE problem IS NULL
     QUALIFY record_id IS NULL
          OR row_number() OVER (PARTITION BY record_id ORDER BY invoked_at, invocation_id, position) = 1))
SELECT year, category, sex, count(*) AS total_laureates FROM {sql.with_known_fields("landed")} GROUP BY ALL
"""

RETAINED_DATES = f"""
WITH dates AS (
    SELECT processing_date, count(*) AS records, count(full_name) AS named,
           CAST(max(processing_date) OVER () AS DATE) - CAST(processing_date AS DATE) AS age
    FROM {sql.with_known_fields(sql.LINES)} GROUP BY processing_date)
SELECT processing_date, age > 0 AS listed_before, age < 30 AS listed_after,
       if(age < 30, records, 0) AS table_rows, if(age < 30, named, 0) AS named_rows,
       if(age < 30, 0, records) AS archived_records
FROM dates
"""

_DATED_LAUREATES = f"(SELECT * FROM laureates WHERE {sql.year_number()} IS NOT NULL)"

CORRECTED_PARTITIONS = f"""
WITH corrected AS MATERIALIZED {sql.summaries(_DATED_LAUREATES)},
stored AS (
    SELECT 'overwrite' AS save_mode, * FROM corrected
    UNION ALL SELECT 'append', * FROM corrected
    UNION ALL SELECT 'append', * FROM {sql.summaries("laureates")})
SELECT save_mode, table_name, nullif(group_value, '') AS partition_value,
       count(*) AS row_count, CAST(sum(total_laureates) AS BIGINT) AS total_laureates
FROM stored GROUP BY ALL
"""

ERASED_ROWS = f"""
WITH stored AS (
    SELECT 'raw' AS zone, processing_date AS folder, doc FROM {sql.LINES}
    UNION ALL SELECT 'errors', error_type, doc FROM {sql.decoded("failed_records")}),
people AS (
    SELECT DISTINCT CAST(laureate_id AS VARCHAR) AS person FROM laureates
    WHERE coalesce(full_name, '') IN ('', 'Anonymous'))
SELECT zone, folder, count(person) AS erased_rows, count(DISTINCT person) AS erased_people,
       count(*) - count(person) AS kept_rows, count(*) - count(doc) AS unreadable_rows
FROM stored LEFT JOIN people ON person = {sql.field("Laureate ID")} GROUP BY ALL
"""
