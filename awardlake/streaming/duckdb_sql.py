"""DuckDB reference queries that tests compare with the final results of the streaming jobs."""

from awardlake.functions import duckdb_sql as sql

_RECORDS = sql.with_known_fields(sql.MESSAGES)

DELIVERED_MESSAGES = f"""
SELECT CASE WHEN doc IS NOT NULL THEN {sql.day("arrived_at")} END AS processing_date,
       json_error AS error_type, {sql.field("Full Name")} AS full_name,
       CAST(len(json_keys(doc)) AS INTEGER) AS key_count,
       coalesce({sql.to_single_line("doc")}, payload) AS line
FROM {sql.MESSAGES}
"""

ZONE_CONTENTS = f"""
SELECT CASE WHEN doc IS NULL THEN 'errors' ELSE 'raw' END AS zone,
       coalesce(json_error, {sql.day("arrived_at")}) AS folder,
       count(*) AS record_count, count(DISTINCT {sql.field("Full Name")}) AS distinct_names
FROM {sql.MESSAGES} GROUP BY ALL
"""

QUARANTINED_RECORDS = f"""
SELECT invocation_id, position, record_id, problem AS error_type, data
FROM {sql.VALIDATED_ELEMENTS} WHERE problem IS NOT NULL
"""

MESSAGES_PER_KEY = f"""
SELECT coalesce(category, 'Unknown') AS partition_key, count(*) AS message_count,
       count(DISTINCT file_path) AS file_count
FROM {sql.FILE_RECORDS} GROUP BY ALL
"""

DECADE_COUNTS = f"""
SELECT {sql.decade()} AS decade, category, count(*) AS total_laureates FROM {_RECORDS} GROUP BY ALL
"""

COUNTRY_COUNTS = f"""
SELECT birth_country, category, count(*) AS total_laureates
FROM {sql.with_known_fields(sql.VALIDATED_ELEMENTS)} WHERE birth_country <> '' GROUP BY ALL
"""

CURRENT_AWARDS = f"""
SELECT year, category, full_name, sex, birth_country, sequence_number
FROM {_RECORDS} WHERE full_name <> ''
QUALIFY row_number() OVER (PARTITION BY year, category, full_name ORDER BY sequence_number DESC) = 1
"""

NEW_NAMES = f"""
SELECT full_name, sequence_number, year, category
FROM {_RECORDS} ANTI JOIN laureates USING (full_name) WHERE full_name <> ''
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY sequence_number) = 1
"""

DISTINCT_MESSAGES = "SELECT DISTINCT * FROM stream_messages"

KEY_THROUGHPUT = """
SELECT date_trunc('minute', arrived_at) AS window_start, partition_key, count(*) AS message_count,
       CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes, max(strlen(payload)) AS largest_bytes
FROM stream_messages GROUP BY ALL
"""

BURSTS = """
WITH marked AS (
    SELECT *, coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY partition_key ORDER BY arrived_at)
                       > INTERVAL 60 SECONDS, true) AS opens
    FROM stream_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY partition_key ORDER BY arrived_at) AS burst
    FROM marked
)
SELECT partition_key, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) AS message_count, CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes
FROM numbered GROUP BY partition_key, burst
"""

ERROR_RATES = f"""
SELECT date_trunc('minute', invoked_at) - to_minutes(back) AS window_start, count(*) AS record_count,
       count(problem) AS bad_records, count(problem) / count(*) AS error_rate
FROM (SELECT invoked_at, problem, unnest(range(5)) AS back FROM {sql.VALIDATED_ELEMENTS}) GROUP BY 1
"""

NEW_FIELDS = f"""
SELECT field_name, min(sequence_number) AS first_sequence,
       arg_min(arrived_at, sequence_number) AS first_seen_at,
       arg_min(partition_key, sequence_number) AS partition_key, count(*) AS message_count
FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM {sql.MESSAGES})
WHERE field_name NOT IN ('Year', 'Category', 'Full Name', 'Sex', 'Birth Country') GROUP BY field_name
"""
