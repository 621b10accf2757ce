"""DuckDB reference queries that the tests use to verify the exact (non-approximate) reports."""

from awardlake.functions import duckdb_sql as sql

PARTITION_INVENTORY = f"""
SELECT processing_date, count(*) AS file_count, CAST(sum(lines) AS BIGINT) AS line_count,
       CAST(sum(records) AS BIGINT) AS record_count, CAST(sum(bytes) AS BIGINT) AS byte_count,
       max(bytes) AS largest_file_bytes, min(bytes) AS smallest_file_bytes
FROM (SELECT processing_date, file_name, count(*) AS lines, count(doc) AS records,
             CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
      FROM {sql.LINES} GROUP BY ALL)
GROUP BY processing_date
"""

COLUMN_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM (SELECT key AS raw_name, {sql.normalized_name("key")} AS column_name, count(*) AS line_count
      FROM {sql.MEMBERS} GROUP BY key)
"""

FIELD_PROFILE = f"""
SELECT key AS field_name, {sql.json_type("kind")} AS json_type, count(*) AS line_count,
       count(*) FILTER (text = '') AS empty_strings,
       min(processing_date) AS first_date, max(processing_date) AS last_date,
       count(*) / (SELECT count(doc) FROM {sql.LINES}) AS share
FROM {sql.MEMBERS} GROUP BY 1, 2
"""

NESTED_PATHS = f"""
WITH RECURSIVE nodes AS (
    SELECT file_name, line_number, '' AS path, 0 AS depth, CAST(doc AS JSON) AS value, 'OBJECT' AS kind
    FROM {sql.LINES} WHERE doc IS NOT NULL
    UNION ALL
    SELECT file_name, line_number,
           nodes.path || CASE WHEN kind = 'ARRAY' THEN '/~*'
                              ELSE '/' || replace(replace(child.key, '~', '~0'), '/', '~1') END,
           depth + 1, child.value, child.type
    FROM nodes, json_each(nodes.value) AS child WHERE kind IN ('OBJECT', 'ARRAY')
)
SELECT path, {sql.json_type("kind")} AS json_type, depth, count(*) AS value_count,
       count(DISTINCT (file_name, line_number)) AS line_count
FROM nodes WHERE depth > 0 GROUP BY 1, 2, 3
"""

ROUTING_AUDIT = f"""
SELECT partition_key, expected_key,
       CASE WHEN expected_key IS NULL THEN 'unreadable'
            WHEN expected_key = partition_key THEN 'match' ELSE 'mismatch' END AS status,
       count(*) AS message_count, min(sequence_number) AS first_sequence
FROM (SELECT DISTINCT sequence_number, partition_key,
             CASE WHEN doc IS NOT NULL THEN coalesce({sql.field("Category")}, 'Unknown') END
                 AS expected_key
      FROM {sql.MESSAGES})
GROUP BY partition_key, expected_key
"""

LATE_LANDINGS = f"""
SELECT {sql.day("arrived_at")} AS arrival_date, {sql.day("invoked_at")} AS processing_date,
       CAST(CAST(invoked_at AS DATE) - CAST(arrived_at AS DATE) AS INTEGER) AS days_late,
       count(*) AS record_count,
       max(CAST(floor((epoch_us(invoked_at) - epoch_us(arrived_at)) / 1000) AS BIGINT)) AS max_delay_ms
FROM {sql.ELEMENTS} GROUP BY 1, 2, 3
"""

ERROR_ZONE = f"""
WITH failures AS MATERIALIZED (
    SELECT *, {sql.day("failed_at")} AS failure_date
    FROM {sql.decoded("(SELECT DISTINCT * FROM failed_records)")}
), messages AS (
    SELECT failure_date, error_type, error_message, count(*) AS times
    FROM failures WHERE error_message IS NOT NULL GROUP BY ALL
), commonest AS (
    SELECT failure_date, error_type, first(error_message ORDER BY times DESC, error_message) AS top
    FROM messages GROUP BY ALL
)
SELECT failure_date, error_type, count(*) AS failures, count(DISTINCT record_id) AS record_count,
       count(DISTINCT record_id) FILTER (problem IS NULL) AS recoverable,
       max(attempts_made) AS max_attempts, min(top) AS top_message
FROM failures LEFT JOIN commonest USING (failure_date, error_type) GROUP BY 1, 2
"""

FILE_CHECKS = f"""
SELECT file_path,
       CASE WHEN parsed IS NULL THEN 'bad_json' WHEN elements IS NULL THEN 'not_array'
            WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0) AS record_count,
       coalesce(len(elements), 0) - record_count AS skipped_elements,
       nullif(first(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path), file_path)
           AS copy_of
FROM {sql.FILES}
"""

ROW_CHECKS = f"""
SELECT processing_date, count(*) AS row_count, count(*) FILTER (no_year) AS bad_year,
       count(*) FILTER (no_category) AS missing_category, count(*) FILTER (no_name) AS missing_name,
       count(*) FILTER (no_sex) AS missing_sex, count(*) FILTER (no_country) AS missing_country,
       count(*) FILTER (NOT (no_year OR no_category OR no_name OR no_sex OR no_country)) AS clean_rows
FROM (SELECT processing_date, {sql.year_number()} IS NULL AS no_year,
             coalesce(trim(category, ' '), '') = '' AS no_category,
             coalesce(trim(full_name, ' '), '') = '' AS no_name,
             coalesce(trim(sex, ' '), '') = '' AS no_sex,
             coalesce(trim(birth_country, ' '), '') = '' AS no_country
      FROM laureates)
GROUP BY processing_date
"""

REPEATED_AWARDS = """
SELECT year, category, full_name, count(*) AS copies, count(DISTINCT processing_date) AS landing_dates,
       min(processing_date) AS first_date, max(processing_date) AS last_date,
       count(DISTINCT (sex, birth_country)) AS versions, versions > 1 AS conflicting
FROM laureates WHERE full_name <> '' GROUP BY year, category, full_name HAVING copies > 1
"""

YEAR_READINGS = f"""
SELECT year, {sql.year_number()} AS year_number, {sql.decade()} AS decade, count(*) AS row_count
FROM laureates GROUP BY year
"""

DISTINCT_BY_DECADE = f"""
SELECT {sql.decade()} AS decade, category, count(*) AS total_laureates,
       count(DISTINCT (year, full_name)) FILTER (full_name <> '') AS distinct_awards,
       count(DISTINCT laureate_id) AS distinct_people
FROM laureates GROUP BY 1, 2
"""

FEMALE_SHARE = f"""
SELECT {sql.decade()} AS decade, category, count(*) FILTER (stated = 'female') AS female_count,
       count(*) FILTER (stated = 'male') AS male_count, count(*) FILTER (stated = '') AS unstated_count,
       count(*) FILTER (stated NOT IN ('female', 'male', '')) AS other_count,
       female_count / nullif(female_count + male_count, 0) AS female_share
FROM (SELECT *, coalesce(lower(trim(sex, ' ')), '') AS stated FROM laureates) GROUP BY 1, 2
"""

TOP_COUNTRIES = """
SELECT category, birth_country, count(*) AS total_laureates,
       CAST(rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS INTEGER) AS country_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM laureates WHERE birth_country <> '' GROUP BY category, birth_country QUALIFY country_rank <= 10
"""

CATEGORY_GROWTH = f"""
WITH decades AS (
    SELECT category, {sql.decade_start()} AS decade_start, count(*) AS total
    FROM laureates WHERE decade_start IS NOT NULL GROUP BY 1, 2
)
SELECT this.category, this.decade_start, this.total AS total_laureates,
       this.total - coalesce(earlier.total, 0) AS change,
       CAST(sum(this.total) OVER (PARTITION BY this.category ORDER BY this.decade_start) AS BIGINT)
           AS running_total,
       this.total / sum(this.total) OVER (PARTITION BY this.decade_start) AS decade_share
FROM decades AS this LEFT JOIN decades AS earlier
  ON earlier.category IS NOT DISTINCT FROM this.category
 AND earlier.decade_start = this.decade_start - 10
"""

SUBTOTALS = f"""
SELECT ['decade,category,birth_country', 'decade,category', 'decade,birth_country', 'decade',
        'category,birth_country', 'category', 'birth_country', 'total']
           [grouping(decade, category, birth_country) + 1] AS grouped_by,
       decade, category, birth_country, count(*) AS total_laureates
FROM (SELECT *, {sql.decade()} AS decade FROM laureates)
GROUP BY CUBE (decade, category, birth_country) HAVING count(*) > 0
"""

COUNTRY_MILESTONES = f"""
SELECT birth_country, min(number) AS first_year, max(number) AS last_year,
       first(nullif(full_name, '') ORDER BY number, nullif(full_name, '') NULLS LAST) AS first_laureate,
       min(number) FILTER (lower(trim(sex, ' ')) = 'female') AS first_female_year,
       count(DISTINCT nullif(category, '')) AS category_count
FROM (SELECT *, {sql.year_number()} AS number FROM laureates)
WHERE number IS NOT NULL AND birth_country <> '' GROUP BY birth_country
"""

REPEAT_WINNERS = f"""
WITH wins AS (
    SELECT DISTINCT laureate_id, {sql.year_number()} AS number, category
    FROM laureates WHERE number IS NOT NULL AND laureate_id IS NOT NULL AND category <> ''
)
SELECT laureate_id, count(*) AS win_count, count(DISTINCT category) AS category_count,
       min(number) AS first_year, max(number) AS last_year, max(wait) AS longest_wait
FROM (SELECT *, CAST(number AS BIGINT) - lag(number) OVER (PARTITION BY laureate_id ORDER BY number)
                    AS wait
      FROM wins)
GROUP BY laureate_id HAVING win_count > 1
"""

YEAR_GAPS = f"""
SELECT category, CAST(number + 1 AS INTEGER) AS gap_start, CAST(after - 1 AS INTEGER) AS gap_end,
       after - number - 1 AS missing_years
FROM (SELECT *, lead(number) OVER (PARTITION BY category ORDER BY number) AS after
      FROM (SELECT DISTINCT category, CAST({sql.year_number()} AS BIGINT) AS number
            FROM laureates WHERE number IS NOT NULL AND category <> ''))
WHERE after - number > 1
"""

CLEANED_COUNTRIES = r"""
SELECT lower(CASE WHEN regexp_matches(trimmed, '\([^()]*\)$')
                  THEN trim(regexp_extract(trimmed, '\(([^()]*)\)$', 1), ' ')
                  ELSE trimmed END) AS country,
       category, count(*) AS total_laureates, count(DISTINCT birth_country) AS spellings
FROM (SELECT *, trim(birth_country, ' ') AS trimmed FROM laureates)
WHERE country <> '' GROUP BY 1, 2
"""

IDENTITY_GROUPS = """
WITH RECURSIVE sightings AS (
    SELECT DISTINCT laureate_id, full_name, birth_date
    FROM laureates WHERE laureate_id IS NOT NULL AND full_name <> '' AND birth_date <> ''
), links AS (
    SELECT DISTINCT one.laureate_id AS here, other.laureate_id AS there
    FROM sightings AS one JOIN sightings AS other USING (full_name, birth_date)
), reached AS (
    SELECT DISTINCT laureate_id, laureate_id AS member FROM laureates WHERE laureate_id IS NOT NULL
    UNION
    SELECT laureate_id, there FROM reached JOIN links ON here = member
)
SELECT laureate_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY laureate_id
"""
