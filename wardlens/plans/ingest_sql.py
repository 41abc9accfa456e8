"""Reference SQL for the jobs in :mod:`wardlens.plans.ingest`."""

from wardlens.plans.sheet_sql import (
    FEED_CTE,
    MEASURE_LIST,
    WITHIN_VISIT_FILL_CTE,
    PACKED_ROW,
    PATIENT_COLUMNS_SQL,
    SHEET_CTE,
)
from wardlens.schema import AGE_BAND, MEASURES, PATIENT_COLUMNS, SHEET_COLUMNS, VISIT

_CLEANED_FIELD = (
    "CASE WHEN lower(trim(f, ' ')) NOT IN ('', 'na', 'nan') THEN trim(f, ' ') END"
)

_FIELD_STATUS_CASES = r"""
    WHEN fields[1] IS NULL OR fields[230] IS NULL OR fields[231] IS NULL THEN 'missing_required'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}')
      OR len([f FOR f IN fields[2:2] || fields[4:13] || fields[231:231]
              IF f NOT IN ('0', '1', '0.0', '1.0')]) > 0
      OR len([f FOR f IN fields[14:229] IF f IS NOT NULL AND NOT (
                  regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  AND coalesce(isfinite(try_cast(f AS DOUBLE)), false))]) > 0
        THEN 'bad_value'
    ELSE 'accepted'"""

_CLASSIFIED_LINES_CTE = f"""
    split_lines AS (
        SELECT *, [{_CLEANED_FIELD} FOR f IN string_split(line_text, ',')] AS fields FROM export_lines),
    classified AS MATERIALIZED (
        SELECT *, CASE
            WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN lower(fields[1]) = '{VISIT}' THEN 'header'
            WHEN len(fields) <> 231 THEN 'field_count'
            {_FIELD_STATUS_CASES} END AS status
        FROM split_lines)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

_HEADERS_CTE = f"""
    records AS MATERIALIZED (
        SELECT line_id, file_name,
               CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})+')
                    THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                          FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)]
                    END AS cells,
               [regexp_replace(translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ',
                                                       'abcdefghijklmnopqrstuvwxyz_'),
                               '^window$', 'time_window') FOR f IN cells] AS names
        FROM export_lines WHERE trim(line_text, ' ') <> ''),
    first_lines AS (
        SELECT DISTINCT ON (file_name) file_name, line_id AS first_line_id,
               coalesce(names, []) AS header, {list(SHEET_COLUMNS)} AS wanted
        FROM records ORDER BY line_id),
    headers AS MATERIALIZED (
        SELECT *, len(header) AS n_fields,
               len([f FOR f IN header IF NOT list_contains(wanted, f)]) AS n_ignored,
               [c FOR c IN wanted IF NOT list_contains(header, c)] AS missing_columns,
               [c FOR c IN wanted IF list_position(header, c)
                   + list_position(list_reverse(header), c) <= len(header)] AS repeated_columns,
               len(missing_columns || repeated_columns) = 0 AS has_header,
               [list_position(header, c) FOR c IN wanted] AS places
        FROM first_lines)"""

_PATIENT_FIELDS = ", ".join(
    f"fields[{position}]{'' if name == AGE_BAND else '::DOUBLE::INT'} AS {name}"
    for position, name in enumerate(PATIENT_COLUMNS, start=2)
)

_MEASURE_FIELDS = ", ".join(
    f"fields[{position}]::DOUBLE AS {name}"
    for position, name in enumerate(MEASURES, start=14)
)

EXPORT_VALIDATION_REPORT = f"""
    WITH {_CLASSIFIED_LINES_CTE}
    SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
    FROM classified GROUP BY ALL"""

LOAD_OBSERVATION_EXPORT = f"""
    WITH {_CLASSIFIED_LINES_CTE}
    SELECT line_id, fields[1]::BIGINT AS {VISIT}, {_PATIENT_FIELDS},
           fields[14:229]::DOUBLE[] AS measures, fields[230] AS time_window,
           fields[231]::DOUBLE::INT AS icu
    FROM classified WHERE status = 'accepted'"""

SHEET_FILES_TO_COHORT = f"""
    WITH {_CLASSIFIED_LINES_CTE},
    sheet AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_no, file_name,
               fields[1]::BIGINT AS {VISIT}, {_PATIENT_FIELDS}, {_MEASURE_FIELDS},
               fields[230] AS time_window, fields[231]::DOUBLE::INT AS icu
        FROM classified WHERE status = 'accepted'),
    {WITHIN_VISIT_FILL_CTE}
    SELECT row_no, file_name, {VISIT}, {PATIENT_COLUMNS_SQL}, {MEASURE_LIST} AS measures, icu FROM cohort"""

SHEET_HEADER_REPORT = (
    f"WITH {_HEADERS_CTE} SELECT * EXCLUDE (header, wanted, places) FROM headers"
)

LOAD_SHEETS_BY_HEADER = f"""
    WITH {_HEADERS_CTE},
    placed AS MATERIALIZED (
        SELECT line_id, file_name, has_header, len(cells) = n_fields AS fits,
               [{_CLEANED_FIELD} FOR f IN [cells[place] FOR place IN places]] AS fields
        FROM records JOIN headers USING (file_name)
        WHERE NOT has_header OR names IS DISTINCT FROM header),
    classified AS MATERIALIZED (
        SELECT *, CASE WHEN NOT has_header THEN 'no_header'
                       WHEN fits IS NOT TRUE THEN 'malformed'
                       {_FIELD_STATUS_CASES} END AS status
        FROM placed)
    SELECT line_id, file_name, status, row_number() OVER (ORDER BY file_name, line_id) AS row_no,
           fields[1]::BIGINT AS {VISIT}, fields[3] AS {AGE_BAND},
           (fields[2:2] || fields[4:13])::DOUBLE[]::INT[] AS flags,
           fields[14:229]::DOUBLE[] AS measures, fields[230] AS time_window,
           fields[231]::DOUBLE::INT AS icu
    FROM classified WHERE status = 'accepted'
    UNION ALL BY NAME
    SELECT line_id, file_name, status FROM classified WHERE status <> 'accepted'"""

MERGE_FEED_INTO_OBSERVATIONS = f"""
    WITH {SHEET_CTE}, {FEED_CTE},
    versions AS (SELECT * FROM sheet UNION ALL BY NAME SELECT * FROM feed)
    SELECT {PACKED_ROW},
           CASE WHEN message_id IS NULL THEN 'kept'
                WHEN count(row_no) OVER (PARTITION BY {VISIT}, time_window) > 0 THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY {VISIT}, time_window
                               ORDER BY recorded_at DESC NULLS LAST, message_id DESC, row_no) = 1"""
