"""Equivalent DuckDB queries for the corpus jobs that can be expressed in plain SQL."""

LOWER_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_COPY_GROUPS = f"""
WITH hashed AS (SELECT doc_id, sha256({LOWER_TEXT}) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

CLOSE_COPY_CLUSTERS = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all({LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT
           doc_id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
),
components AS (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size,
       doc_id = component_id AS kept
FROM components LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""
