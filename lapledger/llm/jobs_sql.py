"""Brute-force reference queries for the corpus jobs that can be expressed in DuckDB SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM documents),
flat AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM flat
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
