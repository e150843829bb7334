"""DuckDB reference queries for the search jobs, using brute-force pairwise comparison."""


def _trigrams_sql(column: str) -> str:
    return rf"""list_distinct(flatten(
        [[substr('  ' || word || ' ', place, 3) FOR place IN range(1, length(word) + 2)]
         FOR word IN regexp_extract_all(lower({column}), '[\p{{L}}\p{{Nd}}]+')]))"""


_TERMS_AND_TRACKS = """terms AS (
    SELECT arg_text AS term, count(DISTINCT seq) AS searches
    FROM app_calls WHERE call_name = 'search_track' AND arg_text IS NOT NULL GROUP BY ALL
),
tracks AS (
    SELECT DISTINCT track_id, track_name
    FROM grand_prix WHERE track_id IS NOT NULL AND track_name IS NOT NULL
)"""

_SIMILAR_DRIVERS = f"""pieces AS (
    SELECT id, birthdate, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, {_trigrams_sql("full_name")} AS grams FROM drivers)
),
alike AS (
    SELECT a.id AS driver_a, b.id AS driver_b,
           count(*) / (a.size + b.size - count(*)) AS similarity,
           a.birthdate = b.birthdate AS same_birthdate
    FROM pieces a JOIN pieces b USING (gram)
    GROUP BY a.id, b.id, a.size, b.size, a.birthdate, b.birthdate
    HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
)"""

TRIGRAM_SEARCH = f"""
WITH {_TERMS_AND_TRACKS},
asked AS (
    SELECT term, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, {_trigrams_sql("term")} AS grams FROM terms)
),
offered AS (
    SELECT track_id, track_name, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, {_trigrams_sql("track_name")} AS grams FROM tracks)
)
SELECT term, track_id, track_name, count(*)::INTEGER AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM asked a JOIN offered b USING (gram)
GROUP BY term, track_id, track_name, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
"""

PATTERN_SEARCH = f"""
WITH {_TERMS_AND_TRACKS}
SELECT term, track_id, track_name, searches
FROM terms JOIN tracks ON contains(lower(track_name), lower(term))
"""

SIMILAR_DRIVER_NAMES = f"""
WITH {_SIMILAR_DRIVERS}
SELECT * REPLACE (coalesce(same_birthdate, false) AS same_birthdate)
FROM alike WHERE driver_a < driver_b
"""

DUPLICATE_DRIVER_GROUPS = f"""
WITH RECURSIVE {_SIMILAR_DRIVERS},
reached(driver_id, other_id) AS (
    SELECT id, id FROM drivers
    UNION
    SELECT driver_id, driver_b FROM reached JOIN alike ON driver_a = other_id
    WHERE same_birthdate IS NOT false
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT driver_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
"""
