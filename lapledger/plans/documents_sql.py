"""DuckDB reference queries for the document jobs."""

from lapledger.plans.shared_sql import (
    ALL_SECTORS,
    CALENDAR,
    CURRENT_LAPS,
    DOCUMENT_LAPS,
    FIRST_DOCUMENTS,
    JSON_NUMBERS,
    LAP_TIME,
)


def _json_value_sql(column: str, path: str, json_types: str, sql_type: str) -> str:
    json_expr = f"try_cast({column} AS JSON)"
    return f"""CASE WHEN json_type({json_expr}, '{path}') IN {json_types}
        THEN try_cast(json_extract_string({json_expr}, '{path}') AS {sql_type}) END"""


def _json_number_sql(column: str, path: str) -> str:
    return _json_value_sql(column, path, JSON_NUMBERS, "DOUBLE")


def _json_string_sql(column: str, path: str) -> str:
    return _json_value_sql(column, path, "('VARCHAR')", "VARCHAR")


_PAIRED_LAPS = f"""{CURRENT_LAPS}, {FIRST_DOCUMENTS}, {DOCUMENT_LAPS},
embedded AS (
    FROM document_laps
    WHERE doc_id IN (SELECT doc_id FROM first_documents) AND lap_number IS NOT NULL
    QUALIFY lap_index = min(lap_index) OVER (PARTITION BY doc_id, lap_number)
),
paired AS (
    SELECT session_id, driver_id, id IS NOT NULL AS in_flat, doc_id IS NOT NULL AS in_document,
           round(f.sector_1, 3) IS NOT DISTINCT FROM e.sector_1
               AND round(f.sector_2, 3) IS NOT DISTINCT FROM e.sector_2
               AND round(f.sector_3, 3) IS NOT DISTINCT FROM e.sector_3
               AND f.tyre_compound IS NOT DISTINCT FROM e.tyre_compound AS agree,
           if(id IS NULL, e.sector_1, f.sector_1) AS sector_1,
           if(id IS NULL, e.sector_2, f.sector_2) AS sector_2,
           if(id IS NULL, e.sector_3, f.sector_3) AS sector_3, sensors
    FROM current_laps f FULL JOIN embedded e USING (session_id, driver_id, lap_number)
)"""

_DOCUMENT_TOTALS = f"""{DOCUMENT_LAPS},
totals AS (
    SELECT doc_id, string_agg(lap_number::VARCHAR, ',' ORDER BY lap_index) AS numbers,
           {ALL_SECTORS} AS total
    FROM document_laps GROUP BY doc_id
)"""

WRITE_DOCUMENTS = f"""
WITH {_DOCUMENT_TOTALS}
SELECT doc_id, session_id, driver_id, car_setup, coalesce(len(laps), 0)::INTEGER AS lap_count,
       coalesce(numbers, '') AS lap_numbers, coalesce(total, 0)::DECIMAL(20, 3) AS total_seconds
FROM telemetry_docs LEFT JOIN totals USING (doc_id)
WHERE session_id IS NOT NULL AND driver_id IS NOT NULL
"""

READ_DOCUMENTS = f"""
WITH {_DOCUMENT_TOTALS}
SELECT doc_id, session_id, driver_id, uploaded_at,
       CASE WHEN json_type(try_cast(car_setup AS JSON)) = 'OBJECT'
            THEN len(json_keys(try_cast(car_setup AS JSON)))::INTEGER END AS setup_keys,
       coalesce(len(laps), 0)::INTEGER AS lap_count, laps[1].lap_number AS first_lap,
       coalesce(total, 0)::DECIMAL(20, 3) AS total_seconds
FROM telemetry_docs LEFT JOIN totals USING (doc_id)
WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND json_valid(car_setup) IS NOT false
"""

MERGE_TELEMETRY_BATCHES = f"""
WITH {DOCUMENT_LAPS}
SELECT doc_id, lap_index, year(timezone('UTC', uploaded_at))::INTEGER AS batch_year, lap_number,
       {_json_number_sql("sensors", "$.speed")} AS speed, {_json_number_sql("sensors", "$.rpm")} AS rpm,
       {_json_number_sql("sensors", "$.tyre_temp")} AS tyre_temp, {_json_number_sql("sensors", "$.fuel")} AS fuel
FROM document_laps
"""

UPSERT_DOCUMENT_LAPS = f"""
WITH {_PAIRED_LAPS}
SELECT session_id, driver_id, doc_id, count(*) FILTER (NOT in_flat) AS kept,
       count(*) FILTER (in_flat AND in_document) AS replaced,
       count(*) FILTER (NOT in_document) AS added, count(sensors) AS sensor_laps,
       {ALL_SECTORS}::DECIMAL(22, 4) AS total_seconds
FROM paired FULL JOIN first_documents USING (session_id, driver_id)
GROUP BY ALL
"""

RECONCILE_LAP_STORES = f"""
WITH {_PAIRED_LAPS}
SELECT session_id, driver_id, doc_id,
       count(*) FILTER (in_flat AND in_document AND agree) AS equal_laps,
       count(*) FILTER (in_flat AND in_document AND NOT agree) AS differing_laps,
       count(*) FILTER (NOT in_document) AS only_flat,
       count(*) FILTER (NOT in_flat) AS only_document
FROM paired FULL JOIN first_documents USING (session_id, driver_id)
GROUP BY ALL
"""

UNNEST_LAPS = f"""
WITH {DOCUMENT_LAPS}
SELECT * EXCLUDE (uploaded_at, sensors) FROM document_laps
"""

FIND_TELEMETRY = f"""
WITH {FIRST_DOCUMENTS}
SELECT DISTINCT seq, session_id, driver_id, doc_id, car_setup,
       CASE WHEN doc_id IS NOT NULL THEN coalesce(len(laps), 0)::INTEGER END AS lap_count
FROM app_calls LEFT JOIN first_documents USING (session_id, driver_id)
WHERE call_name = 'get_telemetry'
"""

CAR_SETUP_FIELDS = f"""
SELECT doc_id,
       CASE WHEN car_setup IS NULL THEN 'missing' WHEN NOT json_valid(car_setup) THEN 'invalid'
            WHEN json_type(try_cast(car_setup AS JSON)) = 'OBJECT' THEN 'object'
            ELSE 'other' END AS setup_kind,
       {_json_number_sql("car_setup", "$.wing")} AS wing, {_json_string_sql("car_setup", "$.engine")} AS engine,
       {_json_number_sql("car_setup", "$.brake_bias")} AS brake_bias,
       {_json_number_sql("car_setup", "$.ride_height.front")} AS front_height,
       {_json_number_sql("car_setup", "$.ride_height.rear")} AS rear_height
FROM telemetry_docs
"""

SETUP_PACE = f"""
WITH {CALENDAR}, {FIRST_DOCUMENTS}, {DOCUMENT_LAPS},
timed AS (
    SELECT doc_id, track_id, {_json_number_sql("car_setup", "$.wing")} AS wing,
           {_json_string_sql("car_setup", "$.engine")} AS engine, {LAP_TIME} AS lap_time
    FROM first_documents JOIN calendar USING (session_id) JOIN document_laps USING (doc_id)
)
SELECT track_id, wing, engine, count(DISTINCT doc_id) AS runs, count(*) AS timed_laps,
       min(lap_time)::DECIMAL(9, 3) AS best_time, avg(lap_time) AS mean_time
FROM timed WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
"""

SENSOR_SUMMARY = f"""
WITH {DOCUMENT_LAPS},
reported AS (
    SELECT session_id, doc_id, lap_index,
           unnest(map_entries(try_cast(try_cast(sensors AS JSON) AS MAP(VARCHAR, JSON)))) AS entry
    FROM document_laps WHERE json_type(try_cast(sensors AS JSON)) = 'OBJECT'
),
listed AS (
    SELECT session_id, entry.key AS sensor,
           [try_cast(v AS DOUBLE)
            FOR v IN if(json_type(entry.value) = 'ARRAY', json_extract(entry.value, '$[*]'),
                        [entry.value])
            IF json_type(v) IN {JSON_NUMBERS}] AS numbers
    FROM reported
)
SELECT session_id, sensor, count(*) AS laps, sum(len(numbers))::BIGINT AS readings,
       min(list_min(numbers)) AS min_value, max(list_max(numbers)) AS max_value,
       sum(list_sum(numbers)) / sum(len(numbers)) AS mean_value
FROM listed GROUP BY session_id, sensor
"""
