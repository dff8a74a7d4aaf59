"""DuckDB SQL for the cohort profiles."""

COHORT_EVENTS = """
SELECT if(EXISTS (FROM mortality m WHERE m.patient_id = e.patient_id), 'dead', 'alive') AS cohort,
       patient_id, event_id, event_date
FROM clinical_events e WHERE patient_id IS NOT NULL"""

PATIENT_HISTORIES = f"""
SELECT patient_id, cohort, count(event_id) AS event_count,
       count(DISTINCT event_date) AS encounter_count,
       min(event_date) AS first_date, max(event_date) AS last_date,
       CAST(max(event_date) - min(event_date) AS INT) AS record_length
FROM ({COHORT_EVENTS}) GROUP BY patient_id, cohort"""


def _stats_sql(measure: str) -> str:
    return f"""
SELECT cohort, avg({measure}) AS avg, quantile_cont({measure}, 0.5) AS median,
       min({measure}) AS min, max({measure}) AS max
FROM ({PATIENT_HISTORIES}) WHERE {measure} IS NOT NULL GROUP BY cohort"""


EVENT_COUNT_STATS = f"SELECT * EXCLUDE (median) FROM ({_stats_sql('event_count')})"
ENCOUNTER_COUNT_STATS = _stats_sql("encounter_count")
RECORD_LENGTH_STATS = _stats_sql("record_length")

TOP_CODES = f"""
SELECT cohort, regexp_extract(event_id, '^(DIAG|LAB|DRUG)') AS category, event_id,
       count(*) AS n_events,
       CAST(row_number() OVER (PARTITION BY cohort, category ORDER BY n_events DESC, event_id)
            AS INT) AS place
FROM ({COHORT_EVENTS}) WHERE category <> '' GROUP BY cohort, event_id QUALIFY place <= 5"""

COHORT_PROFILE = f"""
WITH summaries AS (
    SELECT 'event_count' AS measure, * FROM ({EVENT_COUNT_STATS})
    UNION ALL BY NAME SELECT 'encounter_count' AS measure, * FROM ({ENCOUNTER_COUNT_STATS})
    UNION ALL BY NAME SELECT 'record_length' AS measure, * FROM ({RECORD_LENGTH_STATS})
), items AS (
    SELECT cohort, measure, unnest(['avg', 'median', 'min', 'max']) AS item,
           unnest(CAST([avg, median, min, max] AS DOUBLE[])) AS value
    FROM summaries
)
SELECT *, NULL::INT AS place FROM items WHERE value IS NOT NULL
UNION ALL
SELECT cohort, 'top_' || lower(category), event_id, n_events, place FROM ({TOP_CODES})"""
