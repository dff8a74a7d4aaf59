"""DuckDB SQL for the mortality features."""


def uniform_draw_sql(*keys: str) -> str:
    """Return SQL for the seeded uniform value that the sampling operators derive from a key."""
    return f"CAST('0x' || md5(concat_ws(':', 6505, {', '.join(keys)}))[1:13] AS BIGINT) / 2 ** 52"


_SPLIT = f"if({uniform_draw_sql('patient_id')} < 0.2, 'testing', 'training')"

LABELLED_EVENTS = """
WITH dead AS (
    SELECT patient_id, min(death_date) AS death_date FROM mortality WHERE label = 1 GROUP BY 1
)
SELECT patient_id, event_id, event_date, value, 1 AS label, death_date
FROM clinical_events JOIN dead USING (patient_id)
UNION ALL
SELECT patient_id, event_id, event_date, value, 0, NULL
FROM clinical_events e
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (FROM mortality m WHERE m.patient_id = e.patient_id AND m.label IS NOT NULL)"""

INDEXED_EVENTS = f"""
SELECT *, CAST(index_date - event_date AS INT) AS days_before_index FROM (
    SELECT patient_id, event_id, event_date, value, label,
           if(label = 1, death_date - 30, max(event_date) OVER (PARTITION BY patient_id))
               AS index_date
    FROM ({LABELLED_EVENTS}))"""

_IN_WINDOW = "value IS NOT NULL AND days_before_index BETWEEN 0 AND 2000"

WINDOW_EVENTS = f"""
SELECT patient_id, nullif(event_id, '') AS event_id, value, label, days_before_index
FROM ({INDEXED_EVENTS}) WHERE {_IN_WINDOW}"""

EVENT_COUNTS = f"""
SELECT patient_id, event_id, label, count(*) AS n_events
FROM ({INDEXED_EVENTS}) WHERE {_IN_WINDOW} AND event_id IS NOT NULL GROUP BY ALL"""


def _vocabulary_sql(counts_relation: str) -> str:
    return f"""
SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) - 1 AS INT) AS idx,
       max(n_events) AS max_count, count(*) AS n_patients
FROM {counts_relation} GROUP BY event_id"""


EVENT_VOCABULARY = _vocabulary_sql(f"({EVENT_COUNTS})")

_ENCODED = f"""
WITH counts AS ({EVENT_COUNTS}), vocabulary AS ({_vocabulary_sql("counts")})
SELECT *, CAST((SELECT count(*) FROM vocabulary) AS INT) AS width
FROM counts JOIN vocabulary USING (event_id)"""

SCALED_EVENT_VECTORS = f"""
SELECT patient_id, label, width, list(idx ORDER BY idx) AS indices,
       list(n_events / max_count ORDER BY idx) AS feature_values
FROM ({_ENCODED}) GROUP BY ALL"""

MORTALITY_SAMPLES = f"""
SELECT patient_id, label,
       label || ' ' || string_agg(
           printf('%d:%d.%06d', idx, millionths // 1000000, millionths % 1000000), ' ' ORDER BY idx
       ) AS line,
       {_SPLIT} AS split
FROM (SELECT *, (2000000 * n_events + max_count) // (2 * max_count) AS millionths FROM ({_ENCODED}))
GROUP BY patient_id, label"""

HELD_OUT_FEATURES = f"""
WITH counts AS (
    SELECT *, patient_id IN (SELECT subject_id FROM outcomes WHERE split = 'train') AS is_training
    FROM ({EVENT_COUNTS})
), vocabulary AS ({_vocabulary_sql("counts WHERE is_training")})
SELECT patient_id, idx, label, n_events / max_count AS value
FROM counts JOIN vocabulary USING (event_id) WHERE NOT is_training"""

PATIENT_SPLIT = f"""
SELECT patient_id, count(*) AS n_events, {_SPLIT} AS split
FROM clinical_events WHERE patient_id IS NOT NULL GROUP BY patient_id"""
