"""DuckDB SQL for the visit histories."""

from wardlight.plans.intake_sql import DIAGNOSIS_CATEGORIES, VISITS

_STUDY_VISITS = f"""
SELECT encounter_id, patient_id, ts, split, outcomes.mortality AS label
FROM ({VISITS}) JOIN outcomes ON subject_id = patient_id"""

CODE_MAP = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INT) AS idx
FROM ({DIAGNOSIS_CATEGORIES}) JOIN ({_STUDY_VISITS}) USING (encounter_id)
WHERE split = 'train' AND category IS NOT NULL GROUP BY category"""

_WHOLE_VISITS = f"""
SELECT patient_id, split, label,
       row_number() OVER (PARTITION BY patient_id ORDER BY ts NULLS LAST, encounter_id) - 1
           AS visit_no,
       count(*) OVER (PARTITION BY patient_id) AS n_visits,
       encounter_id, ts, coalesce(codes, []) AS codes
FROM ({_STUDY_VISITS}) LEFT JOIN (
    SELECT encounter_id, list(idx ORDER BY seq_num NULLS LAST, idx) AS codes
    FROM ({DIAGNOSIS_CATEGORIES}) JOIN ({CODE_MAP}) USING (category) GROUP BY encounter_id
) USING (encounter_id)"""

VISIT_TIMELINE = f"""
SELECT * EXCLUDE (codes), codes[100000 * part + 1 : 100000 * (part + 1)] AS codes
FROM (SELECT *, unnest(range(greatest(len(codes) + 99999, 100000) // 100000)) AS part
      FROM ({_WHOLE_VISITS}))"""

VISIT_SEQUENCES = f"""
SELECT patient_id, split, label, list(codes ORDER BY visit_no) AS visits
FROM ({_WHOLE_VISITS}) GROUP BY patient_id, split, label"""

SEQUENCE_DIMENSIONS = f"""
SELECT split, count(*) AS n_patients, count(*) FILTER (label = 1) AS n_dead,
       CAST(sum(len(visits)) AS BIGINT) AS n_visits,
       CAST(sum(len([v FOR v IN visits IF len(v) = 0])) AS BIGINT) AS n_empty_visits,
       CAST(max(len(visits)) AS INT) AS max_visits,
       CAST(sum(len(flatten(visits))) AS BIGINT) AS n_codes,
       coalesce(max(list_max(flatten(visits))) + 1, 0) AS n_features
FROM ({VISIT_SEQUENCES}) GROUP BY split"""

MULTI_HOT_VISITS = f"""
SELECT patient_id, split, label,
       [[CAST(list_contains(v, j) AS TINYINT) FOR j IN range(n)] FOR v IN visits] AS matrix
FROM (SELECT *, (SELECT count(*) FROM ({CODE_MAP})) AS n FROM ({VISIT_SEQUENCES}))"""
