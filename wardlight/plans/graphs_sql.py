"""Brute-force DuckDB reference queries for the patient graph and patient similarity."""

from wardlight.plans.intake_sql import GRAPH_RECORDS

CONCEPT_LINKS = f"SELECT DISTINCT patient_id, kind, concept FROM ({GRAPH_RECORDS})"

_CONCEPT_VERTICES = f"""
SELECT (SELECT max(subject_id) FROM patients) + row_number() OVER (
           ORDER BY list_position(['lab', 'medication', 'diagnosis'], kind), concept) AS vertex_id,
       kind, concept
FROM (SELECT DISTINCT kind, concept FROM ({GRAPH_RECORDS}))"""

VERTICES = f"""{_CONCEPT_VERTICES}
UNION ALL BY NAME SELECT subject_id AS vertex_id, 'patient' AS kind, sex, dob, dod FROM patients"""

EDGES = f"""
WITH latest AS (
    FROM ({GRAPH_RECORDS}) JOIN ({_CONCEPT_VERTICES}) USING (kind, concept)
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, vertex_id
        ORDER BY record_time DESC NULLS LAST, lab_value DESC NULLS LAST, seq_num DESC NULLS LAST
    ) = 1)
SELECT patient_id AS src, vertex_id AS dst, kind, record_time, lab_value, seq_num FROM latest
UNION ALL SELECT vertex_id, patient_id, kind, record_time, lab_value, seq_num FROM latest"""

PATIENT_ADJACENCY = f"""
SELECT subject_id AS vertex_id,
       coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors,
       count(dst) AS degree, 1 / nullif(count(dst), 0) AS weight
FROM patients LEFT JOIN ({EDGES}) ON src = subject_id GROUP BY subject_id"""

_OVERLAPS = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY patient_id) AS size FROM ({CONCEPT_LINKS}))
SELECT a.patient_id AS src, b.patient_id AS dst, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM links a JOIN links b USING (kind, concept)
WHERE a.patient_id <> b.patient_id GROUP BY a.patient_id, b.patient_id, a.size, b.size"""

SIMILAR_PAIRS = f"SELECT * FROM ({_OVERLAPS}) WHERE src < dst"

CLOSE_PAIRS = f"{SIMILAR_PAIRS} AND similarity >= 0.5"

NEAREST_PATIENTS = f"""
SELECT src AS patient_id,
       CAST(row_number() OVER (PARTITION BY src ORDER BY similarity DESC, dst) AS INT) AS place,
       dst AS neighbor_id, similarity
FROM ({_OVERLAPS}) QUALIFY place <= 10"""

MOST_SIMILAR_TO_SEED = f"""
WITH seed AS (SELECT subject_id FROM patients ORDER BY subject_id <> 9, subject_id LIMIT 1)
SELECT *, CAST(row_number() OVER (ORDER BY similarity DESC, patient_id) AS INT) AS place FROM (
    SELECT subject_id AS patient_id, coalesce(n_shared, 0) AS n_shared,
           coalesce(similarity, 0) AS similarity
    FROM patients LEFT JOIN (FROM ({_OVERLAPS}) WHERE src = (FROM seed)) ON dst = subject_id
    WHERE subject_id <> (FROM seed))
QUALIFY place <= 10"""
