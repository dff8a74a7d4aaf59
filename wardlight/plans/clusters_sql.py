"""DuckDB reference queries for patient features, scaling and the incremental k-means update."""

from wardlight.plans.intake_sql import (
    CLEAN_CODE_LISTS,
    DIAGNOSIS_FACTS,
    LAB_FACTS,
    MEDICATION_FACTS,
)
from wardlight.plans.phenotypes_sql import PHENOTYPE_LABELS

PATIENT_FEATURES = f"""
SELECT patient_id, 'diagnosis' AS kind, code AS feature, CAST(count(*) AS DOUBLE) AS value
FROM ({DIAGNOSIS_FACTS}) GROUP BY ALL
UNION ALL SELECT patient_id, 'lab', test_name, avg(value) FROM ({LAB_FACTS}) GROUP BY ALL
UNION ALL SELECT patient_id, 'medication', medicine, count(*) FROM ({MEDICATION_FACTS})
GROUP BY ALL"""

ALLOW_LISTED_FEATURES = f"""
SELECT * FROM ({PATIENT_FEATURES}) WHERE EXISTS (
    FROM ({CLEAN_CODE_LISTS})
    WHERE entry = lower(trim(feature, ' ')) AND list_name = CASE kind
        WHEN 'diagnosis' THEN 'icd9_filter' WHEN 'lab' THEN 'lab_filter' ELSE 'med_filter' END)"""


def _index_features_sql(features_query: str) -> str:
    idx_expr = "CAST(dense_rank() OVER (ORDER BY kind, feature) - 1 AS INT)"
    return f"SELECT patient_id, {idx_expr} AS idx, value FROM ({features_query})"


SPARSE_VECTORS = f"""
SELECT patient_id, max(max(idx)) OVER () + 1 AS width, list(idx ORDER BY idx) AS indices,
       list(value ORDER BY idx) AS feature_values
FROM ({_index_features_sql(PATIENT_FEATURES)}) GROUP BY patient_id"""

POINTS_AND_START = f"""
WITH numbered AS ({_index_features_sql(ALLOW_LISTED_FEATURES)}),
cells AS (
    SELECT patient_id, CAST(unnest(range((SELECT max(idx) + 1 FROM numbered))) AS INT) AS idx
    FROM (SELECT DISTINCT patient_id FROM numbered)),
points AS (
    SELECT patient_id, idx,
           coalesce((x - avg(x) OVER feature) / nullif(stddev_samp(x) OVER feature, 0), 0) AS z
    FROM (SELECT *, coalesce(value, 0) AS x FROM cells LEFT JOIN numbered USING (patient_id, idx))
    WINDOW feature AS (PARTITION BY idx)),
striped AS (
    SELECT cluster, idx, CAST(idx % 3 = cluster AS DOUBLE) AS centre, 0.5::DOUBLE AS weight
    FROM (SELECT unnest([0, 1, 2]) AS cluster, idx FROM (SELECT DISTINCT idx FROM numbered)))"""


def nearest_centres_sql(points: str, model: str) -> str:
    """Build a query that assigns each point to its nearest cluster centre."""
    return f"""
SELECT patient_id, first(cluster ORDER BY distance, cluster) AS cluster FROM (
    SELECT patient_id, cluster, sum((z - centre) ** 2) AS distance
    FROM {points} JOIN {model} USING (idx) GROUP BY ALL)
GROUP BY patient_id"""


def update_centres_sql(points: str, model: str) -> str:
    """Build a query that applies one incremental k-means update over `points` to `model`."""
    return f"""
SELECT cluster, idx, (weight * centre + coalesce(s, 0)) / (weight + coalesce(m, 0)) AS centre,
       weight + coalesce(m, 0) AS weight, coalesce(m, 0) AS n_points
FROM {model} LEFT JOIN (
    SELECT cluster, idx, sum(z) AS s, count(*) AS m
    FROM {points} JOIN ({nearest_centres_sql(points, model)}) USING (patient_id) GROUP BY ALL
) USING (cluster, idx)"""


STANDARDIZED_VECTORS = f"""{POINTS_AND_START}
SELECT patient_id, list(z ORDER BY idx) AS scaled FROM points GROUP BY patient_id"""

UPDATED_CENTRES = POINTS_AND_START + update_centres_sql("points", "striped")

CLUSTER_PURITY = f"""{POINTS_AND_START},
updated AS ({update_centres_sql("points", "striped")}),
counted AS (
    SELECT cluster, label, count(*) AS n_patients
    FROM ({nearest_centres_sql("points", "updated")}) JOIN ({PHENOTYPE_LABELS}) USING (patient_id)
    GROUP BY ALL)
SELECT *, n_patients / sum(n_patients) OVER (PARTITION BY cluster) AS share,
       (SELECT sum(most) FROM (SELECT max(n_patients) AS most FROM counted GROUP BY cluster))
           / sum(n_patients) OVER () AS purity
FROM counted"""
