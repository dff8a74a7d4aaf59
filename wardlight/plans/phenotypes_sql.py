"""DuckDB SQL for the diabetes phenotype, expressed as set operations on patients."""

from wardlight.plans.intake_sql import (
    CLEAN_CODE_LISTS,
    DIAGNOSIS_FACTS,
    LAB_FACTS,
    MEDICATION_FACTS,
)

FLAGGED_LABS = f"""
SELECT * EXCLUDE (name),
       CASE WHEN name IN ('hba1c', 'hemoglobin a1c') THEN value >= 6
            WHEN name IN ('fasting glucose', 'fasting blood glucose', 'fasting plasma glucose')
                THEN value >= 110
            WHEN name IN ('glucose', 'glucose, serum') THEN value > 110
            ELSE false END AS abnormal
FROM (SELECT *, trim(test_name, ' ') AS name FROM ({LAB_FACTS}))"""


def _in_code_list_sql(column: str, list_name: str) -> str:
    entries_sql = f"SELECT entry FROM lists WHERE list_name = '{list_name}'"
    return f"lower(trim({column}, ' ')) IN ({entries_sql})"


_PHENOTYPE_CTES = f"""
WITH lists AS ({CLEAN_CODE_LISTS}),
diagnoses AS ({DIAGNOSIS_FACTS}),
labs AS ({FLAGGED_LABS}),
medications AS ({MEDICATION_FACTS}),
everyone AS (
    SELECT patient_id FROM diagnoses
    UNION SELECT patient_id FROM labs
    UNION SELECT patient_id FROM medications),
t1_dx AS (FROM diagnoses WHERE {_in_code_list_sql("code", "t1_dx")}),
t2_dx AS (FROM diagnoses WHERE {_in_code_list_sql("code", "t2_dx")}),
related_dx AS (
    FROM diagnoses WHERE {_in_code_list_sql("code", "related_dx")} OR trim(code, ' ') LIKE '250.%'),
t1_med AS (
    SELECT patient_id, count(*) AS n_t1, min(ts) AS first_t1
    FROM medications WHERE {_in_code_list_sql("medicine", "t1_med")} GROUP BY 1),
t2_med AS (
    SELECT patient_id, count(*) AS n_t2, min(ts) AS first_t2
    FROM medications WHERE {_in_code_list_sql("medicine", "t2_med")} GROUP BY 1),
glucose AS (FROM labs WHERE test_name LIKE '%glucose%'),
candidates AS (SELECT patient_id FROM t2_dx EXCEPT SELECT patient_id FROM t1_dx),
cases AS (
    SELECT patient_id,
           CASE WHEN n_t1 IS NULL THEN 'A' WHEN n_t2 IS NULL THEN 'B' ELSE 'C' END AS case_path
    FROM candidates LEFT JOIN t1_med USING (patient_id) LEFT JOIN t2_med USING (patient_id)
    WHERE n_t1 IS NULL OR n_t2 IS NULL OR first_t2 < first_t1),
controls AS (
    SELECT patient_id, patient_id NOT IN (SELECT patient_id FROM labs WHERE abnormal) AS is_strict
    FROM (SELECT patient_id FROM glucose WHERE NOT abnormal
          EXCEPT SELECT patient_id FROM related_dx)),
labelled AS (
    SELECT patient_id,
           CASE WHEN patient_id IN (SELECT patient_id FROM cases) THEN 1
                WHEN patient_id IN (SELECT patient_id FROM controls) THEN 2 ELSE 3 END AS label
    FROM everyone)
"""

DIAGNOSES_BY_CODE_SET = _PHENOTYPE_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS code_set, patient_id, encounter_id, code FROM {name}"
    for name in ("t1_dx", "t2_dx", "related_dx")
)

FIRST_EXPOSURES = f"""{_PHENOTYPE_CTES}
SELECT patient_id, coalesce(n_t1, 0) AS n_t1, coalesce(n_t2, 0) AS n_t2, first_t1, first_t2
FROM t1_med FULL JOIN t2_med USING (patient_id)"""

PATIENT_UNIVERSE = f"""{_PHENOTYPE_CTES}
SELECT patient_id,
       patient_id IN (SELECT patient_id FROM diagnoses) AS has_diagnosis,
       patient_id IN (SELECT patient_id FROM labs) AS has_lab,
       patient_id IN (SELECT patient_id FROM medications) AS has_medication
FROM everyone"""

TREATED_COHORT = f"""{_PHENOTYPE_CTES}
SELECT patient_id FROM candidates
INTERSECT SELECT patient_id FROM glucose
INTERSECT (SELECT patient_id FROM t1_med UNION SELECT patient_id FROM t2_med)"""

CASES = f"{_PHENOTYPE_CTES} SELECT * FROM cases"
CONTROLS = f"{_PHENOTYPE_CTES} SELECT * FROM controls"
PHENOTYPE_LABELS = f"{_PHENOTYPE_CTES} SELECT * FROM labelled"

_STAGES = {
    "all": "everyone",
    "no_t1_dx": "everyone ANTI JOIN t1_dx USING (patient_id)",
    "t2_dx": "candidates",
    "case_a": "cases WHERE case_path = 'A'",
    "case_b": "cases WHERE case_path = 'B'",
    "case_c": "cases WHERE case_path = 'C'",
    "glucose_tested": "glucose",
    "glucose_normal": "glucose WHERE NOT abnormal",
    "control": "labelled WHERE label = 2",
    "strict_control": "labelled JOIN controls USING (patient_id) WHERE label = 2 AND is_strict",
    "other": "labelled WHERE label = 3",
}

FUNNEL = _PHENOTYPE_CTES + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(DISTINCT patient_id) AS n_patients FROM {relation}"
    for stage, relation in _STAGES.items()
)
