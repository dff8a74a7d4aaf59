"""Label patients as case, control or other using phenotype rules.

Each fact is first reduced to evidence: a few flags and timestamps. Evidence is aggregated per
patient as the maximum of each flag and the minimum of each timestamp, so it supports partial
aggregation before the shuffle, takes one row per patient regardless of fact count, and can be
updated incrementally by a stream. The rules read only this evidence.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import normalize_name, is_listed
from wardlight.operators.criteria import TYPE_2_DIABETES, Criteria, LabRule

CASE, CONTROL, OTHER = 1, 2, 3

_FIRST_ORDER_COLUMNS = ("first_t1", "first_t2")

_CASE_PATH = """
    CASE WHEN has_t1_dx OR NOT has_t2_dx THEN NULL
         WHEN NOT has_t1_med THEN 'A'
         WHEN NOT has_t2_med THEN 'B'
         WHEN first_t2 < first_t1 THEN 'C' END"""
_IS_CONTROL = "has_normal_screening AND NOT has_related_dx"
_LABEL = f"""
    CASE WHEN {_CASE_PATH} IS NOT NULL THEN {CASE} WHEN {_IS_CONTROL} THEN {CONTROL}
         ELSE {OTHER} END"""

_FUNNEL_STAGES = {
    "all": "true",
    "no_t1_dx": "NOT has_t1_dx",
    "t2_dx": "has_t2_dx AND NOT has_t1_dx",
    "case_a": "case_path = 'A'",
    "case_b": "case_path = 'B'",
    "case_c": "case_path = 'C'",
    "glucose_tested": "has_screening",
    "glucose_normal": "has_normal_screening",
    "control": f"label = {CONTROL}",
    "strict_control": f"label = {CONTROL} AND NOT has_abnormal_lab",
    "other": f"label = {OTHER}",
}


def match_codes(
    facts: DataFrame, column: str, codes: Iterable[str], prefixes: Iterable[str] = ()
) -> DataFrame:
    """Return facts whose `column` matches a code or prefix, ignoring case and outer spaces."""
    return facts.filter(is_listed(normalize_name(column), codes, prefixes))


def filter_screening_results(
    labs: DataFrame, criteria: Criteria = TYPE_2_DIABETES
) -> DataFrame:
    """Return the lab results from the condition's screening tests."""
    return labs.filter(_is_screening(criteria))


def tag_diagnosis_code_sets(
    diagnoses: DataFrame, criteria: Criteria = TYPE_2_DIABETES
) -> DataFrame:
    """Return one row per diagnosis and matching `code_set`."""
    code_set_names = [
        F.when(predicate, name)
        for name, predicate in _build_code_set_predicates(criteria).items()
    ]
    return diagnoses.select(
        F.explode(F.array(*code_set_names)).alias("code_set"), "*"
    ).dropna(subset="code_set")


def flag_abnormal_labs(
    labs: DataFrame, rules: Sequence[LabRule] = TYPE_2_DIABETES.lab_rules
) -> DataFrame:
    """Add an `abnormal` flag to numeric lab facts. A test without a rule is always normal."""
    name = normalize_name("test_name")
    value = F.col("value")
    abnormal_conditions = [
        is_listed(name, [rule.test])
        & (value >= rule.threshold if rule.inclusive else value > rule.threshold)
        for rule in rules
    ]
    return labs.withColumn("abnormal", reduce(or_, abnormal_conditions, F.lit(False)))


def compute_first_exposure(
    medications: DataFrame, criteria: Criteria = TYPE_2_DIABETES
) -> DataFrame:
    """Compute each treated patient's order count and earliest order timestamp per drug class."""
    orders = _build_medication_evidence(medications, criteria).filter(
        "has_t1_med OR has_t2_med"
    )
    return orders.groupBy("patient_id").agg(
        F.count_if("has_t1_med").alias("n_t1"),
        F.count_if("has_t2_med").alias("n_t2"),
        *[F.min(name).alias(name) for name in _FIRST_ORDER_COLUMNS],
    )


def build_patient_evidence(
    diagnoses: DataFrame,
    labs: DataFrame | None,
    medications: DataFrame | None,
    criteria: Criteria = TYPE_2_DIABETES,
) -> DataFrame:
    """Build one evidence row per patient with a fact in any of the given tables or streams."""
    code_flags = [
        predicate.alias(f"has_{name}")
        for name, predicate in _build_code_set_predicates(criteria).items()
    ]
    evidence_dfs = [diagnoses.select("patient_id", *code_flags)]
    if labs is not None:
        evidence_dfs.append(_build_lab_evidence(labs, criteria))
    if medications is not None:
        evidence_dfs.append(_build_medication_evidence(medications, criteria))
    facts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), evidence_dfs
    )
    agg_exprs = [
        F.expr(
            f"min({name})" if name in _FIRST_ORDER_COLUMNS else f"max({name} IS TRUE)"
        ).alias(name)
        for name in facts.columns[1:]
    ]
    return facts.groupBy("patient_id").agg(*agg_exprs)


def select_cases(
    diagnoses: DataFrame, medications: DataFrame, criteria: Criteria = TYPE_2_DIABETES
) -> DataFrame:
    """Return the case patients and their `case_path`.

    A case has a type 2 code, no type 1 code, and one of: no type 1 drug (A), a type 1 drug but no
    type 2 drug (B), or both, with the first type 2 order strictly before any type 1 order (C).
    """
    evidence = build_patient_evidence(diagnoses, None, medications, criteria)
    return evidence.selectExpr("patient_id", f"{_CASE_PATH} AS case_path").dropna()


def select_controls(
    diagnoses: DataFrame,
    labs: DataFrame,
    criteria: Criteria = TYPE_2_DIABETES,
    strict: bool = False,
) -> DataFrame:
    """Return the patients with a normal screening result and no related diagnosis code.

    One normal result is enough, even if others are abnormal. `is_strict` flags patients with no
    abnormal results, and `strict=True` returns only those patients.
    """
    evidence = build_patient_evidence(diagnoses, labs, None, criteria).filter(
        _IS_CONTROL
    )
    controls = evidence.selectExpr("patient_id", "NOT has_abnormal_lab AS is_strict")
    return controls.filter("is_strict") if strict else controls


def assign_phenotype_labels(
    diagnoses: DataFrame,
    labs: DataFrame,
    medications: DataFrame,
    criteria: Criteria = TYPE_2_DIABETES,
) -> DataFrame:
    """Assign `label` 1 (case), 2 (control) or 3 (other) to every patient with a fact."""
    evidence = build_patient_evidence(diagnoses, labs, medications, criteria)
    return evidence.selectExpr("patient_id", f"{_LABEL} AS label")


def compute_phenotype_funnel(
    diagnoses: DataFrame,
    labs: DataFrame,
    medications: DataFrame,
    criteria: Criteria = TYPE_2_DIABETES,
) -> DataFrame:
    """Compute `n_patients` at each `stage` of the case and control rules."""
    labelled = build_patient_evidence(
        diagnoses, labs, medications, criteria
    ).selectExpr("*", f"{_CASE_PATH} AS case_path", f"{_LABEL} AS label")
    counts = [
        F.expr(f"count_if({predicate})").alias(stage)
        for stage, predicate in _FUNNEL_STAGES.items()
    ]
    return labelled.agg(*counts).unpivot(
        [], list(_FUNNEL_STAGES), "stage", "n_patients"
    )


def _build_code_set_predicates(criteria: Criteria) -> dict[str, Column]:
    code = normalize_name("code")
    return {
        "t1_dx": is_listed(code, criteria.t1_dx),
        "t2_dx": is_listed(code, criteria.t2_dx),
        "related_dx": is_listed(code, criteria.related_dx, criteria.related_prefixes),
    }


def _is_screening(criteria: Criteria) -> Column:
    return normalize_name("test_name").contains(
        criteria.screening_test.strip(" ").lower()
    )


def _build_lab_evidence(labs: DataFrame, criteria: Criteria) -> DataFrame:
    is_screening = _is_screening(criteria)
    is_abnormal = F.col("abnormal")
    return flag_abnormal_labs(labs, criteria.lab_rules).select(
        "patient_id",
        is_screening.alias("has_screening"),
        (is_screening & ~is_abnormal).alias("has_normal_screening"),
        is_abnormal.alias("has_abnormal_lab"),
    )


def _build_medication_evidence(medications: DataFrame, criteria: Criteria) -> DataFrame:
    drug = normalize_name("medicine")
    classified_orders = medications.select(
        "patient_id",
        "ts",
        is_listed(drug, criteria.t1_med).alias("has_t1_med"),
        is_listed(drug, criteria.t2_med).alias("has_t2_med"),
    )
    return classified_orders.selectExpr(
        "* EXCEPT (ts)",
        "if(has_t1_med, ts, NULL) AS first_t1",
        "if(has_t2_med, ts, NULL) AS first_t2",
    )
