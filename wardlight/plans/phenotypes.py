"""Jobs that identify type 2 diabetes cases and controls.

The phenotype rules use the source's code lists by default. Pass `criteria` to override them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import cohorts, phenotype
from wardlight.operators.criteria import TYPE_2_DIABETES, Criteria, LabRule
from wardlight.operators.phenotype import match_codes
from wardlight.plans import inputs
from wardlight.plans.inputs import read_clinical_facts, resolve_criteria
from wardlight.sources.tables import Source


def match_diagnosis_codes(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Return one row per diagnosis and matching code set (type 1, type 2 or diabetes-related)."""
    criteria = resolve_criteria(spark, source, criteria)
    matched = phenotype.tag_diagnosis_code_sets(
        inputs.read_diagnoses(spark, source), criteria
    )
    return matched.select("code_set", "patient_id", "encounter_id", "code")


def flag_abnormal_labs(
    spark: SparkSession,
    source: Source,
    *,
    rules: Sequence[LabRule] = TYPE_2_DIABETES.lab_rules
) -> DataFrame:
    """Add an `abnormal` flag to each numeric lab result based on its test's threshold."""
    return phenotype.flag_abnormal_labs(inputs.read_labs(spark, source), rules)


def first_exposure(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Return each treated patient's order count and first order time per diabetes drug class."""
    criteria = resolve_criteria(spark, source, criteria)
    return phenotype.compute_first_exposure(
        inputs.read_medications(spark, source), criteria
    )


def patient_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Return patients with a diagnosis, numeric lab result or drug order, with a flag for each."""
    flags = ("has_diagnosis", "has_lab", "has_medication")
    return cohorts.build_patient_universe(
        dict(zip(flags, read_clinical_facts(spark, source)))
    )


def select_cohort(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Select patients with monitored, treated type 2 diabetes.

    Requires a type 2 diagnosis, a glucose test, a listed medication and no type 1 diagnosis.
    """
    criteria = resolve_criteria(spark, source, criteria)
    diagnoses, labs, medications = read_clinical_facts(spark, source)
    return cohorts.select_cohort(
        all_of=[
            match_codes(diagnoses, "code", criteria.t2_dx),
            phenotype.filter_screening_results(labs, criteria),
        ],
        any_of=[
            match_codes(medications, "medicine", [*criteria.t1_med, *criteria.t2_med])
        ],
        none_of=[match_codes(diagnoses, "code", criteria.t1_dx)],
    )


def phenotype_cases(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Return case patients with the rule branch that qualified each one."""
    return phenotype.select_cases(
        inputs.read_diagnoses(spark, source),
        inputs.read_medications(spark, source),
        resolve_criteria(spark, source, criteria),
    )


def phenotype_controls(
    spark: SparkSession,
    source: Source,
    *,
    criteria: Criteria | None = None,
    strict: bool = False
) -> DataFrame:
    """Return control patients, flagging those with no abnormal lab results."""
    return phenotype.select_controls(
        inputs.read_diagnoses(spark, source),
        inputs.read_labs(spark, source),
        resolve_criteria(spark, source, criteria),
        strict,
    )


def phenotype_labels(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Label each patient who has a clinical fact as case (1), control (2) or other (3)."""
    criteria = resolve_criteria(spark, source, criteria)
    return phenotype.assign_phenotype_labels(
        *read_clinical_facts(spark, source), criteria
    )


def phenotype_funnel(
    spark: SparkSession, source: Source, *, criteria: Criteria | None = None
) -> DataFrame:
    """Count the patients who pass each step of the case and control rules."""
    criteria = resolve_criteria(spark, source, criteria)
    return phenotype.compute_phenotype_funnel(
        *read_clinical_facts(spark, source), criteria
    )
