"""Input readers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import cleaning
from wardlight.operators.criteria import TYPE_2_DIABETES, Criteria
from wardlight.sources.tables import Source, read_table


def read_tables(
    spark: SparkSession, source: Source, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from one source."""
    return [read_table(spark, source, name) for name in table_names]


def read_events_and_mortality(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read the clinical events and mortality tables."""
    return read_tables(spark, source, "clinical_events", "mortality")


def read_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Read coded diagnoses with their patient id and encounter timestamp."""
    return cleaning.build_encounter_diagnoses(
        *read_tables(spark, source, "encounters", "encounter_dx")
    )


def read_labs(spark: SparkSession, source: Source) -> DataFrame:
    """Read lab results and clean them into numeric lab facts."""
    return cleaning.clean_labs(read_table(spark, source, "lab_results"))


def read_medications(spark: SparkSession, source: Source) -> DataFrame:
    """Read medication orders and clean them into typed columns."""
    return cleaning.clean_medications(read_table(spark, source, "medication_orders"))


def read_clinical_facts(spark: SparkSession, source: Source) -> cleaning.ClinicalFacts:
    """Read the cleaned diagnoses, labs and medications."""
    return cleaning.ClinicalFacts(
        read_diagnoses(spark, source),
        read_labs(spark, source),
        read_medications(spark, source),
    )


def read_concept_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read all patients' lab, medication and diagnosis records, keeping the raw concept names."""
    table_names = ("encounters", "encounter_dx", "lab_results", "medication_orders")
    return cleaning.build_concept_records(*read_tables(spark, source, *table_names))


def resolve_criteria(
    spark: SparkSession, source: Source, criteria: Criteria | None
) -> Criteria:
    """Return `criteria`, defaulting to the type 2 diabetes rule with the source's code lists."""
    return criteria or TYPE_2_DIABETES.with_code_lists(
        read_table(spark, source, "code_lists")
    )
