"""Clean raw clinical feeds into typed fact tables.

Duplicate facts are retained, and unparseable timestamps become null.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.parsing import is_measurement, parse_measurement, parse_instant
from wardlight.functions.text import lower
from wardlight.support.skew import lookup_join


class ClinicalFacts(NamedTuple):
    """The three typed fact tables used as inputs to phenotyping and feature engineering."""

    diagnoses: DataFrame
    labs: DataFrame
    medications: DataFrame


def clean_medications(orders: DataFrame) -> DataFrame:
    """Return `patient_id`, `ts` and lowercase `medicine` for orders with a member id and drug."""
    return orders.filter("member_id IS NOT NULL AND drug_name IS NOT NULL").select(
        F.col("member_id").alias("patient_id"),
        parse_instant(F.col("order_date")).alias("ts"),
        lower("drug_name").alias("medicine"),
    )


def clean_labs(lab_results: DataFrame) -> DataFrame:
    """Return `patient_id`, `ts`, lowercase `test_name` and `value` for valid numeric results."""
    raw_value = F.col("numeric_result")
    identified_labs = lab_results.filter(
        "member_id IS NOT NULL AND result_name IS NOT NULL"
    )
    return identified_labs.filter(is_measurement(raw_value)).select(
        F.col("member_id").alias("patient_id"),
        parse_instant(F.col("date_resulted")).alias("ts"),
        lower("result_name").alias("test_name"),
        parse_measurement(raw_value).alias("value"),
    )


def get_rejected_labs(lab_results: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_labs` filters out, each with a rejection `reason`."""
    reason = (
        F.when(F.isnull("member_id"), "no_member")
        .when(F.isnull("result_name"), "no_test_name")
        .when(F.expr("coalesce(trim(numeric_result), '') = ''"), "no_result")
        .when(~is_measurement(F.col("numeric_result")), "not_a_finite_number")
    )
    return lab_results.withColumn("reason", reason).filter("reason IS NOT NULL")


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Return one row of `encounter_id`, `patient_id` and `ts` per encounter with a member id.

    Rows with the same encounter id are duplicates. Grouping by the id alone leaves the result
    partitioned on the diagnosis join key, and lets Spark skip timestamp parsing if `ts` is unused.
    """
    return (
        encounters.filter("encounter_id IS NOT NULL AND member_id IS NOT NULL")
        .groupBy("encounter_id")
        .agg(
            F.max("member_id").alias("patient_id"),
            F.max(parse_instant(F.col("encounter_datetime"))).alias("ts"),
        )
    )


def join_visit_diagnoses(visits: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Join coded diagnoses to already cleaned visits to add the patient id and timestamp."""
    coded_diagnoses = encounter_dx.filter(
        "encounter_id IS NOT NULL AND code IS NOT NULL"
    )
    joined = lookup_join(coded_diagnoses, visits, "encounter_id")
    return joined.select("patient_id", "encounter_id", "ts", "code", "seq_num")


def build_encounter_diagnoses(
    encounters: DataFrame, encounter_dx: DataFrame
) -> DataFrame:
    """Add the encounter's patient id and timestamp to each coded diagnosis; codes are unchanged."""
    return join_visit_diagnoses(clean_encounters(encounters), encounter_dx)


def build_lab_records(lab_results: DataFrame) -> DataFrame:
    """Return `patient_id`, `concept`, `record_time` and `lab_value`, keeping strings unchanged."""
    required_fields_filter = (
        "member_id IS NOT NULL AND result_name IS NOT NULL AND numeric_result != ''"
    )
    return lab_results.filter(required_fields_filter).select(
        F.col("member_id").alias("patient_id"),
        F.col("result_name").alias("concept"),
        F.unix_seconds(parse_instant(F.col("date_resulted"))).alias("record_time"),
        F.col("numeric_result").alias("lab_value"),
    )


def build_concept_records(
    encounters: DataFrame,
    encounter_dx: DataFrame,
    lab_results: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Union labs, medications and diagnoses, with raw concept names and times in epoch seconds."""
    medications = orders.filter(
        "member_id IS NOT NULL AND drug_name IS NOT NULL"
    ).select(
        F.col("member_id").alias("patient_id"),
        F.col("drug_name").alias("concept"),
        F.unix_seconds(parse_instant(F.col("order_date"))).alias("record_time"),
    )
    diagnoses = build_encounter_diagnoses(encounters, encounter_dx).selectExpr(
        "patient_id", "code AS concept", "unix_seconds(ts) AS record_time", "seq_num"
    )
    facts_by_kind = {
        "lab": build_lab_records(lab_results),
        "medication": medications,
        "diagnosis": diagnoses,
    }
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            facts.withColumn("kind", F.lit(kind))
            for kind, facts in facts_by_kind.items()
        ],
    )
    return records.select(
        "patient_id", "kind", "concept", "record_time", "lab_value", "seq_num"
    )


def get_registered_ids(patients: DataFrame) -> DataFrame:
    """Return the `patient_id` of every registered patient."""
    return patients.selectExpr("subject_id AS patient_id")


def filter_registered_patients(summaries: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter an already aggregated table to registered patients."""
    return summaries.join(get_registered_ids(patients), "patient_id")


def clean_graph_inputs(
    patients: DataFrame,
    encounters: DataFrame,
    encounter_dx: DataFrame,
    lab_results: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Build concept records for registered patients as input to the patient graph."""
    member_ids = patients.selectExpr("subject_id AS member_id")

    def filter_registered(feed: DataFrame) -> DataFrame:
        return lookup_join(feed, member_ids, "member_id", "left_semi")

    return build_concept_records(
        filter_registered(encounters),
        encounter_dx,
        filter_registered(lab_results),
        filter_registered(orders),
    )
