"""Per-patient tables updated incrementally from the clinical streams.

Late records are always included, so there are no watermarks. State is a small aggregate per patient
rather than the raw records, and each micro-batch writes only the affected patients.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators import cleaning
from wardlight.operators.criteria import TYPE_2_DIABETES, Criteria
from wardlight.operators.graph import get_latest_records
from wardlight.operators.phenotype import assign_phenotype_labels
from wardlight.operators.profiling import with_cohort
from wardlight.streaming.arrivals import start
from wardlight.streaming.upserts import UpsertTable
from wardlight.support.batches import deduplicate_within_partitions
from wardlight.support.scratch import materialize_if_needed
from wardlight.support.sizing import fits_broadcast


def history_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table maintained by `start_patient_histories_stream`."""
    schema = (
        "patient_id bigint, cohort string, event_count bigint, encounter_count bigint,"
        " first_date date, last_date date, record_length int"
    )
    path = f"{base_dir}/patient_histories"
    return UpsertTable(spark, path, schema, ["patient_id"], keeps_history=False)


def start_patient_histories_stream(
    events: DataFrame, mortality: DataFrame, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each patient's event count, encounter count and record length.

    State holds each patient's distinct event dates, so it grows with days rather than row count.
    """
    table = history_table(events.sparkSession, base_dir)
    totals = (
        events.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.count("event_id").alias("event_count"),
            F.collect_set("event_date").alias("days"),
        )
    )
    histories = totals.selectExpr(
        "patient_id",
        "event_count",
        "bigint(size(days)) AS encounter_count",
        "array_min(days) AS first_date",
        "array_max(days) AS last_date",
        "datediff(last_date, first_date) AS record_length",
    )
    return _upsert_changes(with_cohort(histories, mortality), table, interval)


def phenotype_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the registry table maintained by `start_phenotype_labels_stream`."""
    path = f"{base_dir}/phenotype_registry"
    schema = "patient_id bigint, label int"
    return UpsertTable(spark, path, schema, ["patient_id"], keeps_history=False)


def start_phenotype_labels_stream(
    encounter_dx: DataFrame,
    lab_results: DataFrame,
    medication_orders: DataFrame,
    encounters: DataFrame,
    base_dir: str,
    criteria: Criteria = TYPE_2_DIABETES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts case/control labels from three raw streams and static encounters.

    This reuses the batch labelling logic, with each patient's evidence as the state. Only the
    presence of a code matters, so when visits are too large to broadcast, their codes are
    deduplicated within partitions to avoid hot keys in the join.
    """
    visits = materialize_if_needed(cleaning.clean_encounters(encounters))
    if not fits_broadcast(visits):
        codes = deduplicate_within_partitions(
            encounter_dx.select("encounter_id", "code")
        )
        encounter_dx = codes.withColumn("seq_num", F.lit(None))
    labels = assign_phenotype_labels(
        cleaning.join_visit_diagnoses(visits, encounter_dx),
        cleaning.clean_labs(lab_results),
        cleaning.clean_medications(medication_orders),
        criteria,
    )
    return _upsert_changes(
        labels, phenotype_table(encounters.sparkSession, base_dir), interval
    )


def latest_labs_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table maintained by `start_latest_labs_stream`."""
    schema = "patient_id bigint, test_name string, record_time bigint, lab_value string"
    keys = ["patient_id", "test_name"]
    order_by = ["record_time", "lab_value"]
    return UpsertTable(
        spark, f"{base_dir}/latest_labs", schema, keys, order_by, keeps_history=False
    )


def start_latest_labs_stream(
    lab_results: DataFrame,
    patients: DataFrame,
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the latest lab result for each registered patient and test.

    The table resolves each key to its latest record, so the query is stateless and a late-arriving
    older result never overwrites a newer one.
    """
    table = latest_labs_table(patients.sparkSession, base_dir)
    records = cleaning.build_lab_records(lab_results).withColumnRenamed(
        "concept", "test_name"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_records(batch_df, table.keys, table.newest_by)
        table.upsert(cleaning.filter_registered_patients(latest_df, patients), batch_id)

    return start(
        records.writeStream.foreachBatch(upsert_batch),
        f"{table.path}/progress",
        interval,
    )


def _upsert_changes(
    summaries: DataFrame, table: UpsertTable, interval: str | None
) -> StreamingQuery:
    writer = summaries.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, f"{table.path}/progress", interval)
