"""Jobs that validate raw inputs and load them into typed tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import cleaning, sequences
from wardlight.plans import inputs
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.code_lists import clean_code_lists
from wardlight.sources.delimited import (
    file_stem,
    read_csv_table,
    read_csv_with_header,
    read_numbered_csv,
)
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.signals import (
    LAYOUTS,
    labelled_signals,
    pack_signals,
    rejected_signals,
    signal_layout,
)
from wardlight.sources.svmlight import parse_svmlight
from wardlight.sources.tables import Source, locate_table, read_table
from wardlight.support.concurrency import run_concurrently
from wardlight.support.files import glob_paths
from wardlight.support.scratch import resolve_output_folder

SIGNAL_SPLITS = ("train", "validation", "test")


def load_event_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Union the event and mortality feeds into one typed table, tagging rows with their `feed`."""
    events, mortality = inputs.read_events_and_mortality(spark, source)
    events = events.withColumnRenamed("event_date", "record_date")
    deaths = mortality.selectExpr(
        "'mortality' AS feed", "patient_id", "death_date AS record_date", "label"
    )
    return events.selectExpr("'events' AS feed", "*").unionByName(
        deaths, allowMissingColumns=True
    )


def load_csv_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Register each `.csv` (with header) in a folder under its file stem and profile its columns.

    For each column, returns counts of well-formed rows, non-null values, distinct values and
    characters. Values are pre-aggregated before the shuffle, so skewed values stay cheap.
    """
    paths = glob_paths(spark, f"{source}/*.csv")
    if not paths:
        raise FileNotFoundError(f"no .csv extracts in {source}")

    def read_and_unpivot(path: str) -> DataFrame:
        table = read_csv_table(spark, path)
        values = table.unpivot([], None, "column_name", "value").withColumn(
            "n", F.lit(1)
        )
        # Add a zero-count placeholder per column so empty tables still appear in the profile.
        placeholders = spark.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(table.columns)), F.lit(None), F.lit(0)
        )
        return values.union(placeholders).withColumn(
            "table_name", F.lit(file_stem(path))
        )

    tables = run_concurrently(
        spark, [lambda path=path: read_and_unpivot(path) for path in paths]
    )
    keys = ["table_name", "column_name"]
    counts = (
        reduce(DataFrame.union, tables)
        .groupBy(*keys, "value")
        .agg(F.sum("n").alias("n"))
    )
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(if(value IS NULL, 0, n)) AS n_filled"),
        F.count("value").alias("n_distinct"),
        F.expr("zeroifnull(sum(n * length(value))) AS n_chars"),
    )


def ingest_clinical_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load four CSV extracts and write the `diagnoses`, `labs` and `medications` fact tables.

    The extracts are `encounters`, `encounter_dx`, `lab_results` and `medication_orders`. Multiline
    parsing is disabled, so files of any size load in parallel and a malformed line is dropped
    without affecting other records. Returns the union of the saved facts with a `kind` column.
    """
    output = resolve_output_folder(spark, output)

    def read_extract(name: str) -> DataFrame:
        path = locate_table(spark, source, name)
        return read_csv_with_header(spark, path, SCHEMAS[name], multi_line=False)

    facts = cleaning.ClinicalFacts(
        cleaning.build_encounter_diagnoses(
            read_extract("encounters"), read_extract("encounter_dx")
        ),
        cleaning.clean_labs(read_extract("lab_results")),
        cleaning.clean_medications(read_extract("medication_orders")),
    )
    tables = facts._asdict().items()
    writes = [partial(save_artifact, df, f"{output}/{name}") for name, df in tables]
    diagnoses, labs, medications = run_concurrently(spark, writes)
    return (
        labs.selectExpr(
            "'lab' AS kind", "patient_id", "ts", "test_name AS concept", "value"
        )
        .union(diagnoses.selectExpr("'diagnosis'", "patient_id", "ts", "code", "NULL"))
        .union(
            medications.selectExpr(
                "'medication'", "patient_id", "ts", "medicine", "NULL"
            )
        )
    )


def import_signal_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import the `train`, `validation` and `test` EEG files into `eeg_windows.parquet`.

    Each input is a CSV file or folder of part files with a header, columns x1 to x178 and y, and
    no ID column. Window IDs are derived from the split and `row_no`, so they are stable across
    reruns. The output folder is the source for the EEG jobs. Returns every row with its `status`;
    label and samples are populated only when the status is 'ok'.
    """
    schema = SCHEMAS["eeg_windows"]
    n_splits = len(SIGNAL_SPLITS)

    def read_split(split_index: int, split: str) -> DataFrame:
        lines = read_numbered_csv(spark, locate_table(spark, source, split), schema[2:])
        window_id = f"row_no * {n_splits} + {split_index} AS window_id"
        return lines.selectExpr(window_id, f"'{split}' AS split", "* EXCEPT (row_no)")

    splits = run_concurrently(
        spark, [partial(read_split, *args) for args in enumerate(SIGNAL_SPLITS)]
    )
    path = f"{resolve_output_folder(spark, output)}/eeg_windows.parquet"
    return pack_signals(
        save_artifact(reduce(DataFrame.union, splits), path)
    ).selectExpr(
        "split",
        f"window_id DIV {n_splits} AS row_no",
        "if(is_complete, if(label IS NULL, 'bad_class', 'ok'), 'missing_samples') AS status",
        "if(status = 'ok', label, NULL) AS label",
        "if(status = 'ok', samples, NULL) AS samples",
    )


def read_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return normalised, deduplicated code and name lists with a source line count per entry."""
    return clean_code_lists(read_table(spark, source, "code_lists"))


def read_signals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    layouts: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """Return valid EEG windows in each array layout; write invalid ones to `rejected_windows`."""
    layout_cols = [
        signal_layout(F.col("samples"), layout).alias(layout) for layout in layouts
    ]
    windows = read_table(spark, source, "eeg_windows")
    save_artifact(
        rejected_signals(windows),
        f"{resolve_output_folder(spark, output)}/rejected_windows",
    )
    return labelled_signals(windows).select("window_id", "split", "label", *layout_cols)


def read_svmlight(
    spark: SparkSession, source: Source, *, index_base: int = 0
) -> DataFrame:
    """Parse each SVMlight line into a status and, if valid, a label and index-value pairs."""
    return parse_svmlight(read_table(spark, source, "svm_lines"), index_base)


def clean_medications(spark: SparkSession, source: Source) -> DataFrame:
    """Return medication orders as typed facts with parsed timestamps and lowercase names."""
    return inputs.read_medications(spark, source)


def clean_labs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return numeric lab facts; write all other rows to `rejected_labs` with a rejection reason."""
    results = read_table(spark, source, "lab_results")
    save_artifact(
        cleaning.get_rejected_labs(results),
        f"{resolve_output_folder(spark, output)}/rejected_labs",
    )
    return cleaning.clean_labs(results)


def encounter_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each coded diagnosis with the patient ID and timestamp of its encounter."""
    return inputs.read_diagnoses(spark, source)


def clean_graph_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Combine registered patients' labs, medications and diagnoses into one typed fact table."""
    tables = (
        "patients",
        "encounters",
        "encounter_dx",
        "lab_results",
        "medication_orders",
    )
    return cleaning.clean_graph_inputs(*inputs.read_tables(spark, source, *tables))


def rollup_icd9(spark: SparkSession, source: Source) -> DataFrame:
    """Add the ICD-9 category to each diagnosis row."""
    return sequences.rollup_icd9(read_table(spark, source, "encounter_dx"))
