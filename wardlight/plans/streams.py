"""Incremental jobs that process new data and return the updated table or model.

Each streaming table in the source is a landing folder of Parquet files. Rerunning a job with the
same output folder reads only the files added since the last run. For a long-running query, start
it from `wardlight.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.clustering import CLUSTERING_SEED, N_CLUSTERS, Centres
from wardlight.operators.criteria import Criteria
from wardlight.operators.logistic import L2_PENALTY
from wardlight.operators.networks import signal_network
from wardlight.operators.scoring import load_network
from wardlight.plans.inputs import read_events_and_mortality, resolve_criteria
from wardlight.sources.artifacts import load_artifact
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.tables import Source, locate_table, read_table
from wardlight.streaming import models, registries, seizures
from wardlight.streaming.arrivals import FILES_PER_BATCH, read_parquet_stream
from wardlight.streaming.deliveries import FeatureStore


def stream_patient_histories(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each patient's event count, encounter count and record length."""
    events = _read_table_stream(spark, source, "clinical_events", files_per_batch)
    mortality = read_table(spark, source, "mortality")
    registries.start_patient_histories_stream(
        events, mortality, output
    ).awaitTermination()
    return registries.history_table(spark, output).read()


def stream_phenotype_labels(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    criteria: Criteria | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the case-control registry from new diagnoses, lab results and medication orders."""
    input_streams = [
        _read_table_stream(spark, source, name, files_per_batch)
        for name in ("encounter_dx", "lab_results", "medication_orders")
    ]
    encounters = read_table(spark, source, "encounters")
    criteria = resolve_criteria(spark, source, criteria)
    registries.start_phenotype_labels_stream(
        *input_streams, encounters, output, criteria
    ).awaitTermination()
    return registries.phenotype_table(spark, output).read()


def upsert_latest_labs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest lab record for each registered patient and test."""
    lab_results = _read_table_stream(spark, source, "lab_results", files_per_batch)
    patients = read_table(spark, source, "patients")
    registries.start_latest_labs_stream(
        lab_results, patients, output
    ).awaitTermination()
    return registries.latest_labs_table(spark, output).read()


def stream_seizure_scores(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    network: str = "mlp",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new EEG windows and append their seizure probabilities to the output table."""
    model = load_network(
        read_table(spark, source, "model_weights"), signal_network(network)
    )
    windows = _read_table_stream(spark, source, "eeg_windows", files_per_batch)
    for query in seizures.start_seizure_score_streams(windows, lambda: model, output):
        query.awaitTermination()
    return seizures.read_seizure_scores(spark, output)


def stream_logistic(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    mu: float = L2_PENALTY,
    tolerance: float = models.BATCH_TOLERANCE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the logistic mortality model from new training lines."""
    lines = _read_table_stream(spark, source, "svm_lines", files_per_batch).filter(
        "split = 'training'"
    )
    models.start_logistic_stream(
        lines, output, mu, tolerance=tolerance
    ).awaitTermination()
    return models.load_latest_weights(spark, output).select("idx", "n_seen", "weight")


def stream_kmeans(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    width: int,
    k: int = N_CLUSTERS,
    start: str = "striped",
    seed: int = CLUSTERING_SEED,
    decay: float = 1.0,
    time_unit: str = "points",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update a k-means model with `k` centres from new `patient_vectors` of dimension `width`.

    `start` sets the initial centres for the first batch: 'striped', 'random' (using `seed`), or
    the path of a saved table of centres in the format this job returns.
    """
    points = _read_table_stream(spark, source, "patient_vectors", files_per_batch)
    if start in ("striped", "random"):
        initial_centres = (
            Centres.random(width, k, seed)
            if start == "random"
            else Centres.striped(width, k)
        )
    else:
        initial_centres = Centres.from_table(
            load_artifact(spark, start, Centres.SCHEMA)
        )
    if initial_centres.positions.shape != (k, width):
        raise ValueError(f"{start} does not hold {k} centres of width {width}")
    models.start_kmeans_stream(
        points, initial_centres, output, decay, time_unit
    ).awaitTermination()
    return models.load_latest_centres(spark, output, initial_centres).to_table(spark)


def refresh_event_features(
    spark: SparkSession, source: Source, output: str, *, delivery: int
) -> DataFrame:
    """Merge a numbered delivery of events and deaths into the stored mortality count features.

    Returns every stored feature before and after the merge, and how it changed.
    """
    store = FeatureStore(spark, output)
    store.apply(delivery, *read_events_and_mortality(spark, source))
    return store.changes(delivery)


def _read_table_stream(
    spark: SparkSession, source: Source, name: str, files_per_batch: int
) -> DataFrame:
    return read_parquet_stream(
        spark, locate_table(spark, source, name), SCHEMAS[name], files_per_batch
    )
