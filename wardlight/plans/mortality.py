"""Jobs that build mortality prediction features from raw event and death records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import observation, sampling
from wardlight.operators.features import (
    assemble_vectors,
    fit_count_vocabulary,
    max_scale_features,
)
from wardlight.operators.observation import OBSERVATION_DAYS, PREDICTION_DAYS
from wardlight.operators.sampling import SAMPLING_SEED, TEST_FRACTION
from wardlight.plans.inputs import read_events_and_mortality
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.delimited import (
    range_partition,
    read_export,
    write_delimited,
    write_sorted,
)
from wardlight.sources.svmlight import SPLITS, svmlight_line, write_lines
from wardlight.sources.tables import Source, read_table
from wardlight.support.concurrency import run_concurrently
from wardlight.support.scratch import (
    cached,
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)
from wardlight.support.sizing import fits_broadcast

_EXPORT_COLUMNS = ["patient_id", "event_id", "value", "label", "days_before_index"]
_WINDOW_ORDER = ["patient_id", "event_id", "days_before_index"]


def mortality_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    prediction_days: int = PREDICTION_DAYS,
    window_days: int = OBSERVATION_DAYS,
    test_fraction: float = TEST_FRACTION,
    seed: int = SAMPLING_SEED,
    export_stages: bool = True,
) -> DataFrame:
    """Build a labelled SVMlight `line` of scaled event counts per patient and assign a `split`.

    Writes the lines to `samples`, sorted by patient, and to `training` and `testing` by split.
    `vocabulary` maps feature indices to codes. `export_stages` also writes each intermediate stage
    as sorted text for auditing; this sorts all events, so disable it for routine large runs.
    Each run overwrites all its output folders, so an interrupted job is safe to rerun.
    """
    output = resolve_output_folder(spark, output)
    indexed = index_events(spark, source, prediction_days=prediction_days).select(
        *_EXPORT_COLUMNS
    )
    if export_stages:
        indexed = range_partition(indexed, _WINDOW_ORDER)
    windowed = observation.filter_observation_window(indexed, window_days)

    def build_samples() -> DataFrame:
        counts = materialize(observation.build_event_count_features(windowed))
        return _write_samples(counts, output, test_fraction, seed, export_stages)

    stages = {
        "alive_events": indexed.filter("label = 0"),
        "dead_events": indexed.filter("label = 1"),
        "window_events": windowed,
    }
    exports = [
        partial(
            write_delimited, df.sortWithinPartitions(*_WINDOW_ORDER), f"{output}/{name}"
        )
        for name, df in stages.items()
        if export_stages
    ]
    return run_concurrently(spark, [build_samples, *exports])[0]


def label_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return events for patients with a known outcome, with `label` and a nullable `death_date`."""
    events, mortality = read_events_and_mortality(spark, source)
    return observation.label_events(events.drop("event_description"), mortality)


def index_events(
    spark: SparkSession, source: Source, *, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return events with the patient's outcome label and the days before their index date."""
    events, mortality = read_events_and_mortality(spark, source)
    return observation.index_events(
        events.drop("event_description"), mortality, prediction_days
    )


def export_observation_window(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    window_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Write the in-window events to `window_events` as globally sorted text and read them back."""
    path = f"{resolve_output_folder(spark, output)}/window_events"
    windowed = observation.filter_observation_window(
        index_events(spark, source), window_days
    )
    exported = windowed.select(*_EXPORT_COLUMNS)
    write_sorted(exported, path, _WINDOW_ORDER)
    return read_export(spark, path, exported.schema)


def event_count_features(
    spark: SparkSession,
    source: Source,
    *,
    prediction_days: int = PREDICTION_DAYS,
    window_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Count events per patient and code in the observation window before the index date."""
    indexed = index_events(spark, source, prediction_days=prediction_days)
    return observation.build_event_count_features(
        observation.filter_observation_window(indexed, window_days)
    )


def event_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save each code's feature index and maximum count to `event_vocabulary` and reload it."""
    return store_vocabulary(event_count_features(spark, source), output).select(
        "event_id", "idx", "max_count", "n_patients"
    )


def scaled_event_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Build one labelled sparse vector per patient, dividing each count by its code's maximum."""
    counts = materialize_if_needed(event_count_features(spark, source))
    scaled = max_scale_features(counts, fit_count_vocabulary(counts))
    return assemble_vectors(scaled, ["label", "width"])


def apply_fitted_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Encode and scale held-out patients' counts with a vocabulary fitted on 'train' patients only.

    Held-out data is excluded from the fit to prevent leakage, so scaled values may exceed 1.
    """
    counts = materialize_if_needed(event_count_features(spark, source))
    outcomes = read_table(spark, source, "outcomes")
    train_counts, held_out_counts = sampling.partition_by_study_split(counts, outcomes)
    scaled = max_scale_features(held_out_counts, store_vocabulary(train_counts, output))
    return scaled.select("patient_id", "idx", "label", "value")


def train_test_split(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Split events by patient and write them to `events/split=training` or `events/split=testing`.

    Returns each patient's event count and assigned split.
    """
    events = read_table(spark, source, "clinical_events").filter(
        "patient_id IS NOT NULL"
    )
    split_events = sampling.train_test_split(events, "patient_id", test_fraction, seed)
    saved_events = save_artifact(
        split_events, f"{resolve_output_folder(spark, output)}/events", ["split"]
    )
    counts = saved_events.groupBy("patient_id", "split").agg(
        F.count("*").alias("n_events")
    )
    return counts.select("patient_id", "n_events", "split")


def store_vocabulary(counts: DataFrame, output: str | None) -> DataFrame:
    """Fit feature indices and maximum counts, save them to `event_vocabulary` and reload them."""
    path = f"{resolve_output_folder(counts.sparkSession, output)}/event_vocabulary"
    return save_artifact(fit_count_vocabulary(counts), path)


def _write_samples(
    counts: DataFrame, output: str, test_fraction: float, seed: int, export_stages: bool
) -> DataFrame:
    vocabulary = materialize(fit_count_vocabulary(counts))
    index_mapping = vocabulary.select("idx", "event_id")
    write_vocabulary = partial(
        write_sorted, index_mapping, f"{output}/vocabulary", ["idx"], " "
    )

    def write_splits(scaled: DataFrame) -> DataFrame:
        lines = assemble_vectors(scaled, ["label"]).select(
            "patient_id", "label", svmlight_line().alias("line")
        )
        samples = materialize(
            sampling.train_test_split(lines, "patient_id", test_fraction, seed)
        )
        write_lines(samples.orderBy("patient_id"), f"{output}/samples")
        for split in SPLITS:
            write_lines(samples.filter(F.col("split") == split), f"{output}/{split}")
        return samples

    if not export_stages:
        writes = [
            partial(write_splits, max_scale_features(counts, vocabulary)),
            write_vocabulary,
        ]
        return run_concurrently(counts.sparkSession, writes)[0]
    with cached(_scale_and_sort_features(counts, vocabulary)) as ordered:
        # Materialize the cache with count() so Spark knows the rows are partitioned by patient.
        ordered.count()
        writes = [
            partial(write_splits, ordered),
            partial(_export_features, ordered, output),
        ]
        return run_concurrently(counts.sparkSession, [*writes, write_vocabulary])[0]


def _scale_and_sort_features(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Scale features and sort them by patient and feature index.

    If the vocabulary can be broadcast, repartition before the join to shuffle narrower rows.
    """
    if fits_broadcast(vocabulary):
        scaled = max_scale_features(counts.repartitionByRange("patient_id"), vocabulary)
    else:
        scaled = max_scale_features(counts, vocabulary).repartitionByRange("patient_id")
    features = scaled.select(
        "patient_id", "label", "event_id", "idx", "n_events", "value"
    )
    return features.sortWithinPartitions("patient_id", "idx")


def _export_features(ordered: DataFrame, output: str) -> None:
    # Feature indices are assigned in event_id order, so all three exports reuse the same sort.
    stages = {
        "counted_features": ordered.select("patient_id", "event_id", "n_events"),
        "encoded_features": ordered.select("patient_id", "idx", "n_events"),
        "scaled_features": ordered.select("patient_id", "idx", "value"),
    }
    for name, df in stages.items():
        write_delimited(df, f"{output}/{name}")
