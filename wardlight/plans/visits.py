"""Dataset, training and scoring jobs for a recurrent mortality model over visit histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import icd9_category
from wardlight.operators import evaluation, long_histories, scoring, sequences, training
from wardlight.operators.sequences import BATCH_SIZE, CategoryRule
from wardlight.plans.inputs import read_tables
from wardlight.sources.artifacts import load_artifact, save_artifact
from wardlight.sources.delimited import write_predictions, write_reports
from wardlight.sources.tables import Source, read_table
from wardlight.support.concurrency import run_concurrently
from wardlight.support.scratch import (
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)

OUTCOME_NAMES = ("Alive", "Dead")


def build_sequence_datasets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rule: CategoryRule = icd9_category,
) -> DataFrame:
    """Build a labelled, chronological visit sequence for each enrolled patient.

    Visits are encoded as diagnosis category indices. The mapping is fitted on the 'train' split
    only and saved as `code_map`. The histories are saved as `sequences`, partitioned by split,
    then read back and returned.
    """
    output = resolve_output_folder(spark, output)
    visits, categories = _load_study_tables(spark, source, rule)
    code_map = save_artifact(
        sequences.fit_code_map(visits, categories), f"{output}/code_map"
    )
    histories = sequences.build_visit_sequences(
        sequences.encode_visits(visits, categories, code_map)
    )
    return save_artifact(histories, f"{output}/sequences", ["split"])


def visit_timeline(
    spark: SparkSession, source: Source, *, codes_per_row: int = sequences.CODES_PER_ROW
) -> DataFrame:
    """Return one numbered row per visit, for histories too long to fit in a single row.

    Visits with more than `codes_per_row` codes are split across rows, indexed by `part`.
    """
    visits, categories = _load_study_tables(spark, source)
    code_map = materialize_if_needed(sequences.fit_code_map(visits, categories))
    timeline = sequences.build_visit_timeline(visits)
    parts = sequences.encode_visits_in_parts(
        timeline, categories, code_map, codes_per_row
    )
    visit_cols = ["visit_no", "n_visits", "encounter_id", "ts"]
    return parts.select("patient_id", "split", "label", *visit_cols, "part", "codes")


def build_diagnosis_code_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each diagnosis category in the training split to the index used to encode visits."""
    return sequences.fit_code_map(*_load_study_tables(spark, source))


def sequence_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the feature count, sequence lengths and class balance per split, for model sizing."""
    visits, categories = _load_study_tables(spark, source)
    code_map = sequences.fit_code_map(visits, categories)
    return sequences.compute_sequence_dimensions(visits, categories, code_map)


def encode_multi_hot_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each history as a multi-hot matrix with a row per visit and a column per category."""
    histories, code_map = _build_distinct_visit_sequences(spark, source)
    return sequences.multi_hot_encode_visits(histories, code_map.count())


def pad_sequence_batches(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group histories into padded mini-batches, longest first, with one batch per test patient."""
    histories = materialize(_build_distinct_visit_sequences(spark, source)[0])
    return sequences.pad_sequence_batches(histories, batch_size)


def score_visit_sequences(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score every enrolled patient with the saved recurrent model and write `predictions`."""
    model, code_map = scoring.load_visit_model(
        read_table(spark, source, "model_weights")
    )
    encoded = sequences.encode_visits(
        *_load_study_tables(spark, source), code_map, distinct=True
    )
    risks = materialize(long_histories.score_visits(encoded, model))
    write_predictions(risks, f"{resolve_output_folder(spark, output)}/predictions")
    return risks


def train_visit_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    datasets: str | None = None,
    max_passes: int = 30,
    batch_size: int = training.BATCH_SIZE,
    learning_rate: float = training.LEARNING_RATE,
    patience: int | None = None,
    n_shards: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Train the recurrent mortality model and score the test patients with its best checkpoint.

    `datasets` is an output folder of `build_sequence_datasets`; if omitted, that job runs first.
    Writes `history`, `model_weights.parquet` (including the code map), `validation_confusion` and
    the test patients' `predictions`. All scores come from the reloaded model. If there are no
    usable training patients, `is_trained` is false in the model and both reports.

    Every epoch is run and evaluated, stopping early only if validation accuracy does not improve
    for `patience` consecutive epochs. `n_shards` is the number of parallel training tasks and
    defaults to one per 25,000 patients, with a minimum of 8.
    """
    output = resolve_output_folder(spark, output)
    if datasets is None:
        build_sequence_datasets(spark, source, datasets := f"{output}/datasets")
    code_map = load_artifact(spark, f"{datasets}/code_map", "category string, idx int")
    histories = load_artifact(
        spark,
        f"{datasets}/sequences",
        "patient_id bigint, label int, visits array<array<int>>, split string",
    )

    schedule = training.Schedule(
        max_passes, batch_size, learning_rate, patience, n_shards, seed
    )
    fit = training.train_visit_classifier(histories, code_map.count(), schedule)
    code_map_rows = code_map.selectExpr(
        "'lstm'", str(fit.epoch), "'codes'", "idx", "category", "0D", "array()"
    )
    weights = fit.marked(
        fit.best.to_table(spark, fit.epoch).union(code_map_rows)
    ).coalesce(1)
    model, _ = scoring.load_visit_model(
        save_artifact(weights, f"{output}/model_weights.parquet")
    )

    holdout = histories.filter("split IN ('validation', 'test')")
    scores = long_histories.score_histories(holdout, model)
    scored = materialize(holdout.drop("visits").join(scores, "patient_id"))
    validation = scored.filter("split = 'validation'").withColumn(
        "prediction", F.expr("int(probability > 0.5D)")
    )
    risks = scored.filter("split = 'test'").drop("split")
    confusion = evaluation.confusion_matrix(validation, OUTCOME_NAMES)
    reports = {
        "history": fit.marked(fit.history_table(spark)),
        "validation_confusion": fit.marked(confusion),
    }
    run_concurrently(
        spark,
        [
            lambda: write_predictions(risks, f"{output}/predictions"),
            lambda: write_reports(spark, reports, output),
        ],
    )
    return risks


def _load_study_tables(
    spark: SparkSession, source: Source, rule: CategoryRule = icd9_category
) -> tuple[DataFrame, DataFrame]:
    """Load the enrolled patients' visits and the category of each diagnosis."""
    visits = sequences.get_study_visits(
        *read_tables(spark, source, "outcomes", "encounters")
    )
    categories = sequences.get_visit_categories(
        read_table(spark, source, "encounter_dx"), rule
    )
    return materialize_if_needed(visits), categories


def _build_distinct_visit_sequences(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    visits, categories = _load_study_tables(spark, source)
    code_map = materialize(sequences.fit_code_map(visits, categories))
    encoded = sequences.encode_visits(visits, categories, code_map, distinct=True)
    return sequences.build_visit_sequences(encoded), code_map
