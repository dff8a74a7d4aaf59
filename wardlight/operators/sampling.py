"""Deterministic train/test splits and bagging samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.draws import deterministic_uniform
from wardlight.support.skew import lookup_join

SAMPLING_SEED = 6505
TEST_FRACTION = 0.2
N_MODELS = 5
BAGGING_RATIO = 0.4


def train_test_split(
    samples: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Add a `split` column ('testing' or 'training') based only on the seed and the row's key."""
    _check_fraction("test_fraction", test_fraction)
    is_test = deterministic_uniform(seed, key) < test_fraction
    return samples.withColumn("split", F.when(is_test, "testing").otherwise("training"))


def partition_by_study_split(
    df: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the study's 'train' patients and all others, including those not enrolled."""
    training_patients = outcomes.filter("split = 'train'").selectExpr(
        "subject_id AS patient_id"
    )
    return (
        lookup_join(df, training_patients, "patient_id", "left_semi"),
        lookup_join(df, training_patients, "patient_id", "left_anti"),
    )


def assign_ensemble_members(
    key: str,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    seed: int = SAMPLING_SEED,
) -> Column:
    """Return a row's 1-based model ids, each selected independently with probability `ratio`."""
    _check_fraction("ratio", ratio)
    if n_models < 1:
        raise ValueError("an ensemble needs at least one member")
    model_ids = F.sequence(F.lit(1), F.lit(n_models))
    return F.filter(
        model_ids, lambda model_id: deterministic_uniform(seed, key, model_id) < ratio
    )


def draw_bagging_samples(
    samples: DataFrame,
    key: str,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Return each row once per ensemble member that samples it, with that member's `model_id`."""
    model_ids = assign_ensemble_members(key, n_models, ratio, seed)
    return samples.select(F.explode(model_ids).alias("model_id"), "*")


def _check_fraction(name: str, fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {fraction}")
