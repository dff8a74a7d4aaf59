"""Scoring and cross-validation for mortality ensembles over raw event counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.scores import array_mean, sigmoid
from wardlight.operators import logistic
from wardlight.operators.features import (
    assemble_vectors,
    build_vocabulary,
    encode_features,
)
from wardlight.support.scratch import materialize
from wardlight.support.skew import lookup_join

# Scale weighted sums down by this factor so that very large weights cannot overflow into a NaN.
_SUM_SCALE = 2.0**128
# Held-out counts can far exceed the fitted maxima, which magnifies any error in the weights.
_FOLD_TOLERANCE = 1e-12


def build_code_weights(vocabulary: DataFrame, member_weights: DataFrame) -> DataFrame:
    """Join a fitted vocabulary and ensemble weights into `event_id`, `max_count` and `weights`."""
    model_ids = sorted(
        row.model_id for row in member_weights.select("model_id").distinct().collect()
    )
    weights = [
        F.expr(f"sum(if(model_id = {model_id}, weight, 0D))") for model_id in model_ids
    ]
    by_code = vocabulary.join(member_weights, "idx", "left").groupBy(
        "event_id", "max_count"
    )
    return by_code.agg(F.array(*weights).cast("array<double>").alias("weights"))


def score_counts(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return `n_features`, `n_unknown` and the ensemble's mean `probability` for each patient.

    Codes missing from the model do not affect the score. The model is applied with a join, so it
    can be of any size. Raises `ValueError` if the model is empty or malformed.
    """
    scaled_count = F.col("n_events") / F.col("max_count") / _SUM_SCALE
    weighted_sums = [
        F.zeroifnull(F.sum(F.get("weights", i) * scaled_count))
        for i in range(_get_ensemble_size(model))
    ]
    by_patient = lookup_join(counts, model, "event_id", "left").groupBy(
        "patient_id", "index_date"
    )
    return by_patient.agg(
        F.count("max_count").cast("int").alias("n_features"),
        F.count_if(F.isnull("max_count")).cast("int").alias("n_unknown"),
        array_mean(
            F.array(*[sigmoid(total * _SUM_SCALE) for total in weighted_sums])
        ).alias("probability"),
    )


def cross_validate(counts: DataFrame, n_folds: int, mu: float) -> DataFrame:
    """Return each patient's `fold`, `label`, `n_features` and out-of-fold `probability`.

    Folds are assigned by patient id modulo `n_folds`. Each fold's model learns its codes, maximum
    counts and weights from the other folds only. All models share each pass over the samples.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    counts_with_fold = counts.withColumn(
        "fold", F.pmod("patient_id", F.lit(n_folds)).cast("int")
    )
    maxima = F.array(
        *[F.expr(f"max(if(fold != {fold}, n_events, NULL))") for fold in range(n_folds)]
    )
    statistics = [maxima.alias("maxima"), F.count("*").alias("n_patients")]
    vocabulary = materialize(
        build_vocabulary(counts_with_fold, ["event_id"], statistics)
    )
    scaled_features = (
        encode_features(counts_with_fold, vocabulary, ["event_id"])
        .select("*", F.posexplode("maxima").alias("fit", "max_count"))
        .withColumn("idx", F.expr("if(max_count IS NULL, NULL, idx)"))
        .withColumn("value", F.col("n_events") / F.col("max_count"))
    )
    samples = materialize(assemble_vectors(scaled_features, ["fold", "label", "fit"]))
    training_samples = samples.filter("fold != fit")
    model_ids = F.array(F.col("fit") + 1)
    fit_result = logistic.train_models(
        training_samples, model_ids, [mu] * n_folds, _FOLD_TOLERANCE
    )
    return samples.filter("fold = fit").select(
        "patient_id",
        "fold",
        "label",
        F.size("indices").alias("n_features"),
        sigmoid(F.get(fit_result.models.margins(), "fit")).alias("probability"),
    )


def _get_ensemble_size(model: DataFrame) -> int:
    valid_row_condition = """event_id IS NOT NULL AND max_count >= 1 AND size(weights) >= 1
        AND forall(weights, weight -> abs(weight) < double('infinity'))"""
    n_members, is_valid = model.selectExpr(
        "max(size(weights))",
        f"bool_and(({valid_row_condition}) IS TRUE) AND min(size(weights)) = max(size(weights))"
        " AND count(DISTINCT event_id) = count(*)",
    ).first()
    if not is_valid:
        raise ValueError(
            "the mortality model is missing or misshapen: it needs distinct codes, each with a"
            " positive max_count and one finite weight per member"
        )
    return n_members
