"""Jobs that train, apply and evaluate logistic regression mortality models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scores import array_mean, logistic_loss, sigmoid
from wardlight.functions.text import strip_white_space
from wardlight.operators import evaluation, logistic, observation, risk_models, sampling
from wardlight.operators.features import assemble_vectors, max_scale_features
from wardlight.operators.logistic import L2_PENALTY, LogisticModels
from wardlight.operators.sampling import BAGGING_RATIO, N_MODELS, SAMPLING_SEED
from wardlight.plans import mortality
from wardlight.sources.artifacts import load_artifact, save_artifact
from wardlight.sources.delimited import write_reports
from wardlight.sources.svmlight import valid_samples, write_lines
from wardlight.sources.tables import Source, read_table
from wardlight.support.files import exists
from wardlight.support.scratch import materialize, resolve_output_folder
from wardlight.support.sizing import repartition_if_small
from wardlight.support.skew import lookup_join

# Round scores to this many decimals before comparing, so floating-point noise does not break ties.
SCORE_DECIMALS = 9


def events_to_mortality_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    mu: float = L2_PENALTY,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Train a bagged mortality model on raw events and return patient risks with the test ROC AUC.

    Saves `event_vocabulary` (including max counts) alongside `members`, and computes risks with
    the reloaded model. Use `apply_mortality_model` to score other patients with it.
    """
    output = resolve_output_folder(spark, output)
    counts = materialize(mortality.event_count_features(spark, source))
    scaled = max_scale_features(counts, mortality.store_vocabulary(counts, output))
    vectors = assemble_vectors(scaled, ["label"])
    samples = materialize(sampling.train_test_split(vectors, "patient_id", seed=seed))

    train_samples = samples.filter("split = 'training'")
    fit = logistic.train_ensemble(
        train_samples, "patient_id", n_models, ratio, mu, seed
    )
    saved_weights = _save_ensemble_members(spark, fit.models, output)
    # With no training features there are no weights to reload, and every risk is 0.5.
    members = (
        LogisticModels.from_table(saved_weights)
        if len(fit.models.indices)
        else fit.models
    )

    risks = logistic.score_ensemble(samples, members).selectExpr(
        "patient_id", "label", "size(indices) AS n_features", "split", "probability"
    )
    risks = save_artifact(risks, f"{output}/risks")
    test_scores = risks.filter("split = 'testing'").selectExpr(
        "label", "probability AS score"
    )
    return risks.withColumn(
        "test_auc", evaluation.roc_auc(test_scores).select("auc").scalar()
    )


def apply_mortality_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score a new batch of raw events with a saved mortality model and write `risks`.

    Outcomes are unknown, so each patient's observation window ends at their last event. Nothing is
    refitted. `model` is an output folder of `events_to_mortality_risk`, or a table of `event_id`,
    `max_count` and `weights`. It defaults to the source's `mortality_model` table.
    """
    if model is not None and exists(spark, f"{model}/event_vocabulary"):
        vocabulary_schema = "event_id string, idx int, max_count bigint"
        code_weights = risk_models.build_code_weights(
            load_artifact(spark, f"{model}/event_vocabulary", vocabulary_schema),
            load_artifact(spark, f"{model}/members", LogisticModels.SCHEMA),
        )
    else:
        model_source = source if model is None else {"mortality_model": model}
        code_weights = read_table(spark, model_source, "mortality_model")
    indexed = observation.index_new_events(read_table(spark, source, "clinical_events"))
    counts = observation.build_event_count_features(
        observation.filter_observation_window(indexed), "index_date"
    )
    risks = risk_models.score_counts(counts, code_weights)
    return save_artifact(risks, f"{resolve_output_folder(spark, output)}/risks")


def cross_validate_mortality_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n_folds: int = 5,
    mu: float = L2_PENALTY,
) -> DataFrame:
    """Cross-validate the mortality model, refitting the whole pipeline for each fold.

    Saves each patient's out-of-fold score to `risks`. The `fold_auc` report lists the ROC AUC of
    each fold (null if a class is missing) and the mean across folds.
    """
    output = resolve_output_folder(spark, output)
    counts = materialize(mortality.event_count_features(spark, source))
    risks = save_artifact(
        risk_models.cross_validate(counts, n_folds, mu), f"{output}/risks"
    )
    fold_aucs = evaluation.roc_auc(
        risks.withColumnRenamed("probability", "score"), ["fold"]
    )
    fold_aucs = materialize(fold_aucs.selectExpr("fold", "auc AS fold_auc"))
    report = fold_aucs.withColumn(
        "mean_auc", fold_aucs.agg(F.avg("fold_auc")).scalar()
    ).orderBy("fold")
    write_reports(spark, {"fold_auc": report}, output)
    return lookup_join(risks, fold_aucs, "fold").select(*risks.columns, "fold_auc")


def bagging_samples(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Sample the non-blank training lines for each ensemble member.

    Writes the samples to `draws` as tab-separated model ID and line.
    """
    lines = read_table(spark, source, "svm_lines").filter("split = 'training'")
    lines = lines.select("line_id", strip_white_space("line").alias("line")).filter(
        "line != ''"
    )
    samples = sampling.draw_bagging_samples(lines, "line_id", n_models, ratio, seed)
    single_line = F.regexp_replace("line", r"[\r\n]", " ")
    keyed_lines = samples.select(
        F.concat_ws("\t", "model_id", single_line).alias("line")
    )
    write_lines(keyed_lines, f"{resolve_output_folder(spark, output)}/draws")
    return samples


def train_logistic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mu: float = L2_PENALTY,
) -> DataFrame:
    """Fit one regularised logistic model on the training split, save it and return its weights."""
    fit = logistic.train_logistic(_read_samples(spark, source, "training"), [mu])
    return _save_ensemble_members(spark, fit.models, output).drop("model_id")


def train_ensemble(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    mu: float = L2_PENALTY,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Fit a bagged ensemble on the training split, save its `members` and return their weights.

    All members are saved in a single write, so reruns cannot create duplicates. Pass the output
    folder to scoring jobs as `model`.
    """
    samples = _read_samples(spark, source, "training")
    fit = logistic.train_ensemble(samples, "line_id", n_models, ratio, mu, seed)
    return _save_ensemble_members(spark, fit.models, output)


def tune_logistic_penalty(
    spark: SparkSession,
    source: Source,
    *,
    penalties: Sequence[float] = (0.0001, 0.001, 0.01, 0.1),
) -> DataFrame:
    """Compare L2 penalties by training objective, test loss and test ROC AUC.

    The best trial has the highest AUC, with ties broken by the stronger penalty.
    """
    fit = logistic.train_logistic(
        _read_samples(spark, source, "training"), penalties, tolerance=1e-9
    )
    test_samples = _read_samples(spark, source, "testing").withColumn(
        "margins", fit.models.margins()
    )
    scored = materialize(
        test_samples.selectExpr("label", "posexplode(margins) AS (place, score)")
    )
    losses = scored.groupBy("place").agg(
        F.avg(logistic_loss(F.col("score"), F.col("label"))).alias("test_loss")
    )
    trial_idx = F.col("id").cast("int")
    trials = spark.range(0, len(penalties), numPartitions=1).select(
        trial_idx.alias("place"),
        F.get(F.lit([float(mu) for mu in penalties]), trial_idx).alias("mu"),
        F.get(F.lit(fit.objectives.tolist()), trial_idx).alias("objective"),
    )
    test_metrics = losses.join(evaluation.roc_auc(scored, ["place"]), "place")
    return trials.join(test_metrics, "place", "left").selectExpr(
        "place + 1 AS trial",
        "mu",
        "objective",
        "test_loss",
        "auc AS test_auc",
        "row_number() OVER (ORDER BY auc DESC, mu DESC, place) = 1 AS is_best",
    )


def score_logistic(
    spark: SparkSession, source: Source, *, model: str | None = None, model_id: int = 1
) -> DataFrame:
    """Score every sample with one logistic model, from `model_weights` or a trained `model`."""
    members = _load_ensemble_members(spark, source, model)
    scored = logistic.score_logistic(_read_samples(spark, source), members, model_id)
    return scored.select("line_id", "label", "probability", "prediction")


def score_ensemble(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Score every sample by averaging the ensemble members' probabilities."""
    scored = logistic.score_ensemble(
        _read_samples(spark, source), _load_ensemble_members(spark, source, model)
    )
    return scored.select("line_id", "label", "probability", "prediction")


def evaluate_ensemble(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute an ensemble's exact ROC curve on the test split; save `roc_curve` and `roc_auc`."""
    output = resolve_output_folder(spark, output)
    members = _load_ensemble_members(spark, source, model)
    scored = logistic.score_ensemble(_read_samples(spark, source, "testing"), members)
    scores = scored.select(
        "label", F.round("probability", SCORE_DECIMALS).alias("score")
    )
    curve = save_artifact(evaluation.roc_curve(scores), f"{output}/roc_curve")
    auc = save_artifact(curve.agg(F.sum("area").alias("auc")), f"{output}/roc_auc")
    return curve.drop("area").withColumn("auc", auc.scalar())


def ensemble_auc_by_size(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Measure the gain from bagging as the ensemble grows.

    For each split and each k, returns the ROC AUC of the k-th member and of the ensemble of the
    first k members.
    """
    members = _load_ensemble_members(spark, source, model)
    probabilities = F.transform("margins", sigmoid)
    member_scores = (
        _read_samples(spark, source)
        .withColumn("margins", members.margins())
        .select(
            "split",
            "label",
            "margins",
            F.posexplode(probabilities).alias("place", "member"),
        )
    )
    cumulative_mean = array_mean(F.slice(probabilities, 1, F.col("place") + 1))
    scores = member_scores.select(
        "split",
        "label",
        F.get(F.lit(members.model_ids.tolist()), F.col("place")).alias("model_no"),
        F.round("member", SCORE_DECIMALS).alias("member"),
        F.round(cumulative_mean, SCORE_DECIMALS).alias("ensemble"),
    ).unpivot(["split", "label", "model_no"], ["member", "ensemble"], "scorer", "score")
    aucs = evaluation.roc_auc(scores, ["split", "model_no", "scorer"])
    return aucs.groupBy("split", "model_no", "n_positive", "n_negative").agg(
        F.expr("max(auc) FILTER (WHERE scorer = 'member') AS member_auc"),
        F.expr("max(auc) FILTER (WHERE scorer = 'ensemble') AS ensemble_auc"),
    )


def approx_roc_curve(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Approximate an ensemble's ROC curve (101 points) and AUC over all samples in one pass."""
    scored = score_ensemble(spark, source, model=model)
    return evaluation.roc_summary(scored.selectExpr("label", "probability AS score"))


def _read_samples(
    spark: SparkSession, source: Source, split: str | None = None
) -> DataFrame:
    lines = read_table(spark, source, "svm_lines")
    lines = lines if split is None else lines.filter(F.col("split") == split)
    return valid_samples(repartition_if_small(lines, "line_id"))


def _load_ensemble_members(
    spark: SparkSession, source: Source, model: str | None
) -> LogisticModels:
    """Load members from a training job's output folder, or `model_weights` if none is given."""
    if model is not None:
        trained_weights = load_artifact(
            spark, f"{model}/members", LogisticModels.SCHEMA
        )
        return LogisticModels.from_table(trained_weights)
    source_weights = read_table(spark, source, "model_weights").filter(
        "model = 'logistic' AND layer = 'output' AND unit = 0"
    )
    # Append a zero weight so posexplode keeps members with no weights. Scores are unaffected.
    return LogisticModels.from_table(
        source_weights.selectExpr(
            "model_no AS model_id",
            "posexplode(array_append(weights, 0D)) AS (idx, weight)",
        )
    )


def _save_ensemble_members(
    spark: SparkSession, models: LogisticModels, output: str | None
) -> DataFrame:
    path = f"{resolve_output_folder(spark, output)}/members"
    return save_artifact(models.to_table(spark).coalesce(1), path)
