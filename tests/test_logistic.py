"""Test logistic regression against a Newton's method reference, and the jobs built on it."""

import numpy as np
import pytest

from tests.brute_force import (
    fit_logistic_weights,
    to_dense_samples,
    logistic_objective,
    roc_auc,
    sigmoid,
)
from tests.helpers import (
    assert_rows,
    parse_date,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)
from wardlight.operators import logistic
from wardlight.operators.descent import minimise
from wardlight.plans import intake_sql, mortality_sql, risk
from wardlight.sources import svmlight
from wardlight.support.batches import SparseRows

SAMPLES_SCHEMA = "label int, indices array<int>, feature_values array<double>"


def load_valid_samples(source_dir: str, split: str) -> dict[int, tuple]:
    """Return the valid samples in a split, keyed by line ID."""
    rows = collect_sorted_rows(run_sql(source_dir, intake_sql.PARSED_SPARSE_LINES))
    return {row[0]: row[3:] for row in rows if row[1:3] == (split, "ok")}


def get_feature_indices(samples: dict[int, tuple]) -> list[int]:
    return sorted({idx for _, indices, _ in samples.values() for idx in indices})


def assert_near_minimum(samples, indices, weights, mu=0.001):
    matrix, labels = to_dense_samples(samples, indices)
    min_loss = logistic_objective(
        matrix, labels, fit_logistic_weights(matrix, labels, mu), mu
    )
    assert logistic_objective(matrix, labels, np.array(weights), mu) <= min_loss * (
        1 + 1.1e-5
    )
    assert not np.array(weights)[~matrix.any(axis=0)].any()


@pytest.mark.parametrize(
    "samples",
    [
        [(1, [3], [1.0])],
        [(0, [0, 5], [1.0, 0.5]), (0, [0], [1.0]), (0, [], [])],
        [(1, [0, 1], [1000.0, 0.01]), (0, [0, 1], [900.0, -0.01]), (0, [0], [-3.0])],
    ],
    ids=["one sample", "one class", "badly scaled"],
)
def test_training_converges_on_degenerate_samples(spark, samples):
    models = logistic.train_logistic(frame(spark, SAMPLES_SCHEMA, samples)).models
    assert_near_minimum(samples, models.indices, models.weights[:, 0])


def make_badly_scaled_samples(
    seed: int, outlier_value: float, outlier_fraction: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate sparse samples with a fraction of outliers, or five mixed-sign ones if it is 0."""
    rng = np.random.default_rng(seed)
    matrix = rng.random((600, 200)) * (rng.random((600, 200)) < 0.1)
    labels = matrix @ rng.normal(size=200) + rng.normal(size=600) > 0
    if outlier_fraction:
        matrix[(matrix > 0) & (rng.random(matrix.shape) < outlier_fraction)] = (
            outlier_value
        )
    else:
        matrix[[0, 0, 1, 1, 2], [0, 1, 2, 3, 4]] = outlier_value * np.array(
            [1, -1, 1, 1, -1]
        )
    return matrix, labels


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(
    "huge, share", [(1e3, 0), (1e4, 0), (1e9, 0), (1e3, 0.02), (1e4, 0.02)]
)
def test_optimizer_converges_with_extreme_outliers(huge, share, seed):
    matrix, labels = make_badly_scaled_samples(seed, huge, share)
    rows = SparseRows(600, *matrix.nonzero(), matrix[matrix != 0])
    stiff_features = logistic.FeatureStats(
        np.arange(200), None, np.abs(matrix).max(axis=0)
    ).stiff()
    optimizer = minimise(np.zeros(200), np.zeros(200), 0.001, stiff_features, 1e-5)
    aggregates = None
    with pytest.raises(StopIteration) as exc_info:
        for _ in range(150):
            aggregates = logistic.compute_loss_aggregates(
                rows, labels, optimizer.send(aggregates), stiff_features
            )
    min_loss = logistic_objective(
        matrix, labels, fit_logistic_weights(matrix, labels, 0.001), 0.001
    )
    assert logistic_objective(
        matrix, labels, exc_info.value.value.point, 0.001
    ) <= min_loss * (1 + 1e-5)


def test_training_job_fits_unscaled_lab_values(spark, tmp_path):
    matrix, labels = make_badly_scaled_samples(1, 1e4, 0.02)
    samples = [
        (int(y), x.nonzero()[0].tolist(), x[x > 0].tolist())
        for x, y in zip(matrix, labels)
    ]
    lines = [" ".join([str(y), *map("{}:{}".format, *pairs)]) for y, *pairs in samples]
    (tmp_path / "training").write_text("\n".join(lines))
    source = {"svm_lines": str(tmp_path)}
    assert_near_minimum(
        samples, *zip(*collect_sorted_rows(risk.train_logistic(spark, source)))
    )
    with settings(spark, {logistic.MAX_PASSES.setting: "2"}):
        with pytest.raises(ArithmeticError, match="maxLogisticPasses"):
            risk.train_logistic(spark, source)


def test_bagging_ignores_order_and_partitioning_and_samples_duplicates_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(svmlight, "COPIES_PER_TASK", 70)
    lines = [f"{n % 2} {n % 7}:0.{n} 9:1" for n in range(200)] + ["1 3:0.5"] * 200

    def sample_and_train(name: str, input_lines: list[str], max_partition_bytes: str):
        (tmp_path / name).mkdir()
        (tmp_path / name / "training").write_text("\n".join(input_lines))
        source = {"svm_lines": str(tmp_path / name)}
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            return collect_sorted_rows(
                risk.bagging_samples(spark, source)
            ), risk.train_ensemble(spark, source)

    samples, weights = sample_and_train("forward", lines, "128m")
    other_samples, other_weights = sample_and_train("backward", lines[::-1], "1k")
    assert samples == other_samples and len(set(samples)) == len(samples)
    assert_rows(weights, collect_sorted_rows(other_weights))
    for model_id in range(1, 6):
        assert 52 <= sum(row[::2] == (model_id, "1 3:0.5") for row in samples) <= 108


def test_extreme_and_empty_samples_are_scored(spark, tmp_path):
    source = write_tables(
        tmp_path,
        svm_lines=[
            (1, "testing", "1"),
            (2, "testing", "1 0:1e300"),
            (3, "testing", "1 0:-1e6 9:5"),
        ],
        model_weights=[
            ("logistic", 1, "output", 0, None, 0.0, [2.0]),
            ("logistic", 2, "output", 0, None, 0.0, []),
        ],
    )
    assert_rows(
        risk.score_logistic(spark, source),
        [(1, 1, 0.5, 0), (2, 1, 1.0, 1), (3, 1, 0.0, 0)],
    )
    assert_rows(
        risk.score_ensemble(spark, source),
        [(1, 1, 0.5, 0), (2, 1, 0.75, 1), (3, 1, 0.25, 0)],
    )
    single_class_roc = risk.evaluate_ensemble(spark, source).select("fpr", "tpr", "auc")
    assert_rows(single_class_roc, [(None, tp / 3, None) for tp in (1, 2, 3)])


def test_ensemble_scoring_fails_without_models(spark, tmp_path):
    source = write_tables(tmp_path)
    with pytest.raises(ValueError, match="no logistic model"):
        risk.score_ensemble(spark, source)
    with pytest.raises(FileNotFoundError):
        risk.evaluate_ensemble(spark, source, model=str(tmp_path / "nowhere"))


def test_model_trained_on_raw_events_predicts_held_out_mortality(
    spark, larger_tables, tmp_path
):
    predictions = risk.events_to_mortality_risk(spark, larger_tables, str(tmp_path))
    samples = collect_sorted_rows(
        run_sql(larger_tables, mortality_sql.MORTALITY_SAMPLES)
    )
    expected = [
        (patient, label, line.count(":"), split)
        for patient, label, line, split in samples
    ]
    assert_rows(predictions.drop("probability", "test_auc"), expected)

    test_pdf = predictions.where("split = 'testing'").toPandas()
    auc = roc_auc(test_pdf.label, test_pdf.probability)
    assert auc > 0.7 and np.allclose(test_pdf.test_auc, auc)
    rescored_df = risk.apply_mortality_model(spark, larger_tables, model=str(tmp_path))
    # Inference data has no outcomes, so observation windows match only for living patients.
    alive_df = predictions.where("label = 0").select("patient_id", "probability")
    rescored_alive_df = rescored_df.join(alive_df, "patient_id", "left_semi")
    assert_rows(
        rescored_alive_df.select(alive_df.columns), collect_sorted_rows(alive_df)
    )


def test_apply_model_handles_extreme_logits_and_rejects_malformed_models(
    spark, tmp_path
):
    event_date = parse_date("2020-01-01")
    events = [
        (p, code, None, event_date, 1.0)
        for p, code in zip([1, 1, 1, 1, 2, 3], "AABBAC")
    ]
    model = [("A", 1, [1e308, 0.0]), ("B", 1, [-1e308, 0.0])]
    source = write_tables(tmp_path, clinical_events=events, mortality_model=model)
    for _ in range(2):
        predictions = risk.apply_mortality_model(spark, source, str(tmp_path / "out"))
    assert_rows(
        predictions,
        [
            (1, event_date, 2, 0, 0.5),
            (2, event_date, 1, 0, 0.75),
            (3, event_date, 0, 1, 0.5),
        ],
    )
    for rows in (
        [],
        [*model, ("C", 1, [1.0])],
        [("A", 0, [1.0])],
        [("A", 1, [None])],
        model * 2,
    ):
        model_path = f"{write_tables(tmp_path / 'bad', mortality_model=rows)}/mortality_model.parquet"
        with pytest.raises(ValueError, match="missing or misshapen"):
            risk.apply_mortality_model(spark, source, model=model_path)
