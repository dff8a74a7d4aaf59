"""Test neural network scoring (against loop-based references), gradients and training quality."""

import csv
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
    read_text_lines,
)
from wardlight.operators import long_histories, scoring
from wardlight.plans import visits, visits_sql
from wardlight.sources.tables import read_table

REFERENCE_FORWARD_PASSES = {
    "mlp": brute_force.mlp_outputs,
    "cnn": brute_force.cnn_outputs,
    "gru": brute_force.gru_outputs,
}


def read_report(report_dir) -> list[dict]:
    return list(csv.DictReader(read_text_lines(report_dir)))


def test_score_signals_accepts_any_callable(spark):
    signals = frame(
        spark, "window_id int, samples array<float>", [(1, [3.0, 1.0]), (2, [2.0, 2.0])]
    )
    scored = scoring.score_signals(signals, lambda: lambda samples: samples[:, ::-1])
    assert_rows(scored.drop("probabilities"), [(1, [1.0, 3.0], 1), (2, [2.0, 2.0], 0)])


def test_visit_model_ranks_held_out_patients(
    spark, larger_tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(long_histories, "SEGMENT_VISITS", 60)
        predictions = visits.train_visit_risk_model(
            spark, larger_tables, str(tmp_path), max_passes=8
        )
    histories = collect_sorted_rows(run_sql(larger_tables, visits_sql.VISIT_SEQUENCES))
    expected = [
        (patient, label, len(sequence))
        for patient, split, label, sequence in histories
        if split == "test"
    ]
    assert_rows(predictions.drop("probability"), expected)
    labelled_pdf = predictions.dropna().toPandas()
    assert brute_force.roc_auc(labelled_pdf.label, labelled_pdf.probability) >= 0.75
    assert len(read_report(tmp_path / "validation_confusion")) == 4

    source = {
        name: f"{larger_tables}/{name}.parquet"
        for name in ("outcomes", "encounters", "encounter_dx")
    }
    source["model_weights"] = str(tmp_path / "model_weights.parquet")
    rescored_df = visits.score_visit_sequences(spark, source).join(
        predictions, "patient_id", "left_semi"
    )
    assert_rows(rescored_df, collect_sorted_rows(predictions.drop("label")))
