"""End-to-end job tests on a small synthetic clinic dataset with hand-computed expected rows."""

import datetime

import pytest

from tests.helpers import assert_rows, parse_date, write_tables
from wardlight.plans import (
    clusters,
    graphs,
    intake,
    mortality,
    phenotypes,
    profiles,
    visits,
)

# One, two and three days after the Unix epoch. DAY_2 uses a non-zero UTC offset.
DAY_1 = "1970-01-02T00:00:00Z"
DAY_2 = "1970-01-02T19:00:00-05:00"
DAY_3 = "1970-01-04T00:00:00Z"
EPOCH_SECONDS_BY_DAY = {1: 86_400, 2: 172_800, 3: 259_200}


def day_to_timestamp(day: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1 + day)


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    event_date = parse_date("2010-01-01")
    events = [
        (1, "DIAG2"),
        (1, "DIAG2"),
        (1, "DIAG10"),
        (3, "DIAG10"),
        (3, "DIAG1"),
        (3, "diag1"),
    ]
    events += [(2, "DIAG2")] * 3 + [
        (2, "LAB1"),
        (4, "DRUG1"),
        (None, "DIAG1"),
        (1, None),
    ]
    encounters = [
        (11, 1, DAY_2),
        (12, 1, DAY_1),
        (10, 1, "?"),
        (20, 2, DAY_1),
        (30, 3, DAY_1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("clinic"),
        clinical_events=[
            (patient, code, None, event_date, 1.0) for patient, code in events
        ],
        mortality=[
            (2, parse_date("2011-01-01"), 1),
            (2, parse_date("2010-06-01"), 1),
            (4, None, 0),
        ],
        patients=[
            (1, "F", "1950-01-01", None),
            (2, "M", None, ""),
            (5, None, None, None),
        ],
        outcomes=[(1, "train", 0), (2, "test", 1), (5, "train", None)],
        encounters=encounters * 2,
        encounter_dx=[
            (11, "250.00", 2),
            (11, "401.9", 1),
            (11, "250.00", None),
            (12, "250.00", 7),
            (20, "250.01", 1),
            (20, "E849.7", 2),
            (30, "v77.1", 1),
            (99, "401.9", 1),
            (12, None, 1),
        ],
        lab_results=[
            (1, DAY_1, "Glucose", "90"),
            (1, DAY_1, "Glucose", "130"),
            (1, None, "Glucose", "980"),
            (2, DAY_3, "Glucose", ""),
            (6, DAY_1, "Glucose", "80"),
        ],
        medication_orders=[
            (1, DAY_3, "Lantus"),
            (1, DAY_2, "Metformin"),
            (1, DAY_3, "Metformin"),
            (2, None, "Lantus"),
            (None, DAY_1, "Lantus"),
        ],
        code_lists=[
            ("t1_dx", "250.01"),
            ("t2_dx", "250.00"),
            ("related_dx", "V77.1"),
            ("t1_med", "lantus"),
            ("t2_med", " METFORMIN "),
            ("icd9_filter", "250.00"),
            ("lab_filter", "GLUCOSE"),
            ("med_filter", "metformin"),
        ],
    )


def test_top_codes_breaks_ties_in_code_point_order(spark, clinic):
    assert_rows(
        profiles.top_codes(spark, clinic, k=2),
        [
            ("alive", "DIAG", "DIAG10", 2, 1),
            ("alive", "DIAG", "DIAG2", 2, 2),
            ("dead", "DIAG", "DIAG2", 3, 1),
            ("dead", "LAB", "LAB1", 1, 1),
            ("dead", "DRUG", "DRUG1", 1, 1),
        ],
    )


def test_label_events_uses_earliest_death_date_and_drops_ambiguous_outcomes(
    spark, clinic
):
    labelled = mortality.label_events(spark, clinic).select(
        "patient_id", "label", "death_date"
    )
    assert_rows(
        labelled,
        [(1, 0, None)] * 4
        + [(3, 0, None)] * 3
        + [(2, 1, parse_date("2010-06-01"))] * 4,
    )


def test_held_out_features_are_scaled_by_training_maxima(spark, clinic):
    assert_rows(
        mortality.apply_fitted_vocabulary(spark, clinic),
        [(2, 1, 1, 1.5), (3, 0, 0, 1.0)],
    )


def test_graph_inputs_keep_only_registered_patients_and_preserve_raw_text(
    spark, clinic
):
    records = intake.clean_graph_inputs(spark, clinic)
    assert_rows(records.groupBy("patient_id").count(), [(1, 10), (2, 3)])
    assert_rows(
        records.filter("patient_id = 2"),
        [
            (2, "diagnosis", "250.01", EPOCH_SECONDS_BY_DAY[1], None, 1),
            (2, "diagnosis", "E849.7", EPOCH_SECONDS_BY_DAY[1], None, 2),
            (2, "medication", "Lantus", None, None, None),
        ],
    )


def test_concept_vertex_ids_start_after_max_patient_id(spark, clinic):
    concepts = ["Glucose", "Lantus", "Metformin", "250.00", "250.01", "401.9", "E849.7"]
    assert_rows(
        graphs.graph_vertices(spark, clinic).select("vertex_id", "concept"),
        [(1, None), (2, None), (5, None), *enumerate(concepts, 6)],
    )


def test_edges_use_latest_record_and_break_ties_by_lexicographic_max(spark, clinic):
    forward_edges = [
        (1, 6, EPOCH_SECONDS_BY_DAY[1], "90", None),
        (1, 7, EPOCH_SECONDS_BY_DAY[3], None, None),
        (1, 8, EPOCH_SECONDS_BY_DAY[3], None, None),
        (1, 9, EPOCH_SECONDS_BY_DAY[2], None, 2),
        (1, 11, EPOCH_SECONDS_BY_DAY[2], None, 1),
        (2, 7, None, None, None),
        (2, 10, EPOCH_SECONDS_BY_DAY[1], None, 1),
        (2, 12, EPOCH_SECONDS_BY_DAY[1], None, 2),
    ]
    edges = graphs.graph_edges(spark, clinic)
    assert_rows(
        edges.select("src", "dst", "record_time", "lab_value", "seq_num"),
        forward_edges + [(dst, src, *record) for src, dst, *record in forward_edges],
    )


def test_first_exposure_timestamps_respect_utc_offsets(spark, clinic):
    assert_rows(
        phenotypes.first_exposure(spark, clinic),
        [(1, 1, 2, day_to_timestamp(3), day_to_timestamp(2)), (2, 1, 0, None, None)],
    )


def test_patient_universe_includes_all_patients_with_valid_facts(spark, clinic):
    assert_rows(
        phenotypes.patient_universe(spark, clinic),
        [
            (1, True, True, True),
            (2, True, False, True),
            (3, True, False, False),
            (6, False, True, False),
        ],
    )


def test_diagnoses_match_code_sets_exactly_or_by_prefix(spark, clinic):
    type_2 = [(1, 11, "250.00"), (1, 11, "250.00"), (1, 12, "250.00")]
    related = [*type_2, (2, 20, "250.01"), (3, 30, "v77.1")]
    assert_rows(
        phenotypes.match_diagnosis_codes(spark, clinic),
        [("t1_dx", 2, 20, "250.01")]
        + [("t2_dx", *row) for row in type_2]
        + [("related_dx", *row) for row in related],
    )


def test_phenotype_funnel_counts_case_and_control_stages(spark, clinic):
    cases = {"all": 4, "no_t1_dx": 3, "t2_dx": 1, "case_a": 0, "case_b": 0, "case_c": 1}
    controls = {
        "glucose_tested": 2,
        "glucose_normal": 2,
        "control": 1,
        "strict_control": 1,
    }
    stages = cases | controls | {"other": 2}
    assert_rows(phenotypes.phenotype_funnel(spark, clinic), stages.items())


def test_candidate_features_are_filtered_by_allowlists(spark, clinic):
    assert_rows(
        clusters.candidate_features(spark, clinic),
        [
            (1, "diagnosis", "250.00", 3.0),
            (1, "lab", "glucose", 400.0),
            (1, "medication", "metformin", 2.0),
            (6, "lab", "glucose", 80.0),
        ],
    )


def test_feature_indices_are_ordered_by_kind_then_name(spark, clinic):
    assert_rows(
        clusters.assemble_vectors(spark, clinic).select(
            "patient_id", "indices", "feature_values"
        ),
        [
            (1, [0, 2, 5, 6, 7], [3.0, 1.0, 400.0, 1.0, 2.0]),
            (2, [1, 3, 6], [1.0, 1.0, 1.0]),
            (3, [4], [1.0]),
            (6, [5], [80.0]),
        ],
    )


def test_sequence_dimensions_include_empty_visits_and_exclude_unknown_codes(
    spark, clinic
):
    assert_rows(
        visits.sequence_dimensions(spark, clinic),
        [("train", 1, 0, 3, 1, 3, 4, 2), ("test", 1, 1, 1, 0, 1, 1, 1)],
    )


def test_timeline_is_chronological_and_splits_long_visits_across_rows(
    spark, clinic, either_size
):
    assert_rows(
        visits.visit_timeline(spark, clinic, codes_per_row=2).drop("split", "label"),
        [
            (1, 0, 3, 12, day_to_timestamp(1), 0, [0]),
            (1, 1, 3, 11, day_to_timestamp(2), 0, [1, 0]),
            (1, 1, 3, 11, day_to_timestamp(2), 1, [0]),
            (1, 2, 3, 10, None, 0, []),
            (2, 0, 1, 20, day_to_timestamp(1), 0, [0]),
        ],
    )
