"""Test cohort profiles and mortality features on an event history small enough to check by hand."""

import math

import numpy as np
import pytest

from tests.helpers import (
    assert_rows,
    parse_date,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
    read_text_lines,
    write_tables,
)
from wardlight.operators import observation, sampling
from wardlight.plans import mortality, profiles

EVENTS = [
    (1, "DIAG1", None, parse_date("2010-01-01"), 1.0),
    (1, "DIAG1", None, parse_date("2010-01-11"), 1.0),
    (1, "LAB1", None, parse_date("2010-01-21"), None),
    (2, "LAB2", None, parse_date("2004-07-10"), 3.0),
    (2, "LAB1", None, parse_date("2004-07-11"), 7.5),
    (2, "DIAG1", None, parse_date("2010-01-01"), 1.0),
    (2, "DRUG1", None, parse_date("2010-01-02"), 1.0),
    (3, "DRUG1", None, parse_date("2011-05-05"), 1.0),
]
DEATHS = [(2, parse_date("2010-01-31"), 1), (None, parse_date("2010-01-31"), 1)]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "tables", clinical_events=EVENTS, mortality=DEATHS)


def test_cohort_profile_exports_summaries_and_registers_views(spark, source, tmp_path):
    profiles.cohort_profile_report(spark, source, str(tmp_path))
    expected_exports = {
        "event_count_alive": "2.0,1,3",
        "event_count_dead": "4.0,4,4",
        "encounter_count_alive": "2.0,2.0,1,3",
        "encounter_count_dead": "4.0,4.0,4,4",
        "record_length_alive": "10.0,10.0,0,20",
        "record_length_dead": "2002.0,2002.0,2002,2002",
    }
    for name, line in expected_exports.items():
        assert read_text_lines(tmp_path / name) == [line]
    assert_rows(spark.sql("SELECT DISTINCT patient_id FROM alive_events"), [(1,), (3,)])
    assert spark.table("events").count() == len(EVENTS)


def test_republishing_replaces_tables_and_preserves_data_files(spark, source, tmp_path):
    profiles.cohort_event_views(spark, source, database="clinic")
    assert_rows(
        spark.table("clinic.dead_events"),
        collect_sorted_rows(spark.table("dead_events")),
    )

    (tmp_path / "clinical_events.csv").write_text(
        '7,LAB1,"open,2010-01-02,3.5\n,LAB1,,,\n'
    )
    (tmp_path / "mortality.csv").write_text(",2011-03-04,1\n")
    profiles.cohort_event_views(spark, str(tmp_path), database="clinic")
    assert_rows(
        spark.table("clinic.alive_events"), [(7, "LAB1", parse_date("2010-01-02"))]
    )
    assert run_sql(source, "FROM clinical_events").num_rows == len(EVENTS)


def test_managed_table_is_never_replaced(spark, source):
    spark.sql("CREATE DATABASE ward")
    spark.range(3).write.saveAsTable("ward.events")
    with pytest.raises(ValueError, match="not an external table"):
        profiles.cohort_event_views(spark, source, database="ward")
    assert spark.table("ward.events").count() == 3


def test_mortality_features_exports_all_stages(spark, source, tmp_path):
    (tmp_path / "samples").mkdir()
    (tmp_path / "samples" / "part-99999").write_text("left behind by a stopped run\n")
    samples = mortality.mortality_features(
        spark, source, str(tmp_path), test_fraction=0.5
    )
    expected = {
        "alive_events": [
            "1,DIAG1,1.0,0,20",
            "1,DIAG1,1.0,0,10",
            "1,LAB1,,0,0",
            "3,DRUG1,1.0,0,0",
        ],
        "dead_events": [
            "2,DIAG1,1.0,1,0",
            "2,DRUG1,1.0,1,-1",
            "2,LAB1,7.5,1,2000",
            "2,LAB2,3.0,1,2001",
        ],
        "window_events": [
            "1,DIAG1,1.0,0,10",
            "1,DIAG1,1.0,0,20",
            "2,DIAG1,1.0,1,0",
            "2,LAB1,7.5,1,2000",
            "3,DRUG1,1.0,0,0",
        ],
        "counted_features": ["1,DIAG1,2", "2,DIAG1,1", "2,LAB1,1", "3,DRUG1,1"],
        "vocabulary": ["0 DIAG1", "1 DRUG1", "2 LAB1"],
        "encoded_features": ["1,0,2", "2,0,1", "2,2,1", "3,1,1"],
        "scaled_features": ["1,0,1.0", "2,0,0.5", "2,2,1.0", "3,1,1.0"],
        "samples": ["0 0:1.000000", "1 0:0.500000 2:1.000000", "0 1:1.000000"],
    }
    assert sorted(read_text_lines(tmp_path / "alive_events")) == sorted(
        expected.pop("alive_events")
    )
    for name, lines in expected.items():
        assert read_text_lines(tmp_path / name) == lines
    for split in ("training", "testing"):
        lines = [row.line for row in samples.collect() if row.split == split]
        assert sorted(read_text_lines(tmp_path / split)) == sorted(lines)


def test_exported_stages_are_sorted_across_part_files(spark, tmp_path, either_size):
    events = [
        (
            row * 7 % 40,
            f"LAB{row % 9}",
            None,
            parse_date(f"2010-01-{1 + row % 23:02}"),
            1.0,
        )
        for row in range(900)
    ]
    deaths = [(patient, parse_date("2010-02-15"), 1) for patient in range(0, 40, 3)]
    source = write_tables(tmp_path / "tables", clinical_events=events, mortality=deaths)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mortality.mortality_features(spark, source, str(tmp_path))
    sort_keys = {
        "alive_events dead_events window_events": lambda row: (
            int(row[0]),
            row[1],
            int(row[4]),
        ),
        "counted_features encoded_features scaled_features": lambda row: (
            int(row[0]),
            row[1],
        ),
    }
    for names, sort_key in sort_keys.items():
        for stage_dir in (tmp_path / name for name in names.split()):
            keys = [sort_key(line.split(",")) for line in read_text_lines(stage_dir)]
            assert keys == sorted(keys) and len(list(stage_dir.glob("part-*"))) > 2


def test_only_label_1_records_mark_patient_deceased(spark):
    events = [
        (patient, "DIAG1", None, parse_date("2010-06-01"), 1.0)
        for patient in (1, 2, 3, 4, None)
    ]
    mortality_records = [
        (1, parse_date("2012-01-31"), 1),
        (1, parse_date("2011-01-31"), 1),
        (1, parse_date("2009-01-31"), 0),
        (2, parse_date("2011-01-31"), 0),
        (3, parse_date("2011-01-31"), None),
        (4, None, 1),
    ]
    index_dates = observation.compute_index_dates(
        frame(spark, "clinical_events", events),
        frame(spark, "mortality", mortality_records),
    )
    expected = [
        (1, 1, parse_date("2011-01-01")),
        (3, 0, parse_date("2010-06-01")),
        (4, 1, None),
    ]
    assert_rows(index_dates.drop("n_rows"), expected)


def test_split_depends_only_on_seed_and_id(spark):
    def get_test_ids(patients, **options):
        split_df = sampling.train_test_split(patients, "id", **options)
        return {row.id for row in split_df.filter("split = 'testing'").collect()}

    all_test_ids = get_test_ids(spark.range(5000))
    assert abs(len(all_test_ids) - 1000) < 1.6 * math.sqrt(5000)
    assert get_test_ids(spark.range(100).repartition(7)) == all_test_ids & set(
        range(100)
    )
    assert get_test_ids(spark.range(5000), seed=1) != all_test_ids


def test_split_groups_events_by_patient(spark, source, tmp_path):
    split_df = mortality.train_test_split(
        spark, source, str(tmp_path), test_fraction=0.5
    )
    split_by_patient = {row.patient_id: row.split for row in split_df.collect()}
    output_df = spark.read.parquet(str(tmp_path / "events"))
    assert_rows(output_df, [(*event, split_by_patient[event[0]]) for event in EVENTS])


def test_bagging_samples_are_independent_across_models(spark):
    counts = np.zeros((5, 5000))
    for model_id, row_id in collect_sorted_rows(
        sampling.draw_bagging_samples(spark.range(5000), "id")
    ):
        counts[model_id - 1, row_id] += 1
    probs = np.where(np.eye(5), 0.4, 0.16)
    assert counts.max() == 1
    assert (
        abs(counts @ counts.T - 5000 * probs) < 4 * np.sqrt(5000 * probs * (1 - probs))
    ).all()
