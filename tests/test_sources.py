"""Tests for text readers and writers. All malformed lines and records are synthetic."""

import csv
import math
import re
from contextlib import suppress

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tests.helpers import (
    assert_rows,
    parse_date,
    frame,
    collect_sorted_rows,
    settings,
    read_text_lines,
)
from wardlight.plans import intake
from wardlight.sources import delimited, svmlight
from wardlight.sources.artifacts import load_artifact, save_artifact
from wardlight.sources.code_lists import read_code_list
from wardlight.sources.schemas import SAMPLE_COLUMNS
from wardlight.sources.tables import read_table


def write_csv(path, header, rows):
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_load_event_feeds_keeps_malformed_lines(spark, tmp_path):
    (tmp_path / "clinical_events.csv").write_text(
        '1, LAB1,"open é ,2010-01-02,3.5\n'
        "2,DIAG1,fracture, left,2010-01-02,1.0\n"
        "x,,,2010-02-30,7d\n"
        "3,DRUG1\n"
        "4,LAB2,a,2010,1e3,surplus\n"
    )
    (tmp_path / "mortality.csv").write_text("2,2011-03-04,1\n\n")
    assert_rows(
        intake.load_event_feeds(spark, str(tmp_path)),
        [
            ("events", 1, " LAB1", '"open é ', parse_date("2010-01-02"), 3.5, None),
            ("events", 2, "DIAG1", "fracture", None, None, None),
            ("events", None, None, None, None, None, None),
            ("events", 3, "DRUG1", None, None, None, None),
            ("events", 4, "LAB2", "a", None, 1000.0, None),
            ("mortality", 2, None, None, parse_date("2011-03-04"), None, 1),
            ("mortality", None, None, None, None, None, None),
        ],
    )


def test_malformed_records_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    valid_rows = [
        ("007", ' a,"b" \\', "x\ny\r\nz"),
        ("007", "É", None),
        ("007", "É", None),
    ]
    write_csv(
        tmp_path / "LAB.csv",
        ["id", "name", "note"],
        [*valid_rows, ("1", "short"), "long"],
    )
    df = delimited.read_csv_table(spark, str(tmp_path / "LAB.csv"))
    assert_rows(df, valid_rows)
    assert df.count() == 3
    assert_rows(spark.sql("SELECT id FROM LAB"), [("007",)] * 3)
    delimited.read_csv_table(spark, str(tmp_path / "LAB.csv"), name="results")
    assert spark.table("results").count() == 3


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "first.csv", ["id", "name"], [("1", "a")])
    write_csv(tmp_path / "second.csv", ["name", "id"], [("b", "2")])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        delimited.read_csv_with_header(spark, str(tmp_path)).collect()


def test_load_summary_includes_empty_extracts(spark, tmp_path):
    write_csv(
        tmp_path / "visits.csv",
        ["id", "note"],
        [("1", "é\U0001f9ea"), ("1", ""), ("2",)],
    )
    write_csv(tmp_path / "nothing.csv", ["id"], [])
    assert_rows(
        intake.load_csv_extracts(spark, str(tmp_path)),
        [
            ("visits", "id", 2, 2, 1, 2),
            ("visits", "note", 2, 1, 1, 2),
            ("nothing", "id", 0, 0, 0, 0),
        ],
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mortality"):
        read_table(spark, str(tmp_path), "mortality")


def test_code_list_is_normalized_and_deduplicated(spark, tmp_path):
    (tmp_path / "drugs.txt").write_text(
        "Lantus\n lantus \n\ninsulin,Ultralente\n038.4\n"
    )
    entries = read_code_list(spark, str(tmp_path / "drugs.txt"))
    assert_rows(entries, [("lantus",), ("insulin,ultralente",), ("038.4",)])


def test_write_sorted_sorts_globally_and_overwrites_previous_output(spark, tmp_path):
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 500, id * 7 % 1000) AS key"
    )
    delimited.write_sorted(df.selectExpr("-key AS key"), str(tmp_path), ["key"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        delimited.write_sorted(df, str(tmp_path), ["key"])
    assert [int(line) for line in read_text_lines(tmp_path)] == [
        key for (key,) in collect_sorted_rows(df)
    ]
    assert (
        sum("500" in part.read_text().split() for part in tmp_path.glob("part-*")) > 2
    )


def test_write_predictions_adds_header_and_requires_id_and_score(spark, tmp_path):
    schema = "patient_id bigint, probability double"
    delimited.write_predictions(
        frame(spark, schema, [(4, 0.25)]), str(tmp_path / "good")
    )
    assert read_text_lines(tmp_path / "good") == ["SUBJECT_ID,MORTALITY", "4,0.25"]
    for row in [(4, None), (None, 0.25), (4, float("nan"))]:
        with pytest.raises(PySparkException, match="needs a score"):
            delimited.write_predictions(
                frame(spark, schema, [row]), str(tmp_path / "bad")
            )


@pytest.mark.parametrize("index_base", [0, 1])
def test_svmlight_round_trip(spark, tmp_path, index_base):
    samples = [
        (1, [0, 7], [0.5, -2.0]),
        (0, [], []),
        (0, list(range(20_000)), [0.125] * 20_000),
    ]
    df = frame(
        spark, "label int, indices array<int>, feature_values array<double>", samples
    )
    svmlight.write_svmlight(df, str(tmp_path / "training"), index_base)
    lines = svmlight.read_sample_lines(spark, str(tmp_path))
    assert_rows(svmlight.valid_samples(lines, index_base).select(df.columns), samples)
    assert f"1 {index_base}:0.500000 {7 + index_base}:-2.000000" in read_text_lines(
        tmp_path / "training"
    )


def reference_parse_line(line: str | None) -> tuple:
    label, *pairs = re.findall(r"[^ \t\r\n]+", line or "") or [None]
    if label in ("0", "1") and all(
        re.fullmatch(r"[0-9]+:[-+.0-9e]+", pair) for pair in pairs
    ):
        with suppress(ValueError):
            indices = [int(pair.split(":")[0]) for pair in pairs]
            values = [float(pair.split(":")[1]) for pair in pairs]
            has_valid_indices = [*indices, 2**31] == sorted({*indices, 2**31})
            if has_valid_indices and all(map(math.isfinite, values)):
                return "ok", int(label), indices, values
    return "malformed" if label else "blank", None, None, None


fragments = strategies.sampled_from(
    [" 0:1", " 3:.5", "\t70:-2", " 2147483647:1", *" \r\n09:.e+-é", "e999", "nan"]
)
sparse_lines = strategies.builds(
    lambda label, rest: label + "".join(rest),
    strategies.sampled_from(["0", "1", ""]),
    strategies.lists(fragments, max_size=4),
)


@given(strategies.lists(strategies.none() | sparse_lines, min_size=1))
def test_batch_parser_matches_per_line_reference(lines):
    parsed = svmlight.parse_lines(pa.array(lines, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in parsed] == [
        reference_parse_line(line) for line in lines
    ]


def test_sparse_values_round_half_up(spark):
    sample = (1, [0, 1, 2, 3], [1 / 128, 1 / 3, 1 / 2_000_000, 1e-9])
    df = frame(
        spark, "label int, indices array<int>, feature_values array<double>", [sample]
    )
    line = df.select(svmlight.svmlight_line()).first()[0]
    assert line == "1 0:0.007813 1:0.333333 2:0.000001 3:0.000000"


def test_artifact_is_fully_overwritten_and_requires_success_marker(spark, tmp_path):
    schema = "id int, split string"
    path = str(tmp_path / "table")
    save_artifact(frame(spark, schema, [(1, "train"), (2, "test")]), path, ["split"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        save_artifact(frame(spark, schema, [(3, "train")]), path, ["split"])
    assert_rows(load_artifact(spark, path, schema), [(3, "train")])
    (tmp_path / "table" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        load_artifact(spark, path, schema)


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    rows = [(i, f'code "{i}", x', 1) for i in range(2000)]
    write_csv(tmp_path / "encounter_dx.csv", ["encounter_id", "code", "seq_num"], rows)
    split_conf = {
        delimited.MULTI_LINE_SETTING: "false",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with settings(spark, split_conf):
        df = read_table(spark, str(tmp_path), "encounter_dx")
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows(df, rows)


def test_malformed_extract_line_does_not_affect_other_rows(spark, tmp_path):
    extracts = {
        "encounters": [
            "Member_ID,ENCOUNTER_ID,encounter_datetime",
            "5,1,",
            '6,"',
            "7,3,,surplus",
        ],
        "encounter_dx": [
            "encounter_id,code,seq_num",
            '1,"0389",1',
            "1,0389,1",
            "3,250,1",
            "1,,2",
        ],
        "lab_results": [
            "member_id,date_resulted,result_name,numeric_result",
            '5,"never closed',
            '5,," Na, ""É"" ","1,400"',
        ],
        "medication_orders": [
            "member_id,order_date,drug_name",
            "8",
            "8,,Aspirin",
            '8,,""',
        ],
    }
    for name, lines in extracts.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    assert_rows(
        intake.ingest_clinical_extracts(spark, str(tmp_path), str(tmp_path / "facts")),
        [
            *[("diagnosis", 5, None, "0389", None)] * 2,
            ("lab", 5, None, ' na, "é" ', 1400.0),
            ("medication", 8, None, "aspirin", None),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "facts" / "labs")).count() == 1


@pytest.mark.parametrize("split_bytes", ["128m", "3k"])
def test_imported_signal_lines_are_numbered_in_file_order(spark, tmp_path, split_bytes):
    header = ["y", *[name.upper() for name in reversed(SAMPLE_COLUMNS)]]
    lines = [[1 + n % 5, *range(n + 177, n - 1, -1)] for n in range(30)]
    (tmp_path / "train").mkdir()
    write_csv(tmp_path / "train" / "b.csv", header, lines[5:])
    write_csv(tmp_path / "train" / "a.csv", header, lines[:5])
    edge_cases = [lines[0], lines[0], [0, *lines[0][1:]], [None] * 179, [1, 2, 3]]
    write_csv(tmp_path / "validation.csv", header, edge_cases)
    write_csv(tmp_path / "test.csv", header, [])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        imported = intake.import_signal_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    def make_valid_row(n: int) -> tuple:
        return "ok", n % 5, list(map(float, range(n, n + 178)))

    invalid = [
        (status, None, None) for status in ["bad_class", *["missing_samples"] * 2]
    ]
    expected = [("train", n, *make_valid_row(n)) for n in range(30)]
    expected += [
        ("validation", n, *row)
        for n, row in enumerate([make_valid_row(0)] * 2 + invalid)
    ]
    assert_rows(imported, expected)
    windows = intake.read_signals(spark, str(tmp_path / "out"))
    assert windows.select("window_id").distinct().count() == 32
