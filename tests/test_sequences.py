"""Tests for visit sequences, multi-hot matrices and batching."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, write_tables
from wardlight.operators.sequences import get_feature_dimension
from wardlight.plans import visits


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("visits"),
        outcomes=[(1, "train", 0), (2, "test", None), (3, "test", 1)],
        encounters=[
            (10, 1, "2015-01-01T00:00:00Z"),
            (20, 2, "unknown"),
            (21, 2, "2015-01-01T08:00:00-05"),
            (22, 2, "2015-01-01T09:00:00Z"),
            (22, 2, "2015-01-01T09:00:00Z"),
        ],
        encounter_dx=[
            *[(10, code, None) for code in ("V3001", "25000", "4019", "E8497", None)],
            (22, "4019", 1),
            (22, "4011", 2),
            (21, "9999", 1),
            (20, "25000", None),
            (20, "V3001", 7),
        ],
    )


def test_sequences_are_chronological_and_keep_duplicates_and_empty_visits(
    spark, source, tmp_path
):
    sequences = visits.build_sequence_datasets(spark, source, str(tmp_path))
    assert_rows(
        sequences,
        [(1, "train", 0, [[0, 1, 2, 3]]), (2, "test", None, [[1, 1], [], [3, 0]])],
    )
    assert get_feature_dimension(sequences) == 4
    code_map = spark.read.parquet(str(tmp_path / "code_map"))
    assert_rows(code_map, [("250", 0), ("401", 1), ("E849", 2), ("V30", 3)])
    assert spark.read.parquet(str(tmp_path / "sequences" / "split=test")).count() == 1


def test_accepts_custom_category_rule(spark, source):
    sequences = visits.build_sequence_datasets(
        spark, source, rule=lambda code: F.substring(code, -1, 1)
    )
    assert_rows(
        sequences.filter("split = 'test'").select("visits"), [([[3, 1], [3], [1, 0]],)]
    )


def test_multi_hot_encoding_ignores_duplicate_codes(spark, source):
    matrices = (
        visits.encode_multi_hot_visits(spark, source)
        .filter("split = 'test'")
        .select("matrix")
    )
    assert_rows(matrices, [([[0, 1, 0, 0], [0, 0, 0, 0], [1, 0, 0, 1]],)])
