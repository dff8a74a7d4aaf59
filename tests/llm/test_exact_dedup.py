"""Tests for exact deduplication and its Bloom filter."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from wardlight.llm import __main__ as command_line
from wardlight.llm import exact_dedup, jobs, jobs_sql
from wardlight.llm.bloom import (
    BloomShape,
    build_membership_filter,
    build_duplicate_filter,
)
from wardlight.llm.groups import with_group_representative

LONG_TEXT = generate_text(0, 200_000)
WHITESPACE_VARIANTS = [
    "a b",
    "a\tb",
    "a \n\r b",
    " a b",
    "a b ",
    "a  b\n",
    "A b",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS + WHITESPACE_VARIANTS),
    (4, "one"),
    (None, "one"),
    (None, "nameless"),
]


def reference_digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def expected_groups(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if reference_digest(other_text) == reference_digest(text)
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, reference_digest(text)


@pytest.mark.parametrize(
    "max_bytes", [10**6, 512, 1], ids=["roomy", "overfull", "useless"]
)
def test_duplicate_groups_match_reference_for_any_bloom_filter_size(spark, max_bytes):
    bloom = BloomShape(max_bytes=max_bytes)
    unique_rows = [(1000 + n, f"text {n}") for n in range(2000)]
    result = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ROWS + unique_rows), bloom=bloom
    )
    singletons = [
        (doc_id, doc_id, 1, True, reference_digest(text))
        for doc_id, text in unique_rows
    ]
    assert_rows(result, [*expected_groups(ROWS), *singletons])


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    keep_id_by_digest = {row[4]: row[1] for row in expected_groups(ROWS)}
    actual = [(reference_digest(row.text), row.doc_id) for row in deduped_df.collect()]
    assert sorted(actual) == sorted(keep_id_by_digest.items())


def test_bloom_filter_finds_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    keys_df = spark.range(0, 40_000, numPartitions=5).selectExpr("id % 39000 AS key")
    key = F.col("key")
    candidates_df = keys_df.filter(build_duplicate_filter(keys_df, key)(key))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(key < 1000)", "count_if(key >= 1000)"
    ).first()
    assert true_positives == 2000 and false_positives < 200
    assert keys_df.filter(build_membership_filter(keys_df, key)(key)).count() == 40_000


def test_skewed_key_is_spread_across_partitions(spark, unsplit_plans):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result = with_group_representative(skewed_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_rows = [row for row in result.collect() if row.key == -1]
    assert {(row.leader, row.group_size) for row in hot_key_rows} == {(0, 2000)}
    assert len({row.task for row in hot_key_rows}) >= 4


def test_empty_input_has_no_duplicates(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_output_matches_reference_sql(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([jobs.exact_copies.__name__, sample_tables, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(output_df, sample_tables, jobs_sql.EXACT_DUPLICATES_SQL)
