"""Tests for size checks, salted joins, running totals, distributed sums and scratch storage."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, collect_sorted_rows, settings
from wardlight.support.batches import VALUES_PER_CHUNK, sum_batches
from wardlight.support.concurrency import run_concurrently
from wardlight.support.files import exists
from wardlight.support.ordering import add_row_numbers, add_running_totals
from wardlight.support.scratch import (
    materialize,
    drop_scratch_tables,
    get_shared_folder,
    tidy_scratch,
)
from wardlight.support.sizing import ConfigurableLimit, collect_bounded, fits_broadcast
from wardlight.support.skew import lookup_join


def skewed_facts(spark):
    """Build 6,000 rows in 12 partitions, with one hot key in a third of them and some null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=12).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts = skewed_facts(spark)
    lookup = spark.range(300).selectExpr("id AS key", "-id AS detail")
    assert_rows(
        lookup_join(facts, lookup, "key", how),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(skewed_facts(spark), spark.range(300).toDF("key"), "key")
        tasks = (
            joined.select("key", F.spark_partition_id().alias("task"))
            .distinct()
            .collect()
        )
    assert sum(row.key == 7 for row in tasks) >= 4
    assert sum(row.key == 8 for row in tasks) == 1


def test_hot_key_in_single_partition_is_salted_per_row(spark, as_if_large):
    facts = spark.range(0, 3000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(facts, spark.range(3000).toDF("key"), "key")
        partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 750


def test_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9).filter("id < 5"))
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")


def test_spark_conf_overrides_default_limit(spark):
    limit = ConfigurableLimit("spark.wardlight.maxExampleRows", 2)
    with pytest.raises(ValueError, match="raise spark.wardlight.maxExampleRows"):
        collect_bounded(spark.range(3), limit, "rows")
    with settings(spark, {limit.setting: "3"}):
        assert collect_bounded(spark.range(3), limit, "rows").num_rows == 3


def test_running_totals_span_range_partitions_and_reset_per_group(spark, either_size):
    rows = [("abbb"[n % 4], n, n % 5) for n in range(200)]
    expected = []
    for group in "ab":
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    df = frame(spark, "part string, key int, amount int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            add_running_totals(df, [F.desc("key")], ["amount"], ["part"]), expected
        )


def test_rows_are_numbered_in_code_point_order(spark, either_size):
    names = ["", " a", "B", "a", "é", "～", "\U0001f9ea"]
    df = frame(spark, "name string", [(name,) for name in reversed(names)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            add_row_numbers(df, ["name"]),
            [(name, n, 7) for n, name in enumerate(names)],
        )


def test_sum_batches_handles_arrays_spanning_multiple_chunks(spark, either_size):
    size = 2 * VALUES_PER_CHUNK + 3
    df = spark.range(0, 100, numPartitions=5)

    def compute_partial_sum(batch):
        return batch["id"].to_numpy().sum() * np.arange(size)

    assert np.array_equal(
        sum_batches(df, compute_partial_sum, (size,)), 4950 * np.arange(size)
    )
    assert not sum_batches(df.filter("id < 0"), compute_partial_sum, (size,)).any()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_cleanup_removes_only_tables_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with tidy_scratch(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert not any(exists(spark, path) for path in files)
    assert existing_df.count() == 3


def test_drop_scratch_tables_ignores_external_and_derived_dataframes(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    scratch_df.write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    files = scratch_df.inputFiles()
    drop_scratch_tables(external_df, scratch_df.select("id"))
    assert external_df.count() == scratch_df.count() == 3
    drop_scratch_tables(scratch_df)
    assert not any(exists(spark, path) for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
