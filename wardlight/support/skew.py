"""Joins that handle data skew, where one patient, visit or code accounts for much of a table."""

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.sizing import (
    collect_bounded,
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)

SLICES_PER_PARTITION = 4
SAMPLED_BYTES = 256 * 1024 * 1024

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


class HotKeys:
    """Skewed join keys and the number of salt buckets that each needs.

    A key is hot if its rows exceed one slice (1 / `SLICES_PER_PARTITION` of an average shuffle
    partition), so there cannot be more hot keys than slices. They are computed lazily, once, from
    `counts`, which has one row per key with its fact count in the last column. The counts only
    affect partitioning, so they may come from a sample or a superset of the facts.
    """

    def __init__(self, counts: DataFrame):
        self._counts = counts

    @classmethod
    def sampled_from(cls, facts: DataFrame, join_keys: Sequence[str]) -> "HotKeys":
        """Estimate hot keys from a sample when no counts exist; this scans the key columns."""
        fraction = min(
            1.0, max(1e-6, SAMPLED_BYTES / max(1, estimate_input_bytes(facts)))
        )
        return cls(
            facts.select(*join_keys)
            .sample(fraction, seed=0)
            .groupBy(*join_keys)
            .count()
        )

    @cached_property
    def slices(self) -> DataFrame | None:
        """Hot keys and salt bucket counts (`_slices`) with a broadcast hint, or None if empty."""
        spark, (*join_keys, count_col) = self._counts.sparkSession, self._counts.columns
        n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        row_fraction = F.try_divide(
            count_col, self._counts.agg(F.sum(count_col)).scalar()
        )
        buckets_df = self._counts.select(
            *join_keys, F.ceil(row_fraction * n_slices).cast("int").alias("_slices")
        )
        hot_keys_table = collect_bounded(
            buckets_df.filter("_slices > 1"), n_slices, "hot keys"
        )
        return (
            F.broadcast(spark.createDataFrame(hot_keys_table, buckets_df.schema))
            if hot_keys_table.num_rows
            else None
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per join key (many-to-one).

    A lookup table within the broadcast threshold is broadcast. Otherwise hot keys are salted to
    spread their facts across tasks, and only those keys' lookup rows are replicated. `how` may be
    inner, left, left_semi or left_anti. Pass `hot_keys` to save a scan if key counts already exist.
    A streaming DataFrame cannot be sampled, so it is salted only if `hot_keys` is provided.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)
    if hot_keys is None and not facts.isStreaming:
        hot_keys = HotKeys.sampled_from(facts, join_keys)
    if hot_keys is None or (hot_keys_df := hot_keys.slices) is None:
        return facts.join(lookup, join_keys, how)

    n_buckets = F.coalesce("_slices", F.lit(1))
    # The partition ID spreads even duplicate rows. The salt must be deterministic on task retry, so
    # it avoids randomness, row order and floating-point values, which can vary with summation order.
    hash_cols = [
        name
        for name, dtype in facts.dtypes
        if not re.search("double|float|map<", dtype)
    ]
    salt = F.pmod(
        F.xxhash64(*hash_cols) % n_buckets + F.spark_partition_id(), n_buckets
    ).cast("int")
    salted_facts = facts.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted_facts.drop("_slices")
        .join(replicated_lookup.drop("_slices"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
