"""Skew-resistant operations on duplicate groups, for tables where one key holds many of the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.support.sizing import get_shuffle_partitions


def with_group_representative(
    df: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Add `leader` (the minimum non-null `member_col` per key) and `group_size` columns.

    Each group is salted into at most one bucket per shuffle partition. Only the partial aggregates
    are combined in a single task, then joined back on key and salt. The key must not be null.
    """
    salt = F.pmod(
        F.xxhash64(member_col), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn("_part", salt)
    partials_df = salted_df.groupBy(key_col, "_part").agg(
        F.min(member_col).alias("least"), F.count("*").alias("n")
    )
    window = Window.partitionBy(key_col)
    totals_df = partials_df.select(
        key_col,
        "_part",
        F.min("least").over(window).alias("leader"),
        F.sum("n").over(window).alias("group_size"),
    )
    return salted_df.join(totals_df, [key_col, "_part"]).drop("_part")


def keep_first_per_key(df: DataFrame, key_col: str, *order: Column) -> DataFrame:
    """Return the first row per key, sorted by `order` ascending with nulls last.

    Spark also applies the limit before the shuffle, so each task emits only one row per key.
    """
    window = Window.partitionBy(key_col).orderBy(
        *[column.asc_nulls_last() for column in order]
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
