"""Running totals and consecutive row numbers over a total order, without a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.support.scratch import materialize
from wardlight.support.sizing import is_small


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (`<column>_so_far`) and group total (`<column>_total`) for each column.

    `order_by` must have no ties within a group, and the `group_by` columns must not be null. Rows
    are range-partitioned; each partition is summed independently and then offset by the subtotals
    of the preceding partitions, so only one row per partition is gathered into a single task.
    """
    if is_small(df):
        group_window = Window.partitionBy(*group_by)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.select(
            "*",
            *[
                F.sum(name).over(running_window).alias(f"{name}_so_far")
                for name in columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in columns
            ],
        )

    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *[
            F.zeroifnull(F.sum(name).over(offset_window)).alias(f"{name}_before")
            for name in columns
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in columns],
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, range_keys).select(
        *df.columns,
        *[
            (F.col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in columns
        ],
        *[f"{name}_total" for name in columns],
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the zero-based row number within the group, and `n_rows`, the group size."""
    counts_df = add_running_totals(
        df.withColumn("_one", F.lit(1)), order_by, ["_one"], group_by
    )
    return counts_df.select(
        *df.columns,
        F.expr("_one_so_far - 1 AS position"),
        F.expr("_one_total AS n_rows"),
    )


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. Each task emits only its local top `k`."""
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
