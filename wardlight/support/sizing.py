"""Size checks that guard every broadcast, collect and single-task fast path."""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.wardlight.smallInputSize"
DEFAULT_SMALL_INPUT = "8m"

# Below this much input per core, a scan is likely to have fewer splits than there are cores.
BYTES_PER_CORE = 64 * 1024 * 1024


class ConfigurableLimit(NamedTuple):
    """A limit on model size or training iterations that a session setting can override."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that `df` reads, without running a job.

    A table of unknown size is treated as very large. The estimate bounds `df` itself only when `df`
    filters, aggregates or looks up its inputs, so do not use it for DataFrames with row fan-out.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_small_input_threshold(spark: SparkSession) -> int:
    """Return the input size in bytes up to which one task can run a step in a few seconds."""
    return _to_bytes(spark.conf.get(SMALL_INPUT_SETTING, DEFAULT_SMALL_INPUT))


def is_small(df: DataFrame) -> bool:
    """Return whether the input to `df` is too small to justify the overhead of extra stages."""
    return estimate_input_bytes(df) < get_small_input_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input to `df` is within the session's broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return estimate_input_bytes(df) <= _to_bytes(threshold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(
    df: DataFrame, limit: int | ConfigurableLimit, description: str
) -> pa.Table:
    """Collect `df` as an Arrow table, raising instead of truncating if it exceeds `limit` rows."""
    max_rows, hint = limit, ""
    if isinstance(limit, ConfigurableLimit):
        max_rows = limit.of(df.sparkSession)
        hint = f"; raise {limit.setting} to allow more"
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}{hint}")
    return table


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small inputs across all cores for costly steps; large ones have enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if estimate_input_bytes(df) < n_cores * BYTES_PER_CORE
        else df
    )


def _to_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
