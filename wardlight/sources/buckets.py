"""Tables partitioned by the hash bucket of a key, so key lookups can avoid a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.sources.artifacts import save_artifact
from wardlight.support.files import glob_paths

# Part of the storage layout: tables must be read with the bucket count they were written with.
N_BUCKETS = 32


def write_buckets(df: DataFrame, folder: str, key: str) -> None:
    """Overwrite `folder` with `df`, partitioned by hash bucket.

    Each file is sorted by `key`, and skewed buckets are split across multiple write tasks.
    """
    bucketed = df.withColumn("bucket", _bucket_id(key)).hint("rebalance", "bucket")
    save_artifact(bucketed.sortWithinPartitions("bucket", key), folder, ["bucket"])


def get_bucket_ids(df: DataFrame, key: str) -> list[int]:
    """Return the sorted, distinct bucket IDs for the keys in `df`."""
    return sorted(row[0] for row in df.select(_bucket_id(key)).distinct().collect())


def read_buckets(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType | str,
    bucket_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read bucketed folders. If `bucket_ids` is given, other buckets are not listed or opened."""
    if bucket_ids is not None:
        patterns = [
            f"{folder}/bucket={{{','.join(map(str, bucket_ids))}}}"
            for folder in folders
        ]
        folders = [path for pattern in patterns for path in glob_paths(spark, pattern)]
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def _bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(N_BUCKETS))
