"""Save and load fitted vocabularies, models and datasets as plain Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from wardlight.support.files import exists

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 4


def save_artifact(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df`, then read it back and return it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` was fully written, based on its `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def load_artifact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a saved table, raising `FileNotFoundError` if it is missing or partially written."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no completely written table at {path}")
    return spark.read.schema(schema).parquet(path)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    With a single writer, each task first sorts its rows by the partition columns, which spills on
    large inputs.
    """
    is_unset = spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    if is_unset:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(MAX_OPEN_FILES_SETTING)
