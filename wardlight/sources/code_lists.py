"""Read and clean lists of codes and names, stored with one entry per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import normalize_name


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a list file or folder as `list_name` (the file stem) and `entry`."""
    stem = F.regexp_replace("_metadata.file_name", r"\..*", "")
    return spark.read.text(path).select(
        stem.alias("list_name"), F.col("value").alias("entry")
    )


def normalize_list_entries(lines: DataFrame) -> DataFrame:
    """Trim and lowercase each `entry`, and drop blank entries."""
    return lines.select("list_name", normalize_name("entry").alias("entry")).filter(
        "entry != ''"
    )


def clean_code_lists(lines: DataFrame) -> DataFrame:
    """Normalize and deduplicate each list's entries, counting occurrences in `n_lines`."""
    return (
        normalize_list_entries(lines)
        .groupBy("list_name", "entry")
        .agg(F.count("*").alias("n_lines"))
    )


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one list file and return its distinct, normalized entries."""
    return (
        normalize_list_entries(read_list_files(spark, path)).select("entry").distinct()
    )
