"""Readers and writers for delimited text: raw event feeds, CSV extracts and sorted exports."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.parsing import parse_field
from wardlight.support.concurrency import run_concurrently
from wardlight.support.ordering import add_running_totals
from wardlight.support.scratch import materialize
from wardlight.support.skew import HotKeys, lookup_join

MULTI_LINE_SETTING = "spark.wardlight.csvMultiLine"

# Quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read headerless, unquoted text as one typed row per line.

    Lines are split on every separator and quotes are treated as literal characters. Extra fields
    are ignored, and missing, empty or unparseable fields become null, so no line is dropped.
    """
    fields = F.split("value", re.escape(sep), len(schema) + 1).alias("fields")
    typed_columns = [
        parse_field(F.get("fields", index), column.dataType).alias(column.name)
        for index, column in enumerate(schema)
    ]
    return spark.read.text(path).select(fields).select(*typed_columns)


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read quoted CSV with a header, dropping records with too few or too many fields.

    Without a schema, all columns are strings. With one, columns are matched by name
    (case-insensitive) and values that fail to cast become null. All files under the path must have
    the same header.

    With `multi_line`, quoted values may contain line breaks, but each file is read by one task.
    Without it, large files are read in parallel and a malformed line does not affect other records.
    It defaults to `spark.wardlight.csvMultiLine`, or true if that is unset.
    """
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() == "true"
    # With column pruning, the parser would only detect malformed data in the selected columns.
    reader = spark.read.options(
        mode="DROPMALFORMED", columnPruning=False, **_CSV_DIALECT
    )
    df = reader.csv(path, header=True, enforceSchema=False, multiLine=multi_line)
    return df if schema is None else df.selectExpr(*_build_cast_exprs(schema))


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header as typed rows with a zero-based `row_no`, in file name order.

    No line is dropped: fields that are missing or fail to cast become null. Files are read in
    parallel, and row numbers in each input split are offset by the row count of preceding splits.
    """
    raw_df = spark.read.options(**_CSV_DIALECT).csv(
        path, header=True, enforceSchema=False
    )
    lines = materialize(
        raw_df.selectExpr(
            *_build_cast_exprs(schema),
            "struct(url_decode(replace(_metadata.file_path, '+', '%2B')),"
            " _metadata.file_block_start) AS piece",
            "monotonically_increasing_id() AS serial",
        )
    )
    split_aggs = F.min("serial").alias("first"), F.count("*").alias("n")
    splits = materialize(lines.groupBy("piece").agg(*split_aggs))
    running_totals = add_running_totals(splits, ["piece"], ["n"])
    offsets = running_totals.selectExpr("piece", "n_so_far - n - first AS shift")
    joined = lookup_join(
        lines, offsets, "piece", hot_keys=HotKeys(splits.select("piece", "n"))
    )
    return joined.selectExpr(
        "serial + shift AS row_no", "* EXCEPT (piece, serial, shift)"
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header as strings and register a temp view under `name` or the file stem."""
    df = read_csv_with_header(spark, path, multi_line=multi_line)
    df.createOrReplaceTempView(f"`{name or file_stem(path)}`")
    return df


def file_stem(path: str) -> str:
    """Return the final path component without its extension."""
    return PurePosixPath(path).stem


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = False
) -> None:
    """Overwrite `path` with delimited text, quoting only the fields that need it."""
    df.write.csv(
        path, "overwrite", sep=sep, header=header, lineSep="\n", **_CSV_DIALECT
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read a headerless export written by `write_delimited` or `write_sorted`."""
    reader = spark.read.options(sep=sep, lineSep="\n", multiLine=True, **_CSV_DIALECT)
    return reader.csv(path, schema, mode="FAILFAST")


def sort_globally(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, breaking ties by input partition ID to spread skewed keys across tasks."""
    tagged_df = df.withColumn("_split", F.spark_partition_id())
    return tagged_df.orderBy(*order_by, "_split").drop("_split")


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows in ascending order with a single shuffle that later actions reuse.

    Any subset of the result is globally ordered once it is sorted within partitions. As in
    `sort_globally`, skewed keys are spread across tasks.
    """
    tagged_df = df.withColumn("_split", F.spark_partition_id())
    jdf = tagged_df.repartitionByRange(*order_by, "_split").drop("_split")._jdf
    # Actions on the same RDD reuse its shuffle files, whereas each DataFrame action reshuffles.
    rdd_backed_jdf = df.sparkSession._jsparkSession.createDataFrame(
        jdf.rdd(), jdf.schema()
    )
    return DataFrame(rdd_backed_jdf, df.sparkSession)


def write_sorted(
    df: DataFrame, path: str, order_by: Sequence[str], sep: str = ","
) -> None:
    """Write delimited text that is in ascending order when its files are read in name order."""
    write_delimited(sort_globally(df, order_by), path, sep)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each small report to `<output_dir>/<name>` as a single CSV file with a header."""
    write_actions = [
        partial(
            write_delimited, report.coalesce(1), f"{output_dir}/{name}", header=True
        )
        for name, report in reports.items()
    ]
    run_concurrently(spark, write_actions)


def write_predictions(scored_df: DataFrame, path: str) -> None:
    """Write `patient_id` and `probability` as CSV headed SUBJECT_ID,MORTALITY.

    The write fails if an id has no score or a score has no id.
    """
    valid = F.expr(
        "patient_id IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)"
    )
    score = F.when(valid, F.col("probability")).otherwise(
        F.raise_error("every patient id needs a score and every score an id")
    )
    output_df = scored_df.select(
        F.col("patient_id").alias("SUBJECT_ID"), score.alias("MORTALITY")
    )
    write_delimited(output_df, path, header=True)


def _build_cast_exprs(schema: StructType) -> list[str]:
    return [
        f"try_cast(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
        for c in schema
    ]
