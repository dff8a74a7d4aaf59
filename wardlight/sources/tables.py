"""Locate a job's input tables and read them with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.code_lists import read_list_files
from wardlight.sources.delimited import read_delimited, read_csv_with_header
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.svmlight import read_sample_lines
from wardlight.support.files import exists

Source = str | Mapping[str, str]
"""A directory of `<table>.parquet`, `<table>.csv` or `<table>` entries, or a name-to-path map."""


def locate_table(spark: SparkSession, source: Source, name: str) -> str:
    """Resolve the path of the named table in `source`."""
    if isinstance(source, Mapping):
        if name in source:
            return str(source[name]).rstrip("/")
    else:
        for suffix in (".parquet", ".csv", ""):
            if exists(spark, path := f"{source}/{name}{suffix}"):
                return path
    raise FileNotFoundError(f"no table {name!r} in {source}")


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Model tables and paths ending in `.parquet` are read as Parquet. Otherwise, events and mortality
    are headerless, unquoted text; code lists have one file per list; sparse samples are `training`
    and `testing` files; and all other tables are CSV with a header.
    """
    path = locate_table(spark, source, name)
    schema = SCHEMAS[name]
    if path.endswith(".parquet") or name in ("model_weights", "mortality_model"):
        return spark.read.schema(schema).parquet(path)
    if name in ("clinical_events", "mortality"):
        return read_delimited(spark, path, schema)
    if name == "code_lists":
        return read_list_files(spark, path)
    if name == "svm_lines":
        return read_sample_lines(spark, path)
    return read_csv_with_header(spark, path, schema)
