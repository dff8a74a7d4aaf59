"""Helpers to build test inputs and compare Spark results with expected rows or DuckDB output."""

import datetime
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.sources.schemas import SCHEMAS
from wardlight.support.sizing import SMALL_INPUT_SETTING

# With this config no input counts as small, so jobs take the code paths meant for a large cluster.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

parse_date = datetime.date.fromisoformat


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema: str, rows):
    """Create a DataFrame from `rows`. `schema` is an input table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.is_file() and path.stem in sql:
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def assert_rows(result, expected, tolerance: float = 1e-9) -> None:
    """Assert that a result contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{actual[:20]} instead of {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(folder, sql)
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of all text part files in `folder`, in file name order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line.decode() for path in part_files for line in path.read_bytes().splitlines()
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
