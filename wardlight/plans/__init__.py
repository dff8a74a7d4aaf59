"""Jobs: functions that take a SparkSession and a table source and return a DataFrame.

Jobs that write files take an `output` folder, which defaults to a new scratch folder. Each module
has a companion `_sql` module with DuckDB reference queries that the tests use to verify exact
results.
"""
