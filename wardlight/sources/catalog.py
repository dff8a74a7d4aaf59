"""Register input tables in the catalog so other sessions and SQL tools can query them."""

from pyspark.sql import SparkSession

from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.tables import Source, locate_table
from wardlight.support.files import qualify_path

_RAW_TEXT_OPTIONS = {"quote": "", "dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE"}


def publish_cohort_tables(spark: SparkSession, source: Source, database: str) -> None:
    """Recreate the `events` and `mortality` tables and the `alive_events` and `dead_events` views.

    Both tables are external, so replacing them does not modify any data files. If either name
    belongs to a managed table, that table is left unchanged and `ValueError` is raised.
    """
    quoted_db = f"`{database.replace('`', '``')}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    tables = {
        f"{quoted_db}.events": "clinical_events",
        f"{quoted_db}.mortality": "mortality",
    }
    for name, source_table in tables.items():
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not an external table")
        path = qualify_path(spark, locate_table(spark, source, source_table))
        file_format, options = (
            ("parquet", {}) if path.endswith(".parquet") else ("csv", _RAW_TEXT_OPTIONS)
        )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, path, file_format, SCHEMAS[source_table], **options
        )

    for view, exists_operator in [
        ("alive_events", "NOT EXISTS"),
        ("dead_events", "EXISTS"),
    ]:
        spark.sql(
            f"""
            CREATE OR REPLACE VIEW {quoted_db}.{view} AS
            SELECT patient_id, event_id, event_date FROM {quoted_db}.events e
            WHERE patient_id IS NOT NULL
              AND {exists_operator} (SELECT 1 FROM {quoted_db}.mortality m WHERE m.patient_id = e.patient_id)"""
        )
