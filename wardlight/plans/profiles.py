"""Jobs that compare the event histories of living and deceased patients."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import lower
from wardlight.operators import profiling
from wardlight.plans.inputs import read_events_and_mortality
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.catalog import publish_cohort_tables
from wardlight.sources.delimited import write_delimited
from wardlight.sources.tables import Source
from wardlight.support.concurrency import run_concurrently
from wardlight.support.scratch import resolve_output_folder, materialize_if_needed


def cohort_profile_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 5,
    database: str | None = None,
) -> DataFrame:
    """Build the full cohort profile in long format: `cohort`, `measure`, `item` and `value`.

    Includes summary statistics for per-patient event count, encounter count and record length,
    and the top `k` diagnoses, labs and medications with their rank in `place`. Registers the cohort
    views, saves the report to `profile`, and exports each summary to `<measure>_<cohort>` as one
    line. If `database` is set, the two source tables and the views are also recreated in the
    catalog. The events are scanned twice.
    """
    output = resolve_output_folder(spark, output)
    events, mortality = read_events_and_mortality(spark, source)
    histories = materialize_if_needed(
        profiling.summarise_patient_histories(events, mortality)
    )
    join_fn = profiling.make_skew_aware_join(histories)
    profiling.register_cohort_views(events, mortality, join_fn)
    if database is not None:
        publish_cohort_tables(spark, source, database)

    statistics = (
        profiling.compute_history_stats(histories)
        .unpivot(["cohort", "measure"], None, "item", "value")
        .filter("NOT (measure = 'event_count' AND item = 'median')")
    )
    top_code_counts = profiling.get_top_codes(
        events, mortality, k, join=join_fn
    ).select(
        "cohort",
        F.concat(F.lit("top_"), lower("category")).alias("measure"),
        F.col("event_id").alias("item"),
        F.col("n_events").cast("double").alias("value"),
        "place",
    )
    report = save_artifact(
        statistics.unionByName(top_code_counts, allowMissingColumns=True),
        f"{output}/profile",
    )
    summary_keys = product(profiling.MEASURES, profiling.COHORTS)
    run_concurrently(
        spark, [partial(_export_summary, report, *key, output) for key in summary_keys]
    )
    return report


def cohort_event_views(
    spark: SparkSession, source: Source, *, database: str | None = None
) -> DataFrame:
    """Register both source tables and the alive and dead views, and return the views' union.

    The registrations are session-scoped. If `database` is set, also publish them to the catalog.
    """
    profiling.register_cohort_views(*read_events_and_mortality(spark, source))
    if database is not None:
        publish_cohort_tables(spark, source, database)
    return spark.sql("""
        SELECT 'alive' AS cohort, * FROM alive_events
        UNION ALL
        SELECT 'dead' AS cohort, * FROM dead_events""")


def event_count_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the number of coded events per patient for the alive and dead cohorts."""
    return profiling.compute_event_count_stats(
        *read_events_and_mortality(spark, source)
    )


def encounter_count_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the number of distinct event dates per patient for the alive and dead cohorts."""
    return profiling.compute_encounter_count_stats(
        *read_events_and_mortality(spark, source)
    )


def record_length_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise patient record length in days for the alive and dead cohorts."""
    return profiling.compute_record_length_stats(
        *read_events_and_mortality(spark, source)
    )


def top_codes(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Return the `k` most frequent diagnosis, lab and medication codes for each cohort."""
    return profiling.get_top_codes(*read_events_and_mortality(spark, source), k)


def approx_cohort_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each cohort's size, distinct counts and typical patient history using sketches."""
    return profiling.estimate_cohort_profile(*read_events_and_mortality(spark, source))


def _export_summary(report: DataFrame, measure: str, cohort: str, output: str) -> None:
    stat_types = {"avg": "double", "median": "double", "min": "bigint", "max": "bigint"}
    if measure == "event_count":
        del stat_types["median"]
    agg_exprs = [
        F.expr(f"max(if(item = '{stat}', value, NULL))").cast(stat_types[stat])
        for stat in stat_types
    ]
    statistics = report.filter(
        (F.col("measure") == measure) & (F.col("cohort") == cohort)
    )
    summary = statistics.coalesce(1).groupBy("cohort").agg(*agg_exprs).drop("cohort")
    write_delimited(summary, f"{output}/{measure}_{cohort}")
