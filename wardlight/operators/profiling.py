"""Profile and compare the event histories of living and deceased patients.

A patient counts as deceased if they appear in any mortality row, regardless of its label. Events
with a null patient id are ignored, and duplicate events are counted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.scratch import materialize_if_needed
from wardlight.support.skew import HotKeys, Join, lookup_join

COHORTS = ("alive", "dead")
MEASURES = ("event_count", "encounter_count", "record_length")

# Event code prefixes for diagnoses, lab tests and drugs.
CODE_CATEGORIES = ("DIAG", "LAB", "DRUG")

# 2**14 registers give distinct counts a standard error below 1%.
SKETCH_LOG_SIZE = 14


def with_cohort(
    df: DataFrame, mortality: DataFrame, join: Join = lookup_join
) -> DataFrame:
    """Add a `cohort` column ('alive' or 'dead'), dropping rows with a null `patient_id`.

    A table with one row per patient has no hot keys to detect, so it can use a plain `join`.
    """
    deceased = (
        _drop_null_patient_ids(mortality)
        .selectExpr("patient_id", "'dead' AS cohort")
        .distinct()
    )
    return join(_drop_null_patient_ids(df), deceased, "patient_id", "left").fillna(
        "alive", "cohort"
    )


def make_skew_aware_join(histories: DataFrame) -> Join:
    """Return a `lookup_join` for events, with hot keys from `summarise_patient_histories`."""
    return partial(
        lookup_join, hot_keys=HotKeys(histories.select("patient_id", "event_count"))
    )


def split_by_cohort(
    events: DataFrame, mortality: DataFrame, join: Join = lookup_join
) -> tuple[DataFrame, DataFrame]:
    """Split events into (alive, dead) DataFrames of `patient_id`, `event_id` and `event_date`."""
    cohort_events = with_cohort(
        events.select("patient_id", "event_id", "event_date"), mortality, join
    )
    return tuple(
        cohort_events.filter(F.col("cohort") == cohort).drop("cohort")
        for cohort in COHORTS
    )


def register_cohort_views(
    events: DataFrame, mortality: DataFrame, join: Join = lookup_join
) -> None:
    """Register `events`, `mortality`, `alive_events` and `dead_events` as temporary views.

    Existing views are replaced; the underlying files are never modified.
    """
    alive_events, dead_events = split_by_cohort(events, mortality, join)
    events.createOrReplaceTempView("events")
    mortality.createOrReplaceTempView("mortality")
    alive_events.createOrReplaceTempView("alive_events")
    dead_events.createOrReplaceTempView("dead_events")


def summarise_patient_histories(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return each patient's cohort, coded event count, distinct event days and span in days."""
    daily_counts = events.groupBy("patient_id", "event_date").agg(
        F.count("event_id").alias("n")
    )
    histories = daily_counts.groupBy("patient_id").agg(
        F.sum("n").alias("event_count"),
        F.count("event_date").alias("encounter_count"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("record_length"),
    )
    return with_cohort(histories, mortality, DataFrame.join)


def compute_history_stats(
    histories: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute `avg`, `median`, `min` and `max` per `cohort` and `measure`.

    `histories` is the output of `summarise_patient_histories`. The median is exact: Spark keeps
    one counter per distinct value, and day and event counts have low cardinality regardless of
    the number of patients.
    """
    unpivoted = histories.unpivot("cohort", list(measures), "measure", "n")
    return (
        unpivoted.filter("n IS NOT NULL")
        .groupBy("cohort", "measure")
        .agg(
            F.avg("n").alias("avg"),
            F.percentile("n", 0.5).alias("median"),
            F.min("n").alias("min"),
            F.max("n").alias("max"),
        )
    )


def compute_event_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Compute the mean, min and max number of coded events per patient, by cohort."""
    histories = summarise_patient_histories(events, mortality)
    return compute_history_stats(histories, ["event_count"]).drop("measure", "median")


def compute_encounter_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Compute the mean, median, min and max distinct event days per patient, by cohort."""
    return compute_history_stats(
        summarise_patient_histories(events, mortality), ["encounter_count"]
    ).drop("measure")


def compute_record_length_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Compute the mean, median, min and max days from first to last patient event, by cohort."""
    return compute_history_stats(
        summarise_patient_histories(events, mortality), ["record_length"]
    ).drop("measure")


def get_top_codes(
    events: DataFrame,
    mortality: DataFrame,
    k: int = 5,
    prefixes: Sequence[str] = CODE_CATEGORIES,
    join: Join = lookup_join,
) -> DataFrame:
    """Return the `k` most frequent codes per cohort and category; ties go to the lower code."""
    code = F.col("event_id")
    category = F.coalesce(
        *[F.when(code.startswith(prefix), prefix) for prefix in prefixes]
    )
    coded_events = events.filter(category.isNotNull()).select("patient_id", "event_id")
    counts = (
        with_cohort(coded_events, mortality, join).groupBy("cohort", "event_id").count()
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY cohort, category ORDER BY n_events DESC, event_id)"
    )
    return (
        counts.select(
            "cohort", category.alias("category"), code, F.col("count").alias("n_events")
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
    )


def estimate_cohort_profile(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Estimate cohort size statistics from per-patient counts and one code sketch per cohort.

    Event, patient and encounter counts are exact. The distinct code count is a HyperLogLog
    estimate, and the median and p99 of events per patient have a rank error of at most 0.01%.
    """
    histories = materialize_if_needed(summarise_patient_histories(events, mortality))
    cohort_stats = histories.groupBy("cohort").agg(
        F.sum("event_count").alias("n_events"),
        F.count("*").alias("n_patients"),
        F.sum("encounter_count").alias("n_encounters"),
        F.percentile_approx("event_count", [0.5, 0.99]).alias("quantiles"),
    )
    hashed_codes = events.filter("event_id IS NOT NULL").selectExpr(
        "patient_id", "xxhash64(event_id) code"
    )
    sketches = (
        with_cohort(hashed_codes, mortality, make_skew_aware_join(histories))
        .groupBy("cohort")
        .agg(F.hll_sketch_agg("code", SKETCH_LOG_SIZE).alias("codes"))
    )
    return cohort_stats.join(sketches, "cohort", "left").selectExpr(
        "cohort",
        "n_events",
        "n_patients",
        "zeroifnull(hll_sketch_estimate(codes)) AS n_codes",
        "n_encounters",
        "quantiles[0] AS median_events",
        "quantiles[1] AS p99_events",
    )


def _drop_null_patient_ids(df: DataFrame) -> DataFrame:
    return df.filter("patient_id IS NOT NULL")
