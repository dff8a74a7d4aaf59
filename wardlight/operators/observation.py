"""Index dates and observation windows for mortality prediction.

Predictions are made as of each patient's index date: a fixed number of days before death for
deceased patients, and the last event date for living patients. Only events in the observation
window ending on that date are used as features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.scratch import materialize_if_needed
from wardlight.support.skew import HotKeys, Join, lookup_join

PREDICTION_DAYS = 30
OBSERVATION_DAYS = 2000


def label_events(
    events_df: DataFrame, mortality_df: DataFrame, join_fn: Join = lookup_join
) -> DataFrame:
    """Add `label` and `death_date` to rows with a non-null `patient_id`.

    Patients with a mortality record labelled 1 are deceased as of the earliest such record.
    Patients with no labelled record are alive (label 0). All others have an ambiguous outcome and
    are dropped. Input with one row per patient has no hot keys, so `join_fn` can be a plain join.
    """
    is_deceased = F.col("label") == 1
    outcomes_df = (
        mortality_df.filter("patient_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.max(is_deceased).alias("died"),
            F.min(F.when(is_deceased, F.col("death_date"))).alias("death_date"),
        )
    )
    joined_df = join_fn(
        events_df.filter("patient_id IS NOT NULL"), outcomes_df, "patient_id", "left"
    )
    return joined_df.filter("died IS NOT FALSE").select(
        *events_df.columns,
        F.when(F.col("died"), 1).otherwise(0).alias("label"),
        "death_date"
    )


def get_last_event_dates(events_df: DataFrame) -> DataFrame:
    """Return `last_date` and `n_rows` per patient, including events with no code or value."""
    by_patient = events_df.filter("patient_id IS NOT NULL").groupBy("patient_id")
    return by_patient.agg(
        F.max("event_date").alias("last_date"), F.count("*").alias("n_rows")
    )


def compute_index_dates(
    events_df: DataFrame,
    mortality_df: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Return the `label`, `index_date` and event count (`n_rows`) for each patient."""
    deceased_index_date = F.date_sub("death_date", prediction_days)
    index_date = F.when(F.col("label") == 1, deceased_index_date).otherwise(
        F.col("last_date")
    )
    return label_events(
        get_last_event_dates(events_df), mortality_df, DataFrame.join
    ).select("patient_id", "label", index_date.alias("index_date"), "n_rows")


def index_events(
    events_df: DataFrame,
    mortality_df: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Add `label`, `index_date` and `days_before_index`, which is negative after the index date.

    Index dates are aggregated and joined back to avoid skew: a window partitioned by patient would
    send the longest patient history to a single task.
    """
    return _join_index_dates(
        events_df, compute_index_dates(events_df, mortality_df, prediction_days)
    )


def index_new_events(events_df: DataFrame) -> DataFrame:
    """Like `index_events`, but for unlabelled data: the index date is the last event date."""
    return _join_index_dates(
        events_df,
        get_last_event_dates(events_df).withColumnRenamed("last_date", "index_date"),
    )


def filter_observation_window(
    indexed_df: DataFrame, days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Keep events with a non-null value from 0 to `days` days before the index date, inclusive."""
    return indexed_df.filter(
        F.col("value").isNotNull() & F.col("days_before_index").between(0, days)
    )


def build_event_count_features(
    windowed_df: DataFrame, passthrough_col: str = "label"
) -> DataFrame:
    """Count events per patient and code as `n_events`.

    `passthrough_col` must be constant per patient. Lab tests are counted like any other event.
    """
    coded_events_df = windowed_df.filter("event_id IS NOT NULL")
    return coded_events_df.groupBy("patient_id", "event_id", passthrough_col).agg(
        F.count("*").alias("n_events")
    )


def _join_index_dates(events_df: DataFrame, index_dates_df: DataFrame) -> DataFrame:
    index_dates_df = materialize_if_needed(index_dates_df)
    hot_keys = HotKeys(index_dates_df.select("patient_id", "n_rows"))
    valid_events_df = events_df.filter("patient_id IS NOT NULL")
    indexed_df = lookup_join(
        valid_events_df, index_dates_df.drop("n_rows"), "patient_id", hot_keys=hot_keys
    )
    return indexed_df.withColumn(
        "days_before_index", F.datediff("index_date", "event_date")
    )
