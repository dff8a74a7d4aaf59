"""Incrementally update mortality count features from numbered batches of events and deaths.

New events and deaths shift a patient's index date and observation window, so counts are not
additive. Features for the patients in a batch are recomputed from their stored history, and only
changed features are written. History and features are bucketed by patient, so only the affected
patients' buckets are read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.observation import (
    build_event_count_features,
    index_events,
    filter_observation_window,
)
from wardlight.sources.buckets import get_bucket_ids, read_buckets, write_buckets
from wardlight.streaming.upserts import UpsertTable
from wardlight.support.scratch import (
    materialize,
    drop_scratch_tables,
    materialize_if_needed,
)
from wardlight.support.skew import lookup_join

_KEYS = ["patient_id", "event_id"]


@dataclass(frozen=True)
class FeatureStore:
    """Count features and their source event and mortality history, stored under `folder`."""

    spark: SparkSession
    folder: str

    @property
    def features(self) -> UpsertTable:
        """The count feature table, which uses delivery numbers as batch IDs."""
        schema = "patient_id bigint, event_id string, label int, n_events bigint"
        path = f"{self.folder}/event_features"
        return UpsertTable(self.spark, path, schema, _KEYS, bucket_by="patient_id")

    def apply(self, batch_id: int, events: DataFrame, mortality: DataFrame) -> None:
        """Idempotently merge a batch into the store. Batch IDs are consecutive and start at 0."""
        if batch_id != 0 and not self.features.has_batch(batch_id - 1):
            raise ValueError(
                f"delivery {batch_id - 1} must be applied before delivery {batch_id}"
            )
        tables = {"events": events.drop("event_description"), "mortality": mortality}
        for name, df in tables.items():
            write_buckets(df, f"{self.folder}/history/{name}/{batch_id}", "patient_id")

        def read_history(
            name: str, since: int = 0, buckets: list[int] | None = None
        ) -> DataFrame:
            paths = [
                f"{self.folder}/history/{name}/{n}" for n in range(since, batch_id + 1)
            ]
            return read_buckets(self.spark, paths, tables[name].schema, buckets)

        if batch_id == 0:
            self.features.upsert(
                _counts(read_history("events"), read_history("mortality")), batch_id
            )
            return

        event_keys, death_keys = (
            read_history(name, batch_id).select("patient_id") for name in tables
        )
        affected_ids = materialize(event_keys.union(death_keys).dropna().distinct())
        buckets = get_bucket_ids(affected_ids, "patient_id")
        bucket_events = read_history("events", buckets=buckets)
        affected_events = materialize_if_needed(
            lookup_join(bucket_events, affected_ids, "patient_id", "left_semi")
        )
        previous = self.features.read(batch_id - 1, buckets).join(
            affected_ids, "patient_id", "left_semi"
        )
        diff = compare_features(
            previous,
            _counts(affected_events, read_history("mortality", buckets=buckets)),
        )
        changes = diff.filter("change_type != 'unchanged'").selectExpr(
            *_KEYS, "label", "n_events", "change_type = 'deleted' AS is_deleted"
        )
        self.features.upsert(changes, batch_id)
        drop_scratch_tables(affected_ids, affected_events)

    def changes(self, batch_id: int) -> DataFrame:
        """Compare all stored features before and after a batch."""
        return compare_features(
            self.features.read(batch_id - 1), self.features.read(batch_id)
        )


def compare_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new label and count, plus `change_type`, for features in either input."""
    old_df = before.selectExpr(*_KEYS, "label AS old_label", "n_events AS old_count")
    change_type = """
        CASE WHEN old_count IS NULL THEN 'inserted'
             WHEN n_events IS NULL THEN 'deleted'
             WHEN label = old_label AND n_events = old_count THEN 'unchanged'
             ELSE 'updated' END AS change_type"""
    return old_df.join(after, _KEYS, "full").selectExpr("*", change_type)


def _counts(events: DataFrame, mortality: DataFrame) -> DataFrame:
    return build_event_count_features(
        filter_observation_window(index_events(events, mortality))
    )
