"""A keyed Parquet table that supports upserts and deletes without a full rewrite per batch."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.graph import get_latest_records
from wardlight.sources import buckets
from wardlight.sources.artifacts import is_complete
from wardlight.support.files import glob_paths, resolve_hadoop_path

BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as numbered batches of changed rows under `path`.

    Write cost scales with the changes rather than the table size. Rewriting a batch overwrites it,
    so replays are idempotent. For each key, the row with the greatest `newest_by` values is kept,
    with ties resolved to the later batch. Periodic snapshots limit read amplification.

    Setting `bucket_by` to a key column enables bucket pruning on read. If `keeps_history` is false,
    data written by this instance is deleted once two snapshots supersede it. Data from earlier runs
    is never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT
    bucket_by: str | None = None
    keeps_history: bool = True
    _written: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch of changes. Rows where `is_deleted` is true are tombstones."""
        is_deleted = F.col("is_deleted") if "is_deleted" in df.columns else F.lit(False)
        metadata_columns = {
            "is_deleted": is_deleted,
            "batch_id": F.lit(batch_id).cast("long"),
        }
        self._write(df.withColumns(metadata_columns), "changes", batch_id)
        is_snapshot_due = batch_id > 0 and batch_id % self.batches_per_snapshot == 0
        if is_snapshot_due and not is_complete(
            self.spark, f"{self.path}/snapshots/{batch_id}"
        ):
            self._write(self._merged(batch_id), "snapshots", batch_id)
            self._expire(before=batch_id - self.batches_per_snapshot)

    def read(
        self, as_of: float = float("inf"), bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Merge committed batches up to `as_of` (default: all), optionally pruning by bucket."""
        return self._merged(as_of, bucket_ids).drop("is_deleted", "batch_id")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_complete(self.spark, f"{self.path}/changes/{batch_id}")

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        path = f"{self.path}/{subdir}/{batch_id}"
        if self.bucket_by:
            buckets.write_buckets(df, path, self.bucket_by)
        else:
            df.write.parquet(path, "overwrite")
        if not self.keeps_history:
            self._written[path] = batch_id

    def _expire(self, before: int) -> None:
        for path in [
            path for path, batch_id in self._written.items() if batch_id < before
        ]:
            fs, hadoop_path = resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            del self._written[path]

    def _merged(
        self, as_of: float, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, is_deleted boolean, batch_id bigint"
        versions = buckets.read_buckets(
            self.spark, self._folders(as_of), schema, bucket_ids
        )
        latest_df = get_latest_records(
            versions, self.keys, [*self.newest_by, "batch_id"]
        )
        return latest_df.filter("NOT is_deleted")

    def _folders(self, as_of: float) -> list[str]:
        snapshots = [
            n
            for n in list_committed_batches(self.spark, f"{self.path}/snapshots")
            if n <= as_of
        ]
        latest_snapshot = max(snapshots, default=-1)
        batch_ids = list_committed_batches(self.spark, f"{self.path}/changes")
        changes = [
            f"{self.path}/changes/{n}"
            for n in batch_ids
            if latest_snapshot < n <= as_of
        ]
        return (
            [f"{self.path}/snapshots/{latest_snapshot}", *changes]
            if snapshots
            else changes
        )


def list_committed_batches(spark: SparkSession, base_dir: str) -> list[int]:
    """Return the sorted IDs of the batches under `base_dir` that have a `_SUCCESS` marker."""
    markers = glob_paths(spark, f"{base_dir}/*/_SUCCESS")
    return sorted(int(marker.split("/")[-2]) for marker in markers)
