"""Tests that streaming results match the batch jobs across micro-batches, restarts and replays."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    parse_date,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)
from wardlight.operators.clustering import Centres
from wardlight.plans import (
    intake_sql,
    streams,
)
from wardlight.sources.schemas import SCHEMAS
from wardlight.streaming import deliveries
from wardlight.streaming.upserts import UpsertTable, list_committed_batches
from wardlight.support.batches import deduplicate_within_partitions


class LandingZone:
    """Simulates incremental file delivery and keeps a batch copy of all delivered rows."""

    def __init__(
        self, folder: Path, tables: dict[str, list], feeds: list[str], n_parts: int = 3
    ):
        self.folder = folder
        self.tables = tables
        self.feeds = feeds
        self.n_parts = n_parts
        self.output = str(folder / "output")
        self.so_far = write_tables(folder / "so_far", **tables)
        self.source = {name: f"{self.so_far}/{name}.parquet" for name in SCHEMAS}
        self.source.update({name: str(folder / name) for name in feeds})
        self.delivered = {name: [] for name in feeds}

    def deliver(self, *parts: int) -> None:
        for name in self.feeds:
            (self.folder / name).mkdir(exist_ok=True)
            for part in parts:
                rows = self.tables[name][part :: self.n_parts]
                path = self.folder / "in_transit"
                pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)
                os.utime(path, (1e9 + part, 1e9 + part))
                path.rename(self.folder / name / f"{part}")
                self.delivered[name] += rows
        write_tables(Path(self.so_far), **self.tables | self.delivered)

    def lose_last_commit(self) -> None:
        """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
        commit_dirs = list(Path(self.output).rglob("commits"))
        assert commit_dirs
        for commit_dir in commit_dirs:
            last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
            (commit_dir / f"{last_batch_id}").unlink()
            (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_streaming_kmeans_matches_sequential_updates(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(40, 4))
    tables = {"patient_vectors": list(enumerate(vectors.tolist()))}
    landing = LandingZone(tmp_path, tables, ["patient_vectors"])
    landing.deliver(0, 1)
    streams.stream_kmeans(
        spark, landing.source, landing.output, width=4, files_per_batch=1
    )
    landing.lose_last_commit()
    landing.deliver(2)
    model = streams.stream_kmeans(
        spark, landing.source, landing.output, width=4, files_per_batch=1
    )

    centres = np.eye(3)[:, [0, 1, 2, 0]]
    weights = np.full(3, 0.5)
    assignments = []

    def assign_clusters(points):
        return np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)

    for batch in range(3):
        points = vectors[batch::3]
        clusters = assign_clusters(points)
        for cluster in range(3):
            total = weights[cluster] * centres[cluster] + points[
                clusters == cluster
            ].sum(axis=0)
            weights[cluster] += (clusters == cluster).sum()
            centres[cluster] = total / weights[cluster]
        assignments += [
            (p, c, batch) for p, c in zip(range(batch, 40, 3), assign_clusters(points))
        ]
    assert_rows(
        model,
        [(c, idx, centre, weights[c]) for (c, idx), centre in np.ndenumerate(centres)],
    )
    assignments_df = spark.read.parquet(f"{landing.output}/assignments")
    assert_rows(assignments_df.select("patient_id", "cluster", "batch_id"), assignments)


def test_streaming_kmeans_uses_configured_initial_centres(spark, tmp_path):
    centres = Centres.random(2, k=4, seed=7)
    centres.to_table(spark).write.parquet(centres_path := str(tmp_path / "start"))
    point = centres.positions[3] + 0.03
    landing = LandingZone(
        tmp_path, {"patient_vectors": [(1, point.tolist())]}, ["patient_vectors"]
    )
    landing.deliver(0)
    centres.positions[3] += 0.02
    centres.weights[3] += 1
    for run_id, init in enumerate(["random", centres_path]):
        model = streams.stream_kmeans(
            spark,
            landing.source,
            f"{tmp_path}/{run_id}",
            width=2,
            k=4,
            start=init,
            seed=7,
        )
        assert_rows(model, collect_sorted_rows(centres.to_table(spark)))
    with pytest.raises(ValueError, match="3 centres"):
        streams.stream_kmeans(
            spark, landing.source, landing.output, width=2, start=centres_path
        )


def load_valid_samples(folder: str, split: str) -> list[tuple]:
    rows = collect_sorted_rows(run_sql(folder, intake_sql.PARSED_SPARSE_LINES))
    return [row[3:] for row in rows if row[1:3] == (split, "ok")]


def test_single_pass_streaming_logistic_auc_is_close_to_batch_fit(
    spark, sample_tables, tmp_path
):
    lines = collect_sorted_rows(run_sql(sample_tables, "FROM svm_lines"))
    landing = LandingZone(tmp_path, {"svm_lines": lines}, ["svm_lines"], n_parts=4)
    landing.deliver(0, 1, 2, 3)
    model = streams.stream_logistic(
        spark, landing.source, landing.output, files_per_batch=1
    )
    indices, _, weights = zip(*collect_sorted_rows(model))
    train_data = brute_force.to_dense_samples(
        load_valid_samples(sample_tables, "training"), indices
    )
    x_test, y_test = brute_force.to_dense_samples(
        load_valid_samples(sample_tables, "testing"), indices
    )
    batch_auc = brute_force.roc_auc(
        y_test, x_test @ brute_force.fit_logistic_weights(*train_data, 0.001)
    )
    assert brute_force.roc_auc(y_test, x_test @ weights) > batch_auc - 0.05


def test_mortality_only_delivery_shifts_observation_window(spark, tmp_path):
    events = [
        (p, code, None, parse_date(date), 1.0)
        for p in (1, 2)
        for code, date in [("A", "2010-01-01"), ("B", "2010-06-01")]
    ]
    output = str(tmp_path / "store")
    first_delivery = write_tables(tmp_path / "first", clinical_events=events)
    streams.refresh_event_features(spark, first_delivery, output, delivery=0)
    second_delivery = write_tables(
        tmp_path / "second", mortality=[(1, parse_date("2010-06-15"), 1)]
    )
    assert_rows(
        streams.refresh_event_features(spark, second_delivery, output, delivery=1),
        [
            (1, "A", 0, 1, 1, 1, "updated"),
            (1, "B", 0, 1, None, None, "deleted"),
            (2, "A", 0, 1, 0, 1, "unchanged"),
            (2, "B", 0, 1, 0, 1, "unchanged"),
        ],
    )
    assert spark.read.parquet(f"{output}/event_features/changes/1").count() == 2


def test_reads_are_unaffected_by_snapshots_and_uncommitted_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], batches_per_snapshot=2
    )
    assert table.read().count() == 0
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 2, False)],
        [(2, None, True)],
        [(3, 4, False)],
        [(3, 5, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            frame(spark, "key int, value int, is_deleted boolean", rows), batch_id
        )
    assert (tmp_path / "snapshots" / "2").exists()
    assert_rows(table.read(), [(1, 2), (3, 5)])
    assert_rows(table.read(as_of=1), [(1, 2), (2, 1)])
    for folder in ("changes", "snapshots"):
        (tmp_path / folder / "4" / "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, 2), (3, 4)])


def test_table_without_history_prunes_only_superseded_batches_from_current_run(
    spark, tmp_path
):
    for batch_ids in (range(1), range(1, 5)):
        table = UpsertTable(
            spark,
            str(tmp_path),
            "id long",
            ["id"],
            batches_per_snapshot=2,
            keeps_history=False,
        )
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert list_committed_batches(spark, f"{tmp_path}/changes") == [0, 2, 3, 4]
    assert_rows(table.read(), zip(range(5)))


def test_single_patient_delivery_reads_only_one_bucket(spark, tmp_path, monkeypatch):
    events = [
        (patient, "A", None, parse_date("2010-01-01"), 1.0) for patient in range(20)
    ]
    store = deliveries.FeatureStore(spark, str(tmp_path))
    no_deaths = frame(spark, "mortality", [])
    store.apply(0, frame(spark, "clinical_events", events), no_deaths)
    input_files = []
    monkeypatch.setattr(
        UpsertTable, "upsert", lambda _, df, __: input_files.extend(df.inputFiles())
    )
    store.apply(1, frame(spark, "clinical_events", events[:1]), no_deaths)
    bucket_dirs = [Path(path).parent for path in input_files if str(tmp_path) in path]
    assert len(bucket_dirs) == 3 and len({folder.name for folder in bucket_dirs}) == 1


def test_hot_key_rows_are_deduplicated_within_each_partition(spark):
    codes = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "7 AS visit", "id % 5 AS code"
    )
    assert_rows(
        deduplicate_within_partitions(codes), [(7, code) for code in range(5)] * 3
    )
