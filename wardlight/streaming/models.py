"""Online model training on streams.

A model is one small object rather than per-key state, so it is saved as a versioned table after
each micro-batch. Batch n always starts from the model of batch n - 1, so replays are idempotent.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators.clustering import Centres, assign_clusters, update_kmeans
from wardlight.operators.descent import minimise
from wardlight.operators.logistic import (
    MAX_WEIGHTS,
    L2_PENALTY,
    describe_features,
    run_optimisers,
)
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.svmlight import valid_samples
from wardlight.streaming.arrivals import start
from wardlight.streaming.upserts import list_committed_batches
from wardlight.support.batches import resident
from wardlight.support.sizing import collect_bounded

BATCH_TOLERANCE = 1e-3

_ONLINE_SCHEMA = (
    "idx int, n_seen bigint, weight double, certainty double, n_samples bigint"
)


def start_kmeans_stream(
    points: DataFrame,
    initial_centres: Centres,
    base_dir: str,
    decay: float = 1.0,
    time_unit: str = "points",
    interval: str | None = None,
) -> StreamingQuery:
    """Run `update_kmeans` on each micro-batch of `coords` and save the model and assignments."""
    spark = points.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = load_latest_centres(spark, base_dir, initial_centres, batch_id - 1)
        model, _ = update_kmeans(batch_df, previous, decay, time_unit)
        assignments = assign_clusters(batch_df, model.positions).drop("coords")
        assignments.write.parquet(
            f"{base_dir}/assignments/batch_id={batch_id}", "overwrite"
        )
        _save_model(model.to_table(spark), f"{base_dir}/centres", batch_id)

    return start(
        points.writeStream.foreachBatch(process_batch),
        f"{base_dir}/centres/progress",
        interval,
    )


def load_latest_centres(
    spark: SparkSession,
    base_dir: str,
    initial_centres: Centres,
    as_of: float = float("inf"),
) -> Centres:
    """Load the latest model saved by `start_kmeans_stream`, or `initial_centres` if none exists."""
    model_paths = _find_latest_model_paths(spark, f"{base_dir}/centres", as_of)
    if not model_paths:
        return initial_centres
    return Centres.from_table(spark.read.schema(Centres.SCHEMA).parquet(*model_paths))


def start_logistic_stream(
    lines: DataFrame,
    base_dir: str,
    mu: float = L2_PENALTY,
    interval: str | None = None,
    tolerance: float = BATCH_TOLERANCE,
) -> StreamingQuery:
    """Train logistic regression on a stream of SVMlight lines without revisiting earlier batches.

    Earlier batches are summarised by the curvature of their loss for each weight, stored as
    `certainty`. Each batch minimises its own regularised loss plus a penalty on deviation from the
    previous weights, scaled by that curvature. Weights of rare features can therefore still adapt,
    and no learning rate is needed. Each batch is fitted until its objective is within the relative
    `tolerance` of the minimum.
    """
    if mu <= 0:
        raise ValueError(
            "the penalty must be positive, or the best weights may be infinite"
        )
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = load_latest_weights(spark, base_dir, batch_id - 1)
        training_df = valid_samples(batch_df.select("line")).withColumn(
            "members", F.lit([1])
        )
        with resident(training_df) as samples:
            model = _learn(
                samples,
                collect_bounded(previous, MAX_WEIGHTS, "weights"),
                mu,
                tolerance,
            )
        _save_model(
            spark.createDataFrame(model, _ONLINE_SCHEMA),
            f"{base_dir}/weights",
            batch_id,
        )

    return start(
        lines.writeStream.foreachBatch(process_batch),
        f"{base_dir}/weights/progress",
        interval,
    )


def load_latest_weights(
    spark: SparkSession, base_dir: str, as_of: float = float("inf")
) -> DataFrame:
    """Load the latest model saved by `start_logistic_stream`; empty before the first batch."""
    return spark.read.schema(_ONLINE_SCHEMA).parquet(
        *_find_latest_model_paths(spark, f"{base_dir}/weights", as_of)
    )


def _learn(
    samples: DataFrame, previous: pa.Table, mu: float, tolerance: float
) -> pa.Table:
    batch_stats = describe_features(samples)
    previous_indices = previous["idx"].to_numpy()
    indices = np.union1d(previous_indices, batch_stats.indices)
    n_previous_samples = previous["n_samples"].to_numpy().max(initial=0)

    def reindex_column(name: str, default: float) -> np.ndarray:
        values = np.full(len(indices), default)
        values[np.searchsorted(indices, previous_indices)] = previous[name].to_numpy()
        return values

    n_seen = reindex_column("n_seen", 0)
    previous_weights = reindex_column("weight", 0.0)
    curvature = reindex_column("certainty", 2 * mu * n_previous_samples)
    n_seen[np.searchsorted(indices, batch_stats.indices)] += batch_stats.counts

    stiff_positions = np.searchsorted(indices, batch_stats.stiff())
    optimiser = minimise(previous_weights, curvature, mu, stiff_positions, tolerance)
    (minimum,) = run_optimisers(samples, indices, stiff_positions, [optimiser])
    return pa.table(
        {
            "idx": indices,
            "n_seen": n_seen,
            "weight": minimum.point,
            "certainty": minimum.curvature,
            "n_samples": np.full(len(indices), n_previous_samples + minimum.n),
        }
    )


def _save_model(model: DataFrame, model_dir: str, batch_id: int) -> None:
    save_artifact(model.coalesce(1), f"{model_dir}/{batch_id}")


def _find_latest_model_paths(
    spark: SparkSession, model_dir: str, as_of: float
) -> list[str]:
    """Return the latest model path up to batch `as_of` as a one-element list, or an empty list."""
    return [
        f"{model_dir}/{n}"
        for n in list_committed_batches(spark, model_dir)
        if n <= as_of
    ][-1:]
