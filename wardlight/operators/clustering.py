"""Cluster dense vectors using k-means, incremental k-means or a Gaussian mixture model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scores import arg_max
from wardlight.support.batches import resident, sum_batches, to_lists, to_matrix
from wardlight.support.concurrency import run_concurrently
from wardlight.support.sizing import ConfigurableLimit, collect_bounded

N_CLUSTERS = 3
MAX_ITERATIONS = 20
CLUSTERING_SEED = 6250
INITIAL_WEIGHT = 0.5
MAX_MODEL_VALUES = ConfigurableLimit("spark.wardlight.maxCentreCoordinates", 5_000_000)

# Relative tolerance for ties in squared distance; smaller differences come from summation order.
TIE_TOLERANCE = 1e-13
# Fraction of the mean variance added to each covariance diagonal to keep the matrix invertible.
COVARIANCE_RIDGE = 1e-6
# EM converges when an iteration's log-likelihood gain falls below this fraction of the mixture's
# total improvement over a single Gaussian.
LIKELIHOOD_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Centres:
    """A k-means model with one row of `positions` and one entry in `weights` per cluster."""

    positions: np.ndarray
    weights: np.ndarray

    SCHEMA = "cluster int, idx int, centre double, weight double"

    @classmethod
    def random(
        cls, n_features: int, k: int = N_CLUSTERS, seed: int = CLUSTERING_SEED
    ) -> "Centres":
        """Initialize centres from a standard normal distribution."""
        positions = np.random.default_rng(seed).standard_normal((k, n_features))
        return cls(positions, np.full(k, INITIAL_WEIGHT))

    @classmethod
    def striped(cls, n_features: int, k: int = N_CLUSTERS) -> "Centres":
        """Initialize centres deterministically: centre c is 1 where index % k == c, else 0."""
        positions = np.arange(n_features) % k == np.arange(k)[:, None]
        return cls(positions.astype(float), np.full(k, INITIAL_WEIGHT))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per cluster and coordinate."""
        cluster, idx = np.indices(self.positions.shape, dtype=np.int32).reshape(2, -1)
        columns = [cluster, idx, self.positions.ravel(), self.weights[cluster]]
        table = pa.table(columns, ["cluster", "idx", "centre", "weight"])
        return spark.createDataFrame(table, self.SCHEMA)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "Centres":
        """Load a model from a DataFrame produced by `to_table`."""
        table = collect_bounded(model_df, MAX_MODEL_VALUES, "centre coordinates")
        table = table.sort_by([("cluster", "ascending"), ("idx", "ascending")])
        shape = len(table["cluster"].unique()), len(table["idx"].unique())
        weights = table["weight"].to_numpy()[table["idx"].to_numpy() == 0]
        return cls(table["centre"].to_numpy().reshape(shape), weights)


def assign_clusters(
    points: DataFrame, centres: np.ndarray, column: str = "coords"
) -> DataFrame:
    """Add the nearest centre's `cluster` id and `distance`, breaking ties by lowest id."""

    @F.arrow_udf("cluster int, distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        cluster, distance = _find_nearest_centres(to_matrix(vectors), centres)
        return pa.StructArray.from_arrays([cluster, distance], ["cluster", "distance"])

    return points.withColumn("nearest", find_nearest(column)).select(
        *points.columns, "nearest.*"
    )


def cluster_kmeans(
    points: DataFrame,
    k: int = N_CLUSTERS,
    max_iter: int = MAX_ITERATIONS,
    seed: int = CLUSTERING_SEED,
    column: str = "coords",
) -> DataFrame:
    """Fit MLlib k-means on all points and add `cluster` and `distance` columns.

    k-means|| initialization tends to pick isolated outliers, and random initialization can miss
    small clusters, so both are run and the model with the lower training cost is used.
    """
    if points.isEmpty():
        return assign_clusters(points, np.zeros((k, 0)), column)
    vectors = points.select(array_to_vector(F.col(column)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    fit_tasks = [
        partial(
            KMeans(
                k=k, initMode=init_mode, maxIter=max_iter, seed=seed, solver="row"
            ).fit,
            vectors,
        )
        for init_mode in ("k-means||", "random")
    ]
    best_model = min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return assign_clusters(points, np.array(best_model.clusterCenters()), column)


def update_kmeans(
    points: DataFrame,
    model: Centres,
    decay: float = 1.0,
    time_unit: str = "points",
    revive_below: float = 0.0,
    column: str = "coords",
) -> tuple[Centres, np.ndarray]:
    """Update a k-means model in one pass and return the new model and per-cluster point counts.

    Each centre becomes the weighted mean of its previous position and its assigned points. Its
    previous weight is first multiplied by `decay` once per point or once per batch, depending on
    `time_unit` ('points' or 'batches'). If the smallest weight ends up below `revive_below` times
    the largest, the largest cluster is split to replace the smallest.
    """
    if time_unit not in ("points", "batches"):
        raise ValueError(f"time_unit must be 'points' or 'batches', not {time_unit!r}")
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    old_centres = model.positions
    k, n_features = old_centres.shape

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        rows = to_matrix(batch[0])
        membership = np.eye(k)[_find_nearest_centres(rows, old_centres)[0]].T
        return np.column_stack([membership @ rows, membership.sum(axis=1)])

    totals = sum_batches(points.select(column), sum_by_cluster, (k, n_features + 1))
    sums, counts = totals[:, :-1], totals[:, -1]
    if not counts.any():
        return model, counts.astype(np.int64)

    decayed_weights = model.weights * decay ** (
        counts.sum() if time_unit == "points" else 1
    )
    weights = decayed_weights + counts
    centres = old_centres.astype(float)
    has_points = counts > 0
    centres[has_points] = (decayed_weights[:, None] * old_centres + sums)[
        has_points
    ] / weights[has_points, None]
    smallest = weights.argmin()
    largest = weights.argmax()
    if weights[smallest] < revive_below * weights[largest]:
        perturbation = 1e-6 * np.maximum(np.abs(centres[largest]), 1)
        centres[[largest, smallest]] = centres[largest] + [perturbation, -perturbation]
        weights[[largest, smallest]] = (weights[largest] + weights[smallest]) / 2
    return Centres(centres, weights), counts.astype(np.int64)


def cluster_in_one_step(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = CLUSTERING_SEED,
    column: str = "coords",
) -> DataFrame:
    """Cluster with one update from random centres, as streaming k-means does on its first batch."""
    initial_model = Centres.random(_get_vector_dimension(points, column), k, seed)
    model, _ = update_kmeans(points, initial_model, column=column)
    return assign_clusters(points, model.positions, column)


def cluster_gmm(
    points: DataFrame,
    k: int = N_CLUSTERS,
    max_iter: int = MAX_ITERATIONS,
    seed: int = CLUSTERING_SEED,
    column: str = "coords",
) -> DataFrame:
    """Fit `k` full-covariance Gaussians and add each point's `cluster` and `probabilities`.

    Each expectation-maximization (EM) iteration aggregates the component moments in one pass. Log
    densities are used because patient coordinates have extreme outliers, to which MLlib's mixture
    assigns equal probabilities. Covariances are regularized because many points may be identical.
    """
    n_features = _get_vector_dimension(points, column)
    mixture = _Mixture(
        np.full(k, 1 / k), np.zeros((k, n_features)), np.stack([np.eye(n_features)] * k)
    )
    with resident(points.select(column)) as vectors:
        if n_features:
            mixture = _fit_mixture(vectors, mixture, max_iter, seed)

    @F.arrow_udf("array<double>")
    def predict_probabilities(batch: pa.Array) -> pa.Array:
        return to_lists(mixture.posterior(to_matrix(batch))[0])

    return points.withColumn("probabilities", predict_probabilities(column)).select(
        *points.columns,
        arg_max(F.col("probabilities")).alias("cluster"),
        "probabilities",
    )


@dataclass(frozen=True)
class _Mixture:
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def posterior(self, rows: np.ndarray) -> tuple[np.ndarray, float]:
        """Return per-row component probabilities and the total log-likelihood up to a constant."""
        log_probs = np.empty((len(rows), len(self.shares)))
        for component, chol in enumerate(np.linalg.cholesky(self.covariances)):
            whitened = (rows - self.means[component]) @ np.linalg.inv(chol).T
            log_probs[:, component] = (
                -0.5 * (whitened**2).sum(axis=1) - np.log(chol.diagonal()).sum()
            )
        log_probs += np.log(self.shares)
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        unnormalized = np.exp(log_probs - max_log_prob)
        normalizer = unnormalized.sum(axis=1, keepdims=True)
        return unnormalized / normalizer, float(
            (max_log_prob + np.log(normalizer)).sum()
        )

    def refit(self, vectors: DataFrame) -> tuple["_Mixture", float]:
        """Run one EM iteration; return the new mixture and the pre-update mean log-likelihood."""
        k, n_features = self.means.shape

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            rows = to_matrix(batch[0])
            responsibilities, log_likelihood = self.posterior(rows)
            augmented = np.column_stack([np.ones(len(rows)), rows])
            moments = [
                (augmented.T * weights) @ augmented for weights in responsibilities.T
            ]
            return np.append(moments, log_likelihood)

        totals = sum_batches(vectors, compute_moments, (k * (n_features + 1) ** 2 + 1,))
        moments = totals[:-1].reshape(k, n_features + 1, n_features + 1)
        soft_counts = np.maximum(moments[:, 0, 0], 1e-12)
        means = moments[:, 0, 1:] / soft_counts[:, None]
        covariances = moments[:, 1:, 1:] / soft_counts[:, None, None]
        covariances -= means[:, :, None] * means[:, None, :]
        mean_square = np.trace(moments[:, 1:, 1:].sum(axis=0)) / (
            soft_counts.sum() * n_features
        )
        covariances += COVARIANCE_RIDGE * (mean_square or 1.0) * np.eye(n_features)
        return (
            _Mixture(soft_counts / soft_counts.sum(), means, covariances),
            totals[-1] / soft_counts.sum(),
        )


def _fit_mixture(
    vectors: DataFrame, initial_mixture: _Mixture, max_iter: int, seed: int
) -> _Mixture:
    """Fit identical components to get the best single Gaussian, perturb the means, then run EM."""
    baseline, _ = initial_mixture.refit(vectors)
    chol = np.linalg.cholesky(baseline.covariances[0])
    offsets = (
        0.5 * np.random.default_rng(seed).standard_normal(baseline.means.shape) @ chol.T
    )
    mixture = _Mixture(baseline.shares, baseline.means + offsets, baseline.covariances)
    # Gains are also small while the components are nearly identical, so measure convergence
    # relative to the single-Gaussian baseline to avoid stopping early.
    baseline_log_likelihood = -len(chol) / 2 - np.log(chol.diagonal()).sum()
    prev_log_likelihood = -np.inf
    for _ in range(max_iter):
        mixture, log_likelihood = mixture.refit(vectors)
        if log_likelihood - prev_log_likelihood < LIKELIHOOD_TOLERANCE * (
            log_likelihood - baseline_log_likelihood
        ):
            break
        prev_log_likelihood = log_likelihood
    return mixture


def _get_vector_dimension(points: DataFrame, column: str) -> int:
    first_row = points.select(F.size(column)).first()
    return first_row[0] if first_row else 0


def _find_nearest_centres(
    rows: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = np.column_stack(
        [((rows - centre) ** 2).sum(axis=1) for centre in centres]
    )
    min_sq_distance = sq_distances.min(axis=1)
    cluster = (sq_distances <= min_sq_distance[:, None] * (1 + TIE_TOLERANCE)).argmax(
        axis=1
    )
    return cluster.astype(np.int32), np.sqrt(min_sq_distance)
