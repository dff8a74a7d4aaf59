"""Standardise patient features and reduce them to their principal components.

Vectors stay sparse in every table and shuffle; they are densified only inside a task, one batch
slice at a time. The fitted model stores only a few values per feature.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.features import FEATURE_KEYS, assemble_vectors, encode_features
from wardlight.support.batches import (
    iter_slices,
    resident,
    to_sparse_rows,
    sum_batches,
    to_lists,
    to_matrix,
)
from wardlight.support.scratch import materialize_if_needed
from wardlight.support.sizing import ConfigurableLimit, collect_bounded

N_COMPONENTS = 10
MAX_FEATURES = ConfigurableLimit("spark.wardlight.maxScaledFeatures", 500_000)
MAX_COVARIANCE_WIDTH = 3_000
MAX_DENSE_BATCH_VALUES = 4_000_000

# A standard deviation this small relative to the mean is rounding error from averaging lab values.
CONSTANT_TOLERANCE = 1e-13
PCA_TOLERANCE = 1e-10
MAX_PCA_PASSES = ConfigurableLimit("spark.wardlight.maxAxisPasses", 500)


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted feature `names` in index order, with means, standard deviations and principal axes."""

    names: pa.Table
    mean: np.ndarray
    deviation: np.ndarray
    axes: np.ndarray

    SCHEMA = "kind string, feature string, idx int, mean double, deviation double, axes array<double>"

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.mean)

    @property
    def gain(self) -> np.ndarray:
        """The scale factor for centred values: 1 / deviation, or 0 for a constant feature."""
        return np.divide(
            1, self.deviation, out=np.zeros(self.width), where=self.deviation > 0
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature, for storage or use as a vocabulary."""
        numeric_columns = [
            np.arange(self.width, dtype=np.int32),
            self.mean,
            self.deviation,
        ]
        table = pa.table(
            [*self.names.columns, *numeric_columns, to_lists(self.axes)],
            [*FEATURE_KEYS, "idx", "mean", "deviation", "axes"],
        )
        return spark.createDataFrame(table, self.SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureSpace":
        """Load a feature space from the output of `to_table`."""
        table = collect_bounded(df, MAX_FEATURES, "features").sort_by("idx")
        mean = table["mean"].to_numpy()
        stddev = table["deviation"].to_numpy()
        return cls(table.select(FEATURE_KEYS), mean, stddev, to_matrix(table["axes"]))


def fit_scaling(features: DataFrame) -> FeatureSpace:
    """Fit each feature's mean and sample stddev over all patients, treating missing values as 0."""
    moments = features.groupBy(*FEATURE_KEYS).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    n_patients = features.agg(F.count_distinct("patient_id")).scalar()
    # Include the implicit zeros of patients without the feature as a second group.
    sum_of_squares = "n * (variance + mean * mean * (1 - n / n_all))"
    scaling = moments.withColumn("n_all", n_patients).selectExpr(
        *FEATURE_KEYS,
        "mean * (n / n_all) AS overall_mean",
        f"sqrt({sum_of_squares} / greatest(n_all - 1, 1)) AS deviation",
    )
    table = collect_bounded(scaling, MAX_FEATURES, "features")
    table = table.sort_by([(key, "ascending") for key in FEATURE_KEYS])
    mean = table["overall_mean"].to_numpy()
    stddev = table["deviation"].to_numpy()
    stddev = np.where(stddev > CONSTANT_TOLERANCE * np.abs(mean), stddev, 0.0)
    return FeatureSpace(
        table.select(FEATURE_KEYS), mean, stddev, np.zeros((len(mean), 0))
    )


def vectorize_features(space: FeatureSpace, features: DataFrame) -> DataFrame:
    """Build each patient's sparse vector over the fitted features, dropping unknown features."""
    vocabulary = space.to_table(features.sparkSession).select(*FEATURE_KEYS, "idx")
    return assemble_vectors(
        encode_features(features, vocabulary, keep_unknown=True), carry=()
    )


def standardize_vectors(vectors: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return `patient_id` and `scaled`, a dense vector of z-scores."""
    width = space.width
    mean = space.mean
    scale = space.gain

    def standardize(batches):
        for batch in batches:
            for chunk in iter_slices(batch, _rows_per_batch(width)):
                scaled = to_lists(_standardize_batch(chunk, mean, scale))
                yield pa.record_batch(
                    {"patient_id": chunk["patient_id"], "scaled": scaled}
                )

    id_type = vectors.schema["patient_id"].dataType.simpleString()
    return vectors.mapInArrow(
        standardize, f"patient_id {id_type}, scaled array<double>"
    )


def fit_pca(
    vectors: DataFrame, space: FeatureSpace, k: int = N_COMPONENTS
) -> FeatureSpace:
    """Fit the top `k` principal axes of the standardised vectors, by descending variance.

    With few features, the scatter matrix is accumulated in a single pass. With many features, it
    is never materialised: each pass computes its product with a few trial axes directly from the
    sparse vectors. The largest loading of each axis is made positive so that refitting does not
    flip coordinate signs.
    """
    width = space.width
    mean = space.mean
    scale = space.gain
    k = min(k, width)
    if k == 0:
        return space

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        scaled_chunks = (
            _standardize_batch(chunk, mean, scale)
            for chunk in iter_slices(batch, _rows_per_batch(width))
        )
        return sum(rows.T @ rows for rows in scaled_chunks)

    def multiply_scatter(trial_axes: np.ndarray) -> np.ndarray:
        loadings = trial_axes * scale[:, None]

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows = to_sparse_rows(batch["indices"], batch["feature_values"])
            coords = rows.times(loadings) - mean @ loadings
            return rows.transposed_times(coords, width) - np.outer(
                mean, coords.sum(axis=0)
            )

        return (
            sum_batches(sparse_vectors, multiply_batch, trial_axes.shape)
            * scale[:, None]
        )

    sparse_vectors = vectors.select("indices", "feature_values")
    if width <= MAX_COVARIANCE_WIDTH:
        eigenvectors = np.linalg.eigh(
            sum_batches(sparse_vectors, compute_scatter, (width, width))
        ).eigenvectors
        axes = eigenvectors[:, ::-1][:, :k]
    else:
        with resident(sparse_vectors) as sparse_vectors:
            axes = _compute_top_eigenvectors(
                multiply_scatter, width, k, MAX_PCA_PASSES.of(vectors.sparkSession)
            )
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)])
    return replace(space, axes=axes * signs)


def project(vectors: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return `patient_id` and `coords`, the standardised vector projected onto the fitted axes."""
    loadings = space.axes * space.gain[:, None]
    projected_mean = space.mean @ loadings

    @F.arrow_udf("array<double>")
    def project_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        return to_lists(
            to_sparse_rows(indices, values).times(loadings) - projected_mean
        )

    return vectors.select(
        "patient_id", project_batch("indices", "feature_values").alias("coords")
    )


def pca_project(features: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Fit scaling and PCA on a feature table, then project the same patients."""
    space = fit_scaling(features)
    vectors = materialize_if_needed(vectorize_features(space, features))
    return project(vectors, fit_pca(vectors, space, k))


def _rows_per_batch(width: int) -> int:
    return max(1, MAX_DENSE_BATCH_VALUES // max(1, width))


def _standardize_batch(
    batch: pa.RecordBatch, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    rows = to_sparse_rows(batch["indices"], batch["feature_values"]).dense(len(mean))
    rows -= mean
    rows *= scale
    return rows


def _compute_top_eigenvectors(
    times: Callable[[np.ndarray], np.ndarray], width: int, k: int, max_passes: int
) -> np.ndarray:
    """Compute the top `k` eigenvectors of a symmetric matrix using restarted block Lanczos.

    The matrix is accessed only through `times`, which multiplies it by a block of vectors. Each
    pass extends a small basis with the residuals of the current eigenvector estimates.
    """
    block_size, restart_size = 2 * k, 8 * k
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((width, block_size))
    ).Q
    product = times(basis)
    for _ in range(max_passes):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, :restart_size]
        basis = basis @ rotation
        product = product @ rotation
        residuals = (
            product[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if (
            np.linalg.norm(residuals[:, :k], axis=0).max()
            <= PCA_TOLERANCE * eigenvalues[0]
        ):
            return basis[:, :k]
        new_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, -block_size:]
        basis = np.hstack([basis, new_block])
        product = np.hstack([product, times(new_block)])
    raise ArithmeticError(
        f"the axes did not settle in {max_passes} ({MAX_PCA_PASSES.setting})"
    )
