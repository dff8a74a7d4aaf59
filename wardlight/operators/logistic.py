"""Sparse logistic regression without an intercept: training, bagging, online updates and scoring.

All ensemble members, or all penalties in a hyperparameter search, are fitted together: each pass
over the samples computes the aggregates for every model's optimiser. MLlib would rescan the data
for each model, and gives constant features zero weight, which is incorrect without an intercept.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scores import array_mean, sigmoid
from wardlight.operators.descent import (
    STEP_SIZES,
    OptimisationResult,
    LossRequest,
    Optimiser,
    LossAggregates,
    minimise,
)
from wardlight.operators.sampling import (
    BAGGING_RATIO,
    N_MODELS,
    SAMPLING_SEED,
    assign_ensemble_members,
)
from wardlight.support.batches import (
    SparseRows,
    map_batches,
    resident,
    to_sparse_rows,
    sum_batches,
    to_lists,
)
from wardlight.support.sizing import ConfigurableLimit, collect_bounded

L2_PENALTY = 0.001
TOLERANCE = 1e-5
MAX_PASSES = ConfigurableLimit("spark.wardlight.maxLogisticPasses", 1_000)
MAX_WEIGHTS = ConfigurableLimit("spark.wardlight.maxLogisticWeights", 10_000_000)

# The Hessian block covers the largest features with magnitudes above the threshold, up to the cap.
STIFF_FEATURE_THRESHOLD = 10.0
MAX_STIFF_FEATURES = 512


@dataclass(frozen=True)
class LogisticModels:
    """A `weights` matrix with one row per feature in sorted `indices` and one column per model."""

    model_ids: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    SCHEMA = "model_id int, idx int, weight double"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the weights to a DataFrame with one row per model and feature."""
        model_id, idx = np.meshgrid(self.model_ids, self.indices)
        columns = {
            "model_id": model_id.ravel(),
            "idx": idx.ravel(),
            "weight": self.weights.ravel(),
        }
        return spark.createDataFrame(pa.table(columns), self.SCHEMA)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LogisticModels":
        """Load models from `to_table` output. Missing weights default to 0; empty input raises."""
        table = collect_bounded(weights_df, MAX_WEIGHTS, "logistic weights")
        if table.num_rows == 0:
            raise ValueError("there is no logistic model to load")
        model_ids, columns = np.unique(
            table["model_id"].to_numpy(), return_inverse=True
        )
        indices, rows = np.unique(table["idx"].to_numpy(), return_inverse=True)
        weights = np.zeros((len(indices), len(model_ids)))
        weights[rows, columns] = table["weight"].to_numpy()
        return cls(model_ids, indices, weights)

    def margins(self) -> Column:
        """Return an array column of each model's margin (logit), ignoring unknown features."""

        @F.arrow_udf("array<double>")
        def compute_margins(indices: pa.Array, values: pa.Array) -> pa.Array:
            return to_lists(
                _reindex_known_features(indices, values, self.indices).times(
                    self.weights
                )
            )

        return compute_margins("indices", "feature_values")


@dataclass(frozen=True)
class FitResult:
    """Fitted models and their final objective values."""

    models: LogisticModels
    objectives: np.ndarray


class FeatureStats(NamedTuple):
    """Sorted feature indices with their occurrence counts and maximum absolute values."""

    indices: np.ndarray
    counts: np.ndarray
    scales: np.ndarray

    def stiff(self) -> np.ndarray:
        """Return the worst-scaled features' indices. The choice only affects convergence speed."""
        largest = np.argsort(-self.scales, kind="stable")[:MAX_STIFF_FEATURES]
        return self.indices[largest[self.scales[largest] > STIFF_FEATURE_THRESHOLD]]


def train_logistic(
    samples_df: DataFrame,
    penalties: Sequence[float] = (L2_PENALTY,),
    tolerance: float = TOLERANCE,
) -> FitResult:
    """Fit one model on all samples for each L2 penalty `mu`, with model ids starting at 1.

    Each model minimises the mean logistic loss plus `mu` times the sum of squared weights, to within
    the relative `tolerance`. It has a weight for every feature that occurs in the samples.
    """
    return train_models(
        samples_df, F.sequence(F.lit(1), F.lit(len(penalties))), penalties, tolerance
    )


def train_ensemble(
    samples_df: DataFrame,
    key: str,
    n_models: int = N_MODELS,
    ratio: float = BAGGING_RATIO,
    mu: float = L2_PENALTY,
    seed: int = SAMPLING_SEED,
    tolerance: float = TOLERANCE,
) -> FitResult:
    """Fit each ensemble member on its own random subsample, with the `train_logistic` objective.

    Samples are tagged with the ids of the members that use them, not duplicated per member.
    """
    members = assign_ensemble_members(key, n_models, ratio, seed)
    return train_models(samples_df, members, [mu] * n_models, tolerance)


def train_models(
    samples_df: DataFrame,
    members: Column,
    penalties: Sequence[float],
    tolerance: float = TOLERANCE,
) -> FitResult:
    """Fit one model per penalty on the samples whose `members` array contains its 1-based id."""
    if min(penalties) <= 0:
        raise ValueError(
            "the penalty must be positive, or the best weights may be infinite"
        )
    columns = ["label", "indices", "feature_values", members.alias("members")]
    with resident(samples_df.select(*columns)) as training_df:
        feature_stats = describe_features(training_df, len(penalties))
        zeros = np.zeros(len(feature_stats.indices))
        stiff_indices = np.searchsorted(feature_stats.indices, feature_stats.stiff())
        optimisers = [
            minimise(zeros, zeros, mu, stiff_indices, tolerance) for mu in penalties
        ]
        results = run_optimisers(
            training_df, feature_stats.indices, stiff_indices, optimisers
        )
    weights = np.column_stack([result.point for result in results])
    models = LogisticModels(
        np.arange(1, len(results) + 1), feature_stats.indices, weights
    )
    return FitResult(
        models, np.array([result.value / max(result.n, 1) for result in results])
    )


def score_ensemble(samples_df: DataFrame, models: LogisticModels) -> DataFrame:
    """Add the ensemble's mean `probability`, and a `prediction` of 1 if it is strictly above 0.5."""
    probability = array_mean(F.transform("margins", sigmoid))
    scored_df = samples_df.withColumn("margins", models.margins()).withColumn(
        "probability", probability
    )
    return scored_df.selectExpr(
        "* EXCEPT (margins)", "int(probability > 0.5D) AS prediction"
    )


def score_logistic(
    samples_df: DataFrame, models: LogisticModels, model_id: int = 1
) -> DataFrame:
    """Add `probability` and `prediction` from the model with the given `model_id`."""
    model_mask = models.model_ids == model_id
    if not model_mask.any():
        raise ValueError(f"there is no logistic model {model_id}")
    selected_model = LogisticModels(
        models.model_ids[model_mask], models.indices, models.weights[:, model_mask]
    )
    return score_ensemble(samples_df, selected_model)


def describe_features(samples_df: DataFrame, n_models: int = 1) -> FeatureStats:
    """Compute per-feature statistics. Raises if `n_models` models would exceed `MAX_WEIGHTS`."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                batch["indices"].flatten(),
                pc.abs(batch["feature_values"].flatten()),
            ]
            grouped = pa.table(entries, ["idx", "x"]).group_by("idx", use_threads=False)
            yield from grouped.aggregate([("x", "count"), ("x", "max")]).to_batches()

    partial_stats_df = map_batches(
        samples_df, compute_partial_stats, "idx int, x_count bigint, x_max double"
    )
    stats_df = partial_stats_df.groupBy("idx").agg(F.sum("x_count"), F.max("x_max"))
    max_features = MAX_WEIGHTS.of(samples_df.sparkSession) // n_models
    table = collect_bounded(
        stats_df, max_features, f"features, by {MAX_WEIGHTS.setting}"
    )
    return FeatureStats(*[column.to_numpy() for column in table.sort_by("idx").columns])


def run_optimisers(
    training_df: DataFrame,
    indices: np.ndarray,
    stiff_indices: np.ndarray,
    optimisers: Sequence[Optimiser],
) -> list[OptimisationResult]:
    """Run all optimisers to convergence, evaluating their pending requests in shared passes.

    The `members` column holds the 1-based ids of the optimisers that each sample contributes to.
    """
    requests = {
        model_id: next(optimiser) for model_id, optimiser in enumerate(optimisers, 1)
    }
    results = {}
    for _ in range(max_passes := MAX_PASSES.of(training_df.sparkSession)):
        for model_id, aggregates in _evaluate_requests(
            training_df, indices, stiff_indices, requests
        ).items():
            try:
                requests[model_id] = optimisers[model_id - 1].send(aggregates)
            except StopIteration as stop:
                results[model_id] = stop.value
                del requests[model_id]
        if not requests:
            return [results[model_id] for model_id in sorted(results)]
    raise ArithmeticError(
        f"the fit did not converge in {max_passes} passes ({MAX_PASSES.setting})"
    )


def compute_loss_aggregates(
    rows: SparseRows,
    labels: np.ndarray,
    request: LossRequest,
    stiff_indices: np.ndarray,
) -> LossAggregates:
    """Compute a batch's partial aggregates for `request`, leaving unrequested fields empty."""
    n_features = len(request.point)
    signs = 1 - 2.0 * labels
    margins, slopes = signs * rows.times(np.column_stack(request[:2])).T
    eval_margins = margins + slopes if request.is_trial else margins
    # Compute probabilities in log space to preserve precision near 0.
    p_incorrect, p_correct = np.exp(-np.logaddexp(0, [-eval_margins, eval_margins]))

    def sum_per_feature(matrix: SparseRows, sample_weights: np.ndarray) -> np.ndarray:
        return matrix.transposed_times(sample_weights[:, None], n_features)[:, 0]

    if not request.is_trial:
        return LossAggregates(
            rows.n_rows,
            [],
            sum_per_feature(rows, p_incorrect * p_correct * signs * slopes),
            [],
            [],
        )
    block_positions = np.full(n_features, -1)
    block_positions[stiff_indices] = np.arange(len(stiff_indices))
    reindexed_rows = rows._replace(columns=block_positions[rows.columns])
    stiff_matrix = reindexed_rows.only(reindexed_rows.columns >= 0).dense(
        len(stiff_indices)
    )
    return LossAggregates(
        rows.n_rows,
        np.logaddexp(0, margins + np.outer(STEP_SIZES, slopes)).sum(axis=1),
        sum_per_feature(rows, signs * p_incorrect),
        sum_per_feature(rows._replace(values=rows.values**2), p_incorrect * p_correct),
        stiff_matrix.T * (p_incorrect * p_correct) @ stiff_matrix,
    )


def _evaluate_requests(
    training_df: DataFrame,
    indices: np.ndarray,
    stiff_indices: np.ndarray,
    requests: dict[int, LossRequest],
) -> dict[int, LossAggregates]:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = _reindex_known_features(
            batch["indices"], batch["feature_values"], indices
        )
        members = to_sparse_rows(batch["members"])
        labels = batch["label"].to_numpy()
        fields = []
        for model_id, request in requests.items():
            row_indices = members.rows[members.columns == model_id]
            fields += compute_loss_aggregates(
                rows.take(row_indices), labels[row_indices], request, stiff_indices
            )
        return np.concatenate(fields, axis=None)

    trial_sizes = LossAggregates(
        1, len(STEP_SIZES), len(indices), len(indices), len(stiff_indices) ** 2
    )
    product_sizes = LossAggregates(1, 0, len(indices), 0, 0)
    end_offsets = np.cumsum(
        [
            trial_sizes if request.is_trial else product_sizes
            for request in requests.values()
        ]
    )
    totals = sum_batches(training_df, aggregate_batch, (int(end_offsets[-1]),))
    if not np.isfinite(totals).all():
        raise ArithmeticError(
            "the logistic loss overflows; scale the feature values down"
        )
    model_fields = zip(
        requests,
        batched(np.split(totals, end_offsets[:-1]), len(LossAggregates._fields)),
    )
    return {
        model_id: LossAggregates(
            n[0], *other_fields, block.reshape(2 * [math.isqrt(block.size)])
        )
        for model_id, (n, *other_fields, block) in model_fields
    }


def _reindex_known_features(
    indices: pa.Array, values: pa.Array, known_indices: np.ndarray
) -> SparseRows:
    """Map each feature index to its position in `known_indices`, dropping unknown features."""
    rows = to_sparse_rows(indices, values)
    positions = (
        pc.index_in(rows.columns, pa.array(known_indices, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    return rows._replace(columns=positions.astype(np.intp)).only(positions >= 0)
