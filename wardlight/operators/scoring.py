"""Run batch inference with trained networks on EEG windows and visit histories."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scores import arg_max, softmax
from wardlight.operators.networks import Histories, Layer, Network, visit_network
from wardlight.sources.schemas import SCHEMAS
from wardlight.support.batches import (
    flatten_lists,
    iter_slices,
    to_sparse_rows,
    to_lists,
    to_matrix,
)
from wardlight.support.sizing import ConfigurableLimit, collect_bounded

MAX_MODEL_ROWS = ConfigurableLimit("spark.wardlight.maxNetworkUnits", 1_000_000)
SIGNAL_BATCH_SIZE = 128
HISTORY_BATCH_SIZE = 512

PredictFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainedNetwork:
    """A network with a (units, inputs + 1) weight matrix per layer. Call it for raw outputs."""

    network: Network
    weights: Mapping[str, np.ndarray]

    def layers(self) -> dict[str, Layer]:
        """Wrap each weight matrix in a `Layer` for the forward pass."""
        return {name: Layer(matrix) for name, matrix in self.weights.items()}

    def __call__(self, inputs: np.ndarray | Histories) -> np.ndarray:
        return self.network.run(self.layers(), inputs)[0]

    def to_table(self, spark: SparkSession, model_no: int = 0) -> DataFrame:
        """Return the weights as a `model_weights` table with one row per unit."""
        rows = [
            (
                self.network.name,
                model_no,
                layer,
                unit,
                None,
                float(row[-1]),
                row[:-1].tolist(),
            )
            for layer, matrix in self.weights.items()
            for unit, row in enumerate(matrix)
        ]
        schema = SCHEMAS["model_weights"]
        return spark.createDataFrame(pa.table(list(zip(*rows)), schema.names), schema)


def load_checkpoints(
    model_weights: DataFrame, network: Network
) -> dict[int, TrainedNetwork]:
    """Every stored state of a network by `model_no`. Fails on a missing or misshapen layer."""
    checkpoints = _collect_checkpoint_rows(model_weights, network.name)
    return {
        model_no: _build_network(network, rows)
        for model_no, rows in checkpoints.items()
    }


def load_network(model_weights: DataFrame, network: Network) -> TrainedNetwork:
    """The stored state with the highest `model_no`. Fails on a missing or misshapen layer."""
    checkpoints = _collect_checkpoint_rows(model_weights, network.name)
    return _build_network(network, checkpoints[max(checkpoints)])


def load_visit_model(model_weights: DataFrame) -> tuple[TrainedNetwork, DataFrame]:
    """Load the latest visit network and its code map from `category` to input `idx`."""
    checkpoints = _collect_checkpoint_rows(model_weights, "lstm")
    rows = checkpoints[max(checkpoints)]
    codes = sorted(
        (row["unit"], row["code"]) for row in rows if row["layer"] == "codes"
    )
    if [unit for unit, _ in codes] != list(range(len(codes))):
        raise ValueError(
            "layer 'codes' of model 'lstm' must number its units from 0 without gaps"
        )
    code_map = pa.table(
        {"category": [code for _, code in codes], "idx": np.arange(len(codes))}
    )
    return (
        _build_network(visit_network(len(codes)), rows),
        model_weights.sparkSession.createDataFrame(
            code_map, "category string, idx int"
        ),
    )


def predict_signal_outputs(loaders: Sequence[Callable[[], PredictFn]]) -> Column:
    """Return each model's raw outputs for the `samples` column, sending it to Python only once.

    Each loader runs once per task and returns a function that maps a (windows, samples) matrix to
    a (windows, classes) matrix, so models from any framework can be used.
    """

    @F.arrow_udf("array<array<double>>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [loader() for loader in loaders]
        for batch in batches:
            results = []
            for signals in map(to_matrix, iter_slices(batch, SIGNAL_BATCH_SIZE)):
                # Pad the last slice so floating-point results do not depend on a window's position.
                padded = np.resize(signals, (SIGNAL_BATCH_SIZE, signals.shape[1]))
                results.append(np.stack([model(padded) for model in models], axis=1))
            yield to_lists(np.concatenate(results, dtype=np.float64)[: len(batch)])

    return predict_batches("samples")


def score_signals(signals: DataFrame, load_model: Callable[[], PredictFn]) -> DataFrame:
    """Replace `samples` with the model's `outputs`, `prediction` and `probabilities`."""
    scored = signals.withColumn(
        "outputs", predict_signal_outputs([load_model])[0]
    ).drop("samples")
    outputs = F.col("outputs")
    return scored.withColumns(
        {"prediction": arg_max(outputs), "probabilities": softmax(outputs)}
    )


def compare_signal_models(
    signals: DataFrame, models: Mapping[object, PredictFn], key: str
) -> DataFrame:
    """Compute several models' `outputs` in a single scan, with one row per window and `key`."""
    outputs = predict_signal_outputs(
        [lambda model=model: model for model in models.values()]
    )
    exploded = signals.select("*", F.posexplode(outputs).alias(key, "outputs")).drop(
        "samples"
    )
    return exploded.withColumn(key, F.get(F.lit(list(models)), F.col(key)))


def to_histories(visits: pa.Array) -> Histories:
    """Convert nested visit lists to network input, deduplicating codes within each visit."""
    lengths, codes = flatten_lists(visits)
    sparse_codes = to_sparse_rows(codes)
    _, unique_indices = np.unique(
        sparse_codes.rows << 32 | sparse_codes.columns, return_index=True
    )
    return Histories(lengths, sparse_codes.only(unique_indices))


def score_visit_sequences(
    sequences: DataFrame, load_model: Callable[[], Callable[[Histories], np.ndarray]]
) -> DataFrame:
    """Replace `visits` with `n_visits` and the mortality `probability` of any two-output model."""

    @F.arrow_udf("array<double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for batch in batches:
            results = [
                predict(to_histories(chunk))
                for chunk in iter_slices(batch, HISTORY_BATCH_SIZE)
            ]
            yield to_lists(np.concatenate(results, dtype=np.float64))

    scored = sequences.withColumns(
        {"n_visits": F.size("visits"), "outputs": predict_batches("visits")}
    )
    return scored.withColumn("probability", softmax(F.col("outputs"))[1]).drop(
        "visits", "outputs"
    )


def _collect_checkpoint_rows(
    model_weights: DataFrame, model_name: str
) -> dict[int, list[dict]]:
    rows = model_weights.filter(F.col("model") == model_name)
    checkpoints = {}
    for row in collect_bounded(
        rows, MAX_MODEL_ROWS, f"units of model {model_name!r}"
    ).to_pylist():
        checkpoints.setdefault(row["model_no"], []).append(row)
    if not checkpoints:
        raise ValueError(f"there is no model {model_name!r} to load")
    return checkpoints


def _build_network(network: Network, rows: Sequence[dict]) -> TrainedNetwork:
    weights = {}
    for layer, (n_units, n_inputs) in network.shapes.items():
        units = sorted(
            (row for row in rows if row["layer"] == layer), key=lambda row: row["unit"]
        )
        unit_sizes = [(row["unit"], len(row["weights"])) for row in units]
        if unit_sizes != [(unit, n_inputs) for unit in range(n_units)]:
            reason = "misshapen" if units else "missing"
            raise ValueError(
                f"layer {layer!r} of model {network.name!r} is {reason}:"
                f" expected {n_units} units of {n_inputs} weights"
            )
        weights[layer] = np.array(
            [[*row["weights"], row["bias"]] for row in units], np.float64
        )
    return TrainedNetwork(network, weights)
