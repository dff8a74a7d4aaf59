"""Brute-force reference implementations of the numerical jobs, written from their definitions."""

from collections import defaultdict

import numpy as np

from tests.helpers import collect_sorted_rows, run_sql
from wardlight.plans.graphs_sql import CONCEPT_LINKS


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def sigmoid(values):
    return np.exp(-np.logaddexp(0, -np.asarray(values, float)))


def softmax(logits):
    exp_logits = np.exp(logits - np.max(logits))
    return exp_logits / exp_logits.sum()


def to_dense_samples(samples, indices) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse (label, indices, values) rows to a dense matrix over `indices` and labels."""
    column_index = {idx: position for position, idx in enumerate(indices)}
    matrix = np.zeros((len(samples), len(column_index)))
    for row, (_, sample_indices, values) in enumerate(samples):
        for idx, value in zip(sample_indices, values):
            if idx in column_index:
                matrix[row, column_index[idx]] = value
    return matrix, np.array([sample[0] for sample in samples])


def logistic_objective(matrix, labels, weights, mu: float) -> float:
    margins = (1 - 2.0 * labels) * (matrix @ weights)
    return float(np.mean(np.logaddexp(0, margins)) + mu * weights @ weights)


def fit_logistic_weights(matrix, labels, mu: float) -> np.ndarray:
    """Minimize the logistic objective with full-Hessian Newton steps and backtracking."""
    weights = np.zeros(matrix.shape[1])
    signs = 1 - 2.0 * labels
    for _ in range(500):
        margins = signs * (matrix @ weights)
        gradient = (
            matrix.T @ (signs * sigmoid(margins)) / len(labels) + 2 * mu * weights
        )
        if np.abs(gradient).max() < max(1e-11, 1e-16 * np.abs(matrix).max()):
            return weights
        hessian = (
            (matrix.T * sigmoid(margins) * sigmoid(-margins)) @ matrix / len(labels)
        )
        step = np.linalg.solve(
            hessian + np.diag(2 * mu + 1e-13 * hessian.diagonal()), gradient
        )
        max_loss = logistic_objective(matrix, labels, weights, mu) * (1 + 1e-14)
        while logistic_objective(matrix, labels, weights - step, mu) > max_loss:
            step /= 2
        weights -= step
    raise ArithmeticError("Newton's method did not converge")


def build_feature_matrix(features) -> tuple[list, list, np.ndarray]:
    """Pivot long-format features into (patients, feature names, patient-by-feature matrix)."""
    patients = sorted({row[0] for row in features})
    names = sorted({row[1:3] for row in features})
    row_index, column_index = (
        {key: i for i, key in enumerate(keys)} for keys in (patients, names)
    )
    matrix = np.zeros((len(patients), len(names)))
    for patient, kind, feature, value in features:
        matrix[row_index[patient], column_index[kind, feature]] = value
    return patients, names, matrix


def pca_project(
    train_matrix: np.ndarray, matrix: np.ndarray, k: int = 10
) -> np.ndarray:
    mean = train_matrix.mean(axis=0)
    std = train_matrix.std(axis=0, ddof=1)
    std[std == 0] = np.inf
    components = np.linalg.svd((train_matrix - mean) / std, full_matrices=False).Vh[:k]
    return (matrix - mean) / std @ components.T


def load_patient_concepts(folder: str) -> dict[int, set]:
    """Return the set of concepts for every registered patient, ordered by patient id."""
    concepts = {
        id_: set()
        for (id_,) in collect_sorted_rows(
            run_sql(folder, "SELECT subject_id FROM patients")
        )
    }
    for patient, *concept in collect_sorted_rows(run_sql(folder, CONCEPT_LINKS)):
        concepts[patient].add(tuple(concept))
    return concepts


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(1, len(left | right))


def random_walk_with_restart(
    concepts: dict[int, set], seeds, steps: int = 100, alpha: float = 0.15
) -> dict[int, float]:
    """Return each patient's probability mass after `steps` rounds of propagation over all edges."""
    vertex_ids = defaultdict(lambda: len(vertex_ids))
    patient_vertices = [vertex_ids["patient", patient] for patient in concepts]
    edges = [
        (vertex_ids["patient", p], vertex_ids["concept", c])
        for p, neighbors in concepts.items()
        for c in neighbors
    ]
    sources, targets = (
        np.array(edges + [edge[::-1] for edge in edges], int).reshape(-1, 2).T
    )
    degrees = np.bincount(sources, minlength=len(vertex_ids))
    restart = np.zeros(len(vertex_ids))
    restart[[vertex_ids["patient", seed] for seed in seeds]] = 1 / max(1, len(seeds))
    mass = restart
    for _ in range(steps):
        propagated = np.bincount(
            targets, mass[sources] / degrees[sources], len(vertex_ids)
        )
        mass = alpha * restart + (1 - alpha) * propagated
    return dict(zip(concepts, mass[patient_vertices].tolist()))


def power_iteration(concepts: dict[int, set]) -> dict[int, float]:
    similarity = np.array(
        [[jaccard(a, b) for b in concepts.values()] for a in concepts.values()]
    )
    return power_iteration_on_matrix(list(concepts), similarity)


def power_iteration_on_matrix(
    patients: list, similarity, max_steps: int = 100
) -> dict[int, float]:
    np.fill_diagonal(similarity, 0)
    has_neighbors = similarity.any(axis=1)
    similarity = similarity[has_neighbors][:, has_neighbors]
    degrees = similarity.sum(axis=1)
    vector = degrees / degrees.sum()
    previous_delta = np.inf
    for _ in range(max_steps):
        next_vector = similarity @ vector / degrees
        next_vector /= next_vector.sum()
        delta = np.abs(next_vector - vector).sum()
        vector = next_vector
        if abs(delta - previous_delta) <= max(1e-8, 1e-5 / len(vector)):
            break
        previous_delta = delta
    return dict(zip(np.array(patients)[has_neighbors].tolist(), vector.tolist()))


def load_layers(model_weights, model: str) -> dict:
    """Return an affine function per layer from the model's latest checkpoint in `model_weights`."""
    latest_checkpoint = max(row[1] for row in model_weights if row[0] == model)
    params_by_layer = defaultdict(list)
    for name, checkpoint, layer, _, _, bias, weights in sorted(
        model_weights, key=lambda row: row[3]
    ):
        if (name, checkpoint) == (model, latest_checkpoint):
            params_by_layer[layer].append([bias, *weights])
    return {
        layer: lambda inputs, params=np.array(params): params @ np.append(1, inputs)
        for layer, params in params_by_layer.items()
    }


def mlp_outputs(layers, samples):
    hidden = np.maximum(layers["dense1"](samples), 0)
    return layers["output"](np.maximum(layers["dense2"](hidden), 0))


def cnn_outputs(layers, samples):
    channels = np.array([samples], float)
    for name in ("conv1", "conv2"):
        conv_out = [
            layers[name](channels[:, t : t + 5]) for t in range(channels.shape[1] - 4)
        ]
        channels = np.transpose(
            [np.maximum(a, b).clip(0) for a, b in zip(conv_out[::2], conv_out[1::2])]
        )
    return layers["output"](np.maximum(layers["dense1"](channels), 0))


def gru_outputs(layers, samples):
    hidden = np.zeros(32)
    for sample in samples:
        x_proj = np.split(layers["input"]([sample]), 3)
        h_proj = np.split(layers["state"](hidden), 3)
        reset = sigmoid(x_proj[0] + h_proj[0])
        update = sigmoid(x_proj[1] + h_proj[1])
        hidden = (1 - update) * np.tanh(x_proj[2] + reset * h_proj[2]) + update * hidden
    return layers["output"](np.maximum(hidden, 0))


def predict_visit_risk(layers, multi_hot_visits) -> float:
    hidden, cell = np.zeros(16), np.zeros(16)
    for visit in multi_hot_visits:
        gates = layers["input"](np.tanh(layers["dense1"](visit))) + layers["state"](
            hidden
        )
        input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        hidden = sigmoid(output_gate) * np.tanh(cell)
    return float(softmax(layers["output"](hidden))[1])
