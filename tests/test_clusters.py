"""Test scaling, PCA and clustering against NumPy references and synthetic clusters."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows, frame, collect_sorted_rows
from wardlight.operators import clustering, reduction
from wardlight.operators.clustering import Centres
from wardlight.plans import clusters

FEATURES_SCHEMA = "patient_id bigint, kind string, feature string, value double"


def make_points_df(spark, rows):
    return frame(
        spark,
        "patient_id bigint, coords array<double>",
        enumerate(np.array(rows).tolist()),
    )


def make_synthetic_clusters():
    centres = np.repeat([[0, 0, 0], [30, 0, 5], [0, 30, -5]], 60, axis=0)
    return centres + np.random.default_rng(0).normal(size=centres.shape)


def assert_same_up_to_sign(result, patient_ids, expected):
    ids, coords, norms = zip(*collect_sorted_rows(result))
    assert list(ids) == list(patient_ids)
    signs = np.sign((np.array(coords) * expected).sum(axis=0))
    np.testing.assert_allclose(coords * signs, expected, atol=1e-6)
    np.testing.assert_allclose(norms, np.linalg.norm(expected, axis=1), rtol=1e-7)


def test_pca_matches_reference_above_max_covariance_width(spark, monkeypatch):
    monkeypatch.setattr(reduction, "MAX_COVARIANCE_WIDTH", 0)
    rng = np.random.default_rng(1)
    matrix = (
        rng.poisson(rng.gamma(0.3, size=(80, 2)) @ rng.gamma(1, size=(2, 99))) * 1.0
    )
    rows = [
        (p, "lab", f"{f:02}", matrix[p, f]) for p, f in np.argwhere(matrix).tolist()
    ]
    _, _, matrix = brute_force.build_feature_matrix(rows)
    coords = [
        row[1]
        for row in collect_sorted_rows(
            reduction.pca_project(frame(spark, FEATURES_SCHEMA, rows), k=2)
        )
    ]
    expected = brute_force.pca_project(matrix, matrix, k=2)
    np.testing.assert_allclose(np.abs(coords), np.abs(expected), atol=1e-6)


def test_constant_features_and_single_patient_standardize_to_zero(spark):
    def standardize(rows):
        features = frame(spark, FEATURES_SCHEMA, rows)
        feature_space = reduction.fit_scaling(features)
        return reduction.standardize_vectors(
            reduction.vectorize_features(feature_space, features), feature_space
        )

    rows = [
        (1, "lab", "a", 0.1),
        (2, "lab", "a", (0.1 + 0.1 + 0.1) / 3),
        (2, "lab", "b", 4.0),
    ]
    assert_rows(standardize(rows), [(1, [0.0, -(0.5**0.5)]), (2, [0.0, 0.5**0.5])])
    assert_rows(standardize(rows[1:]), [(2, [0.0, 0.0])])


@pytest.mark.parametrize(
    "algorithm", [clustering.cluster_kmeans, clustering.cluster_gmm]
)
def test_recovers_synthetic_clusters(spark, algorithm):
    assignments = collect_sorted_rows(
        algorithm(make_points_df(spark, make_synthetic_clusters())).select(
            "patient_id", "cluster"
        )
    )
    assert len({(patient // 60, cluster) for patient, cluster in assignments}) == 3
    assert Counter(cluster for _, cluster in assignments) == {0: 60, 1: 60, 2: 60}


@pytest.mark.parametrize("algorithm", clusters.ALGORITHMS.values())
@pytest.mark.parametrize(
    "rows", [[], [[1.0, 2.0]], [[0.0, 0.0]] * 9], ids=["none", "one", "copies"]
)
def test_clustering_handles_degenerate_inputs(spark, algorithm, rows):
    assignments = [
        row.cluster for row in algorithm(make_points_df(spark, rows)).collect()
    ]
    assert len(assignments) == len(rows) and len(set(assignments)) <= 1


def test_kmeans_leaves_no_empty_clusters_with_duplicate_points(spark):
    assignments = clustering.cluster_kmeans(
        make_points_df(spark, [[0.0]] * 500 + [[1.0], [1000.0]])
    )
    assert sorted(Counter(row.cluster for row in assignments.collect()).values()) == [
        1,
        1,
        500,
    ]


def test_kmeans_avoids_singleton_outlier_clusters(spark, larger_tables):
    sizes = (
        clusters.cluster_kmeans(spark, larger_tables)
        .groupBy("cluster")
        .count()
        .collect()
    )
    assert len(sizes) == 3 and min(row["count"] for row in sizes) > 100


def test_kmeans_converges_near_fixed_point(spark, sample_tables):
    _, coords, cluster, distance = map(
        np.array,
        zip(*collect_sorted_rows(clusters.cluster_kmeans(spark, sample_tables))),
    )
    centroids = np.array([coords[cluster == c].mean(axis=0) for c in range(3)])
    squared_distances = ((coords[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(coords)), cluster].sum()
    assert squared_distances.min(axis=1).sum() > 0.99 * inertia
    assert inertia <= (distance**2).sum() * (1 + 1e-9) < 1.02 * inertia


def test_gmm_log_likelihood_exceeds_single_gaussian(spark, sample_tables):
    _, coords, cluster, responsibilities = map(
        np.array, zip(*collect_sorted_rows(clusters.cluster_gmm(spark, sample_tables)))
    )

    def log_density(weights):
        centred = coords - np.average(coords, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(10)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            np.log(weights.mean()) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert (cluster == responsibilities.argmax(axis=1)).all() and len(set(cluster)) == 3
    log_likelihoods = np.logaddexp.reduce(
        [log_density(weights) for weights in responsibilities.T]
    )
    assert log_likelihoods.mean() > log_density(np.ones(len(coords))).mean() + 1


@pytest.mark.parametrize(
    "options, positions, weights",
    [
        ({}, [3 / 2.5, 14 / 1.5, 99], [2.5, 1.5, 0.5]),
        (
            {"decay": 0.5, "time_unit": "batches"},
            [3 / 2.25, 11.5 / 1.25, 99],
            [2.25, 1.25, 0.25],
        ),
        ({"decay": 0.5}, [3 / 2.0625, 9.625 / 1.0625, 99], [2.0625, 1.0625, 0.0625]),
        ({"decay": 0.0}, [1.5, 9, 99], [2, 1, 0]),
        ({"decay": 0.0, "revive_below": 1e-8}, [1.5, 9, 1.5], [1, 1, 1]),
    ],
)
def test_kmeans_step_updates_centroids_and_weights(spark, options, positions, weights):
    initial_centres = Centres(np.array([[0.0], [10.0], [99.0]]), np.full(3, 0.5))
    model, counts = clustering.update_kmeans(
        make_points_df(spark, [[1.0], [2.0], [9.0]]), initial_centres, **options
    )
    assert counts.tolist() == [2, 1, 0]
    np.testing.assert_allclose(model.positions[:, 0], positions, rtol=1e-5)
    np.testing.assert_allclose(model.weights, weights)
    assert len(set(model.positions[:, 0])) == 3


def test_assignment_breaks_ties_by_lowest_cluster_id(spark):
    assignments = clustering.assign_clusters(
        make_points_df(spark, [[1.0]]), np.array([[5.0], [2.0], [0.0]])
    )
    assert_rows(assignments, [(0, [1.0], 1, 1.0)])
