"""Test similarity search, random walks and power iteration against brute force."""

import random
import tracemalloc
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from tests import brute_force
from tests.brute_force import jaccard
from tests.helpers import (
    assert_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)
from wardlight.operators import pair_search, walks
from wardlight.operators.graph import build_adjacency_lists
from wardlight.plans import graphs, graphs_sql

FIVE_PATIENTS = {1: {0, 1}, 2: {1, 2}, 3: {0, 1}, 4: set(), 5: set()}


def make_patient_dfs(spark, concepts: dict[int, set]):
    """Return a DataFrame of all patient IDs and a DataFrame of the non-empty concept sets."""
    rows = [
        (patient, sorted(concept_ids))
        for patient, concept_ids in concepts.items()
        if concept_ids
    ]
    return (
        frame(spark, "patient_id bigint", zip(concepts)),
        frame(spark, "patient_id bigint, concepts array<int>", rows),
    )


def make_skewed_concepts(n_patients: int = 150) -> dict[int, set]:
    """Generate concept sets with exact and near duplicates, extreme sizes and one hot concept."""
    rng = random.Random(0)
    templates = [
        rng.sample(range(700), rng.choice([1, 2, 3, 6, 12, 40])) for _ in range(20)
    ]
    concepts = {
        patient: {c for c in [*rng.choice(templates), 999] if rng.random() < 0.8}
        for patient in range(n_patients)
    }
    return concepts | {-1: set(range(1000)), -2: set(range(500)), -3: set(), -4: {5000}}


def make_random_concepts(n_patients: int) -> dict[int, set]:
    """Generate random concept sets where nearly all patient pairs overlap slightly by chance."""
    rng = random.Random(2)
    return {
        patient: set(rng.sample(range(60), rng.randrange(8, 20)))
        for patient in range(n_patients)
    }


def make_task_batches(concepts: dict[int, set], n_groups: int) -> list[pa.RecordBatch]:
    """Split patients into the Arrow record batches that a single task would receive."""
    concept_sets = pa.array(map(sorted, concepts.values()), pa.list_(pa.int32()))
    batch = pa.record_batch({"patient_id": list(concepts), "concepts": concept_sets})
    return [
        batch.take(np.arange(group, len(batch), n_groups)) for group in range(n_groups)
    ]


def expected_similar_pairs(concepts: dict[int, set], threshold: float) -> list[tuple]:
    return [
        (a, b, len(concepts[a] & concepts[b]), jaccard(concepts[a], concepts[b]))
        for a, b in combinations(sorted(concepts), 2)
        if jaccard(concepts[a], concepts[b]) >= threshold
    ]


def with_seed_flag(patient_ids, seeds):
    return patient_ids.withColumn("is_seed", patient_ids.patient_id.isin(seeds))


concept_blocks = strategies.lists(
    strategies.sets(strategies.integers(0, 60)), min_size=1, max_size=40
)


def test_unregistered_seed_falls_back_to_lowest_patient_id(spark, tmp_path):
    source = write_tables(
        tmp_path,
        patients=[(patient, None, None, None) for patient in (20, 30)],
        medication_orders=[(patient, None, "Aspirin") for patient in (9, 20, 30)],
    )
    assert_rows(graphs.similar_patients_jaccard(spark, source), [(30, 1, 1.0, 1)])


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.6, 1.0])
def test_splitting_skewed_keys_preserves_all_similar_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(pair_search, "GROUP_PATIENTS", 5)
    concepts = make_skewed_concepts()
    actual = pair_search.find_similar_pairs(
        make_patient_dfs(spark, concepts)[1], threshold
    )
    assert_rows(actual, expected_similar_pairs(concepts, threshold))


def test_minhash_has_high_recall_and_finds_all_exact_duplicates(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(pair_search, "GROUP_PATIENTS", 5)
    concepts = make_skewed_concepts()
    expected = set(expected_similar_pairs(concepts, 0.5))
    actual = collect_sorted_rows(
        pair_search.find_approx_similar_pairs(make_patient_dfs(spark, concepts)[1])
    )
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_minhash_finds_duplicate_patient_registrations(spark, larger_tables):
    expected = set(
        collect_sorted_rows(
            run_sql(larger_tables, graphs_sql.CLOSE_PAIRS).drop_columns("n_shared")
        )
    )
    actual = set(
        collect_sorted_rows(graphs.approx_close_patient_pairs(spark, larger_tables))
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("steps", [1, 2, 7, 100])
def test_random_walk_matches_brute_force(spark, steps):
    concepts = make_skewed_concepts(40)
    seeds = [0, 5, -3]
    patient_ids, concept_sets = make_patient_dfs(spark, concepts)
    scores = walks.compute_walk_scores(
        with_seed_flag(patient_ids, seeds), concept_sets, steps
    ).drop("is_seed")
    assert_rows(
        scores,
        brute_force.random_walk_with_restart(concepts, seeds, steps).items(),
        tolerance=1e-11,
    )


def test_random_walk_matches_brute_force_above_broadcast_limit(spark):
    concepts = make_skewed_concepts(40)
    seeds = [0, 5, -3]
    patient_ids, concept_sets = make_patient_dfs(spark, concepts)
    with settings(spark, {walks.MAX_BROADCAST_CONCEPTS.setting: "0"}):
        scores = walks.compute_walk_scores(
            with_seed_flag(patient_ids, seeds), concept_sets, steps=6
        ).drop("is_seed")
    assert_rows(
        scores,
        brute_force.random_walk_with_restart(concepts, seeds, steps=6).items(),
        tolerance=1e-11,
    )


def test_ranking_excludes_seed_even_when_not_top_ranked(spark):
    graph = make_patient_dfs(spark, {1: {0}, 2: set(range(10)), 3: {77}})
    ranked = walks.similar_patients_walk(*graph, seed_patient=1)
    assert_rows(ranked, [(2, 0.289343, 1), (3, 0.0, 2)], tolerance=1e-5)


def test_ranking_breaks_ties_between_symmetric_patients_by_id(spark):
    ring = {
        patient: {patient % 14, (patient + 1) % 14, (patient + 5) % 14}
        for patient in range(14)
    }
    ranked = walks.similar_patients_walk(
        *make_patient_dfs(spark, ring | {99: set(range(14))}), 99
    )
    assert_rows(ranked.drop("score"), [(patient, patient + 1) for patient in range(10)])


def test_approx_walk_scores_are_within_tolerance(spark, sample_tables):
    exact = brute_force.random_walk_with_restart(
        brute_force.load_patient_concepts(sample_tables), [9]
    )
    estimates = dict(
        collect_sorted_rows(graphs.approx_walk_scores(spark, sample_tables))
    )
    assert estimates.keys() == exact.keys() and min(estimates.values()) >= 0
    assert sum(abs(estimates[patient] - exact[patient]) for patient in exact) <= 0.01
    assert all(estimates[patient] == 0 for patient in exact if exact[patient] == 0)


def test_clusters_standalone_sparse_similarity_table(spark, tmp_path, either_size):
    groups = range(3), range(3, 9), range(9, 21)
    pairs = [(a, b, 0.9) for group in groups for a, b in combinations(group, 2)]
    pairs += [(2, 3, 0.01), (8, 9, 0.02)]
    matrix = np.zeros((21, 21))
    for a, b, weight in pairs:
        matrix[a, b] = matrix[b, a] = weight
    dirty_pairs = [
        (1, 0, 0.9),
        (0, 1, 0.2),
        (4, 4, 1.0),
        (5, 77, 0.0),
        (None, 6, 0.5),
        (7, 78, None),
    ]
    source = write_tables(tmp_path, similarity_pairs=pairs + dirty_pairs)
    actual = graphs.cluster_similarity_pairs(spark, source, max_steps=2).toArrow()
    values = brute_force.power_iteration_on_matrix(list(range(21)), matrix, max_steps=2)
    expected = [
        (patient, np.count_nonzero(matrix[patient]), values[patient])
        for patient in values
    ]
    assert_rows(actual.drop_columns("cluster"), expected)
    assert [
        len(list(run))
        for _, run in groupby(row[3] for row in collect_sorted_rows(actual))
    ] == [3, 6, 12]


@given(
    strategies.sets(strategies.integers(0, 300), min_size=1, max_size=70),
    *[strategies.sets(strategies.integers(0, 300), max_size=40)] * 2,
)
def test_similar_pair_always_shares_a_signature(shared, left_extra, right_extra):
    smaller, larger = sorted([shared | left_extra, shared | right_extra], key=len)
    concept_sets = pa.array([sorted(smaller), sorted(larger)], pa.list_(pa.int32()))
    smaller_signatures, larger_signatures = (
        pair_search.compute_signatures(
            concept_sets, jaccard(smaller, larger), is_smaller
        )
        for is_smaller in (True, False)
    )
    assert set(smaller_signatures[0].as_py()) & set(larger_signatures[1].as_py())


def test_hot_concept_adjacency_list_is_split_across_partitions(spark, as_if_large):
    patient_concepts = spark.range(3000).selectExpr(
        "id", "5000 + if(id % 3 = 0, 0, id) AS concept"
    )
    edges = patient_concepts.selectExpr(
        "stack(2, id, concept, concept, id) AS (src, dst)", "'lab' AS kind"
    )
    vertices = patient_concepts.selectExpr(
        "concept AS vertex_id", "'lab' AS kind"
    ).distinct()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        adjacency_df = build_adjacency_lists(
            vertices, edges, "lab", neighbors_per_row=50
        )
        rows = adjacency_df.selectExpr("*", "spark_partition_id() AS task").collect()
    hot_rows = [row for row in rows if row.vertex_id == 5000]
    assert sorted(patient for row in hot_rows for patient in row.neighbors) == list(
        range(0, 3000, 3)
    )
    assert {row.degree for row in hot_rows} == {1000} and len(
        {row.task for row in hot_rows}
    ) >= 4
