"""Test SimHash fingerprints, pigeonhole search and connected components against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, strategies

from tests.helpers import assert_rows, frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
    load_documents,
    tokenize,
)
from wardlight.llm import components, jobs, pigeonhole, simhash
from wardlight.support.scratch import materialize


def reference_fingerprint(text) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(
                roots[a], roots[b], roots[roots[a]], roots[roots[b]]
            )
    return roots


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> list[tuple]:
    nodes = list(fingerprints)
    values = np.array([f % 2**64 for f in fingerprints.values()], "u8")
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return [(nodes[a], nodes[b]) for a, b in pairs if a < b]


def make_near_duplicate_chain() -> list[str]:
    """Return texts that each change one more word, so the full set is only transitively linked."""
    words, texts = generate_text(7, 1500).split(), []
    for step in range(25):
        words[50 * step] = "changed"
        texts.append(" ".join(words))
    return texts


def test_components_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nc",
        generate_text(1, 100_000),
        *make_near_duplicate_chain(),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    component_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert component_ids[3] == 0 and len(set(component_ids.values())) < 15
    docs = make_documents_df(
        spark,
        [*enumerate(texts), (4, "one"), (None, "one"), (None, generate_text(2, 9))],
    )

    actual = simhash.find_near_duplicates(docs).collect()
    assert len(actual) == len(texts) + 3
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in actual
        if row.doc_id is not None
    } == {
        doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    }
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(None,), *zip(set(component_ids.values()))]
    )


def test_drop_near_duplicates_uses_one_python_worker_per_task(spark, monkeypatch):
    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(1, 50).upper()),
            (3, generate_text(3, 50)),
        ],
    )
    deduplicated_df = materialize_spy(simhash.drop_near_duplicates(docs))
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])
    assert max(len(re.findall("EvalPython|InArrow", plan)) for plan in plans) == 1


def test_near_duplicate_job_matches_brute_force(spark, sample_tables):
    docs = load_documents(sample_tables)
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    component_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert_rows(
        jobs.near_copies(spark, sample_tables).drop("component_size"),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize(
    "distance, n_partitions", [(4, None), (4, 2), (1, None), (6, 8)]
)
def test_tiling_skewed_signatures_preserves_connectivity(spark, distance, n_partitions):
    rng = random.Random(distance)

    def flip_bits(centre: int, n_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [
        rng.getrandbits(64) & rng.choice([2**64 - 1, 2**30 - 1]) for _ in range(300)
    ]
    values = {
        *centres,
        *[flip_bits(centre, distance + rng.randrange(2)) for centre in centres],
    }
    values |= {flip_bits(centres[0], rng.randrange(7)) for _ in range(300)}
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = materialize(frame(spark, "fingerprint long", zip(fingerprints)))
    edges = collect_sorted_rows(
        pigeonhole.find_hamming_edges(
            fingerprints_df, distance, n_partitions, tile_size=20
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@given(strategies.integers(1, 4), strategies.integers(0, 5), strategies.integers(0, 99))
def test_threshold_allocation_is_exact_with_minimum_cost(n_partitions, distance, seed):
    costs = (
        np.random.default_rng(seed)
        .random((n_partitions, 1, distance + 2))
        .cumsum(axis=2)
    )
    thresholds = pigeonhole.allocate_thresholds(costs)[:, 0]
    assert thresholds.sum() == distance - n_partitions + 1
    allocations = itertools.product(range(distance + 2), repeat=n_partitions)
    exact_costs = [
        costs[range(n_partitions), 0, a].sum()
        for a in allocations
        if sum(a) == distance + 1
    ]
    assert costs[range(n_partitions), 0, thresholds + 1].sum() == pytest.approx(
        min(exact_costs)
    )


def test_correlated_bits_share_a_partition():
    latent_bits = np.random.default_rng(0).random((500, 4)) < 0.5
    groups = pigeonhole.group_correlated_bits(np.cov(np.tile(latent_bits, 16).T), 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


@given(strategies.lists(strategies.tuples(*[strategies.integers(-9, 30)] * 2)))
def test_star_contraction_preserves_components(edges):
    stars = components.contract_to_stars(np.array(edges, np.int64).reshape(-1, 2).T)
    roots = reference_components(itertools.chain(*edges), edges)
    assert dict(stars.T.tolist()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_long_shuffled_path_and_star_each_form_one_component(spark):
    path = random.Random(0).sample(range(120), 120)
    edges = [*itertools.pairwise(path), *[(2000, leaf) for leaf in range(1000, 1060)]]
    edges_df = frame(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, 0) for node in range(1, 120)]
    expected += [(node, 1000) for node in [*range(1001, 1060), 2000]]
    assert_rows(components.connected_components(edges_df), expected)
