"""Random walks with restart (personalised PageRank) on the patient-concept graph.

Probability mass starts uniformly on the seed patients. At each step, every vertex distributes
1 - alpha of its mass equally among its neighbours, and alpha restarts at the seeds. Because the
graph is bipartite, two steps form one concept-to-concept hop, and patient mass can be derived from
the previous step's concept mass. The state is therefore one value per concept, regardless of the
number of patients.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.similarity import N_SIMILAR
from wardlight.support.batches import resident, to_sparse_rows, sum_batches
from wardlight.support.ordering import get_top_k_rows
from wardlight.support.scratch import materialize, drop_scratch_tables
from wardlight.support.sizing import ConfigurableLimit
from wardlight.support.skew import HotKeys, lookup_join

WALK_STEPS = 100
RESTART_PROBABILITY = 0.15

# L1 error over all patients that is indistinguishable from floating-point rounding.
EXACT_TOLERANCE = 1e-14
# Relative tolerance within which scores are treated as tied.
TIE_TOLERANCE = 1e-12
# Broadcast the mass vector for up to this many concepts (8 MB); use joins above that. Both
# strategies meet the tolerance, but their results differ within it.
MAX_BROADCAST_CONCEPTS = ConfigurableLimit(
    "spark.wardlight.maxBroadcastConcepts", 1_000_000
)


class _Schedule(NamedTuple):
    """Recurrence parameters for the concept mass before the final step.

    With `b` the distribution after one step from the seeds, the mass is initialised to `start * b`
    and updated `hops` times to `inflow * b + carried * hop(mass)`.
    """

    start: float
    inflow: float
    carried: float
    hops: int

    @classmethod
    def of(cls, steps: int, alpha: float) -> "_Schedule":
        start = 0.0 if steps % 2 else 1 - alpha
        return cls(start, alpha * (1 - alpha), (1 - alpha) ** 2, (steps - 1) // 2)


def compute_walk_scores(
    patients: DataFrame,
    sets: DataFrame,
    steps: int = WALK_STEPS,
    alpha: float = RESTART_PROBABILITY,
    tolerance: float = EXACT_TOLERANCE,
) -> DataFrame:
    """Add `score`, the mass after `steps` steps, to a DataFrame of `patient_id` and `is_seed`.

    The L1 error of the scores is at most `tolerance`; a looser tolerance needs fewer passes.
    Patients unreachable from any seed score exactly 0.
    """
    if steps < 1 or not 0 < alpha < 1:
        raise ValueError(
            "a walk needs at least one step and a restart share between 0 and 1"
        )
    n_seeds = patients.filter("is_seed").count()
    n_concepts = sets.selectExpr("coalesce(max(array_max(concepts)) + 1, 0)").first()[0]
    graph = patients.join(sets, "patient_id", "left").withColumns(
        {
            "concepts": F.coalesce("concepts", F.array()),
            "restart": F.when(F.col("is_seed"), 1 / max(n_seeds, 1)).otherwise(0.0),
        }
    )
    can_broadcast = n_concepts <= MAX_BROADCAST_CONCEPTS.of(sets.sparkSession)
    run_walk = _walk_by_broadcast if can_broadcast else _walk_by_joins
    walk_result = run_walk(graph, n_concepts, _Schedule.of(steps, alpha), tolerance)
    score = alpha * F.col("restart") + (1 - alpha) * F.col("received")
    return walk_result.select(*patients.columns, score.alias("score"))


def similar_patients_walk(
    patient_ids: DataFrame,
    sets: DataFrame,
    seed_patient: int,
    k: int = N_SIMILAR,
    steps: int = WALK_STEPS,
    alpha: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Return the top `k` patients by walk `score` from `seed_patient`, breaking ties by lowest id.

    The seed is excluded by id, since a well-connected patient can outrank it.
    """
    patients = patient_ids.withColumn("is_seed", F.col("patient_id") == seed_patient)
    scores = compute_walk_scores(patients, sets, steps, alpha)
    candidates = materialize(scores.filter("NOT is_seed").drop("is_seed"))
    # Treat any score within the tolerance below a top-k score as tied with it.
    score = F.col("score")
    top_scores = [row.score for row in candidates.orderBy(score.desc()).take(k)]
    rank_score = F.coalesce(
        *[F.when(score >= top * (1 - TIE_TOLERANCE), top) for top in top_scores], score
    )
    return get_top_k_rows(candidates, [rank_score.desc(), "patient_id"], k)


def _walk_by_broadcast(
    graph: DataFrame, n_concepts: int, schedule: _Schedule, tolerance: float
) -> DataFrame:
    """Add the mass each patient `received` in the final step, with one shuffle-free scan per hop."""

    def compute_degrees_and_seed_mass(batch: pa.RecordBatch) -> np.ndarray:
        adjacency = to_sparse_rows(batch["concepts"])
        edge_mass = batch["restart"].to_numpy() / np.bincount(adjacency.rows)
        return adjacency.transposed_times(
            np.column_stack([np.ones(len(edge_mass)), edge_mass]), n_concepts
        )

    def hop(mass: np.ndarray) -> np.ndarray:
        concept_contribs = (mass / degrees)[:, None]

        def propagate_batch(batch: pa.RecordBatch) -> np.ndarray:
            adjacency = to_sparse_rows(batch["concepts"])
            patient_contribs = (
                adjacency.times(concept_contribs) / np.bincount(adjacency.rows)[:, None]
            )
            return adjacency.transposed_times(patient_contribs, n_concepts)

        return sum_batches(connected_patients, propagate_batch, (n_concepts,))

    with resident(
        graph.filter("size(concepts) > 0").select("concepts", "restart")
    ) as connected_patients:
        degrees, seed_mass = sum_batches(
            connected_patients, compute_degrees_and_seed_mass, (n_concepts, 2)
        ).T
        degrees = np.maximum(degrees, 1)
        contribs = (
            _compute_concept_mass(hop, seed_mass, degrees, schedule, tolerance)
            / degrees
        )[:, None]

    @F.arrow_udf("double")
    def sum_incoming_mass(concepts: pa.Array) -> pa.Array:
        return pa.array(to_sparse_rows(concepts).times(contribs)[:, 0])

    return graph.withColumn("received", sum_incoming_mass("concepts"))


def _compute_concept_mass(
    hop: Callable[[np.ndarray], np.ndarray],
    seed_mass: np.ndarray,
    degrees: np.ndarray,
    schedule: _Schedule,
    tolerance: float,
) -> np.ndarray:
    """Evaluate the schedule's recurrence with the Lanczos method, using far fewer scans than hops.

    Each scan adds one vector to a small Krylov basis, and the full recurrence is re-evaluated in
    that subspace. A hop never amplifies an error, so the accumulated residual outside the subspace
    bounds the error of the result.
    """
    if not seed_mass.any():
        return seed_mass
    # Scaling by the square root of the degree makes the transition matrix symmetric.
    sqrt_degrees = np.sqrt(degrees)
    seed_norm = np.linalg.norm(seed_mass / sqrt_degrees)
    basis = (seed_mass / sqrt_degrees / seed_norm)[None, :]
    projected_hop = np.zeros((schedule.hops + 2, schedule.hops + 2))
    for dim in range(1, schedule.hops + 2):
        residual = hop(basis[-1] * sqrt_degrees) / sqrt_degrees
        for _ in range(2):
            coefficients = basis @ residual
            projected_hop[:dim, dim - 1] += coefficients
            residual -= coefficients @ basis

        projected_seed = seed_norm * np.eye(dim)[0]
        mass = schedule.start * projected_seed
        residual_weight = 0.0
        for _ in range(schedule.hops):
            residual_weight = schedule.carried * (residual_weight + abs(mass[-1]))
            mass = (
                schedule.inflow * projected_seed
                + schedule.carried * projected_hop[:dim, :dim] @ mass
            )
        if residual_weight * np.abs(residual * sqrt_degrees).sum() <= tolerance:
            break
        projected_hop[dim, dim - 1] = np.linalg.norm(residual)
        basis = np.vstack([basis, residual / projected_hop[dim, dim - 1]])
    return np.maximum(mass @ basis[:dim] * sqrt_degrees, 0)


def _walk_by_joins(
    graph: DataFrame, n_concepts: int, schedule: _Schedule, tolerance: float
) -> DataFrame:
    """Like `_walk_by_broadcast`, but keep the concept mass in a table rewritten on each hop."""
    links = materialize(
        graph.selectExpr(
            "patient_id",
            "restart",
            "size(concepts) AS degree",
            "explode(concepts) AS concept",
        )
    )
    concepts = materialize(
        links.groupBy("concept").agg(
            F.count("*").alias("holders"), F.expr("sum(restart / degree) AS seeded")
        )
    )
    hot_concepts = HotKeys(concepts.select("concept", "holders"))

    def sum_incoming_mass(contribs: DataFrame) -> DataFrame:
        patient_concepts = links.select("patient_id", "concept")
        incoming = lookup_join(
            patient_concepts, contribs, "concept", hot_keys=hot_concepts
        )
        return incoming.groupBy("patient_id").agg(F.sum("share").alias("received"))

    # Cap the hop count: the contribution of any earlier hops decays below the tolerance.
    n_hops = min(
        schedule.hops,
        math.ceil(math.log(max(tolerance, EXACT_TOLERANCE) / 2, schedule.carried)),
    )
    contribs = concepts.selectExpr(
        "concept", f"{schedule.start}D * seeded / holders AS share"
    )
    for _ in range(n_hops):
        by_concept = links.join(sum_incoming_mass(contribs), "patient_id").groupBy(
            "concept"
        )
        propagated = by_concept.agg(F.expr("sum(received / degree) AS hopped"))
        mass_expr = f"{schedule.inflow}D * seeded + {schedule.carried}D * hopped"
        previous_contribs, contribs = contribs, materialize(
            concepts.join(propagated, "concept").selectExpr(
                "concept", f"({mass_expr}) / holders AS share"
            )
        )
        drop_scratch_tables(previous_contribs)
    return graph.join(sum_incoming_mass(contribs), "patient_id", "left").fillna(
        0.0, "received"
    )
