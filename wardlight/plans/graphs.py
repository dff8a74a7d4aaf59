"""Patient graph jobs: similarity based on shared diagnoses, lab tests and medications."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import graph, pair_search, power_iteration, similarity, walks
from wardlight.operators.cleaning import filter_registered_patients, get_registered_ids
from wardlight.operators.clustering import N_CLUSTERS
from wardlight.operators.pair_search import SIMILARITY_THRESHOLD
from wardlight.operators.phenotype import CASE
from wardlight.operators.similarity import N_SIMILAR
from wardlight.operators.walks import RESTART_PROBABILITY, WALK_STEPS
from wardlight.plans import intake, phenotypes
from wardlight.plans.inputs import read_concept_records
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.tables import Source, read_table
from wardlight.support.concurrency import run_concurrently
from wardlight.support.scratch import materialize, resolve_output_folder

SEED_PATIENT = 9


def patient_similarity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed_patient: int = SEED_PATIENT,
) -> DataFrame:
    """Report each patient's degree, cluster, and Jaccard and walk ranks in the seed's top ten.

    The graph is built once. The Jaccard and random walk rankings are also saved separately,
    as `similar_by_jaccard` and `similar_by_walk`.
    """
    output = resolve_output_folder(spark, output)
    patient_ids, concept_sets = _load_population(spark, source)
    seed_id = _resolve_seed_patient(patient_ids, seed_patient)
    links = concept_sets.selectExpr("patient_id", "explode(concepts) AS concept")

    def save_ranking(metric: str, ranking: DataFrame) -> DataFrame:
        saved = save_artifact(ranking, f"{output}/similar_by_{metric}")
        return saved.selectExpr("patient_id", f"place AS {metric}_place")

    rank_by_jaccard = partial(
        similarity.similar_patients_jaccard, patient_ids, links, seed_id
    )
    rank_by_walk = partial(
        walks.similar_patients_walk, patient_ids, concept_sets, seed_id
    )
    results = run_concurrently(
        spark,
        [
            lambda: save_ranking("jaccard", rank_by_jaccard()),
            lambda: save_ranking("walk", rank_by_walk()),
            lambda: power_iteration.cluster_patients_pic(patient_ids, concept_sets),
        ],
    )
    degrees = concept_sets.selectExpr("patient_id", "bigint(size(concepts)) AS degree")
    report = patient_ids.join(degrees, "patient_id", "left").fillna(0, "degree")
    for result in results:
        report = report.join(result, "patient_id", "left")
    return report


def graph_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Build the patient, lab, medication and diagnosis vertices, with globally unique ids."""
    patients = read_table(spark, source, "patients")
    return graph.build_vertices(patients, intake.clean_graph_inputs(spark, source))


def graph_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Build bidirectional patient-concept edges, each with its latest record."""
    return _build_graph(spark, source, graph.latest_links)[1]


def graph_adjacency(
    spark: SparkSession,
    source: Source,
    *,
    kind: str = "patient",
    neighbors_per_row: int = graph.NEIGHBORS_PER_ROW,
) -> DataFrame:
    """Return neighbours, degree and transition weight for vertices of one `kind`, or 'all'."""
    vertices, edges = _build_graph(spark, source, graph.concept_links)
    return graph.build_adjacency_lists(vertices, edges, kind, neighbors_per_row)


def similar_patients_jaccard(
    spark: SparkSession,
    source: Source,
    *,
    seed_patient: int = SEED_PATIENT,
    k: int = N_SIMILAR,
) -> DataFrame:
    """Return the top `k` patients by Jaccard similarity to the seed patient's concepts."""
    patient_ids = get_registered_ids(read_table(spark, source, "patients"))
    links = materialize(graph.concept_links(read_concept_records(spark, source)))
    seed_id = _resolve_seed_patient(patient_ids, seed_patient)
    return similarity.similar_patients_jaccard(patient_ids, links, seed_id, k)


def all_pairs_jaccard(
    spark: SparkSession, source: Source, *, include_zero: bool = False
) -> DataFrame:
    """Compute the full Jaccard similarity matrix, which is quadratic in the number of patients."""
    return similarity.all_pairs_jaccard(*_load_population(spark, source), include_zero)


def close_patient_pairs(
    spark: SparkSession, source: Source, *, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find the exact set of pairs with similarity >= `threshold`, e.g. duplicate registrations."""
    return pair_search.find_similar_pairs(_load_population(spark, source)[1], threshold)


def approx_close_patient_pairs(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    miss_rate: float = pair_search.FALSE_NEGATIVE_RATE,
    band_length: int = pair_search.BAND_LENGTH,
) -> DataFrame:
    """Find nearly all pairs with similarity >= `threshold`, for data too large for exact search.

    The default `band_length` suits 10,000 patients; add one for each tenfold increase.
    """
    _, concept_sets = _load_population(spark, source)
    return pair_search.find_approx_similar_pairs(
        concept_sets, threshold, miss_rate, band_length
    ).drop("n_shared")


def nearest_patients_for_all(
    spark: SparkSession, source: Source, *, k: int = N_SIMILAR
) -> DataFrame:
    """Return every patient's `k` nearest neighbours by Jaccard similarity."""
    return similarity.nearest_patients(_load_population(spark, source)[1], k)


def similar_patients_walk(
    spark: SparkSession,
    source: Source,
    *,
    seed_patient: int = SEED_PATIENT,
    k: int = N_SIMILAR,
    steps: int = WALK_STEPS,
    alpha: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Return the `k` patients most similar to the seed patient by random walk with restart."""
    patient_ids, concept_sets = _load_population(spark, source)
    seed_id = _resolve_seed_patient(patient_ids, seed_patient)
    return walks.similar_patients_walk(
        patient_ids, concept_sets, seed_id, k, steps, alpha
    )


def approx_walk_scores(
    spark: SparkSession,
    source: Source,
    *,
    seed_patient: int = SEED_PATIENT,
    tolerance: float = 0.01,
) -> DataFrame:
    """Approximate every patient's walk score from the seed, with L1 error at most `tolerance`."""
    patient_ids, concept_sets = _load_population(spark, source)
    is_seed = F.col("patient_id") == _resolve_seed_patient(patient_ids, seed_patient)
    patients = patient_ids.withColumn("is_seed", is_seed)
    return walks.compute_walk_scores(patients, concept_sets, tolerance=tolerance).drop(
        "is_seed"
    )


def cohort_walk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute walk scores seeded from the diabetes cases, to find similar patients the rule misses."""

    def find_cases() -> DataFrame:
        return materialize(
            phenotypes.phenotype_labels(spark, source).filter(f"label = {CASE}")
        )

    build_graph = partial(_load_population, spark, source)
    (patient_ids, concept_sets), cases = run_concurrently(
        spark, [build_graph, find_cases]
    )
    patients = patient_ids.join(cases, "patient_id", "left").selectExpr(
        "patient_id", "label IS NOT NULL AS is_seed"
    )
    return walks.compute_walk_scores(patients, concept_sets).withColumnRenamed(
        "is_seed", "is_case"
    )


def cluster_patients_pic(
    spark: SparkSession, source: Source, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Assign all patients to `k` clusters by power iteration on their pairwise similarities."""
    return power_iteration.cluster_patients_pic(*_load_population(spark, source), k)


def cluster_similarity_pairs(
    spark: SparkSession,
    source: Source,
    *,
    k: int = N_CLUSTERS,
    max_steps: int = power_iteration.MAX_STEPS,
) -> DataFrame:
    """Assign the patients in `similarity_pairs` to `k` clusters; runtime scales with the pair count.

    Each row includes the patient's `n_partners` and final power iteration `value`.
    """
    pairs = read_table(spark, source, "similarity_pairs")
    embedding = power_iteration.power_iteration_on_pairs(pairs, max_steps)
    return power_iteration.cluster_values(embedding, k)


def _build_graph(
    spark: SparkSession, source: Source, to_links: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    patients = read_table(spark, source, "patients")
    links = materialize(
        filter_registered_patients(
            to_links(read_concept_records(spark, source)), patients
        )
    )
    vertices = graph.build_vertices(patients, links)
    return vertices, graph.build_edges(vertices, links)


def _load_population(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return all registered patient ids and their non-empty concept sets."""
    patients = read_table(spark, source, "patients")
    return get_registered_ids(patients), graph.build_concept_sets(
        patients, read_concept_records(spark, source)
    )


def _resolve_seed_patient(patient_ids: DataFrame, requested_id: int) -> int:
    """Return `requested_id` if it is registered, otherwise fall back to the lowest patient id."""
    id_col = F.col("patient_id")
    seed_expr = F.coalesce(
        F.max(F.when(id_col == requested_id, id_col)),
        F.min(id_col),
        F.lit(requested_id),
    )
    return patient_ids.agg(seed_expr).first()[0]
