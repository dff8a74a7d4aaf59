"""Build the bipartite graph of patients and clinical concepts (labs, medications and diagnoses)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.cleaning import filter_registered_patients
from wardlight.support.ordering import add_row_numbers
from wardlight.support.scratch import materialize, materialize_if_needed
from wardlight.support.skew import HotKeys, lookup_join

# Concept kinds, in the order their vertex ids are assigned.
CONCEPT_KINDS = ("lab", "medication", "diagnosis")

NEIGHBORS_PER_ROW = 1_000_000

_CONCEPT_KEYS = ["kind", "concept"]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order` values (nulls sort lowest).

    The remaining columns break ties. Uses an aggregation instead of a window so that hot keys are
    partially aggregated before the shuffle.
    """
    payload_cols = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*payload_cols)).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def build_vertices(patients_df: DataFrame, records: DataFrame) -> DataFrame:
    """Build one vertex per patient and one per distinct concept.

    Patients keep their own ids. Concept ids start after the maximum patient id and are assigned by
    kind, then in code-point order, so ids cannot collide and do not depend on row order.
    """
    concepts_df = materialize_if_needed(records.select(*_CONCEPT_KEYS).distinct())
    kind_order = F.array_position(F.lit(list(CONCEPT_KINDS)), F.col("kind"))
    first_concept_id = patients_df.agg(F.max("subject_id") + 1).scalar()
    concept_vertices_df = add_row_numbers(concepts_df, [kind_order, "concept"]).select(
        (first_concept_id + F.col("position")).alias("vertex_id"), *_CONCEPT_KEYS
    )
    patient_vertices_df = patients_df.selectExpr(
        "subject_id AS vertex_id", "'patient' AS kind", "sex", "dob", "dod"
    )
    return concept_vertices_df.unionByName(
        patient_vertices_df, allowMissingColumns=True
    )


def latest_links(records: DataFrame) -> DataFrame:
    """Return the latest record for each patient and concept."""
    order = ["record_time", "lab_value", "seq_num"]
    return get_latest_records(records, ["patient_id", *_CONCEPT_KEYS], order)


def build_edges(vertices_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build an edge in each direction per patient-concept link, both with the link's attributes."""
    attribute_cols = [
        name for name in links_df.columns if name not in ("patient_id", "concept")
    ]
    concept_ids_df = materialize_if_needed(
        vertices_df.filter("kind != 'patient'").select(*_CONCEPT_KEYS, "vertex_id")
    )
    return lookup_join(links_df, concept_ids_df, _CONCEPT_KEYS).selectExpr(
        "stack(2, patient_id, vertex_id, vertex_id, patient_id) AS (src, dst)",
        *attribute_cols,
    )


def build_adjacency_lists(
    vertices_df: DataFrame,
    edges_df: DataFrame,
    kind: str = "patient",
    neighbors_per_row: int = NEIGHBORS_PER_ROW,
) -> DataFrame:
    """Return sorted `neighbors`, `degree` and transition `weight` for one vertex kind, or 'all'.

    A patient has at most one neighbor per concept, but a common concept can link to most patients.
    To limit skew, a concept with more than `neighbors_per_row` neighbors is salted across as many
    rows and tasks as needed, each with the full degree and weight. A patient always has exactly
    one row.
    """
    if kind not in ("all", "patient", *CONCEPT_KINDS):
        raise ValueError(f"unknown vertex kind {kind!r}")
    if kind != "all":
        # Concept ids exceed all patient ids, so comparing src and dst gives the edge direction.
        edges_df = edges_df.filter(
            "src < dst" if kind == "patient" else f"src > dst AND kind = '{kind}'"
        )
        vertices_df = vertices_df.filter(F.col("kind") == kind)
    links_df = edges_df.selectExpr("src AS vertex_id", "dst")
    neighbors = F.sort_array(F.collect_list("dst")).alias("neighbors")
    if kind == "patient":
        adjacency_df = links_df.groupBy("vertex_id").agg(
            neighbors, F.count("*").alias("degree")
        )
    else:
        degrees_df = materialize_if_needed(
            links_df.groupBy("vertex_id").agg(F.count("*").alias("degree"))
        )
        n_buckets = F.when(
            F.expr("vertex_id > dst"), F.ceil(F.col("degree") / neighbors_per_row)
        )
        with_degree_df = lookup_join(
            links_df, degrees_df, "vertex_id", hot_keys=HotKeys(degrees_df)
        )
        salt = F.pmod(F.xxhash64("dst"), n_buckets)
        adjacency_df = with_degree_df.groupBy("vertex_id", "degree", salt).agg(
            neighbors
        )
    # Only patients can be isolated, so salted concept rows need not be reshuffled for a join.
    connected_df = (
        edges_df.filter("src < dst").selectExpr("src AS vertex_id").distinct()
    )
    isolated_df = vertices_df.filter("kind = 'patient'").join(
        connected_df, "vertex_id", "left_anti"
    )
    return (
        adjacency_df.select("vertex_id", "neighbors", "degree")
        .union(isolated_df.selectExpr("vertex_id", "array()", "0"))
        .selectExpr("*", "try_divide(1, degree) AS weight")
    )


def concept_links(records: DataFrame) -> DataFrame:
    """Return the distinct patient-concept pairs."""
    return records.select("patient_id", *_CONCEPT_KEYS).distinct()


def build_concept_sets(patients_df: DataFrame, records: DataFrame) -> DataFrame:
    """Materialize `patient_id` and sorted `concepts` for registered patients that have concepts.

    Similarity searches and random walks scan this compact form of the graph. Concepts are indexed
    from 0 by ascending frequency, so the prefix of each set is its most selective part.
    """
    links_df = materialize_if_needed(concept_links(records))
    frequencies_df = materialize_if_needed(links_df.groupBy(*_CONCEPT_KEYS).count())
    concept_index_df = add_row_numbers(
        frequencies_df, ["count", *_CONCEPT_KEYS]
    ).selectExpr(*_CONCEPT_KEYS, "int(position) AS number")
    indexed_df = lookup_join(
        links_df, concept_index_df, _CONCEPT_KEYS, hot_keys=HotKeys(frequencies_df)
    )
    concept_sets_df = indexed_df.groupBy("patient_id").agg(
        F.expr("sort_array(collect_list(number)) AS concepts")
    )
    return materialize(filter_registered_patients(concept_sets_df, patients_df))
