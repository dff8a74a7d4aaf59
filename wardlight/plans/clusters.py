"""Jobs that build patient feature vectors, cluster them and evaluate against phenotype labels."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scores import array_sum
from wardlight.operators import clustering, evaluation, features, reduction
from wardlight.operators.clustering import CLUSTERING_SEED, N_CLUSTERS, Centres
from wardlight.operators.reduction import N_COMPONENTS, FeatureSpace
from wardlight.operators.sampling import partition_by_study_split
from wardlight.plans import phenotypes
from wardlight.plans.inputs import read_clinical_facts
from wardlight.sources.artifacts import save_artifact
from wardlight.sources.delimited import write_delimited
from wardlight.sources.tables import Source, read_table
from wardlight.support.concurrency import run_concurrently
from wardlight.support.scratch import (
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)

ALGORITHMS = {
    "kmeans": clustering.cluster_kmeans,
    "gmm": clustering.cluster_gmm,
    "streaming_kmeans": clustering.cluster_in_one_step,
}


def phenotype_clustering(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = N_CLUSTERS,
    seed: int = CLUSTERING_SEED,
) -> DataFrame:
    """Evaluate three clustering algorithms against the phenotype, on all and allow-listed features.

    Returns the patient count, per-cluster counts and run-level purity for each run and label. The
    report is saved as `clusterings`, and `purity` lists the six purities to five decimal places.
    """
    output = resolve_output_folder(spark, output)
    inputs = [
        patient_features(spark, source),
        phenotypes.phenotype_labels(spark, source),
    ]
    all_features, labels = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )
    feature_sets = {
        "all": all_features,
        "filtered": features.filter_by_allow_list(
            all_features, read_table(spark, source, "code_lists")
        ),
    }
    assignments = _run_all_clusterings(spark, feature_sets, k, seed)

    run_keys = ["feature_set", "algorithm"]
    contingency = evaluation.cluster_purity(
        features.attach_labels(assignments, labels), run_keys
    )
    cluster_counts = F.array(
        *[F.expr(f"sum(if(cluster = {c}, n_patients, 0))") for c in range(k)]
    )
    report = contingency.groupBy(*run_keys, "label").agg(
        F.sum("n_patients").alias("n_patients"),
        cluster_counts.alias("cluster_counts"),
        F.max("purity").alias("purity"),
    )
    report = save_artifact(report, f"{output}/clusterings")
    purities = report.select(
        *run_keys, F.format_string("%.5f", "purity").alias("purity")
    )
    write_delimited(
        purities.coalesce(1).distinct().sortWithinPartitions(*run_keys),
        f"{output}/purity",
        header=True,
    )
    return report


def patient_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's diagnosis counts, drug counts and mean lab values in long format."""
    return features.build_patient_features(*read_clinical_facts(spark, source))


def candidate_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient features on the diagnosis, lab and medication allow-lists."""
    code_lists = read_table(spark, source, "code_lists")
    return features.build_candidate_features(
        *read_clinical_facts(spark, source), code_lists
    )


def assemble_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble all clinical features into one sparse vector per patient."""
    features_df = materialize(patient_features(spark, source))
    vocabulary = features.build_vocabulary(features_df)
    return features.assemble_vectors(features.encode_features(features_df, vocabulary))


def standardize_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's allow-listed features as a dense vector, standardised per feature."""
    return _load_standardized_points(spark, source)[0].withColumnRenamed(
        "coords", "scaled"
    )


def pca_project(
    spark: SparkSession, source: Source, *, k: int = N_COMPONENTS
) -> DataFrame:
    """Project each patient onto the top `k` principal components of all standardised features."""
    return _with_norm(
        reduction.pca_project(materialize(patient_features(spark, source)), k)
    )


def project_new_patients(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Fit scaling and PCA on the 'train' split, and project all other patients into that space.

    The fitted model is saved as `feature_space`, and the projection uses the reloaded copy.
    """
    features_df = _materialize_candidate_features(spark, source)
    train_df, holdout_df = partition_by_study_split(
        features_df, read_table(spark, source, "outcomes")
    )
    space = reduction.fit_scaling(train_df)
    space = reduction.fit_pca(reduction.vectorize_features(space, train_df), space, k)
    path = f"{resolve_output_folder(spark, output)}/feature_space"
    space = FeatureSpace.from_table(
        save_artifact(space.to_table(spark).coalesce(1), path)
    )
    return _with_norm(
        reduction.project(reduction.vectorize_features(space, holdout_df), space)
    )


def cluster_kmeans(
    spark: SparkSession,
    source: Source,
    *,
    k: int = N_CLUSTERS,
    seed: int = CLUSTERING_SEED,
) -> DataFrame:
    """Cluster patients with k-means on their PCA-reduced allow-listed features."""
    return clustering.cluster_kmeans(
        _reduce_dimensions(_materialize_candidate_features(spark, source)), k, seed=seed
    )


def cluster_gmm(
    spark: SparkSession,
    source: Source,
    *,
    k: int = N_CLUSTERS,
    seed: int = CLUSTERING_SEED,
) -> DataFrame:
    """Soft-cluster patients with a Gaussian mixture on their PCA-reduced allow-listed features."""
    return clustering.cluster_gmm(
        _reduce_dimensions(_materialize_candidate_features(spark, source)), k, seed=seed
    )


def kmeans_update(
    spark: SparkSession,
    source: Source,
    *,
    start: Centres | None = None,
    decay: float = 1.0,
    time_unit: str = "points",
) -> DataFrame:
    """Return the k-means model after one incremental update over all standardised patient vectors.

    The initial model, `start`, defaults to `Centres.striped`.
    """
    points, n_features = _load_standardized_points(spark, source)
    start = start or Centres.striped(n_features)
    model, counts = clustering.update_kmeans(points, start, decay, time_unit)
    n_points = F.get(F.lit(counts.tolist()), F.col("cluster")).cast("long")
    return model.to_table(spark).withColumn("n_points", n_points)


def cluster_purity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the clusters' phenotype distribution and purity after one `kmeans_update` step."""
    points, n_features = _load_standardized_points(spark, source)
    model, _ = clustering.update_kmeans(points, Centres.striped(n_features))
    assignments = clustering.assign_clusters(points, model.positions).select(
        "patient_id", "cluster"
    )
    labels = phenotypes.phenotype_labels(spark, source)
    return evaluation.cluster_purity(features.attach_labels(assignments, labels))


def _run_all_clusterings(
    spark: SparkSession, feature_sets: dict[str, DataFrame], k: int, seed: int
) -> DataFrame:
    """Return each patient's `cluster` per `feature_set` and `algorithm`, fitting concurrently."""
    pca_tasks = [partial(_reduce_dimensions, df) for df in feature_sets.values()]
    points = dict(zip(feature_sets, run_concurrently(spark, pca_tasks)))

    def run_clustering(feature_set: str, algorithm: str) -> DataFrame:
        return ALGORITHMS[algorithm](points[feature_set], k=k, seed=seed).select(
            F.lit(feature_set).alias("feature_set"),
            F.lit(algorithm).alias("algorithm"),
            "patient_id",
            "cluster",
        )

    clustering_tasks = [
        partial(run_clustering, *run) for run in product(feature_sets, ALGORITHMS)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, clustering_tasks))


def _materialize_candidate_features(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(candidate_features(spark, source))


def _load_standardized_points(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, int]:
    features_df = _materialize_candidate_features(spark, source)
    space = reduction.fit_scaling(features_df)
    points = reduction.standardize_vectors(
        materialize_if_needed(reduction.vectorize_features(space, features_df)), space
    )
    return points.withColumnRenamed("scaled", "coords"), space.width


def _reduce_dimensions(table: DataFrame) -> DataFrame:
    return materialize(reduction.pca_project(table))


def _with_norm(points: DataFrame) -> DataFrame:
    squares = F.transform("coords", lambda value: value * value)
    return points.withColumn("coords_norm", F.sqrt(array_sum(squares)))
