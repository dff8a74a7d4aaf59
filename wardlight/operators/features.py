"""Build long-format feature tables, vocabularies and sparse vectors.

A feature table has one row per patient and feature, with a `value`. Features are identified by key
columns, `kind` and `feature` by default, so a lab and a medication with the same name do not
collide.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import normalize_name
from wardlight.sources.code_lists import normalize_list_entries
from wardlight.support.ordering import add_row_numbers
from wardlight.support.scratch import materialize_if_needed
from wardlight.support.skew import HotKeys, lookup_join

FEATURE_KEYS = ("kind", "feature")

# Name of the code list used as the allow-list for each feature kind.
ALLOW_LISTS = {
    "diagnosis": "icd9_filter",
    "lab": "lab_filter",
    "medication": "med_filter",
}

# Maps each kind of fact to its (feature name column, value expression).
_OBSERVATION_EXPRS = {
    "diagnosis": ("code", "1D"),
    "lab": ("test_name", "value"),
    "medication": ("medicine", "1D"),
}


def build_diagnosis_count_features(diagnoses_df: DataFrame) -> DataFrame:
    """Count diagnoses per patient and code."""
    return _aggregate_observations(_to_observations(diagnoses_df, "diagnosis"))


def build_lab_mean_features(labs_df: DataFrame) -> DataFrame:
    """Compute the mean lab result per patient and test."""
    return _aggregate_observations(_to_observations(labs_df, "lab"))


def build_medication_count_features(medications_df: DataFrame) -> DataFrame:
    """Count orders per patient and medication."""
    return _aggregate_observations(_to_observations(medications_df, "medication"))


def combine_features(*feature_dfs: DataFrame) -> DataFrame:
    """Union feature tables by column name."""
    return reduce(DataFrame.unionByName, feature_dfs)


def build_patient_features(
    diagnoses_df: DataFrame, labs_df: DataFrame, medications_df: DataFrame
) -> DataFrame:
    """Build one table of diagnosis counts, lab means and medication counts in a single shuffle."""
    return _aggregate_observations(
        _union_observations(diagnoses_df, labs_df, medications_df)
    )


def filter_by_allow_list(
    features_df: DataFrame,
    code_lists_df: DataFrame,
    allow_lists: Mapping[str, str] = ALLOW_LISTS,
) -> DataFrame:
    """Keep features on their kind's allow-list, ignoring case and leading or trailing spaces."""
    kind_exprs = [
        F.when(F.col("list_name") == name, kind) for kind, name in allow_lists.items()
    ]
    entries_df = normalize_list_entries(code_lists_df).select(
        F.explode(F.array(*kind_exprs)).alias("kind"), "entry"
    )
    normalized_df = features_df.withColumn("entry", normalize_name("feature"))
    return lookup_join(
        normalized_df, entries_df, ["kind", "entry"], "left_semi"
    ).select(*features_df.columns)


def build_candidate_features(
    diagnoses_df: DataFrame,
    labs_df: DataFrame,
    medications_df: DataFrame,
    code_lists_df: DataFrame,
    allow_lists: Mapping[str, str] = ALLOW_LISTS,
) -> DataFrame:
    """Build the allow-listed subset of `build_patient_features`, filtering before the shuffle."""
    observations_df = _union_observations(diagnoses_df, labs_df, medications_df)
    return _aggregate_observations(
        filter_by_allow_list(observations_df, code_lists_df, allow_lists)
    )


def build_vocabulary(
    features_df: DataFrame,
    keys: Sequence[str] = FEATURE_KEYS,
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Assign zero-based indices to the distinct non-null feature keys in code-point order.

    Each row has the keys, any per-feature `agg_exprs`, its `idx` and the vocabulary size (`width`).
    The vocabulary is not collected to the driver, so it can be arbitrarily large.
    """
    non_null_df = features_df.dropna(subset=list(keys))
    distinct_df = (
        non_null_df.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else non_null_df.select(*keys).distinct()
    )
    return add_row_numbers(materialize_if_needed(distinct_df), keys).select(
        *distinct_df.columns,
        F.expr("int(position) AS idx"),
        F.expr("int(n_rows) AS width"),
    )


def encode_features(
    features_df: DataFrame,
    vocabulary_df: DataFrame,
    keys: Sequence[str] = FEATURE_KEYS,
    keep_unknown: bool = False,
) -> DataFrame:
    """Join to the vocabulary. Unknown features are dropped, or get a null `idx` if `keep_unknown`."""
    has_patient_counts = "n_patients" in vocabulary_df.columns
    hot_keys = (
        HotKeys(vocabulary_df.select(*keys, "n_patients"))
        if has_patient_counts
        else None
    )
    return lookup_join(
        features_df, vocabulary_df, keys, "left" if keep_unknown else "inner", hot_keys
    )


def fit_count_vocabulary(counts_df: DataFrame) -> DataFrame:
    """Build a vocabulary from event counts, with `max_count` and `n_patients` for each code."""
    agg_exprs = [F.max("n_events").alias("max_count"), F.count("*").alias("n_patients")]
    return build_vocabulary(counts_df, ["event_id"], agg_exprs)


def max_scale_features(
    counts_df: DataFrame, vocabulary_df: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Encode event counts and add `value`, the count divided by its code's fitted maximum."""
    encoded_df = encode_features(counts_df, vocabulary_df, ["event_id"], keep_unknown)
    return encoded_df.withColumn("value", F.col("n_events") / F.col("max_count"))


def assemble_vectors(
    encoded_df: DataFrame, carry: Sequence[str] = ("width",)
) -> DataFrame:
    """Assemble one sparse vector per patient, as sorted `indices` and their `feature_values`.

    The `carry` columns are passed through and must be constant per patient. A patient whose
    features all have a null `idx` gets an empty vector. Vector length is bounded by the vocabulary
    size, regardless of the number of source records.
    """
    entry = F.when(F.col("idx").isNotNull(), F.struct("idx", "value"))
    grouped_df = encoded_df.groupBy("patient_id", *carry).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped_df.selectExpr(
        "patient_id",
        *carry,
        "entries.idx AS indices",
        "entries.value AS feature_values",
    )


def attach_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join `label` onto per-patient results, dropping patients missing from either side."""
    return df.join(labels_df.select("patient_id", "label").distinct(), "patient_id")


def _to_observations(facts: DataFrame, kind: str) -> DataFrame:
    name_col, value_expr = _OBSERVATION_EXPRS[kind]
    return facts.selectExpr(
        "patient_id",
        f"'{kind}' AS kind",
        f"{name_col} AS feature",
        f"{value_expr} AS value",
    )


def _union_observations(*facts: DataFrame) -> DataFrame:
    return combine_features(*map(_to_observations, facts, _OBSERVATION_EXPRS))


def _aggregate_observations(observations_df: DataFrame) -> DataFrame:
    value_expr = F.expr("sum(value) / if(kind = 'lab', count(*), 1) AS value")
    return observations_df.groupBy("patient_id", *FEATURE_KEYS).agg(value_expr)
