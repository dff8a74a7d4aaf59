"""Visit sequences: each patient's encounters in time order, as indexed diagnosis categories.

Transformations run at visit grain. Visits are aggregated into one row per patient only as the
final step, and only for outputs that require a whole sequence.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import icd9_category
from wardlight.operators.cleaning import clean_encounters
from wardlight.operators.features import build_vocabulary
from wardlight.support.ordering import add_row_numbers
from wardlight.support.scratch import materialize_if_needed
from wardlight.support.skew import lookup_join

BATCH_SIZE = 300
CODES_PER_ROW = 100_000

# Order visits by timestamp (nulls last), then by encounter id.
VISIT_ORDER = ("isnull(ts)", "ts", "encounter_id")

CategoryRule = Callable[[Column], Column]


def rollup_icd9(
    encounter_dx: DataFrame, category_rule: CategoryRule = icd9_category
) -> DataFrame:
    """Add a `category` column derived from each diagnosis code."""
    return encounter_dx.withColumn("category", category_rule(F.col("code")))


def get_study_visits(outcomes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return deduplicated encounters of enrolled patients, with their `split` and `label`."""
    enrolled = outcomes.selectExpr(
        "subject_id AS patient_id", "split", "mortality AS label"
    )
    return lookup_join(
        materialize_if_needed(clean_encounters(encounters)), enrolled, "patient_id"
    )


def get_visit_categories(
    encounter_dx: DataFrame, category_rule: CategoryRule = icd9_category
) -> DataFrame:
    """Return `encounter_id`, `seq_num` and `category` for every coded diagnosis."""
    valid_dx = encounter_dx.filter("encounter_id IS NOT NULL AND code IS NOT NULL")
    return rollup_icd9(valid_dx, category_rule).select(
        "encounter_id", "seq_num", "category"
    )


def fit_code_map(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the category-to-index map from the 'train' split; other splits never affect it."""
    train_visits = visits.filter("split = 'train'").select("encounter_id")
    train_categories = lookup_join(
        categories.drop("seq_num"), train_visits, "encounter_id", "left_semi"
    )
    return build_vocabulary(train_categories, ["category"]).drop("width")


def encode_visits(
    visits: DataFrame,
    categories: DataFrame,
    code_map: DataFrame,
    distinct: bool = False,
) -> DataFrame:
    """Add `codes`, the indices of each visit's known categories, ordered by `seq_num`, then index.

    Duplicate codes and empty visits are kept. With `distinct`, indices are deduplicated and sorted
    ascending, which bounds the array length by the size of the code map.
    """
    if distinct:
        codes_expr = "sort_array(collect_set(idx))"
    else:
        codes_expr = (
            "sort_array(collect_list(struct(isnull(seq_num), seq_num, idx))).idx"
        )
    indexed = lookup_join(categories, code_map, "category")
    visit_codes = indexed.groupBy("encounter_id").agg(F.expr(codes_expr).alias("codes"))
    joined = visits.join(visit_codes, "encounter_id", "left")
    return joined.withColumn("codes", F.coalesce("codes", F.array()))


def encode_visits_in_parts(
    visits: DataFrame, categories: DataFrame, code_map: DataFrame, codes_per_row: int
) -> DataFrame:
    """Like `encode_visits`, but emit one row per `part` of a visit to bound task memory."""
    indexed = lookup_join(categories, code_map, "category").drop("category")
    numbered = add_row_numbers(
        indexed, [F.isnull("seq_num"), "seq_num", "idx"], ["encounter_id"]
    )
    part = F.expr(f"position DIV {codes_per_row:d} AS part")
    codes = F.expr("sort_array(collect_list(struct(position, idx))).idx AS codes")
    joined = visits.join(
        numbered.groupBy("encounter_id", part).agg(codes), "encounter_id", "left"
    )
    return joined.withColumn("codes", F.coalesce("codes", F.array())).fillna(0, "part")


def build_visit_timeline(encoded_visits: DataFrame) -> DataFrame:
    """Add each visit's zero-based `visit_no` and the patient's total `n_visits`.

    Holds the same data as `build_visit_sequences`, but a patient's history can span multiple tasks
    and has no length limit.
    """
    numbered = add_row_numbers(
        encoded_visits, list(map(F.expr, VISIT_ORDER)), ["patient_id"]
    )
    return numbered.withColumnsRenamed({"position": "visit_no", "n_rows": "n_visits"})


def build_visit_sequences(encoded_visits: DataFrame) -> DataFrame:
    """Return one row per patient with `split`, `label` and `visits` (code arrays in time order)."""
    history = F.expr(
        f"sort_array(collect_list(struct({', '.join(VISIT_ORDER)}, codes))).codes"
    )
    return encoded_visits.groupBy("patient_id", "split", "label").agg(
        history.alias("visits")
    )


def compute_sequence_dimensions(
    visits: DataFrame, categories: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Summarise patients, deaths, sequence lengths and feature dimension per split.

    Uses aggregate counts only, without building the sequences.
    """
    per_visit = (
        lookup_join(categories, code_map, "category")
        .groupBy("encounter_id")
        .agg(F.count("*").alias("n_codes"), F.max("idx").alias("top_idx"))
    )
    per_patient = (
        visits.join(per_visit, "encounter_id", "left")
        .groupBy("patient_id", "split", "label")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if(F.isnull("n_codes")).alias("n_empty"),
            F.sum("n_codes").alias("n_codes"),
            F.max("top_idx").alias("top_idx"),
        )
    )
    return per_patient.groupBy("split").agg(
        F.count("*").alias("n_patients"),
        F.expr("count_if(label = 1) AS n_dead"),
        F.sum("n_visits").alias("n_visits"),
        F.sum("n_empty").alias("n_empty_visits"),
        F.expr("int(max(n_visits)) AS max_visits"),
        F.expr("zeroifnull(sum(n_codes)) AS n_codes"),
        F.expr("zeroifnull(max(top_idx) + 1) AS n_features"),
    )


def get_feature_dimension(sequences: DataFrame) -> int:
    """Return the largest code index in any visit plus one, or 0 if there are no codes."""
    return sequences.selectExpr(
        "zeroifnull(max(array_max(flatten(visits))) + 1)"
    ).first()[0]


def multi_hot_encode_visits(sequences: DataFrame, n_features: int) -> DataFrame:
    """Replace `visits` with `matrix`, one multi-hot vector of length `n_features` per visit.

    Each vector is built by concatenating the runs of zeros between its active indices, which takes
    one step per code rather than one per feature.
    """

    def to_multi_hot(codes: Column) -> Column:
        def zero_pad(vector: Column, length: Column) -> Column:
            return F.concat(
                vector, F.array_repeat(F.expr("0Y"), length - F.size(vector))
            )

        return F.aggregate(
            F.filter(_active_indices(codes), lambda idx: idx < n_features),
            F.expr("CAST(array() AS array<tinyint>)"),
            lambda acc, idx: F.concat(zero_pad(acc, idx), F.expr("array(1Y)")),
            lambda acc: zero_pad(acc, F.lit(n_features)),
        )

    return sequences.withColumn("matrix", F.transform("visits", to_multi_hot)).drop(
        "visits"
    )


def pad_sequence_batches(
    sequences: DataFrame, batch_size: int = BATCH_SIZE, test_batch_size: int = 1
) -> DataFrame:
    """Group each split's sequences into fixed-size batches and pad to each batch's maximum length.

    Sequences are sorted by descending length, so similar lengths share a batch and need little
    padding. `batch_id` is the id of the batch's first patient, and `place` is the zero-based
    position in the batch. `padded` holds each visit's sorted distinct indices, then empty arrays.
    """
    lengths = sequences.selectExpr("patient_id", "split", "size(visits) AS n_visits")
    size_expr = f"if(split = 'test', {test_batch_size:d}, {batch_size:d})"
    batched = add_row_numbers(
        lengths, [F.desc("n_visits"), "patient_id"], ["split"]
    ).selectExpr(
        "*",
        f"position DIV {size_expr} AS batch",
        f"int(position % {size_expr}) AS place",
    )
    batch_window = Window.partitionBy("split", "batch").orderBy("place")
    batch_assignments = batched.select(
        "patient_id",
        "n_visits",
        F.first("patient_id").over(batch_window).alias("batch_id"),
        "place",
        F.first("n_visits").over(batch_window).alias("longest"),
    )
    padding = F.expr("array_repeat(CAST(array() AS array<int>), longest - n_visits)")
    padded = F.concat(F.transform("visits", _active_indices), padding)
    joined = sequences.join(batch_assignments, "patient_id")
    return joined.withColumn("padded", padded).drop("visits", "longest")


def _active_indices(codes: Column) -> Column:
    return F.sort_array(F.array_distinct(codes))
