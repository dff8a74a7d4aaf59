"""Score visit histories of any length, splitting long histories across tasks.

A recurrent network processes visits sequentially, but the influence of its initial state decays.
Long histories are therefore split into segments that run in parallel, each from a zero state. Any
segment whose initial state differs from its predecessor's final state is recomputed until all
boundaries agree. The result matches a sequential run and usually takes two passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.scores import softmax
from wardlight.operators.networks import read_visits
from wardlight.operators.scoring import (
    TrainedNetwork,
    score_visit_sequences,
    to_histories,
)
from wardlight.operators.sequences import build_visit_sequences, build_visit_timeline
from wardlight.support.batches import iter_slices, to_lists, to_matrix
from wardlight.support.scratch import (
    materialize,
    drop_scratch_tables,
    materialize_if_needed,
)
from wardlight.support.sizing import repartition_if_small
from wardlight.support.skew import HotKeys, lookup_join

SEGMENT_VISITS = 1_000

# States within this element-wise tolerance differ only by floating-point rounding.
JOIN_TOLERANCE = 1e-13

_SEGMENT_BATCH_SIZE = 64
_SEGMENT_KEYS = ["patient_id", "segment"]


def score_visits(encoded_df: DataFrame, model: TrainedNetwork) -> DataFrame:
    """Return `n_visits` and the mortality `probability` per patient, given one row per visit."""
    encoded_df = materialize_if_needed(encoded_df)
    visit_counts_df = materialize_if_needed(encoded_df.groupBy("patient_id").count())
    long_ids_df = materialize_if_needed(
        visit_counts_df.filter(F.col("count") > SEGMENT_VISITS).select("patient_id")
    )
    if long_ids_df.isEmpty():
        return _score_full_sequences(build_visit_sequences(encoded_df), model)
    hot_keys = HotKeys(visit_counts_df)
    short_histories_df = lookup_join(
        encoded_df, long_ids_df, "patient_id", "left_anti", hot_keys
    )
    long_histories_df = lookup_join(
        encoded_df, long_ids_df, "patient_id", "left_semi", hot_keys
    )
    short_scores_df = _score_full_sequences(
        build_visit_sequences(short_histories_df), model
    )
    return short_scores_df.union(
        _score_in_segments(build_visit_timeline(long_histories_df), model)
    )


def score_histories(sequences_df: DataFrame, model: TrainedNetwork) -> DataFrame:
    """Like `score_visits`, but for a materialized table with one `visits` array per patient."""
    is_long = F.size("visits") > SEGMENT_VISITS
    short_scores_df = _score_full_sequences(sequences_df.filter(~is_long), model)
    long_histories_df = sequences_df.filter(is_long)
    if long_histories_df.isEmpty():
        return short_scores_df
    timeline_df = long_histories_df.selectExpr(
        "patient_id",
        "size(visits) AS n_visits",
        "posexplode(visits) AS (visit_no, codes)",
    )
    return short_scores_df.union(_score_in_segments(timeline_df, model))


def _score_full_sequences(sequences_df: DataFrame, model: TrainedNetwork) -> DataFrame:
    scored_df = score_visit_sequences(sequences_df, lambda: model)
    return scored_df.select("patient_id", "n_visits", "probability")


def _score_in_segments(timeline_df: DataFrame, model: TrainedNetwork) -> DataFrame:
    segment = F.expr(f"visit_no DIV {SEGMENT_VISITS} AS segment")
    visits = F.expr("sort_array(collect_list(struct(visit_no, codes))).codes AS visits")
    segments_df = materialize(
        timeline_df.groupBy("patient_id", segment, "n_visits").agg(visits)
    )
    zero_state = F.array_repeat(F.lit(0.0), 2 * model.network.shapes["state"][1])
    states_df = materialize(
        _run_segment_inference(segments_df.withColumn("start", zero_state), model)
    )
    while True:
        incoming_states_df = states_df.selectExpr(
            "patient_id", "segment + 1 AS segment", "end AS handed"
        )
        max_abs_diff = F.expr(
            "array_max(zip_with(handed, start, (a, b) -> abs(a - b)))"
        )
        stale_df = states_df.join(incoming_states_df, _SEGMENT_KEYS).filter(
            F.nanvl(max_abs_diff, F.lit(0.0)) > JOIN_TOLERANCE
        )
        if stale_df.isEmpty():
            break
        recompute_df = segments_df.join(
            stale_df.selectExpr(*_SEGMENT_KEYS, "handed AS start"), _SEGMENT_KEYS
        )
        unchanged_df = states_df.join(stale_df, _SEGMENT_KEYS, "left_anti")
        previous_df = states_df
        states_df = materialize(
            unchanged_df.unionByName(_run_segment_inference(recompute_df, model))
        )
        drop_scratch_tables(previous_df)
    drop_scratch_tables(segments_df)
    return states_df.filter(f"segment = (n_visits - 1) DIV {SEGMENT_VISITS}").select(
        "patient_id",
        F.col("n_visits").cast("int"),
        softmax(F.col("outputs"))[1].alias("probability"),
    )


def _run_segment_inference(segments_df: DataFrame, model: TrainedNetwork) -> DataFrame:
    """Replace each segment's `visits` with the network's final state (`end`) and `outputs`."""

    @F.arrow_udf("end array<double>, outputs array<double>")
    def run_forward_pass(visits: pa.Array, initial_states: pa.Array) -> pa.Array:
        layers, state_batches = model.layers(), []
        batch = pa.record_batch({"visits": visits, "start": initial_states})
        for mini_batch in iter_slices(batch, _SEGMENT_BATCH_SIZE):
            hidden, cell = np.hsplit(to_matrix(mini_batch["start"]), 2)
            hidden, cell, _ = read_visits(
                layers, to_histories(mini_batch["visits"]), hidden, cell
            )
            state_batches.append(np.hstack([hidden, cell]))
        final_states = np.vstack(state_batches)
        outputs = layers["output"](np.hsplit(final_states, 2)[0])
        return pa.StructArray.from_arrays(
            [to_lists(final_states), to_lists(outputs)], ["end", "outputs"]
        )

    results_df = repartition_if_small(segments_df, *_SEGMENT_KEYS).withColumn(
        "reached", run_forward_pass("visits", "start")
    )
    return results_df.select(*_SEGMENT_KEYS, "n_visits", "start", "reached.*")
