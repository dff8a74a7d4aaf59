"""Extract regex matches and their offsets using built-in Spark functions, without a shuffle.

Offsets are zero-based code point positions, and ends are exclusive. For a text of any length with
m matches, the running time is O(length + m log m).
"""

import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would recompute it in every lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence[float]) -> Column:
    """Build an array from one JSON literal, which is much faster to plan than a literal per value."""
    return F.from_json(
        F.lit(json.dumps([round(value, 5) for value in values])), "array<double>"
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. The pattern must not match the empty string.

    Each has `start`, `end`, `value` and `before`, the tail of the text since the previous match.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            evaluate_once(
                F.split(text, pattern), lambda gaps: add_offsets(values, gaps)
            ),
        ).otherwise(F.array()),
    )


def make_span(
    match: Column, rank: Column, kind: Column, by_rule: Column, score: Column
) -> Column:
    """Build a span struct. Spans sort by `start` and then by `rank`, the index of their kind."""
    return F.struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        by_rule.alias("by_rule"),
        score.cast("double").alias("score"),
    )


def sort_and_prune_spans(spans: Column) -> Column:
    """Sort spans and drop model spans contained in an earlier span. Rule spans are always kept."""

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["by_rule"]
            | (span["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    return evaluate_once(
        F.sort_array(spans),
        lambda sorted_spans: evaluate_once(
            _prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_contained(sorted_spans, max_ends),
        ),
    )


def summary_columns(spans: Column, kinds: Sequence[str]) -> Column:
    """Return `n_<kind>` and `base_sha256` columns for rule spans, and all `spans` as a string."""

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(span_array: Column, kind: str) -> Column:
        return F.size(F.filter(span_array, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def summarise(all_spans: Column) -> Column:
        rule_spans = F.filter(all_spans, lambda span: span["by_rule"])
        return F.struct(
            *[count_spans(rule_spans, kind).alias(f"n_{kind}") for kind in kinds],
            F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
            serialize_spans(all_spans).alias("spans"),
        )

    return F.inline(F.transform(F.array(spans), summarise))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each pass."""
    n_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), n_passes - 1), lambda n: F.pow(2.0, n).cast("int")
    )
    return F.aggregate(
        strides,
        values.cast("array<int>"),
        lambda acc, stride: F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        ),
    )
