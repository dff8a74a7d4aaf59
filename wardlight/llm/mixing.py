"""Temperature mixing: flatten the token distribution across sources and sample a training stream.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent. Exponent 1
keeps the natural mix and 0 makes it uniform. Lowering it increases both the entropy of the weights
and the epoch count of the smallest source, so bisection finds where either reaches its limit.

Each source's documents are hashed into blocks. Every epoch visits the source's blocks in a new
permutation until its token budget is exhausted. Sorting happens only at block level, so a large
source does not become a hot key. All per-document processing uses built-in Spark functions.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.texts import word_count
from wardlight.support.ordering import add_running_totals
from wardlight.support.scratch import materialize, drop_scratch_tables
from wardlight.support.skew import HotKeys, lookup_join

BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and token budget of a mix.

    `entropy_bits` is the target entropy of the weights; by default it is interpolated between the
    natural and uniform mixes by `evenness`. Flattening stops early if a source would be repeated
    for more than `max_epochs` epochs. `budget_tokens` defaults to the corpus size.
    """

    entropy_bits: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None


def solve_exponent(size_counts: Mapping[int, int], target: MixTarget) -> float:
    """Solve for the exponent in [0, 1], given the number of sources of each size in tokens.

    Sizes must be positive. Raises ValueError if even the natural mix cannot fill the budget within
    `max_epochs`.
    """
    total = sum(size * count for size, count in size_counts.items())
    budget = total if target.budget_tokens is None else target.budget_tokens
    if not size_counts:
        return 1.0
    if budget > target.max_epochs * total:
        raise ValueError(
            f"{budget:,} tokens need over {target.max_epochs} epochs of {total:,}"
        )

    def entropy(exponent: float) -> float:
        normalizer = _normalizing_constant(size_counts, exponent)
        weights = {size: size**exponent / normalizer for size in size_counts}
        return -math.fsum(
            n * weights[size] * math.log2(weights[size])
            for size, n in size_counts.items()
        )

    def max_source_epochs(exponent: float) -> float:
        return (
            budget
            * min(size_counts) ** (exponent - 1)
            / _normalizing_constant(size_counts, exponent)
        )

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + target.evenness * (entropy(0) - entropy(1))
    return _bisect_lower_bound(
        lambda x: entropy(x) <= target_entropy
        and max_source_epochs(x) <= target.max_epochs
    )


def compute_source_weights(
    token_counts_df: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute each source's `exponent`, `weight` and `budget` from `source` and `n_tokens`.

    The output also includes `source_tokens` and `source_rows`. Null is treated as a regular source,
    and sources with no tokens are dropped. Only the distinct source sizes are collected for the
    bisection; a corpus of T tokens has fewer than sqrt(2T) of them.
    """
    totals_df = token_counts_df.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("source_rows")
    )
    totals_df = materialize(totals_df.filter("source_tokens > 0"))
    size_counts = dict(totals_df.groupBy("source_tokens").count().collect())
    exponent = solve_exponent(size_counts, target)
    budget = (
        _normalizing_constant(size_counts, 1)
        if target.budget_tokens is None
        else target.budget_tokens
    )
    weight = F.pow("source_tokens", exponent) / (
        _normalizing_constant(size_counts, exponent) or 1.0
    )
    return totals_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens: Column | None = None,
    block_tokens: int = 262_144,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed stream, with one row for each time a document is sampled.

    `document` is a struct of all input columns. The other columns are `n_tokens`, the source's
    `weight`, `exponent`, the zero-based `epoch`, `block`, and the block's `position` in [0, 1).
    Sorting by position interleaves the sources evenly. `tokens` gives a document's token count and
    defaults to its word count; null or negative values are treated as 0.

    Every source ends within half a document of its budget, and no document repeats until all others
    in its source have been sampled once. Null is treated as a separate source, and sources with no
    tokens are excluded. Duplicate rows are included or excluded together. The result is independent
    of row order and partitioning.
    """
    token_count = F.greatest(
        word_count(text_col) if tokens is None else tokens.cast("long"), F.lit(0)
    )
    # Wrap the source in an array to make the join key null-safe: arrays containing null match.
    keyed_df = docs.select(
        F.array(F.col(source_col).cast("string")).alias("source"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
        token_count.alias("n_tokens"),
        F.struct("*").alias("document"),
    )
    token_counts_df = materialize(keyed_df.drop("document"))
    sources_df = compute_source_weights(token_counts_df, target)
    # Empty documents use no token budget but still add to a task's load.
    load = F.greatest("source_tokens", "source_rows")
    hot_sources = HotKeys(sources_df.select("source", load.alias("load")))

    def assign_blocks(df: DataFrame) -> DataFrame:
        n_blocks = F.ceil(load / block_tokens)
        weighted_df = lookup_join(df, sources_df, "source", hot_keys=hot_sources)
        return weighted_df.withColumn("block", F.pmod("draw", n_blocks))

    schedule_df = materialize(
        _build_block_schedule(assign_blocks(token_counts_df), seed)
    )
    drop_scratch_tables(token_counts_df)
    # Duplicate rows hash to the same block, so block sizes can be heavily skewed.
    hot_blocks = HotKeys(schedule_df.select("source", "block", "n_rows"))
    joined_df = lookup_join(
        assign_blocks(keyed_df), schedule_df, ["source", "block"], hot_keys=hot_blocks
    )
    return (
        joined_df.select("*", F.inline("reads"))
        .filter(F.col("is_whole") | (F.col("draw") <= F.col("last_draw")))
        .select(
            "document", "n_tokens", "weight", "exponent", "epoch", "block", "position"
        )
    )


def _build_block_schedule(df: DataFrame, seed: int) -> DataFrame:
    """Return each block's `n_rows` and its stream position and cutoff in each sampled epoch."""
    blocks_df = df.groupBy("source", "block", "source_tokens", "budget").agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("n_rows")
    )
    last_epoch = F.expr("(budget - 1) div source_tokens")
    block_epochs_df = blocks_df.filter("budget > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_cols = ["epoch", F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"]
    block_epochs_df = add_running_totals(
        block_epochs_df, sort_cols, ["size"], ["source"]
    )
    offset = F.col("size_so_far") - F.col("size")
    in_full_epoch = (F.col("epoch") + 1) * F.col("source_tokens") <= F.col("budget")
    block_epochs_df = materialize(
        block_epochs_df.filter(in_full_epoch | (offset < F.col("budget"))).select(
            "source",
            "block",
            "n_rows",
            "epoch",
            (F.col("budget") - offset).alias("room"),
            (
                (offset + F.least("size_so_far", "budget")) / (2 * F.col("budget") + 1)
            ).alias("position"),
            (F.col("size_so_far") <= F.col("budget")).alias("is_whole"),
        )
    )
    schedule_entry = F.struct("epoch", "position", "is_whole", "last_draw")
    return (
        block_epochs_df.join(
            _find_budget_cutoffs(df, block_epochs_df), ["source", "block"], "left"
        )
        .groupBy("source", "block", "n_rows")
        .agg(F.collect_list(schedule_entry).alias("reads"))
    )


def _find_budget_cutoffs(df: DataFrame, block_epochs_df: DataFrame) -> DataFrame:
    """Find the last sampled document's hash in the block where each source's budget runs out."""
    partial_blocks_df = block_epochs_df.filter("NOT is_whole").select(
        "source", "block", "room"
    )
    hash_totals_df = (
        lookup_join(
            df.select("source", "block", "draw", "n_tokens"),
            partial_blocks_df,
            ["source", "block"],
        )
        .groupBy("source", "block", "room", "draw")
        .agg(F.sum("n_tokens").alias("size"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "block").orderBy("draw")
    )
    within_budget_df = hash_totals_df.withColumn(
        "middle", running_total - F.col("size") / 2
    ).filter("middle <= room")
    return within_budget_df.groupBy("source", "block").agg(
        F.max("draw").alias("last_draw")
    )


def _normalizing_constant(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] satisfying a monotonic predicate; 1 if none does."""
    if predicate(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
