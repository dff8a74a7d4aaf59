"""Scoring by an n-gram language model with deleted interpolation (Jelinek and Mercer, 1980).

Order n interpolates its maximum-likelihood estimate with the next lower-order model, down to a
uniform distribution over the vocabulary plus one unknown word:

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_{n-1}

The weight w depends on the bucket of count(context). It is fitted by expectation-maximisation,
lowest order first, on leave-one-out counts: each training document is removed from the counts in
turn and predicted from the rest. All n-grams are counted, without pruning or sampling. N-grams are
keyed by 64-bit hashes, so among 10^13 distinct n-grams, one in two million has a hash collision.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import word_blocks
from wardlight.llm.texts import slice_by_size
from wardlight.llm.word_blocks import (
    Words,
    iter_rows,
    pack,
    pack_keys,
    sort_keys,
    is_run_start,
    unpack,
    unpack_keys,
    unpack_narrow,
)
from wardlight.support.batches import sum_partitions

# Context counts are bucketed on a log scale, two per doubling; bucket 0 is for unseen contexts.
N_BUCKETS = 128
# Held-out events are binned by the ratio of the two estimates, with 16 bins per doubling.
STEPS_PER_DOUBLING, MAX_STEP = 16, 1024
EM_TOLERANCE = 1e-9
MAX_UNMERGED_HISTOGRAM_BYTES = 8 * 1024 * 1024
# Probabilities are computed in chunks of documents that fit in the CPU cache.
TOKENS_PER_CHUNK = 16_384

_RATIOS = np.append(
    0.0, 2.0 ** (np.arange(-MAX_STEP, MAX_STEP + 1) / STEPS_PER_DOUBLING)
)
# Sentinel keys for the end token, which sorts before all words, and the start-of-text context.
_END, _START = np.uint64(0), np.uint64(1)


@dataclass(frozen=True)
class InterpolationModel:
    """Training corpus statistics and the interpolation weights for each order and bucket."""

    n_documents: int
    n_tokens: int
    n_distinct: int
    weights: tuple[np.ndarray, ...] = ()


def score_documents(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    block_bytes: int = 6 * 1024 * 1024,
) -> tuple[DataFrame, InterpolationModel]:
    """Train on the documents that are not `held_out`, then score all documents.

    Tokens are the words, with A-Z lower-cased, plus an end token; a null or empty text has only the
    end token. Each input row, including duplicates, produces one row with its id, `held_out` (null
    is treated as false), `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score`
    (log10 probability under add-half unigrams), `score` (under the model) and `perplexity`. With no
    training documents, every token is out of vocabulary and both scores are 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    input_df = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    id_type = input_df.schema["id"].dataType.simpleString()
    with word_blocks.eager_shuffle_cleanup(docs.sparkSession):
        blocks_df, model = _fit(
            _store_token_blocks(input_df, id_type, block_bytes), order
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch["ids"], iter_rows([batch])):
                chunks = _TokenBlock(block).runs(order, model, deleted=False)
                scores = [
                    pa.record_batch(_score_chunk(chunk, model)) for chunk in chunks
                ]
                yield pa.concat_batches(scores).add_column(0, "id", ids.values)

    scored_df = blocks_df.mapInArrow(
        score_batches,
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return (
        scored_df.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col),
        model,
    )


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Return each context count's bucket: the binary exponent of its square, or 0 if unseen."""
    biased_exponents = np.square(counts, dtype=np.float64).view(np.int64) >> 52
    return np.maximum(biased_exponents - 1022, 0)


def fit_bucket_weights(events: np.ndarray) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation on its histogram of held-out events.

    For an event with ratio r, the higher order has posterior probability w * r / (w * r + 1 - w).
    The previous bucket acts as a prior with a pseudocount of one, which gives empty buckets a
    weight and keeps w below 1.
    """
    weights, prior = np.zeros(N_BUCKETS), 0.5
    for bucket in range(1, N_BUCKETS):
        is_observed = events[bucket] > 0
        counts = events[bucket, is_observed]
        ratios = _RATIOS[is_observed]
        weight, prev_weight = 0.5, np.inf
        while abs(weight - prev_weight) > EM_TOLERANCE:
            posteriors = weight * ratios / (weight * ratios + 1 - weight)
            weight, prev_weight = (counts @ posteriors + prior) / (
                counts.sum() + 1
            ), weight
        weights[bucket], prior = weight, np.clip(weight, 1e-3, 1 - 1e-3)
    return weights


def _store_token_blocks(rows: DataFrame, id_type: str, block_bytes: int) -> DataFrame:
    def encode_block(batch: pa.RecordBatch, words: Words) -> dict:
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        lengths = words.lengths + 1
        return {
            "ids": batch["id"].to_pylist(),
            "trains": pack(is_train),
            "lengths": pack(lengths),
            "vocabulary": pack_keys(np.append(_END, words.hashes)),
            "tokens": pack(np.insert(words.places + 1, np.cumsum(words.lengths), 0)),
            "sizes": [is_train.sum(), lengths[is_train].sum(), lengths.sum()],
        }

    schema = (
        f"ids array<{id_type}>, trains binary, lengths binary, vocabulary binary, tokens binary, "
        "sizes array<long>"
    )
    return word_blocks.store_blocks(rows, encode_block, schema, block_bytes)


def _fit(blocks_df: DataFrame, order: int) -> tuple[DataFrame, InterpolationModel]:
    """Join corpus-wide n-gram counts onto the blocks and fit the interpolation weights."""
    size_aggs = [F.zeroifnull(F.sum(F.col("sizes")[i])) for i in range(3)]
    n_documents, n_training_tokens, n_all_tokens = blocks_df.agg(*size_aggs).first()
    totals_by_order = [
        word_blocks.compute_corpus_totals(
            blocks_df, partial(_training_counts, order=n), n_all_tokens
        )
        for n in range(1, order + 1)
    ]
    n_distinct = totals_by_order[0].agg(F.zeroifnull(F.sum("n_distinct"))).first()[0]
    model = InterpolationModel(n_documents, n_training_tokens, n_distinct)
    for n, totals_df in enumerate(totals_by_order, 1):
        # Both sides grow with the corpus, so use a sort-merge join even when they are small.
        aliased_df = totals_df.select(
            "block", F.col("totals").alias(f"totals_{n}")
        ).hint("merge")
        blocks_df = blocks_df.join(aliased_df, "block")
        build_histogram = partial(_build_event_histogram, model=model)
        shape = (N_BUCKETS, len(_RATIOS))
        events = sum_partitions(
            blocks_df, build_histogram, shape, MAX_UNMERGED_HISTOGRAM_BYTES
        )
        model = replace(model, weights=(*model.weights, fit_bucket_weights(events)))
    return blocks_df, model


class _DocumentChunk(NamedTuple):
    """A chunk of documents with each token's n-gram and context training counts, per order."""

    lengths: np.ndarray
    trains: np.ndarray
    orders: list[tuple[np.ndarray, np.ndarray]]


class _TokenBlock:
    """A stored block of tokenized documents, deserialized once and reused for all orders."""

    def __init__(self, row: dict):
        self.row = row
        self.lengths = unpack(row["lengths"])
        self.trains = unpack(row["trains"]).astype(bool)
        self.vocabulary = unpack_keys(row["vocabulary"])
        self.tokens = unpack(row["tokens"])

    def ngram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hash keys of the n-grams ending at each token, for each order from 2 up."""
        keys = word_hashes = self.vocabulary.take(self.tokens)
        while True:
            keys = _lag_within_document(keys, self.lengths, _START)
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> 29
            keys += word_hashes
            yield keys

    def runs(
        self, order: int, model: InterpolationModel, deleted: bool
    ) -> Iterator[_DocumentChunk]:
        """Yield document chunks with their counts, or leave-one-document-out counts if `deleted`.

        Leave-one-out counts are not meaningful for held-out documents.
        """
        counts_by_order = list(self._token_counts(order, deleted))
        offsets = np.append(0, np.cumsum(self.lengths))
        for chunk in slice_by_size(self.lengths, TOKENS_PER_CHUNK):
            lengths, token_slice = self.lengths[chunk], slice(
                offsets[chunk.start], offsets[chunk.stop]
            )
            counts = [
                order_counts[token_slice].astype(np.float64)
                for order_counts in counts_by_order
            ]
            context_counts = [
                np.repeat(float(model.n_tokens) - deleted * lengths, lengths),
                *(
                    _lag_within_document(
                        lower_counts, lengths, model.n_documents - deleted
                    )
                    for lower_counts in counts[:-1]
                ),
            ]
            yield _DocumentChunk(
                lengths, self.trains[chunk], list(zip(counts, context_counts))
            )

    def _token_counts(self, order: int, deleted: bool) -> Iterator[np.ndarray]:
        unigram_totals, *higher_totals = (
            unpack_narrow(self.row[f"totals_{n}"]) for n in range(1, order + 1)
        )
        if deleted:
            yield self._spread(unigram_totals, self.tokens.view(np.uint64), deleted)
        else:
            yield unigram_totals.take(self.tokens)
        for totals, keys in zip(higher_totals, self.ngram_keys()):
            yield self._spread(totals, keys, deleted)

    def _spread(
        self, totals: np.ndarray, keys: np.ndarray, deleted: bool
    ) -> np.ndarray:
        """Look up each token's total by key. Sorting also groups occurrences by document."""
        sorted_keys, positions = sort_keys(keys)
        is_start = is_run_start(sorted_keys)
        counts = totals.take(_assign_run_ids(is_start))
        if deleted:
            doc_indices = np.arange(
                len(self.lengths), dtype=np.min_scalar_type(len(self.lengths))
            )
            is_start |= is_run_start(
                np.repeat(doc_indices, self.lengths).take(positions)
            )
            run_ids = _assign_run_ids(is_start)
            # A key may occur more often in a held-out document than in the training corpus.
            counts -= np.minimum(
                counts, np.bincount(run_ids).astype(counts.dtype).take(run_ids)
            )
        token_counts = np.empty_like(counts)
        token_counts[positions] = counts
        return token_counts


def _assign_run_ids(is_start: np.ndarray) -> np.ndarray:
    run_ids = is_start.astype(np.intp)
    run_ids[0] = 0
    return np.cumsum(run_ids, out=run_ids)


def _lag_within_document(
    values: np.ndarray, lengths: np.ndarray, fill_value
) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[np.cumsum(lengths) - lengths] = fill_value
    return shifted


def _training_counts(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys for one order and their training counts."""
    block = _TokenBlock(row)
    is_train = np.repeat(block.trains, block.lengths)
    if order == 1:
        return block.vocabulary, np.bincount(
            block.tokens[is_train], minlength=len(block.vocabulary)
        )
    sorted_keys, positions = sort_keys(
        next(islice(block.ngram_keys(), order - 2, None))
    )
    is_start = is_run_start(sorted_keys)
    distinct_keys = sorted_keys.compress(is_start)
    run_ids = _assign_run_ids(is_start)
    return distinct_keys, np.bincount(
        run_ids.compress(is_train.take(positions)), minlength=len(distinct_keys)
    )


def _interpolate(
    weights: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    lower_order_prob,
) -> np.ndarray:
    weight = weights[context_bucket(context_counts)]
    return (
        weight * counts / np.maximum(context_counts, 1)
        + (1 - weight) * lower_order_prob
    )


def _build_event_histogram(
    batches: Iterator[pa.RecordBatch], model: InterpolationModel
) -> np.ndarray:
    """Count held-out events by bucket and ratio for the lowest order not yet fitted."""
    events = np.zeros(N_BUCKETS * len(_RATIOS))
    order = len(model.weights) + 1
    for block in map(_TokenBlock, iter_rows(batches)):
        for chunk in block.runs(order, model, deleted=True):
            np.add.at(
                events,
                _event_bin_indices(chunk, model)[
                    np.repeat(chunk.trains, chunk.lengths)
                ],
                1.0,
            )
    return events


def _event_bin_indices(chunk: _DocumentChunk, model: InterpolationModel) -> np.ndarray:
    counts, context_counts = chunk.orders[-1]
    ratio = counts / np.maximum(context_counts, 1) / _token_probabilities(chunk, model)
    log_ratio = np.log2(np.clip(ratio, _RATIOS[1], _RATIOS[-1]))
    ratio_bin = np.rint(log_ratio * STEPS_PER_DOUBLING).astype(np.int64) + MAX_STEP + 1
    return context_bucket(context_counts) * len(_RATIOS) + ratio_bin * (counts > 0)


def _token_probabilities(
    chunk: _DocumentChunk, model: InterpolationModel
) -> np.ndarray | float:
    """Compute each token's probability using the orders fitted so far."""
    probability = 1 / (model.n_distinct + 1)
    for weights, (counts, context_counts) in zip(model.weights, chunk.orders):
        probability = _interpolate(weights, counts, context_counts, probability)
    return probability


def _score_chunk(
    chunk: _DocumentChunk, model: InterpolationModel
) -> dict[str, np.ndarray]:
    (unigram_counts, _), doc_starts = (
        chunk.orders[0],
        np.cumsum(chunk.lengths) - chunk.lengths,
    )
    base_probs = (unigram_counts + 0.5) / (
        model.n_tokens + 0.5 * (model.n_distinct + 1)
    )
    return {
        "held_out": ~chunk.trains,
        "n_tokens": chunk.lengths,
        "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(chunk.lengths), model.n_tokens),
        "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
        "score": np.add.reduceat(
            np.log10(_token_probabilities(chunk, model)), doc_starts
        ),
    }
