"""Tests for the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_documents,
    tokenize,
)
from wardlight.llm import interpolated_lm, jobs, word_blocks
from wardlight.llm.interpolated_lm import context_bucket

END, START = object(), object()


def iter_ngram_events(text):
    """Return (contexts, token) pairs with each token's unigram, bigram and trigram contexts."""
    tokens = [START, START, *tokenize(text), END]
    return [
        ([(), (b,), (a, b)], token)
        for a, b, token in zip(tokens, tokens[1:], tokens[2:])
    ]


def count_ngrams(texts) -> Counter:
    return Counter(
        key
        for text in texts
        for contexts, token in iter_ngram_events(text)
        for context in contexts
        for key in [("context", context), (context, token)]
    )


def compute_mle_estimates(counts, contexts, token, excluded_counts=Counter()):
    """Yield the context bucket and maximum-likelihood estimate for each n-gram order."""
    for context in contexts:
        keys = ("context", context), (context, token)
        context_count, ngram_count = (
            counts[key] - excluded_counts[key] for key in keys
        )
        yield context_bucket(context_count), ngram_count / max(context_count, 1)


def probability(weights, prob, estimates) -> float:
    for order_weights, (bucket, estimate) in zip(weights, estimates):
        prob = order_weights[bucket] * estimate + (1 - order_weights[bucket]) * prob
    return prob


def expected_base_columns(text, counts, n_distinct):
    unigram_counts = [counts[(), token] for _, token in iter_ngram_events(text)]
    total = counts["context", ()]
    base_score = sum(
        math.log10((n + 0.5) / (total + 0.5 * (n_distinct + 1))) for n in unigram_counts
    )
    return len(unigram_counts), sum(n > 0 for n in unigram_counts), total, base_score


def test_scores_and_weights_match_reference_across_blocks_and_key_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(word_blocks, "KEYS_PER_RANGE", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n % 50, 30 + n, 3000) for n in range(60)],
        generate_text(99, 9000),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "nameless w1")]
    scored_df, model = interpolated_lm.score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 4 == 3, block_bytes=2000
    )
    train_texts = [text for doc_id, text in rows if (doc_id or 0) % 4 != 3]
    counts = count_ngrams(train_texts)
    n_distinct = len(
        {token for text in train_texts for _, token in iter_ngram_events(text)}
    )
    uniform_prob = 1 / (n_distinct + 1)

    def compute_expected_score(text) -> float:
        probs = [
            probability(model.weights, uniform_prob, compute_mle_estimates(counts, *e))
            for e in iter_ngram_events(text)
        ]
        return float(np.log10(probs).sum())

    assert_rows(
        scored_df.drop("perplexity"),
        [
            (
                doc_id,
                (doc_id or 0) % 4 == 3,
                *expected_base_columns(text, counts, n_distinct),
                compute_expected_score(text),
            )
            for doc_id, text in rows
        ],
    )
    vocabulary = {
        token for text in train_texts for _, token in iter_ngram_events(text)
    } | {"never seen"}
    for contexts in ([(), ("w1",), ("w1", "w1")], [(), (START,), (START, START)]):
        probs = [
            probability(
                model.weights,
                uniform_prob,
                compute_mle_estimates(counts, contexts, token),
            )
            for token in vocabulary
        ]
        assert sum(probs) == pytest.approx(1)

    leave_one_out_events = [
        list(compute_mle_estimates(counts, *event, doc_counts))
        for text in train_texts
        for doc_counts in [count_ngrams([text])]
        for event in iter_ngram_events(text)
    ]
    for order, weights in enumerate(model.weights):
        bucket = Counter(
            e[order][0] for e in leave_one_out_events if e[order][0]
        ).most_common(1)[0][0]
        higher_order, lower_order = np.array(
            [
                (
                    event[order][1],
                    probability(model.weights[:order], uniform_prob, event),
                )
                for event in leave_one_out_events
                if event[order][0] == bucket
            ]
        ).T
        grid = np.linspace(0.001, 0.999, 999)[:, None]
        best_weight = grid[
            np.log(grid * higher_order + (1 - grid) * lower_order).sum(axis=1).argmax(),
            0,
        ]
        assert weights[bucket] == pytest.approx(best_weight, abs=0.01)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b"), (2, None)]], ids=["empty", "all held out"]
)
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored_df, _ = interpolated_lm.score_documents(
        make_documents_df(spark, rows), F.lit(True), order=2
    )
    expected = [
        (n, True, len(tokenize(text)) + 1, 0, 0, 0.0, 0.0, 1.0) for n, text in rows
    ]
    assert_rows(scored_df, expected)


def test_repetitive_held_out_documents_do_not_affect_weights(spark):
    train_rows = [(n, generate_text(n % 5, 40, 50)) for n in range(8)]
    held_out_rows = [(8, "w1 w2 " * 70_000), (9, "never seen " * 300)]
    train_only_model, combined_model = (
        interpolated_lm.score_documents(
            make_documents_df(spark, rows), F.col("doc_id") >= 8, order=2
        )[1]
        for rows in (train_rows, train_rows + held_out_rows)
    )
    np.testing.assert_array_equal(train_only_model.weights, combined_model.weights)


def test_counts_beyond_32_bits_do_not_overflow(spark, monkeypatch):
    original_training_counts = interpolated_lm._training_counts

    def scaled_training_counts(row, order):
        keys, counts = original_training_counts(row, order)
        return keys, counts << 33

    monkeypatch.setattr(interpolated_lm, "_training_counts", scaled_training_counts)
    docs = make_documents_df(
        spark, enumerate(["a b a", "a b", "a c c"]), n_partitions=1
    )
    scored_df, _ = interpolated_lm.score_documents(docs, F.col("doc_id") == 2, order=2)
    base_score = sum(
        math.log10(((n << 33) + 0.5) / (7 + 0.5 * 4)) for n in (3, 0, 0, 2)
    )
    assert_rows(
        scored_df.where("held_out").select("n_known", "base_score"), [(2, base_score)]
    )


@given(strategies.integers(0, 2**26))
def test_context_bucket_uses_two_buckets_per_power_of_two(count):
    assert context_bucket(count) == (count * count).bit_length()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    texts = {doc["doc_id"]: doc["text"] for doc in load_documents(sample_tables)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = count_ngrams(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    n_distinct = sum(context == () for context, _ in counts)
    scores = jobs.language_model_scores(spark, sample_tables).toArrow()
    assert_rows(
        scores.drop_columns(["score", "perplexity"]),
        [
            (i, i in held_out_ids, *expected_base_columns(text, counts, n_distinct))
            for i, text in texts.items()
        ],
    )
    held_out_scores = scores.to_pandas().query("held_out")
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


@pytest.mark.parametrize("fan_out", [2, 100])
def test_blocks_receive_corpus_totals_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(word_blocks, "KEYS_PER_RANGE", 100)
    monkeypatch.setattr(word_blocks, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    keys = np.unique(
        np.append(rng.integers(2**64, size=98, dtype="u8"), np.uint64([0, 2**64 - 1]))
    )
    key_masks = rng.random((12, 100)) < np.linspace(0, 0.9, 12)[:, None]
    counts = key_masks * rng.integers(0, 2, key_masks.shape)

    def get_block_counts(row):
        return (
            keys[key_masks[row["block"]]],
            counts[row["block"], key_masks[row["block"]]],
        )

    actual = sorted(
        word_blocks.compute_corpus_totals(
            spark.range(12).toDF("block"), get_block_counts, 700
        ).collect()
    )
    totals = counts.sum(axis=0)
    assert [word_blocks.unpack(row.totals).tolist() for row in actual] == [
        totals[mask].tolist() for mask in key_masks
    ]
    assert sum(row.n_distinct for row in actual) == np.count_nonzero(totals)


@given(strategies.lists(strategies.integers(0, 2**64 - 1)))
def test_pack_keys_round_trip(keys):
    packed = word_blocks.pack_keys(np.array(sorted(keys), np.uint64))
    assert word_blocks.unpack_keys(packed).tolist() == sorted(keys)


@given(
    strategies.lists(
        strategies.integers(0, 9) | strategies.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_factorize_keys_distinguishes_keys_with_equal_high_bits(keys):
    unique_keys, codes = word_blocks.factorize_keys(np.array(keys, np.uint64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[codes].tolist() == keys
    )
