"""Vectorized block-max WAND (Ding and Suel, 2011) over one shard of an inverted index.

A document is a pivot if the block maxima of the query's posting lists at that document sum to at
least the current k-th best score. Only pivots are fully scored, which in turn raises the threshold.
Instead of advancing one cursor per list, the pivot test runs on all documents in the shard at once:

- A long list stores one maximum per block of consecutive documents. Its postings, which make up
  most of the data a query touches, are read only at pivots.
- A short list rarely has multiple postings per block, so each posting is its own block maximum.

Scores are quantized to integer multiples of `SCORE_UNIT`. This makes sums exact in any order,
prevents rounding from lowering an upper bound, and lets identical documents tie across shards.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardlight.llm.texts import slice_by_size
from wardlight.support.batches import concat_ranges

SCORE_UNIT = 2.0**-28
# Queries with hundreds of terms need very small blocks to prune; for a few keywords, 64 is better.
BLOCK_SIZE = 2
# A posting list is long if it contains more than this fraction of the shard's documents.
LONG_LIST_FRACTION = 0.08
QUERY_BATCH_SIZE = 128
POSTINGS_BATCH_SIZE = 2**16
# Caps documents x long lists and documents x batched queries. Excess lists are treated as short.
MAX_CELLS = 2**23

# A posting is packed into one integer: this many low bits for the document, the rest for its score.
_DOCUMENT_BITS = 26
# Short lists are zero-padded into rows of this many postings, which are faster to gather.
_ROW_WIDTH = 4


class QueryBatch(NamedTuple):
    """Query terms in CSR layout: `terms[starts[q] : starts[q + 1]]` indexes `hashes` for query q."""

    hashes: np.ndarray
    terms: np.ndarray
    starts: np.ndarray


class TopK:
    """Running top-k documents per query, ordered by score, then id. Score 0 marks an empty slot."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k))
        self.ids = np.zeros((n_queries, k), np.int64)

    def threshold(self, query_idx: int) -> int:
        """Return the minimum quantized score a document needs to enter the query's top k."""
        return max(int(self.scores[query_idx, -1] / SCORE_UNIT), 1)

    def offer(
        self, query_idx: int, quantized_scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidate documents into the query's top k."""
        if quantized_scores[quantized_scores.argmax()] >= self.threshold(query_idx):
            scores = np.concatenate(
                [self.scores[query_idx], quantized_scores * SCORE_UNIT]
            )
            ids = np.concatenate([self.ids[query_idx], ids])
            top_idx = np.lexsort([ids, -scores])[: self.scores.shape[1]]
            self.scores[query_idx], self.ids[query_idx] = scores[top_idx], ids[top_idx]


def chunk_posting_lists(list_sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield a (list slice, posting slice) pair per chunk of posting lists to bound memory use."""
    offsets = np.append(0, np.cumsum(list_sizes))
    for list_slice in slice_by_size(list_sizes, POSTINGS_BATCH_SIZE):
        yield list_slice, slice(offsets[list_slice.start], offsets[list_slice.stop])


class Shard:
    """Posting lists and block maxima for a subset of the documents.

    The lists are ordered by their sorted term `hashes` and concatenated in `documents` (indices
    into `ids`) and `scores`. Upper bounds are tightest when adjacent documents have similar lengths.
    """

    def __init__(
        self, ids, hashes, list_sizes, documents, scores, block_size=BLOCK_SIZE
    ):
        max_score = _quantize_scores(scores.max(initial=0))
        n_blocks = -(-len(ids) // block_size)
        if n_blocks * block_size >> _DOCUMENT_BITS or max_score >> 63 - _DOCUMENT_BITS:
            raise ValueError(
                "a shard has too many documents, or a term too high a score"
            )
        # Assign each document a slot in a grid with one column per block.
        self.grid = block_size, n_blocks
        slots = np.arange(n_blocks * block_size).reshape(self.grid).T.ravel()
        self.ids = np.zeros(len(slots), np.int64)
        self.hashes = hashes
        self.ids[slots[: len(ids)]] = ids

        self.max_columns = max(1, MAX_CELLS // max(1, len(slots)))
        long_lists = np.flatnonzero(
            list_sizes > max(LONG_LIST_FRACTION * len(ids), block_size)
        )
        long_lists = long_lists[np.argsort(-list_sizes[long_lists])[: self.max_columns]]
        self.long_number = np.full(len(hashes), -1, np.int32)
        self.long_number[long_lists] = np.arange(len(long_lists))
        self.long_units = np.zeros((len(slots), len(long_lists)))

        short_sizes = list_sizes * (self.long_number < 0)
        self.edges = np.append(0, np.cumsum(-(-short_sizes // _ROW_WIDTH)))
        self.postings = np.zeros((self.edges[-1], _ROW_WIDTH), np.int64)
        for list_slice, posting_slice in chunk_posting_lists(list_sizes):
            quantized = _quantize_scores(scores[posting_slice])
            doc_slots = slots[documents[posting_slice]]
            long_idx = self.long_number[list_slice].repeat(list_sizes[list_slice])
            is_long = long_idx >= 0
            self.long_units[doc_slots[is_long], long_idx[is_long]] = quantized[is_long]
            positions = concat_ranges(
                self.edges[list_slice] * _ROW_WIDTH, short_sizes[list_slice]
            )
            self.postings.put(
                positions, (quantized << _DOCUMENT_BITS | doc_slots)[~is_long]
            )

        self.block_maxima = np.zeros((len(long_lists), n_blocks), np.float32)
        for row in self.long_units.reshape(*self.grid, len(long_lists)):
            np.maximum(self.block_maxima, row.T, out=self.block_maxima)
        # Inflate the maxima to cover the worst-case rounding error of summing them in float32.
        self.block_maxima *= 1 + (len(long_lists) + 2) * 2.0**-23

    def search(self, queries: QueryBatch, top_k: TopK) -> int:
        """Update `top_k` for every query and return the number of documents fully scored."""
        term_info = self._look_up(queries.hashes)
        n_scored = 0
        batch_size = min(QUERY_BATCH_SIZE, self.max_columns)
        for batch_start in range(0, len(queries.starts) - 1, batch_size):
            starts = queries.starts[batch_start : batch_start + batch_size + 1]
            terms = queries.terms[starts[0] : starts[-1]]
            long_idx, first_row, n_rows = term_info.take(terms, axis=0).T
            # Terms without a long list (index -1) map to an extra, unused last column.
            long_mask = np.zeros((len(starts) - 1, len(self.block_maxima) + 1))
            long_mask[np.arange(len(long_mask)).repeat(np.diff(starts)), long_idx] = 1
            block_bounds = long_mask[:, :-1].astype(np.float32) @ self.block_maxima
            for i, (start, stop) in enumerate(pairwise((starts - starts[0]).tolist())):
                short_sums = self._sum_lists(
                    concat_ranges(first_row[start:stop], n_rows[start:stop])
                )
                score_args = (
                    short_sums,
                    block_bounds[i].astype(np.int64),
                    long_mask[i, :-1],
                )
                n_scored += self._score_pivots(batch_start + i, *score_args, top_k)
        return n_scored

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each term's long-list index (or -1) and its short list's first row and row count."""
        list_idx = np.searchsorted(self.hashes, hashes)
        matched = np.flatnonzero(
            list_idx < np.searchsorted(self.hashes, hashes, "right")
        )
        list_idx = list_idx[matched]
        term_info = np.full((len(hashes), 3), (-1, 0, 0), np.int32)
        term_info[matched, 0], term_info[matched, 1] = (
            self.long_number[list_idx],
            self.edges[list_idx],
        )
        term_info[matched, 2] = self.edges[list_idx + 1] - self.edges[list_idx]
        return term_info

    def _sum_lists(self, row_idx: np.ndarray) -> np.ndarray:
        postings = self.postings.take(row_idx, axis=0).ravel()
        sums = np.zeros(len(self.long_units), np.int64)
        np.add.at(sums, postings & 2**_DOCUMENT_BITS - 1, postings >> _DOCUMENT_BITS)
        return sums

    def _score_pivots(
        self, query_idx, short_sums, block_bounds, long_mask, top_k: TopK
    ) -> int:
        """Score pivots in batches, highest upper bound first, pruning as the threshold rises."""
        upper_bounds = (short_sums.reshape(self.grid) + block_bounds).ravel()
        (candidates,) = (upper_bounds >= top_k.threshold(query_idx)).nonzero()
        n_scored = 0
        batch_size = 4 * top_k.scores.shape[1]
        while len(candidates):
            if has_more := len(candidates) > batch_size:
                candidates = candidates[
                    (-upper_bounds[candidates]).argpartition(batch_size)
                ]
            pivots = candidates[:batch_size]
            candidates = candidates[batch_size:]
            quantized_scores = (
                self.long_units.take(pivots, axis=0).dot(long_mask) + short_sums[pivots]
            )
            top_k.offer(query_idx, quantized_scores, self.ids[pivots])
            if has_more:
                candidates = candidates[
                    upper_bounds[candidates] >= top_k.threshold(query_idx)
                ]
            n_scored = n_scored + len(pivots)
            batch_size = 8 * batch_size
        return n_scored


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.ceil(scores / SCORE_UNIT).astype(np.int64)
