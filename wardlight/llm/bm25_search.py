"""Exact top-k BM25 search over a sharded inverted index.

Each distinct query term that occurs tf times in a document adds the following to its score:

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean))

N, df and the mean length are corpus-wide, so scores are comparable across shards and merging the
per-shard top k is exact. Text is tokenized on ASCII whitespace, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm import word_blocks
from wardlight.llm.block_max_wand import (
    BLOCK_SIZE,
    QueryBatch,
    Shard,
    TopK,
    chunk_posting_lists,
)
from wardlight.llm.word_blocks import (
    Words,
    iter_rows,
    pack,
    pack_keys,
    is_run_start,
    unpack,
    unpack_keys,
    unpack_narrow,
)
from wardlight.support.batches import to_lists
from wardlight.support.ordering import add_row_numbers
from wardlight.support.scratch import materialize
from wardlight.support.sizing import estimate_input_bytes

_BLOCK_SCHEMA = (
    "ids array<long>, lengths binary, hashes binary, list_sizes binary, documents binary, "
    "frequencies binary, n_words long, n_terms long"
)


@dataclass(frozen=True)
class InvertedIndex:
    """A DataFrame with one row of packed posting lists per shard, plus corpus statistics."""

    shards: DataFrame
    n_documents: int
    mean_length: float


def build_index(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 32 * 1024 * 1024,
) -> InvertedIndex:
    """Build one shard map-side per `shard_bytes` of text and attach global document frequencies.

    Ids must be integers; rows with a null id are skipped. Null and empty texts count as documents
    that match nothing. Duplicate rows are indexed as separate documents.
    """
    blocks_df = _build_posting_blocks(docs_df, id_col, text_col, shard_bytes)
    sum_exprs = [
        F.zeroifnull(F.sum(size)) for size in (F.size("ids"), "n_words", "n_terms")
    ]
    n_documents, n_words, n_terms = blocks_df.agg(*sum_exprs).first()
    doc_freqs_df = word_blocks.compute_corpus_totals(
        blocks_df.select("block", "hashes", "list_sizes"),
        lambda block: (unpack_keys(block["hashes"]), unpack(block["list_sizes"])),
        n_terms,
    )
    positions_df = add_row_numbers(blocks_df.select("block"), ["block"]).select(
        "block", "position"
    )
    shards_df = blocks_df.join(
        doc_freqs_df.select("block", "totals").hint("merge"), "block"
    )
    return InvertedIndex(
        shards_df.join(positions_df, "block"),
        n_documents,
        n_words / max(1, n_documents),
    )


def search(
    index: InvertedIndex,
    queries_df: DataFrame,
    k: int = 10,
    id_col: str = "query_id",
    text_col: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
    block_size: int = BLOCK_SIZE,
    query_bytes_per_task: int = 24 * 1024 * 1024,
    index_bytes_per_task: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Return each query's top `k` documents as `query_id`, `rank` (1-based), `doc_id` and `score`.

    Ties are broken by ascending id. Only documents that share a term with the query are returned.
    Queries with null or empty text, or a null id, produce no rows. Duplicates each get results.

    Each task holds one group of queries in memory and streams through one group of shards, reusing
    the thresholds across shards. The two `*_bytes_per_task` limits, in stored bytes, bound its
    memory and runtime. Every query group is paired with every shard group, so the cost scales with
    queries x documents. The search runs eagerly and is materialized to a scratch table.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 at least 0 and b between 0 and 1")
    query_blocks_df = _build_posting_blocks(
        queries_df, id_col, text_col, query_bytes_per_task // 4
    )
    n_query_groups = max(
        1, math.ceil(estimate_input_bytes(query_blocks_df) / query_bytes_per_task)
    )
    n_shard_groups = max(
        math.ceil(
            queries_df.sparkSession.sparkContext.defaultParallelism / n_query_groups
        ),
        math.ceil(estimate_input_bytes(index.shards) / index_bytes_per_task),
    )

    def assign_tasks(
        blocks_df: DataFrame, query_group: Column, shard_group: Column, is_shard: bool
    ) -> DataFrame:
        assigned_df = blocks_df.withColumn("row", query_group).withColumn(
            "column", shard_group
        )
        task_id = (F.col("row") * n_shard_groups + F.col("column")).cast("int")
        return assigned_df.withColumns({"task": task_id, "is_shard": F.lit(is_shard)})

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    query_tasks_df = assign_tasks(
        query_blocks_df,
        F.pmod(F.xxhash64("block"), F.lit(n_query_groups)),
        explode_range(n_shard_groups),
        False,
    )
    shard_tasks_df = assign_tasks(
        index.shards,
        explode_range(n_query_groups),
        F.col("position") % n_shard_groups,
        True,
    )
    scorer = _Bm25Scorer(index.n_documents, index.mean_length, k1, b, block_size)
    partial_top_k_df = (
        query_tasks_df.unionByName(shard_tasks_df, allowMissingColumns=True)
        .repartitionById(n_query_groups * n_shard_groups, "task")
        .sortWithinPartitions("is_shard")
        .mapInArrow(
            lambda batches: _search_partition(batches, scorer, k),
            "block long, place long, query_id long, doc_id array<long>, score array<double>",
        )
    )
    hits_df = partial_top_k_df.select(
        "block", "place", "query_id", F.inline(F.arrays_zip("doc_id", "score"))
    )
    rank_window = Window.partitionBy("block", "place").orderBy(
        F.desc("score"), "doc_id"
    )
    top_k_df = (
        hits_df.filter("score > 0")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "doc_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
    with word_blocks.limit_arrow_batch_bytes(queries_df.sparkSession):
        return materialize(top_k_df)


@dataclass(frozen=True)
class _Bm25Scorer:
    n_documents: int
    mean_length: float
    k1: float
    b: float
    block_size: int

    def open(self, block: dict) -> Shard:
        """Deserialize a stored shard and compute the BM25 score of every posting."""
        doc_freq = unpack(block["totals"])
        list_sizes = unpack(block["list_sizes"])
        doc_idx = unpack_narrow(block["documents"])
        tf = unpack_narrow(block["frequencies"])
        idf = np.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = unpack(block["lengths"]) / (self.mean_length or 1)
        saturation = self.k1 * (1 - self.b + self.b * relative_length)
        scores = np.repeat(idf * (self.k1 + 1), list_sizes)
        for _, chunk in chunk_posting_lists(list_sizes):
            scores[chunk] = (
                scores[chunk] * tf[chunk] / (tf[chunk] + saturation[doc_idx[chunk]])
            )
        ids = np.array(block["ids"])
        hashes = unpack_keys(block["hashes"])
        return Shard(ids, hashes, list_sizes, doc_idx, scores, self.block_size)


def _build_posting_blocks(
    df: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Build blocks of posting lists, numbering each block's documents by descending length."""

    def encode_block(batch: pa.RecordBatch, words: Words) -> dict:
        length_order = np.argsort(-words.lengths)
        postings = np.left_shift(words.places, 32, dtype=np.int64)
        postings |= np.repeat(np.argsort(length_order).astype(np.int32), words.lengths)
        postings.sort()
        is_first = is_run_start(postings)
        postings = postings[is_first]
        return {
            "ids": batch["id"].to_numpy()[length_order],
            "lengths": pack(words.lengths[length_order]),
            "hashes": pack_keys(words.hashes),
            "list_sizes": pack(np.bincount(postings >> 32)),
            "documents": pack(postings & 0xFFFFFFFF),
            "frequencies": pack(np.diff(np.flatnonzero(np.append(is_first, True)))),
            "n_words": len(words.places),
            "n_terms": len(words.hashes),
        }

    texts_df = df.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return word_blocks.store_blocks(texts_df, encode_block, _BLOCK_SCHEMA, block_bytes)


def _decode_query_block(block: dict) -> QueryBatch:
    """Convert a block of query posting lists back into per-query term lists."""
    query_idx = unpack(block["documents"])
    list_sizes = unpack(block["list_sizes"])
    pairs = np.sort(query_idx << 32 | np.repeat(np.arange(len(list_sizes)), list_sizes))
    starts = np.searchsorted(pairs, np.arange(len(block["ids"]) + 1) << 32)
    return QueryBatch(unpack_keys(block["hashes"]), pairs.astype(np.int32), starts)


def _merge_query_batches(batches: list[QueryBatch]) -> QueryBatch:
    hashes = np.sort(np.concatenate([batch.hashes for batch in batches]))
    hashes = np.append(hashes[:1], hashes[1:][np.diff(hashes) > 0])
    terms = [
        hashes.searchsorted(batch.hashes).astype(np.int32)[batch.terms]
        for batch in batches
    ]
    sizes = np.concatenate([np.diff(batch.starts) for batch in batches])
    return QueryBatch(hashes, np.concatenate(terms), np.append(0, np.cumsum(sizes)))


def _search_partition(
    batches: Iterator[pa.RecordBatch], scorer: _Bm25Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    query_blocks = []
    for is_shard, blocks in groupby(
        iter_rows(batches), lambda block: block["is_shard"]
    ):
        if not is_shard:
            query_blocks = list(blocks)
            queries = _merge_query_batches(
                [_decode_query_block(block) for block in query_blocks]
            )
            query_blocks = [
                {"block": block["block"], "ids": np.array(block["ids"])}
                for block in query_blocks
            ]
            top_k = TopK(len(queries.starts) - 1, k)
        elif query_blocks:
            for shard_block in blocks:
                scorer.open(shard_block).search(queries, top_k)
    if query_blocks:
        sizes = [len(block["ids"]) for block in query_blocks]
        yield pa.record_batch(
            {
                "block": np.repeat([block["block"] for block in query_blocks], sizes),
                "place": np.concatenate([np.arange(size) for size in sizes]),
                "query_id": np.concatenate([block["ids"] for block in query_blocks]),
                "doc_id": to_lists(top_k.ids),
                "score": to_lists(top_k.scores),
            }
        )
