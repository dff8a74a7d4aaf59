"""Encode texts as compact blocks of word ids and compute corpus-wide counts for each block's keys.

One row per token would make every shuffle several times larger than the corpus. Instead, a block of
roughly a thousand documents is one row of packed arrays, and only its distinct keys are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.llm.texts import text_slices
from wardlight.support.scratch import materialize, drop_scratch_tables

KEYS_PER_RANGE = 2_000_000
# Maximum number of hash ranges one block's keys are split into; more would produce tiny requests.
FAN_OUT = 2_048
# Bytes of text tokenized at a time, and the Arrow batch size limit when sending blocks to Python.
CHUNK_BYTES = 2 * 1024 * 1024
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Concatenated words of a batch of texts, as indices into the sorted distinct 64-bit hashes."""

    lengths: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize texts by lowercasing A-Z and splitting on ASCII whitespace.

        Tokenizing uses several times the memory of the input, so it is done in chunks.
        """
        texts, slices = pa.chunked_array(texts), list(text_slices(texts, CHUNK_BYTES))
        tokenized = [
            _split(texts[row_slice].combine_chunks())
            for row_slice in slices or [slice(0)]
        ]
        lengths, chunk_codes, chunk_hashes = zip(*tokenized)
        hashes, inverse = factorize_keys(np.concatenate(chunk_hashes))
        code_maps = np.split(
            inverse.astype(np.int32), np.cumsum(list(map(len, chunk_hashes)))[:-1]
        )
        word_ids = np.concatenate(
            [code_map[codes] for code_map, codes in zip(code_maps, chunk_codes)]
        )
        return cls(np.concatenate(lengths), word_ids, hashes)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned keys and return them with their original indices.

    Packing each key's high bits together with its index and sorting the result is several times
    faster than argsort. A second sort fixes any keys left out of order by ties in the high bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys - keys.min(initial=2**64 - 1)
    packed >>= max(0, int(packed.max(initial=0)).bit_length() + index_bits - 64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= 2**index_bits - 1
    indices = packed.view(np.int64)
    sorted_keys = keys.take(indices)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        indices = indices[np.argsort(sorted_keys, stable=True)]
        sorted_keys = keys.take(indices)
    return sorted_keys, indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned keys and each input key's index into them."""
    sorted_keys, indices = sort_keys(keys)
    is_start = is_run_start(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[indices] = np.cumsum(is_start, dtype=np.int32) - 1
    return sorted_keys.compress(is_start), inverse.astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
    itemsize = _integer_size(width)
    planes = (
        values.astype(f"<u{itemsize}").view(np.uint8).reshape(-1, itemsize)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` as 64-bit integers."""
    values = unpack_narrow(packed)
    return values.astype(np.uint64, copy=False).view(np.int64)


def unpack_narrow(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` using the smallest unsigned dtype that fits all values."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    itemsize = _integer_size(len(planes))
    values = np.zeros((planes.shape[1], itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.ravel().view(f"<u{itemsize}")


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted unsigned hashes."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode the hashes encoded by `pack_keys`."""
    return np.cumsum(unpack(packed).view(np.uint64))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over block rows as dicts, converting one row at a time."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def store_blocks(
    docs: DataFrame,
    encode: Callable[[pa.RecordBatch, Words], dict],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Materialize one encoded row, with a unique `block` id, per `block_bytes` of `text`.

    Documents are never split; one larger than `block_bytes` gets its own block. `encode` builds
    each row from the block's other columns and its tokenized texts.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def encode_block(rows: pa.Table) -> pa.RecordBatch:
        other_columns = pa.concat_batches(rows.drop_columns("text").to_batches())
        return pa.RecordBatch.from_pylist(
            [encode(other_columns, Words.of(rows["text"]))], arrow_schema
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            rows = pa.concat_tables([*buffer, pa.Table.from_batches([batch])])
            *full_slices, last_slice = text_slices(rows["text"], block_bytes)
            yield from (encode_block(rows[row_slice]) for row_slice in full_slices)
            buffer = [rows[last_slice]]
        yield from map(encode_block, buffer)

    blocks = docs.mapInArrow(encode_partition, schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def compute_corpus_totals(
    blocks: DataFrame,
    count_keys: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    max_keys: int,
) -> DataFrame:
    """Compute the corpus-wide count of every key in each block.

    `count_keys` returns a block's sorted distinct hashes and local counts; `max_keys` is an upper
    bound on their number across all blocks. Hashes are partitioned into evenly loaded ranges, and
    each range returns totals in request order. A block emits each key only once, so frequent keys
    do not cause skew. With more than `FAN_OUT` ranges, an intermediate aggregation stage (`relay`)
    merges the requests for each coarser range and forwards them to the next level.

    The materialized result has `block`, the packed `totals`, and `n_distinct`, which sums to the
    number of keys with a positive total. Blocks with no keys also get a row.
    """
    return _aggregate_key_counts(
        blocks, count_keys, max(1, math.ceil(max_keys / KEYS_PER_RANGE)), FAN_OUT
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each action so files do not accumulate."""
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batch size so large blocks are sent to Python one at a time.

    Both the JVM and the Python worker hold each batch in off-heap memory.
    """
    return _override_conf(spark, BATCH_BYTES_SETTING, str(CHUNK_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, each word's vocabulary index, and the vocabulary hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    has_words = is_word.take(tokens.offsets[:-1]).to_numpy(zero_copy_only=False)
    words = tokens.values if has_words.all() else tokens.values.filter(is_word)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(tokens.offsets.to_numpy()).astype(np.int64) * has_words
    return lengths, encoded.indices.to_numpy().copy(), hashes


def _integer_size(n_bytes: int) -> int:
    return 1 << (n_bytes - 1).bit_length()


def _aggregate_key_counts(
    blocks: DataFrame, count_keys: Callable, n_ranges: int, max_ranges: int
) -> DataFrame:
    width = np.uint64(2**63 // min(n_ranges, max_ranges))
    reply_schema = "range long, block long, totals binary, n_distinct long"

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_count_requests(row["block"], *count_keys(row), width)
            for row in iter_rows(batches)
        )

    def materialize_block_totals(replies: DataFrame) -> DataFrame:
        totals_schema = "block long, totals binary, n_distinct long"
        return materialize(
            replies.groupBy("block").applyInArrow(_concat_replies, totals_schema)
        )

    requests = blocks.mapInArrow(
        build_requests, "range long, block long, keys binary, counts binary"
    )
    if n_ranges <= max_ranges:
        return materialize_block_totals(
            requests.groupBy("range").applyInArrow(_answer_count_requests, reply_schema)
        )

    relays_per_range = math.ceil(n_ranges / max_ranges)
    relay_id = F.col("range") * relays_per_range + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_range)
    )
    requests = materialize(requests.withColumn("relay", relay_id))
    relay_totals = _aggregate_key_counts(
        requests.groupBy("relay").applyInArrow(
            _merge_count_requests, "block long, keys binary, counts binary"
        ),
        lambda row: (unpack_keys(row["keys"]), unpack(row["counts"])),
        n_ranges,
        max_ranges * FAN_OUT,
    )
    cogrouped = requests.groupBy("relay").cogroup(relay_totals.groupBy("block"))
    totals = materialize_block_totals(
        cogrouped.applyInArrow(_distribute_totals, reply_schema)
    )
    drop_scratch_tables(requests, relay_totals)
    return totals


def _build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, width: np.uint64
) -> pa.RecordBatch:
    range_ids = (
        ((keys >> 1) // width).astype(np.int64) if len(keys) else np.zeros(1, np.int64)
    )
    boundaries = np.flatnonzero(np.diff(range_ids)) + 1
    return pa.record_batch(
        {
            "range": range_ids[np.append(0, boundaries)],
            "block": np.full(len(boundaries) + 1, block),
            "keys": list(map(pack_keys, np.split(keys, boundaries))),
            "counts": list(map(pack, np.split(counts, boundaries))),
        }
    )


class _Merged(NamedTuple):
    """Merged requests: distinct keys, summed counts, and each request's indices into the keys."""

    keys: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, asked: pa.Table) -> "_Merged":
        keys = [unpack_keys(packed.as_py()) for packed in asked["keys"]]
        counts = np.concatenate([unpack(packed.as_py()) for packed in asked["counts"]])
        distinct_keys, inverse = factorize_keys(np.concatenate(keys))
        request_indices = np.split(
            inverse, np.cumsum([len(request_keys) for request_keys in keys])[:-1]
        )
        return cls(
            distinct_keys,
            np.bincount(inverse, counts).astype(np.int64),
            request_indices,
        )

    def replies(self, asked: pa.Table, totals: np.ndarray, n_distinct: int) -> pa.Table:
        return pa.table(
            {
                "range": asked["range"],
                "block": asked["block"],
                "totals": [pack(totals[indices]) for indices in self.places],
                "n_distinct": [n_distinct] + [0] * (len(self.places) - 1),
            }
        )


def _answer_count_requests(asked: pa.Table) -> pa.Table:
    merged = _Merged.of(asked)
    return merged.replies(asked, merged.counts, np.count_nonzero(merged.counts))


def _merge_count_requests(asked: pa.Table) -> pa.Table:
    keys, counts, _ = _Merged.of(asked)
    columns = [asked["relay"][:1], [pack_keys(keys)], [pack(counts)]]
    return pa.table(columns, ["block", "keys", "counts"])


def _distribute_totals(asked: pa.Table, known: pa.Table) -> pa.Table:
    (reply,) = known.to_pylist()
    return _Merged.of(asked).replies(
        asked, unpack(reply["totals"]), reply["n_distinct"]
    )


def _concat_replies(replies: pa.Table) -> pa.Table:
    range_totals = [
        unpack(packed.as_py()) for packed in replies.sort_by("range")["totals"]
    ]
    return pa.table(
        {
            "block": replies["block"][:1],
            "totals": [pack(np.concatenate(range_totals))],
            "n_distinct": [pc.sum(replies["n_distinct"]).as_py()],
        }
    )
