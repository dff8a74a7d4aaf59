"""Bloom filters for identifying rows that can skip a shuffle.

Each task keeps a per-bit counter that saturates at two, and the counters are merged by segment
across the cluster. Only the final filter, capped at `max_bytes`, is broadcast. It has no false
negatives. Exceeding its capacity means fewer rows skip the shuffle, but results are unchanged.
Below one bit per key, too few rows would skip to justify the extra scan, so no filter is built.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SEGMENTS = 64

_SEGMENT_SCHEMA = "slab long, bits binary"

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class BloomShape:
    """Filter sizing. The defaults give a 1 in 400 false positive rate for up to 67 million keys."""

    bits_per_key: int = 16
    n_probes: int = 4
    max_bytes: int = 128 * 1024 * 1024

    def n_bytes(self, n_keys: int) -> int:
        """Return the filter size in bytes for `n_keys` keys, as a multiple of `N_SEGMENTS`."""
        target_bytes = min(self.max_bytes, math.ceil(n_keys * self.bits_per_key / 8))
        return max(1, target_bytes // N_SEGMENTS) * N_SEGMENTS


def build_duplicate_filter(
    df: DataFrame, key: Column, config: BloomShape = BloomShape()
) -> Test:
    """Scan `df` and return a predicate that is true for every key that occurs more than once."""
    return _build_filter(df, key, config, times=2)


def build_membership_filter(
    df: DataFrame, key: Column, config: BloomShape = BloomShape()
) -> Test:
    """Scan `df` and return a predicate that is true for every key it contains."""
    return _build_filter(df, key, config, times=1)


def _build_filter(df: DataFrame, key: Column, config: BloomShape, times: int) -> Test:
    n_keys = df.count()
    n_bytes = config.n_bytes(n_keys)
    if n_keys > 8 * n_bytes:
        return lambda probe_key: F.lit(True)
    # An over-capacity filter has a lower false positive rate with fewer probes.
    n_probes = min(
        config.n_probes, max(1, round(math.log(2) * 8 * n_bytes / max(1, n_keys)))
    )

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = counters = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            positions, counts = np.unique(
                _bit_positions(batch[0], n_bytes, n_probes), return_counts=True
            )
            byte_idx, mask = _byte_index_and_mask(positions)
            is_repeat = (counts > 1) | (seen_once[byte_idx] & mask > 0)
            np.bitwise_or.at(seen_twice, byte_idx[is_repeat], mask[is_repeat])
            np.bitwise_or.at(seen_once, byte_idx, mask)
        for segment_id, segment in enumerate(np.hsplit(counters, N_SEGMENTS)):
            if segment.any():
                yield _serialize_segment(segment_id, segment)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for segment_id, bits in _deserialize_segments(batches):
            seen_once, seen_twice = segment = bits.reshape(2, -1)
            acc = merged.setdefault(segment_id, np.zeros_like(segment))
            acc[1] |= seen_twice | (acc[0] & seen_once)
            acc[0] |= seen_once
        return (
            _serialize_segment(segment_id, acc[times - 1])
            for segment_id, acc in merged.items()
        )

    counters_df = df.select(F.xxhash64(key)).mapInArrow(count_bits, _SEGMENT_SCHEMA)
    segments_df = counters_df.repartition("slab").mapInArrow(
        merge_segments, _SEGMENT_SCHEMA
    )
    bitmap = np.zeros((N_SEGMENTS, n_bytes // N_SEGMENTS), np.uint8)
    for segment_id, bits in _deserialize_segments(segments_df.toArrow().to_batches()):
        bitmap[segment_id] = bits
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.arrow_udf("boolean")
    def all_bits_set(hashes: pa.Array) -> pa.Array:
        byte_idx, mask = _byte_index_and_mask(_bit_positions(hashes, n_bytes, n_probes))
        return pa.array((broadcast_bitmap.value[byte_idx] & mask).all(axis=1))

    return lambda probe_key: all_bits_set(F.xxhash64(probe_key))


def _bit_positions(hashes: pa.Array, n_bytes: int, n_probes: int) -> np.ndarray:
    """Compute the bit positions to probe using double hashing, one row per hash."""
    base_hash = hashes.to_numpy().view(np.uint64)[:, None]
    stride = (base_hash >> 32 | base_hash << 32) | 1
    return (base_hash + stride * np.arange(n_probes, dtype=np.uint64)) % np.uint64(
        8 * n_bytes
    )


def _byte_index_and_mask(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (positions >> 3).astype(np.intp), (1 << (positions & 7)).astype(np.uint8)


def _serialize_segment(segment_id: int, bits: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slab": [segment_id], "bits": [zstandard.compress(bits.tobytes(), 1)]}
    )


def _deserialize_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for segment_id, bits in zip(batch["slab"].to_pylist(), batch["bits"]):
            yield segment_id, np.frombuffer(
                zstandard.decompress(bits.as_py()), np.uint8
            )
