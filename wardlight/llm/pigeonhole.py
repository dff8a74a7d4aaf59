"""Hamming-distance similarity join on 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold t >= -1, so that the thresholds sum to
d - m + 1. Two fingerprints within distance d are then within the threshold on some partition (Qin
et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation gives exact results,
so each fingerprint uses its cheapest one: high thresholds where its bit pattern is rare, and low
thresholds or no probes where it is common.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.components import contract_to_stars
from wardlight.llm.texts import slice_by_size
from wardlight.support.batches import map_batches, concat_ranges, sum_batches
from wardlight.support.scratch import materialize
from wardlight.support.skew import lookup_join

N_BITS = 64
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
CHUNK_SIZE = 500_000
# Each fingerprint expands to about 50 entries, so tasks get far fewer rows than an input split.
FINGERPRINTS_PER_TASK = 100_000
# Skewed signatures are detected on a sample with about this many entries per full tile.
SAMPLES_PER_TILE = 256

_ENTRY_SCHEMA = "signature long, fingerprint long, is_probe boolean"


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, split into parts small enough for exact histograms.

    `shares[p][v, d]` is the fraction of all fingerprints whose part p differs from v in d bits.
    """

    parts: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bit_values(self) -> list[int]:
        """The single-bit mask of each bit in the partition."""
        return [1 << int(bit) for part in self.parts for bit in part]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip up to `threshold` bits of the partition."""
        subsets_by_size = (
            combinations(self.bit_values, size) for size in range(threshold + 1)
        )
        return np.array(
            [sum(bits) for subsets in subsets_by_size for bits in subsets], np.uint64
        )

    def costs(self, bits: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate the cost of thresholds -1, 0, 1 and so on for each fingerprint.

        Candidate counts are estimated from the parts' histograms, assuming independent parts.
        """
        pmf, *other_pmfs = [
            fractions[_extract_part_values(bits, part)]
            for part, fractions in zip(self.parts, self.shares)
        ]
        distances = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            convolved = [
                (pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1) for d in distances
            ]
            pmf = np.stack(convolved, axis=1)
        n_probes = np.array(
            [float(math.comb(len(self.bit_values), d)) for d in distances]
        )
        cost = np.cumsum(n_fingerprints * pmf + PROBE_COST * n_probes, axis=1)
        return np.pad(cost, [(0, 0), (1, 0)])


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_size: int = 16_384,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance`.

    Each edge has `high` > `low`. `fingerprints` is a materialized table with one column of distinct
    longs. The default number of bit partitions keeps typical thresholds at 0 or 1. Fewer partitions
    mean more probes but far fewer candidates, which pays off from about a billion fingerprints. A
    signature with more than about `tile_size` entries is verified in tiles across several tasks.
    Neither setting changes the connected components.
    """
    n_partitions = max_distance // 2 + 1 if n_partitions is None else n_partitions
    if not (0 <= max_distance < N_BITS and 1 <= n_partitions <= N_BITS):
        raise ValueError(
            f"the distance must be 0 to {N_BITS - 1} and partitions 1 to {N_BITS}"
        )
    n_fingerprints, partitions = fit_partitions(
        fingerprints, max_distance, n_partitions
    )

    def build_entries(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            lambda batches: _generate_signature_entries(
                batches, partitions, n_fingerprints
            ),
            _ENTRY_SCHEMA,
        )

    stride = max(1, tile_size // SAMPLES_PER_TILE)
    sample_df = fingerprints.filter(F.xxhash64(*fingerprints.columns) % stride == 0)
    skewed_df = _find_skewed_signatures(build_entries(sample_df), tile_size / stride)
    n_tasks = math.ceil(n_fingerprints / FINGERPRINTS_PER_TASK)
    cells_df = _assign_grid_cells(
        build_entries(fingerprints.repartition(n_tasks, *fingerprints.columns)),
        skewed_df,
    )
    sorted_df = cells_df.repartition("cell").sortWithinPartitions("cell", "is_probe")
    return map_batches(
        sorted_df,
        lambda batches: _prune_redundant_edges(
            _verify_candidates(batches, max_distance)
        ),
        "high long, low long",
    )


def fit_partitions(
    fingerprints: DataFrame, max_distance: int, n_partitions: int
) -> tuple[int, list[BitPartition]]:
    """Count the fingerprints, partition their bits and compute the histograms, in two scans."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.pad(_unpack_bits(batch), [(0, 0), (0, 1)], constant_values=1).astype(
            np.float64
        )
        return bits.T @ bits

    sums = sum_batches(fingerprints, compute_moments, (N_BITS + 1, N_BITS + 1))
    n_fingerprints = max(1, int(sums[-1, -1]))
    means = sums[-1, :-1] / n_fingerprints
    covariance = sums[:-1, :-1] / n_fingerprints - np.outer(means, means)
    groups = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
        for bits in group_correlated_bits(covariance, n_partitions)
    ]
    parts = [part for group in groups for part in group]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch)
        return np.array(
            [
                np.bincount(_extract_part_values(bits, part), None, n_values)
                for part in parts
            ]
        )

    n_values = 2**HISTOGRAM_BITS
    counts = sum_batches(fingerprints, compute_histograms, (len(parts), n_values))
    fractions = (
        _fractions_by_distance(row / n_fingerprints, max_distance) for row in counts
    )
    return n_fingerprints, [
        BitPartition(group, [next(fractions) for _ in group]) for group in groups
    ]


def group_correlated_bits(covariance: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Build groups of nearly equal size by greedily adding the most correlated unassigned bit.

    Correlated bits skew a partition's value distribution. Grouping them keeps the other partitions
    selective, so the thresholds can be allocated to those instead.
    """
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(len(abs_corr)))
    groups = []
    for groups_left in range(n_groups, 0, -1):
        size = math.ceil(len(unassigned) / groups_left)
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact thresholds, one row per partition, by dynamic programming.

    `costs[p, f, u]` is the cost for fingerprint f of threshold u - 1 on partition p. The units u
    range from 0 to max_distance + 1 and must sum to max_distance + 1 across partitions.
    """
    _, n_fingerprints, n_levels = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, total::-1] + cost[:, : total + 1] for total in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_fingerprints, n_levels - 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[np.arange(n_fingerprints), remaining])
        remaining = remaining - units[-1]
    return np.stack([remaining, *reversed(units)]) - 1


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    packed = batch[0].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(packed, bitorder="little").reshape(-1, N_BITS)


def _extract_part_values(bits: np.ndarray, part: np.ndarray) -> np.ndarray:
    return bits[:, part] @ (1 << np.arange(len(part)))


def _fractions_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    fractions = np.zeros((len(histogram), max_distance + 1))
    fractions[:, 0] = histogram
    for bit in range(HISTOGRAM_BITS):
        fractions[:, 1:] += fractions[np.arange(len(histogram)) ^ 1 << bit, :-1]
    return fractions


def _generate_signature_entries(
    batches: Iterator[pa.RecordBatch],
    partitions: list[BitPartition],
    n_fingerprints: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry per partition, plus probes within its threshold."""

    def emit(
        fingerprints: np.ndarray,
        partition: BitPartition,
        threshold: int,
        is_probe: bool,
    ):
        flips = partition.flips(threshold)
        mask = np.uint64(sum(partition.bit_values))
        for chunk in slice_by_size(np.full(len(fingerprints), len(flips)), CHUNK_SIZE):
            signatures = (
                fingerprints[chunk].view(np.uint64)[:, None] ^ flips
            ).ravel() & mask
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "fingerprint": np.repeat(fingerprints[chunk], len(flips)),
                    "is_probe": np.full(len(signatures), is_probe),
                }
            )

    for batch in batches:
        fingerprints, bits = batch[0].to_numpy(), _unpack_bits(batch)
        costs = np.stack(
            [partition.costs(bits, n_fingerprints) for partition in partitions]
        )
        for partition, thresholds in zip(partitions, allocate_thresholds(costs)):
            yield from emit(fingerprints, partition, 0, False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                yield from emit(
                    fingerprints[thresholds == threshold], partition, threshold, True
                )


def _find_skewed_signatures(
    entries_df: DataFrame, entries_per_tile: float
) -> DataFrame:
    """Return signatures that need multiple tiles, with their index- and probe-side tile counts."""
    tile_counts_df = entries_df.groupBy("signature").agg(
        (F.floor(F.count_if(~F.col("is_probe")) / entries_per_tile) + 1).alias(
            "n_indexed"
        ),
        (F.floor(F.count_if("is_probe") / entries_per_tile) + 1).alias("n_probing"),
    )
    return materialize(tile_counts_df.filter("n_indexed * n_probing > 1"))


def _assign_grid_cells(entries_df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Replicate each entry across one row or column of its signature's grid, usually a single cell.

    Each probe is then paired exactly once with every index entry of its signature. Hash collisions
    between cells only add candidates.
    """
    n_indexed, n_probing = (
        F.coalesce(side, F.lit(1)) for side in ("n_indexed", "n_probing")
    )
    is_probe = F.col("is_probe")
    salt = F.xxhash64("fingerprint", "signature")
    replica_ids = F.sequence(
        F.lit(0), F.when(is_probe, n_indexed).otherwise(n_probing) - 1
    )
    joined_df = lookup_join(entries_df, skewed_df, "signature", "left")
    replicated_df = joined_df.withColumn("copy", F.explode(replica_ids))
    tile = F.when(
        is_probe, F.col("copy") * n_probing + F.pmod(salt, n_probing)
    ).otherwise(F.pmod(salt, n_indexed) * n_probing + F.col("copy"))
    return replicated_df.select(
        F.xxhash64("signature", tile).alias("cell"), "fingerprint", "is_probe"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare probes with the index entries that precede them in their cell and yield matches."""
    indexed = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.stack([batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()])
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        carryover = indexed[:, indexed[0] == entries[0, 0]]
        indexed = np.hstack([carryover, entries[:, ~is_probe]])
        cells, probes = entries[:, is_probe]
        starts = np.searchsorted(indexed[0], cells)
        counts = np.searchsorted(indexed[0], cells, "right") - starts
        for chunk in slice_by_size(counts, CHUNK_SIZE):
            high = np.repeat(probes[chunk], counts[chunk])
            low = indexed[1][concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count((high ^ low).view(np.uint64)) <= max_distance
            ) & (high > low)
            yield np.stack([high[is_match], low[is_match]])


def _prune_redundant_edges(
    edge_batches: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce the number of edges a task emits while preserving its connected components."""
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for edges in edge_batches:
        buffer.append(edges)
        if (n_pending := n_pending + edges.shape[1]) >= CHUNK_SIZE:
            buffer = [contract_to_stars(np.hstack(buffer))]
            n_pending = 0
            if buffer[0].shape[1] >= CHUNK_SIZE:
                yield pa.record_batch(list(buffer[0]), ["high", "low"])
                buffer = [buffer[0][:, :0]]
    yield pa.record_batch(list(contract_to_stars(np.hstack(buffer))), ["high", "low"])
