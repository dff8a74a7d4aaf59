"""Find patient pairs above a similarity threshold without an all-pairs comparison.

Both searches generate a few blocking keys per patient, so that a similar pair is guaranteed (exact
search) or very likely (MinHash) to share one. Patients are self-joined on these keys. The join
condition uses set sizes and a 256-bit digest to prune nearly all false positives before they are
emitted, and the remaining candidates are verified against the full sets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.batches import (
    SparseRows,
    flatten_lists,
    map_batches,
    iter_slices,
    concat_ranges,
    to_sparse_rows,
    to_lists,
)
from wardlight.support.scratch import materialize
from wardlight.support.sizing import repartition_if_small
from wardlight.support.skew import lookup_join

SIMILARITY_THRESHOLD = 0.5
FALSE_NEGATIVE_RATE = 0.01
BAND_LENGTH = 3

# Maximum patients per salt group of a key, on either side of the join.
GROUP_PATIENTS = 2_000
# Skewed keys are detected on a sample that contains about this many patients per full group.
SAMPLES_PER_GROUP = 100

_DIGEST_WORDS = range(4)
_SET_BATCH_SIZE = 256
# Tolerance so that rounding error in a bound cannot reject a pair exactly at the threshold.
_EPSILON = "1e-9"


def find_similar_pairs(
    sets: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return exactly the pairs `src` < `dst` with Jaccard similarity of at least `threshold`.

    Uses prefix filtering with concepts partitioned into m classes. Among the first m * (k - 1) + 1
    concepts that a pair shares, k belong to the same class, and in rarest-first order they must be
    followed by enough concepts in both sets to reach the required overlap. Each key therefore
    combines k same-class concepts from a set's prefix (Wang et al., 2016) with the size band of
    the pair's smaller set, which determines m.
    """
    _check_threshold(threshold)

    def build_key_rows(patients: DataFrame, is_smaller: bool) -> DataFrame:
        summaries = _add_set_summaries(repartition_if_small(patients, "patient_id"))
        schema = f"{summaries.drop('concepts').schema.toDDL()}, keys array<bigint>"

        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                chunk
                for batch in batches
                for chunk in iter_slices(batch, _SET_BATCH_SIZE)
            ):
                keys = compute_signatures(rows["concepts"], threshold, is_smaller)
                yield rows.drop_columns("concepts").append_column("keys", keys)

        return _explode_keys(map_batches(summaries, add_keys, schema))

    skewed_keys = _find_skewed_keys(build_key_rows(_sample_patients(sets), False))
    candidates = _generate_candidate_pairs(
        build_key_rows(sets, True), build_key_rows(sets, False), skewed_keys, threshold
    )
    return _verify_candidate_pairs(candidates, sets, threshold)


def compute_signatures(
    concepts: pa.Array, threshold: float, is_smaller: bool
) -> pa.Array:
    """Compute blocking keys for non-empty sets, as the smaller or larger side of a similar pair.

    A size band spans one power of two to the next. Low thresholds allow pairs of very different
    sizes, which would produce too many combinations, so they use fewer concepts per key.
    """
    sets = to_sparse_rows(concepts)
    sizes = np.bincount(sets.rows)
    suffix_lengths = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(sets.rows))
    min_smaller_size = (
        sizes if is_smaller else np.ceil(threshold * sizes - float(_EPSILON))
    )
    row_indices, keys = [], []
    for band in 2 ** np.arange(int(sizes.max()).bit_length()):
        min_band_overlap = _min_overlap(2 * band, threshold)
        k = min(
            min_band_overlap, 3 if threshold >= 0.5 else 2 if threshold >= 0.3 else 1
        )
        n_classes = max(1, min_band_overlap // (2 * max(k - 1, 1)))
        required_overlap = _min_overlap(
            sizes + np.maximum(min_smaller_size, band), threshold
        )
        is_eligible = (band <= sizes) & (min_smaller_size < 2 * band)
        in_prefix = suffix_lengths >= required_overlap[sets.rows] - n_classes * (k - 1)
        rows, hashes = _hash_combinations(
            sets.only(is_eligible[sets.rows] & in_prefix), n_classes, k
        )
        row_indices.append(rows)
        keys.append(_splitmix64(hashes + np.uint64(band)).view(np.int64))
    row_indices = np.concatenate(row_indices)
    offsets = np.append(
        0, np.cumsum(np.bincount(row_indices, minlength=len(sizes)))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(keys)[np.argsort(row_indices, stable=True)]
    )


def find_approx_similar_pairs(
    sets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    band_length: int = BAND_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Approximate `find_similar_pairs` with MinHash LSH. The returned similarities are exact.

    A pair exactly at the threshold is missed with probability `false_negative_rate`, more similar
    pairs less often, and identical sets never. Whether a pair is found is independent of the other
    patients. Each extra hash in `band_length` reduces random collisions about tenfold, so add one
    for every tenfold increase in population.
    """
    _check_threshold(threshold)
    n_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(false_negative_rate, 1 - threshold**band_length))
    )
    rng = np.random.default_rng(seed)
    salts = rng.integers(2**64, size=(n_bands, band_length), dtype=np.uint64)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(concepts: pa.Array) -> pa.Array:
        sizes, concept_ids = flatten_lists(concepts)
        unique_ids, inverse = np.unique(
            concept_ids.to_numpy().astype(np.uint64), return_inverse=True
        )
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((n_bands, len(sizes)), np.uint64)
        for (band, _), salt in np.ndenumerate(salts):
            min_hashes = np.minimum.reduceat(
                _splitmix64(unique_ids + salt)[inverse], starts
            )
            keys[band] = _splitmix64(keys[band] + min_hashes)
        return to_lists(keys.view(np.int64).T)

    signatures = (
        _add_set_summaries(sets)
        .withColumn("keys", compute_band_keys("concepts"))
        .drop("concepts")
    )
    key_rows = _explode_keys(materialize(signatures))
    candidates = _generate_candidate_pairs(
        key_rows, key_rows, _find_skewed_keys(_sample_patients(key_rows)), threshold
    )
    return _verify_candidate_pairs(candidates, sets, threshold)


def _min_overlap(total_size, threshold: float):
    """Return the minimum overlap for two sets of this combined size to meet `threshold`."""
    return np.ceil(threshold / (1 + threshold) * total_size - float(_EPSILON)).astype(
        int
    )


def _hash_combinations(
    sets: SparseRows, n_classes: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each combination of `k` same-class concepts in a set."""
    concept_hashes = _splitmix64(sets.columns.astype(np.uint64) + np.uint64(1))
    groups = sets.rows * n_classes + (concept_hashes % np.uint64(n_classes)).astype(int)
    order = np.argsort(groups, stable=True)
    concept_hashes = concept_hashes[order]
    group_ends = np.searchsorted(groups[order], groups[order], "right")
    hashes = concept_hashes
    last_idx = np.arange(len(order))
    for _ in range(k - 1):
        n_remaining = group_ends[last_idx] - last_idx - 1
        last_idx = concat_ranges(last_idx + 1, n_remaining)
        hashes = _splitmix64(np.repeat(hashes, n_remaining)) + concept_hashes[last_idx]
    return sets.rows[order][last_idx], hashes


def _explode_keys(signed: DataFrame) -> DataFrame:
    return signed.selectExpr("* EXCEPT (keys)", "posexplode(keys) AS (place, key)")


def _sampling_stride() -> int:
    return max(1, GROUP_PATIENTS // SAMPLES_PER_GROUP)


def _sample_patients(rows: DataFrame) -> DataFrame:
    return rows.filter(F.xxhash64("patient_id") % _sampling_stride() == 0)


def _find_skewed_keys(sampled: DataFrame) -> DataFrame:
    """Find the keys that need multiple salt groups. Sampling affects only the partitioning."""
    n_groups = F.ceil(F.count("*") * _sampling_stride() / GROUP_PATIENTS).cast("int")
    return materialize(
        sampled.groupBy("key").agg(n_groups.alias("n_groups")).filter("n_groups > 1")
    )


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie in (0, 1], not {threshold}"
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _add_set_summaries(sets: DataFrame) -> DataFrame:
    """Add each set's size, fingerprint and 256-bit digest, in which each concept flips one bit."""
    digest_exprs = [
        f"aggregate(concepts, 0L, (bits, c) -> if(c % {len(_DIGEST_WORDS)} = {word},"
        f" bits ^ shiftleft(1L, int(c DIV {len(_DIGEST_WORDS)} % 64)), bits)) AS digest{word}"
        for word in _DIGEST_WORDS
    ]
    return sets.filter("size(concepts) > 0").selectExpr(
        "*",
        "size(concepts) AS size",
        "xxhash64(concepts) AS fingerprint",
        *digest_exprs,
    )


def _generate_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, skewed_keys: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs that share a key and pass the size and digest filters.

    Skewed keys are salted: their patients are hashed into groups, and each pair of groups becomes
    a separate join key. This spreads a key's work across the cluster without losing any pairs.
    Identical sets share all their keys, so they are matched only on the first.
    """

    def add_salt(side: DataFrame) -> DataFrame:
        return lookup_join(side, skewed_keys, "key", "left").selectExpr(
            "* EXCEPT (n_groups)",
            "int(pmod(xxhash64(patient_id), coalesce(n_groups, 1))) AS own_group",
            "explode(sequence(0, coalesce(n_groups, 1) - 1)) AS other_group",
        )

    required_overlap = (
        f"{threshold / (1 + threshold)}D * (a.size + b.size) - {_EPSILON}"
    )
    # The Hamming distance between digests is a lower bound on the symmetric difference size.
    hamming_distance = " + ".join(
        f"bit_count(a.digest{word} ^ b.digest{word})" for word in _DIGEST_WORDS
    )
    join_condition = F.expr(f"""
        a.key = b.key AND a.own_group = b.other_group AND a.other_group = b.own_group
        AND (a.size < b.size OR a.size = b.size AND a.patient_id < b.patient_id)
        AND a.size >= {required_overlap}
        AND (a.size + b.size - ({hamming_distance})) / 2 >= {required_overlap}
        AND (a.place = 0 OR a.fingerprint != b.fingerprint)""")
    joined = (
        add_salt(smaller)
        .alias("a")
        .join(add_salt(larger).alias("b").hint("merge"), join_condition)
    )
    return joined.selectExpr(
        "least(a.patient_id, b.patient_id) AS src",
        "greatest(a.patient_id, b.patient_id) AS dst",
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    for endpoint in ("src", "dst"):
        concepts = sets.selectExpr(
            f"patient_id AS {endpoint}", f"concepts AS of_{endpoint}"
        )
        candidates = candidates.join(concepts, endpoint)
    scored_pairs = candidates.selectExpr(
        "src",
        "dst",
        "bigint(size(array_intersect(of_src, of_dst))) AS n_shared",
        "n_shared / (size(of_src) + size(of_dst) - n_shared) AS similarity",
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)
