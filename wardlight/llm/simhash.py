"""Near-duplicate detection by SimHash fingerprints of word shingles (Charikar, 2002)."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.bloom import build_membership_filter
from wardlight.llm.components import connected_components
from wardlight.llm.groups import keep_first_per_key, with_group_representative
from wardlight.llm.pigeonhole import N_BITS, find_hamming_edges
from wardlight.llm.texts import text_or_empty
from wardlight.support.scratch import materialize, drop_scratch_tables
from wardlight.support.skew import lookup_join

SHINGLES_PER_CHUNK = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. `n_partitions` and `tile_size` only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    n_partitions: int | None = None
    tile_size: int = 16_384


def fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute the text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each
    time. A text shorter than a shingle is one shingle; a text without words has fingerprint 0.
    """
    if settings.shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingle_size = min(settings.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(settings.seed))
        bit_counts = np.zeros(N_BITS, np.int64)
        while chunk := b"".join(islice(hashes, SHINGLES_PER_CHUNK)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, N_BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([compute_simhash(text.as_py()) for text in texts], pa.int64())

    return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `component_size` of each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and the
    component id is the smallest id in the connected component. Texts without words take part
    as usual, with fingerprint 0. Duplicate rows each count towards the size.
    """
    members_df, _ = _assign_components(docs, id_col, text_col, settings)
    return members_df.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("leader").alias("component_id"),
        F.col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each component.

    Exactly one row per component is kept, even if ids are null or duplicated; ties are broken by
    ascending text. Documents without a near duplicate are not shuffled.
    """
    members_df, roots_df = _assign_components(docs, id_col, text_col, settings)
    duplicate_ids_df = materialize(members_df.filter("group_size > 1").select("id"))
    is_candidate = build_membership_filter(duplicate_ids_df, F.col("id"))(F.col(id_col))
    drop_scratch_tables(duplicate_ids_df)
    # Filtering and fingerprinting in one task would need two Python workers per core. Executors
    # keep their workers and reuse them in turn, so all later stages would carry the cost of both.
    candidates_df = materialize(
        docs.filter(is_candidate).select(F.struct("*").alias("row"))
    )
    row = F.col("row")
    fingerprinted_df = materialize(
        candidates_df.withColumn("fingerprint", fingerprint(row[text_col], settings))
    )
    drop_scratch_tables(candidates_df)
    deduplicated_df = keep_first_per_key(
        _with_root(fingerprinted_df, roots_df), "root", row[id_col], row[text_col]
    )
    return docs.filter(~is_candidate).union(deduplicated_df.select("row.*"))


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their component's representative and size, and a fingerprint-to-root map."""
    fingerprinted_df = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, settings).alias("fingerprint"),
        )
    )
    distinct_df = materialize(fingerprinted_df.select("fingerprint").distinct())
    edges_df = find_hamming_edges(
        distinct_df, settings.max_distance, settings.n_partitions, settings.tile_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    drop_scratch_tables(distinct_df)
    return (
        with_group_representative(_with_root(fingerprinted_df, roots_df), "root", "id"),
        roots_df,
    )


def _with_root(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(rows, roots_df, "fingerprint", "left")
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
