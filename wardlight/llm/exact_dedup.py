"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a counting Bloom filter over the text hashes. In the second, rows whose hash
was seen only once are known to be unique and skip the shuffle. The remaining rows are grouped by
their full SHA-256 digest, which eliminates the filter's false positives.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.bloom import BloomShape, build_duplicate_filter
from wardlight.llm.groups import keep_first_per_key, with_group_representative
from wardlight.llm.texts import collapse_spaces
from wardlight.support.scratch import materialize


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the whitespace-normalized text as lowercase hex."""
    return F.sha2(collapse_spaces(text), 256)


def find_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bloom: BloomShape = BloomShape(),
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `keep_id` is the smallest id in the duplicate group. Null and empty texts form one group. Every
    row counts toward `group_size`, and rows with the same id and text get the same `kept` value.
    """
    digests_df = materialize(
        docs_df.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    )
    is_candidate = build_duplicate_filter(digests_df, F.col("digest"), bloom)(
        F.col("digest")
    )
    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"leader": F.col("id"), "group_size": F.lit(1).cast("long")}
    )
    grouped_df = with_group_representative(
        digests_df.filter(is_candidate), "digest", "id"
    )
    return unique_df.unionByName(grouped_df).select(
        F.col("id").alias(id_col),
        F.col("leader").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("leader")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bloom: BloomShape = BloomShape(),
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id and all its columns.

    Exactly one row is kept per text, even among identical rows. Null and empty texts form one group.
    """
    digest = text_digest(text_col)
    is_candidate = build_duplicate_filter(docs_df, digest, bloom)(digest)
    candidates_df = docs_df.filter(is_candidate).select(
        digest.alias("digest"), F.struct("*").alias("row")
    )
    row = F.col("row")
    deduped_df = keep_first_per_key(candidates_df, "digest", row[id_col], row[text_col])
    return docs_df.filter(~is_candidate).union(deduped_df.select("row.*"))
