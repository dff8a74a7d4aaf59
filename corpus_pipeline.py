"""Turn raw documents into training token ids: filter, deduplicate, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including any extra columns, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm import exact_dedup, jobs, language_id, mixing, simhash
from wardlight.support.scratch import materialize, drop_scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those it cannot identify.

    Null texts and texts without letters are dropped. Unlabelled documents are classified by their
    text like any other. If no document has a label, no language is known and the result is empty.
    """
    return language_id.filter_identified_documents(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest-id row per near-duplicate cluster (word 4-gram SimHash, distance <= 4)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources and upsampling small ones.

    A document sampled twice appears as two identical rows. Null is treated as a separate source.
    """
    return mixing.mix_sources(docs).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests of the ids and decoded text. Null text has no ids."""
    return jobs.encode_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs
