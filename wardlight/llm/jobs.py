"""Jobs that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import (
    bm25_search,
    byte_bpe,
    exact_dedup,
    interpolated_lm,
    language_id,
    mixing,
    pii,
    pii_labelers,
    secret_scan,
    simhash,
    spans,
    web_archives,
)
from wardlight.support.scratch import resolve_output_folder

N_FOLDS = 5
LANGUAGE_TEST_FOLD = 0
SCORING_TEST_FOLD = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(fold)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets per document; return counts and a digest of rule matches, plus all spans."""
    docs = read_documents(spark, folder)
    model = secret_scan.train_secret_model(secret_scan.generate_labelled_samples(docs))
    secret_spans = secret_scan.find_secret_spans("text", model)
    return docs.select(
        "doc_id", spans.summary_columns(secret_spans, list(secret_scan.RULES))
    )


def archive_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the `pages` table to ZIP-packaged web archives and summarize each record read back."""
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    archives = web_archives.write_archives(
        pages_df, resolve_output_folder(spark, output)
    )
    return web_archives.read_archives(archives).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def similar_documents(
    spark: SparkSession, folder: str, k: int = 10, every: int = 20
) -> DataFrame:
    """Run a BM25 search using each document whose id is a multiple of `every` as a query."""
    docs = read_documents(spark, folder)
    queries_df = docs.filter(F.col("doc_id") % every == 0)
    return bm25_search.search(
        bm25_search.build_index(docs), queries_df, k, id_col="doc_id"
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature-sample a corpus-sized stream, with one row per sampled document occurrence."""
    mixed_df = mixing.mix_sources(read_documents(spark, folder))
    return mixed_df.select(
        "document.doc_id", "document.source", *mixed_df.drop("document").columns
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on all but the held-out fold."""
    docs = read_documents(spark, folder)
    scores_df, _ = interpolated_lm.score_documents(docs, in_fold(SCORING_TEST_FOLD))
    return scores_df


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII per document; return counts and a digest of rule matches, plus all spans."""
    pii_df = pii.detect_pii(read_documents(spark, folder))
    rule_types = [entity.name for entity in pii_labelers.ENTITY_TYPES if entity.is_rule]
    return pii_df.select("doc_id", spans.summary_columns(F.col("spans"), rule_types))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return encode_and_verify(docs).drop("token_ids")


def encode_and_verify(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `token_ids` for each row."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(rank_file)
    tokenized_df = byte_bpe.encode_texts(docs, tokenizer, decoded_col="decoded")
    token_ids = F.col("token_ids")
    return tokenized_df.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(read_documents(spark, folder))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the held-out fold."""
    docs = read_documents(spark, folder).withColumn(
        "held_out", in_fold(LANGUAGE_TEST_FOLD)
    )
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")
