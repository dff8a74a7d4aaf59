"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text
from wardlight.support.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 900), "en", "hot" if n < 30 else None) for n in range(36)
    ]
    no_language_rows = [(100, None, "en", "hot"), (101, "123 456", None, "hot")]
    exact_duplicates = [
        clean_rows[0],
        (200, clean_rows[1][1].replace(" ", "\n"), None, None),
        (None, *clean_rows[2][1:]),
    ]
    near_duplicates = [
        (300, clean_rows[3][1].upper(), "en", "hot"),
        (301, clean_rows[4][1] + " w1", "en", "hot"),
    ]
    docs = make_documents_df(
        spark, clean_rows + no_language_rows + exact_duplicates + near_duplicates
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.columns == docs.columns for result in results[:-1])
    id_counts = [Counter(row.doc_id for row in result.collect()) for result in results]
    for i, dropped_rows in enumerate(
        [no_language_rows, exact_duplicates, near_duplicates]
    ):
        assert id_counts[i] - id_counts[i + 1] == Counter(
            row[0] for row in dropped_rows
        )
    assert {id_counts[4][n] for n in range(30)} == {0, 1} and min(
        id_counts[4][n] for n in range(30, 36)
    ) >= 1
    assert id_counts[4].total() == len(clean_rows) and id_counts[5] == id_counts[4]
    for row in results[-1].collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256(clean_rows[row.doc_id][1].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.token_ids) >= 900


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
