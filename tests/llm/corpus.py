"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row digest leader root fingerprint group_size block draw weight score spans held_out "
    "n_tokens token_ids document position payload _salt _part _place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS ",
    "no break space\x1cand\x85more",
    "ÀÉÎ İß ǅ 漢字 \U0001f9ea\U0001f9ea é \x00",
    "12345 !!! 67",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_documents_df(spark, rows, n_partitions: int = 3):
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding conflicting columns."""
    padded_rows = [
        (*row, *(None, "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS] + [
        "map(1, 2) AS `odd.name`"
    ]
    return (
        frame(spark, DOCUMENTS_SCHEMA, padded_rows)
        .repartition(n_partitions)
        .selectExpr("*", *extra_cols)
    )


def load_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
