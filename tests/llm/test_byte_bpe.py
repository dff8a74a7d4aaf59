"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import itertools
import os
import unicodedata
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from pyspark.errors import PythonException

from tests.helpers import assert_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    generate_text,
    load_documents,
)
from wardlight.llm import byte_bpe, jobs
from wardlight.llm.byte_bpe import ByteBpe


def rank_file_path(name: str = byte_bpe.DEFAULT_RANK_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoding(path: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", [byte_bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 1000)
    assigned_chars = [
        c for c in map(chr, range(0x3200)) if unicodedata.category(c) != "Cn"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> <unk> <s> ▁we'll  \n\n  they'RE 3.14159   ",
        "a" * 5001 + " " * 300 + "=" * 999,
        "".join(f"a{char} {char}1{char}{char} " for char in assigned_chars),
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "one")]
    tokenizer = ByteBpe.from_rank_file(str(rank_file_path(name)))
    encoding = load_reference_encoding(rank_file_path(name))
    encoded_df = byte_bpe.encode_texts(make_documents_df(spark, rows), tokenizer)
    assert_rows(
        byte_bpe.decode_tokens(encoded_df, tokenizer).select(
            "doc_id", "token_ids", "decoded"
        ),
        [
            (i, encoding.encode_ordinary(text or ""), (text or "").encode())
            for i, text in rows
        ],
    )


@pytest.mark.parametrize(
    "pattern", [byte_bpe.SPLIT_PATTERN, r"\S+ ?|\s"], ids=["default", "other"]
)
def test_pre_tokenization_matches_tiktoken_on_all_short_strings(spark, pattern):
    alphabet = [
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\u1680",
        "\u2003",
        "\u3000",
        "s",
        "'",
        "1",
        "…",
    ]
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    # Every text is in the vocabulary, so an incorrect pre-token boundary changes the ids.
    tokens = {bytes([byte]) for byte in range(256)} | {
        text.encode() for text in texts if text
    }
    ranks = {token: rank for rank, token in enumerate(sorted(tokens))}
    encoding = tiktoken.Encoding(
        "peer", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    docs = make_documents_df(spark, enumerate(texts))
    encoded_df = byte_bpe.encode_texts(docs, ByteBpe.from_ranks(ranks, pattern))
    actual = dict(encoded_df.select("doc_id", "token_ids").collect())
    assert actual == dict(enumerate(map(encoding.encode_ordinary, texts)))


def test_merges_by_rank_and_matches_whole_pre_tokens(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    tokenizer = ByteBpe.from_ranks(ranks)
    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
    assert [processor.get_score(rank) for rank in (1, 258)] == [-1, -258]
    encoded_df = byte_bpe.encode_texts(
        make_documents_df(spark, enumerate(["abc", "xyz", "xyzz"])), tokenizer
    )
    assert_rows(
        encoded_df.select("token_ids"),
        [([97, 256],), ([258],), ([120, 121, 122, 122],)],
    )


def test_invalid_vocabulary_or_token_id_raises(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="gaps"):
        ByteBpe.from_ranks({bytes([byte]): 2 * byte for byte in range(256)})
    tokenizer = ByteBpe.from_ranks({bytes([byte]): byte for byte in range(256)})
    ids_df = frame(spark, "token_ids array<int>", [(None,), ([0xC3],), ([256],)])
    assert_rows(
        byte_bpe.decode_tokens(ids_df.limit(2), tokenizer).select("decoded"),
        [(b"",), (b"\xc3",)],
    )
    with pytest.raises(PythonException, match="out of bounds"):
        byte_bpe.decode_tokens(ids_df, tokenizer).collect()


def test_round_trip_job_computes_digests_without_shuffle(spark, sample_tables):
    encoding = load_reference_encoding(rank_file_path())
    expected = []
    for doc in load_documents(sample_tables):
        ids = encoding.encode_ordinary(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = jobs.token_round_trip(spark, sample_tables)
    assert_rows(result, expected)
    assert "Exchange" not in physical_plan(result)
    assert physical_plan(result).count("[encode(") == 1
