"""Byte-level BPE using a sentencepiece model built directly from a rank file.

Each byte is mapped to a unique character so that every token becomes a sentencepiece piece. A
piece's score is its negated rank and normalization is disabled, so sentencepiece merges the
lowest-rank pair first (leftmost on ties), which matches byte-level BPE. No training is involved.
"""

import base64
import os
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.texts import slice_by_size, text_or_empty, text_slices

# Pre-tokenizer regex of the public 50k vocabularies: contractions, words, numbers, symbols, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

SLICE_BYTES = 512 * 1024
CACHE_BYTES = 48 * 1024 * 1024
CACHE_ENTRY_BYTES = 130

# Map byte b to U+0100 + b, which sentencepiece does not treat as whitespace or a special marker.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Enum values from the sentencepiece model format.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


@dataclass(frozen=True)
class ByteBpe:
    """A serialized sentencepiece model whose token ids are the ranks, plus its pre-tokenizer regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build a tokenizer from a vocabulary with all 256 single bytes and contiguous ranks."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(_serialize_model(sorted(ranks, key=ranks.get)), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file of `base64-token rank` lines, by default the 50k vocabulary in `TOKENIZER_DIR`.

        The file only needs to exist on the driver.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = [line.split() for line in file.read_bytes().splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)


def encode_texts(
    docs_df: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    output_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add a column of token ids for each text. Adds no special tokens and requires no shuffle.

    Null or empty text yields an empty array. Rows are encoded independently, preserving duplicates.
    If set, `decoded_col` holds the same output as `decode_tokens`, without a second Python worker.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tokenizer.model)
    pattern = tokenizer.pattern

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value, pattern)
        for texts in batches:
            for chunk in text_slices(texts, SLICE_BYTES):
                ids = codec.encode(texts[chunk].to_pylist())
                decoded = (
                    codec.decode(ids)
                    if decoded_col
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = encode(text_or_empty(text_col))
    columns = {output_col: result["ids"], decoded_col: result["decoded"]}
    return docs_df.withColumns(
        {name: column for name, column in columns.items() if name}
    )


def decode_tokens(
    rows: DataFrame,
    tokenizer: ByteBpe,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each token id array; a null array yields empty bytes.

    The output is binary because a truncated array may end partway through a character. Null or
    out-of-vocabulary ids raise an error.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(tokenizer.model)
    pattern = tokenizer.pattern

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value, pattern)
        for id_lists in batches:
            for chunk in slice_by_size(_list_lengths(id_lists), SLICE_BYTES):
                yield codec.decode(id_lists[chunk])

    return rows.withColumn(output_col, decode(ids_col))


class _Codec:
    """Per-task tokenizer with a size-bounded cache of token ids by pre-token."""

    def __init__(self, model: bytes, pattern: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        pieces = self.processor.id_to_piece(list(range(self.processor.unk_id())))
        self.ranks = {_piece_to_bytes(piece): rank for rank, piece in enumerate(pieces)}
        self.tokens = pa.array(list(self.ranks), pa.binary())
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def decode(self, id_lists: pa.Array) -> pa.Array:
        if (ids := id_lists.flatten()).null_count:
            raise ValueError("a token id is null")
        return pc.binary_join(
            _to_list_array(_list_lengths(id_lists), self.tokens.take(ids)), b""
        )

    def encode(self, texts: list[str]) -> pa.Array:
        pre_tokens = [self.split(text) for text in texts]
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        self._learn(list(set(chain.from_iterable(pre_tokens)).difference(self.known)))
        packed = [b"".join(map(self.known.__getitem__, parts)) for parts in pre_tokens]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return _to_list_array(
            [len(id_bytes) // ids.itemsize for id_bytes in packed], pa.array(ids)
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        encoded = [pre_token.encode() for pre_token in pre_tokens]
        id_lists = self.processor.encode(
            list(map(_bytes_to_piece, encoded)), num_threads=1
        )
        for pre_token, token_bytes, ids in zip(pre_tokens, encoded, id_lists):
            # An in-vocabulary pre-token maps to a single token, even if no merges produce it.
            ids = [self.ranks[token_bytes]] if token_bytes in self.ranks else ids
            self.known[pre_token] = struct.pack(f"{len(ids)}i", *ids)
            self.known_bytes += CACHE_ENTRY_BYTES + len(token_bytes) + 4 * len(ids)


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _list_lengths(list_array: pa.Array) -> np.ndarray:
    return pc.list_value_length(list_array).fill_null(0).to_numpy()


def _to_list_array(lengths: Sequence[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize the model as a protobuf, appending the unknown piece that the format requires."""
    pieces = [
        _encode_field(1, _bytes_to_piece(token).encode())
        + _encode_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_field(1, b"<unk>") + _encode_field(3, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Fields 3 to 5 disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    vocabulary = b"".join(_encode_field(1, piece) for piece in pieces)
    return (
        vocabulary + _encode_field(2, trainer_spec) + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
