"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids back to texts.

The ``tokenizers`` library merges characters, so each byte is mapped to one printable character.
Decoding inverts that mapping. Neither direction requires a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from aeromart.llm.batches import (
    Kernel,
    make_arrow_udf_column,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from aeromart.llm.corpus import to_valid_utf8, with_struct_fields
from aeromart.llm.tokenizing import make_encoder_factory

# Pre-tokenization pattern: contractions, words, numbers, symbols and spaces are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def bytes_to_code_points() -> dict[int, int]:
    """Map each byte to a code point: itself if visible, otherwise the next unused one from 256."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens, encoded with :func:`bytes_to_code_points`, to ranks. Lower ranks merge first."""

    ranks: Mapping[str, int]

    @classmethod
    def from_rank_file(cls, path: Path | str) -> Vocabulary:
        """Load a file with one Base64-encoded token and its rank per line."""
        byte_encoder = bytes_to_code_points()
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token)
                .decode("latin-1")
                .translate(byte_encoder): int(rank)
                for token, rank in filter(None, entries)
            }
        )

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Any adjacent pair forming a token may merge, so all splits are listed."""
        merges = [
            (token[:i], token[i:])
            for token in sorted(self.ranks, key=self.ranks.get)
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        tokenizer = Tokenizer(models.BPE(dict(self.ranks), merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return the bytes for each token id. Unused ids and one extra final id map to U+FFFD."""
        byte_decoder = {
            code_point: byte for byte, code_point in bytes_to_code_points().items()
        }
        bytes_by_id = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self.ranks.values()) + 2
        )
        for token, rank in self.ranks.items():
            bytes_by_id[rank] = token.translate(byte_decoder).encode("latin-1")
        return pa.array(bytes_by_id, pa.binary())


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's token ``ids`` and their character offsets, ``starts`` and ``ends``.

    Offsets are in code points and end-exclusive. If a character is split across tokens, each
    token's span includes it. There are no special tokens. Null or empty text produces empty lists.
    Long texts and duplicate rows are encoded as usual; other columns pass through or are overwritten.
    """
    kernel = _make_encode_kernel(documents.sparkSession, vocabulary)
    return with_struct_fields(
        documents,
        make_arrow_udf_column(lambda: kernel, _ENCODED_SCHEMA, to_valid_utf8()),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    If the ids start or end mid-character, the bytes keep the fragment and the text has U+FFFD.
    A null or unknown id becomes U+FFFD in both. A null or empty list produces empty text.
    """
    kernel = _make_decode_kernel(vocabulary)
    decoded = make_arrow_udf_column(lambda: kernel, "binary", F.col("ids"))
    return _with_decoded_text(df.withColumn("decoded_bytes", decoded))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encode_kernel = _make_encode_kernel(documents.sparkSession, vocabulary)
    decode_kernel = _make_decode_kernel(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        encoded = encode_kernel(texts)
        fields = [*encoded.flatten(), decode_kernel(encoded.field("ids"))]
        return pa.StructArray.from_arrays(
            fields, [*encoded.type.names, "decoded_bytes"]
        )

    result = make_arrow_udf_column(
        lambda: kernel, f"{_ENCODED_SCHEMA}, decoded_bytes binary", to_valid_utf8()
    )
    return _with_decoded_text(with_struct_fields(documents, result))


def _make_encode_kernel(spark: SparkSession, vocabulary: Vocabulary) -> Kernel:
    encoder_factory = make_encoder_factory(spark, vocabulary.tokenizer().to_str())
    token_lengths = np.diff(to_utf8_buffers(vocabulary.token_bytes())[1])

    def kernel(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_factory()(texts)
        starts, ends = _compute_character_spans(
            texts, token_lengths[ids], np.diff(offsets)
        )
        fields = [to_list_array(values, offsets) for values in (ids, starts, ends)]
        return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])

    return kernel


def _make_decode_kernel(vocabulary: Vocabulary) -> Kernel:
    bytes_by_id = vocabulary.token_bytes()
    unk_id = len(bytes_by_id) - 1

    def kernel(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = to_utf8_buffers(
            bytes_by_id.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, offsets[lengths_to_offsets(counts)])

    return kernel


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", to_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _compute_character_spans(
    texts: pa.Array, token_lengths: np.ndarray, tokens_per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets within its text.

    Tokens cover the bytes contiguously, so a running count of UTF-8 leading bytes converts byte
    offsets to character offsets.
    """
    data, text_offsets = to_utf8_buffers(texts)
    char_counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, dtype=np.int32, out=char_counts[1:])
    token_offsets = lengths_to_offsets(token_lengths)
    text_starts = np.repeat(char_counts[text_offsets[:-1]], tokens_per_text)
    return (
        char_counts[token_offsets[:-1] + 1] - 1 - text_starts,
        char_counts[token_offsets[1:]] - text_starts,
    )
