"""Count byte-level BPE tokens without materializing ids, for token budgets and length filters.

Each task splits its batch of texts with :mod:`pre_tokens` and passes the distinct pre-tokens to
:mod:`rank_merging` in one call. Counts match the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import (
    Kernel,
    make_arrow_udf_column,
    to_binary_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from aeromart.llm.byte_bpe import bytes_to_code_points
from aeromart.llm.corpus import to_valid_utf8
from aeromart.llm.pre_tokens import PreTokenizer
from aeromart.llm.rank_merging import MergeTable, count_bpe_tokens

TOKEN_LIMIT = 1024
_BATCH_BYTES = 2 << 20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout continuing_subword_prefix end_of_word_suffix ignore_merges".split()
)
_UNSUPPORTED_TOKEN_OPTIONS = "single_word lstrip rstrip".split()


@dataclass(frozen=True)
class CountingRules:
    """A tokenizer's merges and its special tokens, which count as one token wherever they occur."""

    merges: MergeTable
    special_strings: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str | Path) -> CountingRules:
        """Read a ``tokenizers`` file. Anything but a plain byte-level BPE is a ``ValueError``."""
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or definition["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[name]
                for token in added_tokens
                for name in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        char_to_byte = {
            chr(code_point): byte for byte, code_point in bytes_to_code_points().items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            tuple(bytes(map(char_to_byte.get, token)) for token in pair)
            for pair in pairs
        ]
        return cls(
            MergeTable.of(merges), tuple(token["content"] for token in added_tokens)
        )


def count(
    documents: DataFrame, rules: CountingRules, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    No special tokens are inserted, and nothing is truncated or padded. Null or empty text has zero
    bytes and tokens. Rows are counted independently without a shuffle, so ids and duplicates have
    no effect. Each task processes a few megabytes at a time, or a single text if that is larger.
    """
    broadcast_merges = documents.sparkSession.sparkContext.broadcast(
        tuple(rules.merges)
    )
    special_pattern = "|".join(
        map(re.escape, sorted(rules.special_strings, key=len, reverse=True))
    )

    def make_kernel() -> Kernel:
        pre_tokenizer = PreTokenizer()
        merges = MergeTable(*broadcast_merges.value)

        def compute_token_offsets(texts: pa.Array) -> np.ndarray:
            """Return each text's starting token offset, followed by the total token count."""
            data, offsets = to_utf8_buffers(texts)
            boundaries = pre_tokenizer(data, offsets)
            pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
            counts = count_bpe_tokens(*to_utf8_buffers(pre_tokens.dictionary), merges)
            return lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
                np.searchsorted(boundaries, offsets)
            ]

        def kernel(texts: pa.Array) -> pa.Array:
            if not special_pattern:
                return pa.array(np.diff(compute_token_offsets(texts)))
            segments = pc.split_pattern_regex(texts, special_pattern)
            segment_offsets = lengths_to_offsets(
                pc.list_value_length(segments).to_numpy()
            )
            non_special_counts = np.diff(
                compute_token_offsets(segments.flatten())[segment_offsets]
            )
            return pa.array(non_special_counts + np.diff(segment_offsets) - 1)

        return kernel

    text = to_valid_utf8()
    token_count = make_arrow_udf_column(
        make_kernel, "long", text, slice_size=_BATCH_BYTES
    )
    count_cols = {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count}
    return documents.withColumns(count_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
