"""Fast tokenization of Arrow arrays with ``tokenizers``, encoding each distinct chunk once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aeromart.llm.batches import (
    SPACE,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)

MAX_CACHED_CHUNKS = 680_000
_CHUNKS_PER_CALL = 48
# Possible final bytes of a UTF-8 encoded Unicode whitespace character.
_WHITESPACE_END_BYTES = bytes(
    [*range(9, 14), SPACE, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def make_encoder_factory(
    spark: SparkSession, definition: str
) -> Callable[[], ChunkEncoder]:
    """Return an encoder factory for tasks. Each Python worker reuses its encoder across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> ChunkEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = ChunkEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class ChunkEncoder:
    """Produces the same token ids as encoding whole texts, without adding special tokens.

    Texts are split before a space that follows a word, and between a letter and punctuation. The
    tokenizer must also split there and add no prefix, as is true of standard BPE split patterns.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._cut_between = np.zeros((256, 256), bool)
        self._cut_between[:, SPACE] = True
        self._cut_between[list(_WHITESPACE_END_BYTES), SPACE] = False
        self._cut_between[
            np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?\n"))
        ] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        # Splits only occur before bytes that sort below the ASCII letters.
        candidates = np.flatnonzero(data[1:] < ord("A")) + 1
        is_boundary[candidates] = self._cut_between[
            data[candidates - 1], data[candidates]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, chunk_offsets = flatten_list_array(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        keys = chunks.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, keys), object, len(keys))
        if len(cache_misses := np.flatnonzero(np.equal(encoded, None))):
            encoded[cache_misses] = self._encode(chunks.take(cache_misses)).to_numpy(
                zero_copy_only=False
            )
            # Frequent chunks tend to be cached first, so evict the newest entries when full (LIFO).
            for _ in range(
                min(
                    len(self._known),
                    len(self._known) + len(cache_misses) - MAX_CACHED_CHUNKS,
                )
            ):
                self._known.popitem()
            self._known.update(zip(keys[cache_misses], encoded[cache_misses]))
        data, offsets = to_utf8_buffers(pa.array(encoded, pa.binary()))
        return to_list_array(data.view(np.int32), offsets // 4)

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in groups joined at valid split points, then split the ids by offset."""
        data, offsets = to_utf8_buffers(chunks)
        is_group_boundary = np.arange(len(offsets)) % _CHUNKS_PER_CALL == 0
        is_group_boundary[1:-1] |= ~self._cut_between[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_group_boundary[-1] = True
        ids, starts, counts = [], [], []
        for group_text in (
            to_binary_array(data, offsets[is_group_boundary])
            .view(pa.string())
            .to_pylist()
        ):
            encoding = self._tokenizer.encode(group_text, add_special_tokens=False)
            ids += encoding.ids
            starts += map(itemgetter(0), encoding.offsets)
            counts.append(len(encoding))
        char_offsets = lengths_to_offsets(
            pc.utf8_length(chunks.view(pa.string())).to_numpy()
        )
        group_offsets = char_offsets[is_group_boundary]
        starts = np.array(starts, np.int64) + group_offsets[:-1].repeat(counts)
        # A tokenizer that trims offsets places a trailing space at its group's end offset; clamp it.
        starts = np.minimum(starts, group_offsets[1:].repeat(counts) - 1)
        return to_binary_array(
            np.array(ids, np.int32), 4 * np.searchsorted(starts, char_offsets)
        )
