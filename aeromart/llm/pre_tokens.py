"""Vectorized pre-tokenization of text batches for byte-level BPE.

The standard split pattern matches a contraction such as ``'ll``; a run of letters, digits or other
symbols with an optional leading space; or whitespace, minus its last character if more text follows.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from aeromart.llm.batches import SPACE

# Contraction suffixes (after the apostrophe) that the split pattern matches.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
_CHARACTER_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}


class PreTokenizer:
    """Finds pre-token boundaries.

    Unicode versions differ on what counts as a letter, so each character is classified using the
    ``tokenizers`` library when first seen, and the result is cached.
    """

    def __init__(self) -> None:
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token in the concatenated texts, plus the end offset."""
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes = self._classes_of(code_points)
        is_text_boundary = np.zeros(len(byte_offsets), bool)
        is_text_boundary[np.searchsorted(byte_offsets, offsets)] = True

        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        last_whitespace = np.flatnonzero(
            (classes == _WHITE) & is_start[1:] & ~is_text_boundary[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == SPACE] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + i]]
                matches = matches[code_points[matches + i] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return byte_offsets[is_start]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            self._classes[code_point] = self._class_of(chr(code_point))
        return self._classes.take(code_points)

    def _class_of(self, character: str) -> int:
        for char_class, example in _CHARACTER_CLASS_EXAMPLES.items():
            if len(self._split(example + character)) == 1:
                return char_class
        return _WHITE
