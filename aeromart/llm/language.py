"""Language identification by cross-parsing (Ziv and Merhav).

A text is split into the longest phrases that occur in a language's exemplar text. Encoding a phrase
costs about log2 of the exemplar's length in bits, which normalizes for exemplar size.
A single byte is encoded as a literal, at the same cost for all languages, so a tiny exemplar has
no advantage on text in another language. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import suffix_automaton
from aeromart.llm.batches import (
    TextNormalizer,
    Kernel,
    make_arrow_udf_column,
    lengths_to_offsets,
    iter_slices,
)
from aeromart.llm.corpus import to_valid_utf8, with_struct_fields

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 500
EXEMPLAR_BYTES = 1 << 17
ALL_EXEMPLAR_BYTES = 1 << 20
_MIN_EXEMPLAR_BYTES = 256
_PHRASE_LENGTH_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """The name, exemplar length and suffix automaton of each language, in alphabetical order."""

    languages: tuple[str, ...]
    exemplar_bytes: tuple[int, ...]
    automata: tuple[np.ndarray, ...]


def train(
    documents: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    exemplar_bytes: int = EXEMPLAR_BYTES,
    all_exemplar_bytes: int = ALL_EXEMPLAR_BYTES,
) -> LanguageModel:
    """Train a model on at most ``max_training_rows`` distinct texts per ``lang`` value.

    Texts are hashed into that many buckets, and each bucket's minimum-hash text is sampled. A task
    needs about 100 bytes of memory per exemplar byte, so size is capped too: whole texts are added,
    shortest first, while they fit in ``exemplar_bytes`` or, if smaller, an equal share of
    ``all_exemplar_bytes``. At least one text is used, and none is truncated. Rows with a null
    language or no letters are ignored, and duplicates count once.
    """
    lang = F.col("lang").cast("string")
    text = to_valid_utf8()
    labelled = documents.filter(lang.isNotNull())
    num_languages = labelled.select(lang).distinct().count()
    if num_languages * _MIN_EXEMPLAR_BYTES > all_exemplar_bytes:
        raise ValueError(
            f"{num_languages} languages need more than {all_exemplar_bytes} bytes"
        )
    max_bytes = min(exemplar_bytes, all_exemplar_bytes // max(num_languages, 1))

    def train_language(rows: pa.Table) -> pa.Table:
        exemplar = _build_exemplar(rows["text"].combine_chunks(), max_bytes)
        edges = suffix_automaton.build_automaton(exemplar).tobytes()
        return pa.table(
            {"lang": rows["lang"][:1], "size": [len(exemplar)], "edges": [edges]}
        )

    texts = labelled.select(
        lang.alias("lang"), text.alias("text"), F.xxhash64(text).alias("order")
    )
    texts = texts.filter(F.col("text").rlike(r"\p{L}"))
    bucket = F.pmod("order", F.lit(max_training_rows))
    min_hashes = F.broadcast(
        texts.groupBy("lang", bucket).agg(F.min("order").alias("order"))
    )
    sample = (
        texts.join(min_hashes, ["lang", "order"], "left_semi")
        .select("lang", "text")
        .distinct()
    )
    groups = sample.repartition(4 * num_languages + 1, "lang").groupBy("lang")
    model_rows = sorted(
        groups.applyInArrow(
            train_language, "lang string, size long, edges binary"
        ).collect()
    )
    return LanguageModel(
        tuple(row.lang for row in model_rows),
        tuple(row.size for row in model_rows),
        tuple(np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in model_rows),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` using only each row's full text, without a shuffle.

    ``score`` is the fraction of bits the best language saves over the runner-up, or over an
    all-literal encoding if there is none. It is near 0 when a text matches several languages or
    none. ``fit`` distinguishes those cases: it is the fraction saved over the all-literal encoding.
    Ties are broken alphabetically. A null text, a text with no letters or a model with no
    languages yields ``und`` and zeros. Duplicate rows get the same result.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    phrase_bits = np.log2(np.array(model.exemplar_bytes) + 1.0) + _PHRASE_LENGTH_BITS
    literal_bits = phrase_bits.max(initial=1)

    def make_kernel() -> Kernel:
        normalizer = TextNormalizer(_is_letter_or_mark)
        matchers = [suffix_automaton.Matcher(edges) for edges in model.automata]

        def kernel(texts: pa.Array) -> pa.Array:
            normalized = _normalize_texts(texts, normalizer)
            parses = zip(phrase_bits, count_phrases(matchers, normalized))
            costs = [
                bits * phrases + literal_bits * literals
                for bits, (phrases, literals) in parses
            ]
            baseline_cost = literal_bits * np.array([len(text) for text in normalized])
            costs = np.array([*costs, baseline_cost, baseline_cost])
            best_cost, second_cost = np.sort(costs, axis=0)[:2]
            has_letter = np.array(
                [any(map(str.isalpha, text.decode())) for text in normalized]
            )
            predictions = labels[np.where(has_letter, costs.argmin(axis=0), -1)]
            savings = [
                has_letter * (1 - best_cost / cost)
                for cost in (second_cost, baseline_cost)
            ]
            fields = [pa.array(predictions, pa.string()), *savings]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "fit"])

        return kernel

    result = make_arrow_udf_column(
        make_kernel, "lang_pred string, score double, fit double", to_valid_utf8()
    )
    return with_struct_fields(documents, result)


def count_phrases(
    matchers: Iterable[suffix_automaton.Matcher], texts: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each matcher, yield per-text counts of multi-byte phrases and single-byte literals."""
    blocks = suffix_automaton.split_into_blocks(
        suffix_automaton.SEPARATOR.join([*texts, b""])
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask[: offsets[-1]], offsets[:-1], dtype=np.int32)

    for matcher in matchers:
        is_start = matcher.phrase_starts(blocks)
        phrase_counts = count_per_text(is_start[:-1] & ~is_start[1:])
        yield phrase_counts, count_per_text(is_start) - phrase_counts - len(
            suffix_automaton.SEPARATOR
        )


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _normalize_texts(texts: pa.Array, normalizer: TextNormalizer) -> list[bytes]:
    """Return each text as lowercase UTF-8 words surrounded by single spaces."""
    code_points, offsets = normalizer(texts)
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:end].encode() for start, end in zip(offsets, offsets[1:])]


def _build_exemplar(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct texts, shortest first so one long text cannot use up ``max_bytes``."""
    normalizer = TextNormalizer(_is_letter_or_mark)
    normalized = {
        text.lstrip()
        for part in iter_slices(texts)
        for text in _normalize_texts(texts[part], normalizer)
    }
    sorted_texts = sorted(filter(None, normalized), key=lambda text: (len(text), text))
    cutoff = np.searchsorted(np.cumsum([len(text) for text in sorted_texts]), max_bytes)
    return b" " + b"".join(sorted_texts[: max(cutoff, 1)])
