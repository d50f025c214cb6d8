from __future__ import annotations

import random
import re

import pytest
import regex
from pyspark.sql import functions as F

from aeromart.llm import spot_signatures
from aeromart.llm.spot_signatures import STOP_WORDS, SENTENCE_ENDS
from tests.building import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    generate_text,
)
from tests.llm.graphs import connected_component_ids


def _reference_signatures(text, length=4, distance=1):
    tokens = regex.findall(
        rf"[\p{{L}}\p{{M}}\p{{N}}]+|[{SENTENCE_ENDS}]", f".{text or ''}".lower()
    )
    anchors = STOP_WORDS | set(SENTENCE_ENDS)
    content_positions = [
        pos for pos, token in enumerate(tokens) if token not in anchors
    ]
    signatures = {
        (
            tokens[pos - 1],
            *[
                tokens[j]
                for j in content_positions[i : i + length * distance : distance]
            ],
        )
        for i, pos in enumerate(content_positions)
        if tokens[pos - 1] in anchors
    }
    return signatures if len(signatures) > 1 else signatures | {text or ""}


def _jaccard(left, right):
    return len(left & right) / len(left | right)


def _make_edited_text(seed, edits):
    rng = random.Random(f"{seed} {edits}")
    words = generate_text(seed, 200).split()
    for _ in range(edits):
        words[rng.randrange(200)] = f"edit{rng.randrange(99)}"
    return " ".join(words[: 200 - edits])


@pytest.mark.parametrize(
    ("length", "distance", "threshold"), [(4, 1, 0), (4, 1, 0.8), (2, 2, 0.5)]
)
def test_signature_jaccard_similarity_matches_reference(
    spark, length, distance, threshold
):
    pairs = [
        (generate_text(1, 200), _make_edited_text(1, edits))
        for edits in range(0, 60, 2)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("the " * 50_000, "the"),
    ]
    signature_cols = [
        spot_signatures.signatures(F.col(c), STOP_WORDS, length, distance) for c in "ab"
    ]
    pairs_df = make_df(spark, "a string, b string", pairs).withColumns(
        dict(zip(("left", "right"), signature_cols))
    )
    similarity = spot_signatures.thresholded_jaccard(
        F.col("left"), F.col("right"), threshold
    )
    for a, b, size, actual in collect_sorted(
        pairs_df, "a", "b", F.size("left"), similarity
    ):
        expected = _jaccard(
            _reference_signatures(a, length, distance),
            _reference_signatures(b, length, distance),
        )
        assert size == len(_reference_signatures(a, length, distance))
        assert actual == (expected if expected >= threshold else 0)


def test_signatures_are_robust_to_navigation_boilerplate(spark):
    menu = " | ".join(f"Link{n}" for n in range(200))
    rows = [
        (1, generate_text(1, 200)),
        (2, f"{menu}\n{generate_text(1, 200).upper()}\n{menu}"),
    ]
    fingerprints_df = spot_signatures.with_fingerprints(make_corpus(spark, rows))
    assert (
        _jaccard(
            *[
                set(signatures)
                for signatures, in collect_sorted(fingerprints_df, "signatures")
            ]
        )
        > 0.85
    )


def test_equal_texts_have_equal_fingerprints_without_python_udf_or_shuffle(
    spark, capsys
):
    fingerprints_df = spot_signatures.with_fingerprints(
        make_corpus(spark, EDGE_CASE_ROWS)
    )
    actual = {
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted(fingerprints_df, "text", "fingerprint")
    }
    assert (
        len(actual)
        == len({text for text, _ in actual})
        == len({fingerprint for _, fingerprint in actual})
    )
    fingerprints_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert spot_signatures.with_fingerprints(make_corpus(spark, [])).isEmpty()


def test_duplicate_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "_SLICE_SETS", 4)
    rows = list(
        enumerate(
            _make_edited_text(seed, edits) for seed in range(4) for edits in range(12)
        )
    )
    rows += [
        (100 + n, generate_text(7, 100 + 12 * n)) for n in range(15)
    ] + EDGE_CASE_ROWS
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [_reference_signatures(text) for _, text in rows]
    expected = connected_component_ids(
        ids, signature_sets, lambda a, b: _jaccard(a, b) >= 0.8
    )
    assert 15 < len(set(expected)) < len(rows) - 15
    groups_df = spot_signatures.find_duplicate_groups(make_corpus(spark, rows))
    assert collect_sorted(groups_df) == sort_rows(zip(ids, expected))


def _make_sentences(prefix, numbers):
    return "".join(f"{prefix}x{n} b c d. " for n in numbers)


def _make_template_page(n):
    return _make_sentences("page", range(80)) + _make_sentences(
        f"own{n}", range(6 + n % 14)
    )


def _make_abridged_copy(n):
    """Sample 66 of 80 sentences; copies are near-duplicates only if they omit mostly the same ones."""
    return _make_sentences("page", sorted(random.Random(n).sample(range(80), 66)))


@pytest.mark.parametrize(
    ("page", "per_page"), [(_make_template_page, 3), (_make_abridged_copy, 12)]
)
def test_pages_just_below_similarity_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch, page, per_page
):
    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    pair_counts = []
    verify_pairs = spot_signatures._verified
    monkeypatch.setattr(spot_signatures, "_verified", record_pair_count)
    rows = [(n, page(n)) for n in range(300)]
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [_reference_signatures(text) for _, text in rows]
    expected = connected_component_ids(
        ids, signature_sets, lambda a, b: _jaccard(a, b) >= 0.8
    )
    groups_df = spot_signatures.find_duplicate_groups(make_corpus(spark, rows))
    assert (
        collect_sorted(groups_df) == sort_rows(zip(ids, expected))
        and 50 < len(set(expected)) < 250
    )
    assert sum(pair_counts) < per_page * len(rows)


def test_empty_corpus_returns_no_duplicate_groups(spark):
    assert spot_signatures.find_duplicate_groups(make_corpus(spark, [])).isEmpty()
