from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm import language, queries, suffix_automaton
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus,
    generate_text,
    read_sample_rows,
)


def _count_phrases(exemplar: bytes, text: bytes) -> tuple[int, int]:
    """Count multi-byte phrases and single-byte literals using a naive longest-match search."""
    lengths, start = [], 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        lengths.append(end - start)
        start = end
    return len(lengths) - lengths.count(1), lengths.count(1)


def _normalize_text(text: str) -> bytes:
    return "".join(
        f"{word} " for word in regex.findall(r"[\pL\pM]+", text.lower())
    ).encode()


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with a roughly 20:1 class imbalance and some empty or unlabelled rows."""
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    rows += [(n, generate_text(n), "north") for n in range(100)] + [
        (1, "", "blank"),
        (2, None, "none"),
    ]
    return language.train(make_corpus(spark, rows + EDGE_CASE_ROWS))


@settings(max_examples=100, deadline=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.data(),
)
def test_automaton_matches_naive_longest_match_search(exemplar, fragments, data):
    exemplar = exemplar.encode() * data.draw(st.sampled_from([1, 30]))
    texts = [
        fragment.encode() * data.draw(st.sampled_from([1, 150]))
        for fragment in fragments
    ]
    texts += [exemplar * 5, b"a" * 5_000]
    matcher = suffix_automaton.Matcher(suffix_automaton.build_automaton(exemplar))
    [counts] = language.count_phrases([matcher], texts)
    assert list(zip(*counts)) == [_count_phrases(exemplar, text) for text in texts]


def test_language_id_query_matches_brute_force_without_label_leakage(spark, tmp_path):
    languages = sorted(SYLLABLES)
    rows = [
        (n, generate_text(n, 40 * n, languages[n % 3]), languages[n % 3])
        for n in range(1, 22)
    ]
    is_held_out = {n: zlib.crc32(b"%d" % n) % 4 == 2 for n, *_ in rows}
    input_rows = [
        (n, text, "wrong" if is_held_out[n] else lang) for n, text, lang in rows
    ]
    make_corpus(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(queries.language_id(spark, str(tmp_path)))

    training_texts = [
        [_normalize_text(text) for _, text, lang in input_rows if lang == name]
        for name in languages
    ]
    exemplars = [b" " + b"".join(sorted(texts, key=len)) for texts in training_texts]
    phrase_bits = [math.log2(len(exemplar) + 1) + 8 for exemplar in exemplars]
    for (n, text, _), result in zip(rows, actual, strict=True):
        parses = [
            _count_phrases(exemplar, b" " + _normalize_text(text))
            for exemplar in exemplars
        ]
        costs = [
            bits * phrases + max(phrase_bits) * literals
            for bits, (phrases, literals) in zip(phrase_bits, parses)
        ]
        (best_cost, best_lang), (second_cost, _), _ = sorted(zip(costs, languages))
        assert result == (
            n,
            is_held_out[n],
            best_lang,
            pytest.approx(1 - best_cost / second_cost),
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(n, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(200, 220)
    ]
    predictions = collect_sorted(
        language.identify(make_corpus(spark, rows), model), "lang", "lang_pred", "score"
    )
    assert model.languages == ("east", "north", "south")
    assert all(
        expected == predicted and 0.3 < score <= 1
        for expected, predicted, score in predictions
    )


def test_prediction_uses_full_text_and_unknown_language_scores_low(spark, model):
    rows = [
        (1, f"{generate_text(1, 3_000)} {generate_text(1, 20_000, 'south')}"),
        (2, "ελληνικά κείμενα " * 9),
    ]
    predictions_df = language.identify(make_corpus(spark, rows), model)
    mixed, unknown = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert mixed[1] == "south" and unknown[2] < 0.05


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted(
        language.identify(make_corpus(spark, EDGE_CASE_ROWS), model),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, predicted, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predicted in model.languages
            if has_letter
            else (predicted, score) == ("und", 0)
        )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = make_corpus(spark, [(1, "same", "y"), (2, "same", "x")])
    test_df = make_corpus(spark, [(1, "same")])
    for train_df, expected in ((tied_df, "x"), (tied_df.limit(0), "und")):
        trained_model = language.train(train_df)
        assert collect_sorted(
            language.identify(test_df, trained_model), "lang_pred", "score"
        ) == [(expected, 0)]
        assert language.identify(test_df.limit(0), trained_model).isEmpty()


def test_language_id_query_is_accurate_on_held_out_documents(spark, sample):
    expected = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    predictions = collect_sorted(
        queries.language_id(spark, str(sample)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        np.mean([expected[doc_id] == predicted for doc_id, predicted in predictions])
        > 0.98
    )
