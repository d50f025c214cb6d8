from __future__ import annotations

import random
from functools import partial
from hashlib import sha256

import duckdb
import pytest

from aeromart.llm import queries, substrings
from aeromart.llm.sql import SUBSTRING_DEDUP_SQL
from aeromart.operators.skew import heaviest
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    read_sample_rows,
)


def _split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def _brute_force_dedup(rows, length):
    """Yield each row's ID, word count, removed word count and remaining words."""

    def enumerate_ngrams(words):
        return enumerate(zip(*[words[i:] for i in range(length)]))

    first_doc_by_ngram = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for _, ngram in enumerate_ngrams(_split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = _split_words(text), set()
        for start, ngram in enumerate_ngrams(words) if doc_id is not None else ():
            if first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + length))
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def _assert_matches_brute_force(spark, rows, length, first_level):
    result = substrings.remove_duplicate_passages(
        make_corpus(spark, rows), length, first_level
    )
    actual = collect_sorted(
        result.filter("runs = 'own'"), "doc_id", "n_words", "n_removed", "kept_text"
    )
    actual = sort_rows((*counts, _split_words(text)) for *counts, text in actual)
    assert actual == sort_rows(_brute_force_dedup(rows, length))


def test_dedup_matches_brute_force_on_known_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(0, 60_000)
    rows = [
        (5, f"{generate_text(2)} {passage}"),
        (3, f"{passage}\n{generate_text(3)}"),
        (7, passage.replace(" ", "\t ")),
        (8, f"{generate_text(4)} {generate_text(1, 49)} {generate_text(5)}"),
        (9, f"{generate_text(6)} {generate_text(6)}"),
        (10, "same " * 200),
        (11, "other " + "same " * 50),
        (990, long_text),
        (991, long_text[100_000:]),
        (-1, generate_text(951)),
    ]
    _assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 50, 13)


@pytest.mark.parametrize(("length", "first_level"), [(8, 2), (3, 13)])
def test_dedup_matches_brute_force_on_repetitive_random_texts(
    spark, monkeypatch, length, first_level
):
    monkeypatch.setattr(substrings, "heaviest", partial(heaviest, most=5))
    rng = random.Random(length)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    rows = [(rng.randrange(60), rng.choice(texts)) for _ in range(120)]
    _assert_matches_brute_force(spark, rows, length, first_level)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b c \ty\na b c\n"), (3, None)]
    result = substrings.remove_duplicate_passages(make_corpus(spark, rows), 3)
    ranges = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    expected = [(1, "a b c", []), (2, " x\n\ny\n", ranges), (3, None, [])]
    assert collect_sorted(result, "doc_id", "kept_text", "removed") == expected


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    def record_length(candidates, length, *args):
        lengths.append(length)
        return filter_candidates(candidates, length, *args)

    lengths = []
    filter_candidates = substrings._survivors
    monkeypatch.setattr(substrings, "_survivors", record_length)
    assert substrings.remove_duplicate_passages(make_corpus(spark, [])).isEmpty()
    assert lengths == [13] and substrings.get_doubling_lengths(50) == [
        1,
        2,
        4,
        7,
        13,
        25,
        50,
    ]


def test_report_matches_brute_force_and_reference_sql(spark, sample):
    expected = [
        (*counts, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in _brute_force_dedup(read_sample_rows(sample), 50)
    ]
    assert collect_sorted(queries.substring_dedup(spark, str(sample))) == sort_rows(
        expected
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert sort_rows(connection.sql(SUBSTRING_DEDUP_SQL).fetchall()) == sort_rows(
            expected
        )
