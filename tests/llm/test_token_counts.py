from __future__ import annotations

import random
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeromart.llm import queries, token_counts
from aeromart.llm.batches import to_utf8_buffers
from aeromart.llm.pre_tokens import PreTokenizer
from aeromart.llm.rank_merging import MergeTable, count_bpe_tokens
from aeromart.llm.token_counts import CountingRules
from aeromart.llm.tokenizing import get_tokenizer_path
from tests.building import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, read_sample_rows

FRAGMENTS = [
    *"'''   \n\t\xa0　strevmldA1٣é́日😀!-<|>\0",
    "<|endoftext|>",
    "'re",
    "'ll",
    "aaa",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(queries.COUNTING_TOKENIZER)))


@pytest.fixture(scope="module")
def rules():
    return CountingRules.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))


def _expected_token_counts(tokenizer, rows, limit=1024):
    texts = [text or "" for _, text in rows]
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    return sort_rows(
        (r[0], len(t.encode()), n, n > limit) for r, t, n in zip(rows, texts, counts)
    )


def _naive_bpe_token_count(word, merges):
    symbols = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return len(symbols)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", max_size=30), max_size=8), st.integers(0, 25), st.randoms()
)
def test_batched_bpe_counts_match_naive_bpe(words, attempts, rng):
    tokens, merges = [b"a", b"b", b"c"], []
    for _ in range(attempts):
        if b"".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            tokens.append(b"".join(pair))
            merges.append(pair)
    actual = count_bpe_tokens(
        *to_utf8_buffers(pa.array(words, pa.string())), MergeTable.of(merges)
    )
    assert actual.tolist() == [
        _naive_bpe_token_count(word.encode(), merges) for word in words
    ]


def test_pre_token_boundaries_match_reference_tokenizer(library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 211)]
    texts += [f"a{c}1{c}{c}. {c}'s  {c}" for c in map(chr, code_points)]
    pre_tokens = [
        token
        for text in texts
        for token, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert np.diff(PreTokenizer()(*to_utf8_buffers(pa.array(texts)))).tolist() == list(
        map(len, pre_tokens)
    )


def test_counts_match_reference_tokenizer_on_edge_case_random_and_long_words(
    spark, library, rules
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(800)]
    alphabets = (
        "ACGT",
        string.ascii_lowercase,
        string.digits,
        "=-",
        " \n",
        "日本語の文",
    )
    texts += ["".join(rng.choices(alphabet, k=300_000)) for alphabet in alphabets]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    counts_df = token_counts.count(make_corpus(spark, rows), rules, limit=9).filter(
        "row = 'own'"
    )
    actual = collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert actual == _expected_token_counts(library, rows, 9)


def test_special_tokens_count_as_plain_text_unless_configured(spark, rules):
    documents = make_corpus(spark, [(1, "<|endoftext|>")])
    assert collect_sorted(token_counts.count(documents, rules), "n_tokens") == [(1,)]
    assert collect_sorted(
        token_counts.count(documents, CountingRules(rules.merges)), "n_tokens"
    ) == [(7,)]


def test_handles_empty_corpus_and_empty_documents(spark, rules):
    assert token_counts.count(make_corpus(spark, []), rules).isEmpty()
    counts_df = token_counts.count(make_corpus(spark, [(1, None), (2, "")]), rules)
    assert collect_sorted(counts_df, "n_bytes", "n_tokens") == [(0, 0)] * 2


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        CountingRules.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="out of training order"):
        MergeTable.of([(b"ab", b"c"), (b"a", b"b")])


def test_report_matches_reference_tokenizer_without_shuffle(
    spark, sample, library, capsys
):
    report = queries.document_token_counts(spark, str(sample))
    assert collect_sorted(report) == _expected_token_counts(
        library, read_sample_rows(sample)
    )
    report.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
