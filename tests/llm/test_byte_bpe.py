from __future__ import annotations

import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm import byte_bpe, queries
from aeromart.llm.tokenizing import ChunkEncoder, get_tokenizer_path
from tests.building import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, read_sample_rows

EDGE_CASE_CHARACTERS = " \n\t\xa0 \x85aZs'tl.,!1é日😀"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_rank_file(
        get_tokenizer_path(queries.BPE_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return ChunkEncoder(vocabulary.tokenizer().to_str())


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        get_tokenizer_path(queries.BPE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    result_df = byte_bpe.decode(
        byte_bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (n, expected_ids(text or ""), text or "", "own") for n, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        result_df, "doc_id", "ids", "decoded_text", "row"
    ) == sort_rows(expected)


def test_offsets_match_tokenizers_library(spark, vocabulary):
    tokenizer = vocabulary.tokenizer()
    encoded_df = byte_bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), vocabulary)
    for text, starts, ends in collect_sorted(encoded_df, "text", "starts", "ends"):
        assert list(zip(starts, ends)) == tokenizer.encode(text or "").offsets


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS) | st.text(), min_size=1, max_size=4))
def test_chunked_encoding_preserves_token_ids(encoder, expected_ids, texts):
    ids, offsets = encoder(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        *map(expected_ids, texts)
    ]


def test_decode_restores_multi_token_characters_and_replaces_invalid_input(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("\U0001d518")
    df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([ids, ids[:1], None, [-1, None, 10**6]]),
    )
    decoded = collect_sorted(
        byte_bpe.decode(df, vocabulary), "n", "decoded_text", "decoded_bytes"
    )
    assert len(ids) > 1 and "\U0001d518".encode().startswith(decoded[1][2])
    assert [text for _, text, _ in decoded] == ["\U0001d518", "�", "", "�" * 3]


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(make_corpus(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_query_digests_match_tiktoken(spark, sample, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        ids_csv = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *[sha256(part.encode()).hexdigest() for part in (ids_csv, text)],
        )

    expected = sort_rows(build_expected_row(*row) for row in read_sample_rows(sample))
    assert collect_sorted(queries.byte_bpe_round_trip(spark, str(sample))) == expected
