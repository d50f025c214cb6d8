"""The email address in these tests is synthetic."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aeromart.llm import queries
from aeromart.llm.tokenizing import get_tokenizer_path
from tests.building import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

CLEAN_DOCS = [
    (n, generate_text(n, 120, name), name)
    for n, name in enumerate(["north", "south"] * 15, start=10)
]
DIRTY_DOCS = [
    (100, CLEAN_DOCS[0][1].replace(" ", "\n"), "north"),
    (101, f"{generate_text(101)} {generate_text(12, 60)}", None),
    (102, generate_text(14, 60), "north"),
    (103, f"the a@mail.example {'of the and is ' * 10}Quillon", "north"),
]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    docs = make_corpus(spark, CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text")
    )
    input_dtypes, texts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        texts_by_stage[name] = dict(collect_sorted(docs, "doc_id", "text"))
        assert docs.dtypes == input_dtypes and all(
            texts_by_stage[name][n] == text for n, text, _ in CLEAN_DOCS
        )
        columns_intact = "n_chars = length(text) AND concat(row, score, spans, n_words) = repeat('own', 4)"
        assert docs.filter(columns_intact).count() == docs.count()

    assert not {900, 901, 902, 908} & texts_by_stage["language_id"].keys()
    assert (
        100
        in texts_by_stage["language_id"].keys()
        - texts_by_stage["simhash_near_dedup"].keys()
    )
    assert (
        102
        in texts_by_stage["simhash_near_dedup"].keys()
        - texts_by_stage["substring_dedup"].keys()
    )
    assert texts_by_stage["substring_dedup"][101] == f"{generate_text(101)} "
    assert texts_by_stage["pii"][103] == f"the [EMAIL] {'of the and is ' * 10}[TERM]"
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted(packed.filter("start = 0"), "doc_id") == collect_sorted(
        docs, "doc_id"
    )


@pytest.mark.parametrize(
    "stray", [[], [(5, "ciao", "it")]], ids=["alone", "with a stray label"]
)
def test_language_filter_keeps_ambiguous_text_and_drops_unknown_languages(
    spark, tmp_path, stray
):
    ambiguous_text = generate_text(1, 12, "east")
    rows = [
        *CLEAN_DOCS,
        (1, ambiguous_text, "north"),
        (2, ambiguous_text, "south"),
        *stray,
    ]
    # Synthetic texts: an unknown script, and known letters in an order that matches no language.
    unknown_rows = [(3, "ελληνικά κείμενα " * 9, None), (4, "gkzmdpvc" * 20, None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, rows + unknown_rows), str(tmp_path)
    )
    assert collect_sorted(filtered_df, "doc_id", "text", "lang") == sorted(rows)


def test_unlabelled_corpus_uses_given_examples_or_skips_language_filtering(
    spark, tmp_path, caplog
):
    unlabelled = make_corpus(
        spark, [(1, generate_text(1)), (2, "ελληνικά κείμενα"), (3, "1234"), (4, None)]
    )
    filter_languages = partial(
        corpus_pipeline.keep_known_languages, spark, sf_dir=str(tmp_path)
    )
    assert collect_sorted(
        filter_languages(
            unlabelled.drop("lang"), examples=make_corpus(spark, CLEAN_DOCS)
        ),
        "doc_id",
    ) == [(1,)]
    assert "not filtered" not in caplog.text
    for docs in (unlabelled, unlabelled.drop("lang")):
        assert collect_sorted(filter_languages(docs), "doc_id") == [(1,), (2,)]
    assert caplog.text.count("foreign texts are not filtered out") == 2


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS], ids=["empty", "clean"])
def test_run_packs_every_clean_document(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    completeness_df = packed.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert collect_sorted(completeness_df) == [(doc_id, True) for doc_id, *_ in rows]


def test_prepared_sequences_contain_cleaned_corpus_tokens(spark, tmp_path):
    make_corpus(spark, CLEAN_DOCS + DIRTY_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = corpus_pipeline.prepare_corpus(
        spark, str(tmp_path), str(tmp_path / "prepared")
    )
    assert [result.rows for result in results[:4]] == [34, 33, 32, 32]

    cleaned, segments, sequences = [
        spark.read.parquet(result.path) for result in results[3:]
    ]
    token_ids = {
        n: np.frombuffer(data, "<u4")
        for n, data in collect_sorted(sequences, "sequence_id", "ids")
    }
    layout = collect_sorted(
        segments, "doc_id", "start", "sequence_id", "offset", "length"
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text in collect_sorted(cleaned, "doc_id", "text"):
        parts = [
            token_ids[n][offset : offset + length]
            for source_id, _, n, offset, length in layout
            if source_id == doc_id
        ]
        expected = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.SEPARATOR_ID,
        ]
        assert np.concatenate(parts).tolist() == expected
    assert (
        corpus_pipeline.prepare_corpus(spark, str(tmp_path), str(tmp_path / "prepared"))
        == results
    )
