"""Small test corpora. All texts, languages, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

SYLLABLES = {
    "north": "ka lo mi nu te va su ri ho pe".split(),
    "south": "bré dão fi gua lle ño zé cio".split(),
    "east": "жа ко ли мы пре сто ув чи".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row key runs result node root mask order label rank salt spans score ids starts term entity
    signatures fingerprint n_words kept_text lang_pred features count shard block position a b
    code error state depths total label_error planes bands anchor_id n_bytes n_tokens over_limit
""".split()


def generate_text(seed: int, num_words: int = 80, language: str = "north") -> str:
    """Generate sentences of synthetic words, mixed with English stop words for ``north``."""
    rng = random.Random(f"{language} {seed}")

    def generate_word() -> str:
        if language == "north" and rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "is"])
        suffix = "." if rng.random() < 0.1 else ""
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4))) + suffix

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 3.14,  isn't it?\n\n  They'll SAY so!  ",
    "naïve İstanbul ΟΔΟΣ é ́ 日本語。 👩‍👩‍👧 \U0001d518",
    "a\xa0 b  c  d\x85 e　  f\x1c g\0h ﻿",
    "<|endoftext|> between <|startoftext|>",
    "1234 5678 !!! ---",
    "z" * 20_000,
    generate_text(0, 60_000),
]
# The edge-case texts, a duplicate row, a duplicate id with different text, and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=900),
    *[(950, generate_text(950))] * 2,
    (950, generate_text(951)),
    (None, generate_text(950)),
    (None, None),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text[, lang]) rows, adding columns to test name collisions."""
    documents_df = make_df(
        spark, "doc_id long, text string, lang string", rows
    ).coalesce(3)
    return documents_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, f"doc_id long, {label_col} int", rows)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build embeddings from (id, vector[, label]) rows, adding columns to test name collisions."""
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>, label int", rows
    ).coalesce(3)
    return vectors_df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name != "label"}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(
    data_dir: Path, table: str = "documents", *columns: str
) -> list[tuple]:
    selected = pq.read_table(data_dir / f"{table}.parquet").select(
        columns or ["doc_id", "text"]
    )
    return list(zip(*[column.to_pylist() for column in selected.columns]))


def query_duckdb(data_dir: Path, table: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sort_rows(connection.sql(statement).fetchall())
