"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the folder of input tables. All but the
last preserve their input columns. Null, empty and long texts, duplicate rows and extra columns are
handled as documented by each stage's operator. Empty input produces empty output.

:func:`run` returns the sequence layout. :func:`prepare_corpus`, which also runs when this file is
executed as a script, persists every stage's output and writes the sequences' token ids.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import language, packing, personal_data, queries, simhash, substrings
from aeromart.llm.corpus import wrap_extra_columns, unwrap_rows, to_valid_utf8
from aeromart.llm.scratch import stored, working_tables
from aeromart.llm.stages import StageResult, run_resumably
from aeromart.llm.tokenizing import get_tokenizer_path
from aeromart.runtime import build_session, log

MIN_LANGUAGE_SCORE = 0.05
# An average phrase length of two bytes. Texts that share only an alphabet yield shorter phrases.
GOOD_LANGUAGE_FIT = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Filter out texts that contain no letters or match no known language.

    The model is trained on the ``text`` and ``lang`` of ``examples``, which defaults to ``docs``.
    A text is kept if it fits a language well, even with a tie, or if one language clearly leads.
    Without labels, language filtering is skipped with a warning and any text with a letter is kept.
    """
    examples = docs if examples is None else examples
    model = language.train(examples) if "lang" in examples.columns else None
    if not (model and model.languages):
        log.warning(
            "no text has a language label, so foreign texts are not filtered out"
        )
        return docs.filter(to_valid_utf8().rlike(r"\p{L}"))
    identified = language.identify(wrap_extra_columns(docs), model)
    is_known = (F.col("fit") >= GOOD_LANGUAGE_FIT) | (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unwrap_rows(identified.filter(is_known), text=F.col("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.deduplicate(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result."""
    deduplicated = substrings.remove_duplicate_passages(wrap_extra_columns(docs))
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return _update_char_counts(
        unwrap_rows(deduplicated.filter(should_keep), text=F.col("kept_text"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses, numbers and terms that reveal them) without dropping documents."""
    return _update_char_counts(personal_data.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences, returning one row per document piece."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, saving each as Parquet in the shared checkpoint folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with working_tables() as materialize:
        for name, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)


def prepare_corpus(
    spark: SparkSession,
    folder: str,
    output: str,
    tokenizer_dir: str | None = None,
    language_examples: str | None = None,
) -> list[StageResult]:
    """Write each stage's corpus to ``output``, then the packed pieces and assembled sequences.

    An interrupted run resumes after the last completed stage. ``language_examples`` is the path to
    Parquet training data with ``text`` and ``lang`` columns, for use with an unlabelled corpus.
    """
    filters = {
        name: partial(stage, spark, sf_dir=folder) for name, stage in STAGES[:-1]
    }
    if language_examples:
        examples = spark.read.parquet(language_examples)
        filters["language_id"] = partial(filters["language_id"], examples=examples)
    tokenizer = get_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir)
    stages = [
        *filters.items(),
        (
            "pieces",
            lambda docs: packing.pack_documents(docs, tokenizer, queries.SEPARATOR_ID),
        ),
        ("sequences", packing.assemble),
    ]
    return run_resumably(queries.read_table(spark, folder, "documents"), stages, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the stages are kept; name it again to resume"
    )
    parser.add_argument(
        "--tokenizer-dir", help="the tokenizer files, by default in TOKENIZER_DIR"
    )
    parser.add_argument(
        "--language-examples", help="labelled texts, by default the documents"
    )
    args = parser.parse_args()
    for result in prepare_corpus(build_session(), **vars(args)):
        print(f"{result.name}: {result.rows} rows in {result.path}")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
