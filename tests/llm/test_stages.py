from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeromart.llm.stages import run_resumably
from tests.building import collect_sorted
from tests.llm.corpora import make_corpus

ROWS = [(1, "one"), (1, "one"), (2, None), (None, "four")]
DROP_NULL_TEXT_STAGE = ("with_text", lambda docs: docs.filter("text IS NOT NULL"))
UPPERCASE_STAGE = ("upper", lambda docs: docs.withColumn("text", F.upper("text")))


def test_failed_pipeline_resumes_without_rerunning_completed_stages(spark, tmp_path):
    documents = make_corpus(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("a"), "text")
    )
    failing_stage = (
        "upper",
        lambda docs: docs.withColumn("text", F.col("text").cast("int")),
    )
    with pytest.raises(PySparkException):
        run_resumably(documents, [DROP_NULL_TEXT_STAGE, failing_stage], str(tmp_path))
    assert not list(tmp_path.glob("upper*"))

    completed_stage = (
        "with_text",
        lambda docs: pytest.fail("a finished stage ran again"),
    )
    results = run_resumably(
        documents.repartition(2), [completed_stage, UPPERCASE_STAGE], str(tmp_path)
    )
    assert [(result.name, result.rows) for result in results] == [
        ("with_text", 3),
        ("upper", 3),
    ]
    assert collect_sorted(spark.read.parquet(results[-1].path), "text") == [
        ("FOUR",),
        ("ONE",),
        ("ONE",),
    ]


def test_outputs_from_different_input_are_not_reused_or_overwritten(spark, tmp_path):
    empty_df = make_corpus(spark, [])
    output_dir = str(tmp_path)
    results = run_resumably(
        empty_df, [DROP_NULL_TEXT_STAGE, UPPERCASE_STAGE], output_dir
    )
    assert [result.rows for result in results] == [0, 0]
    for documents, stages in [
        (make_corpus(spark, ROWS), [DROP_NULL_TEXT_STAGE]),
        (empty_df, [UPPERCASE_STAGE]),
    ]:
        with pytest.raises(ValueError, match="other input"):
            run_resumably(documents, stages, output_dir)
    assert (
        run_resumably(empty_df, [DROP_NULL_TEXT_STAGE, UPPERCASE_STAGE], output_dir)
        == results
    )
