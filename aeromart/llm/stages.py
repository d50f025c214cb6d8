"""A pipeline of checkpointed corpus stages that can resume after an interruption.

Each stage writes plain Parquet to a new folder. A small manifest, ``<stage>.json``, points to that
folder and is published last, so partial output from an interrupted write is never read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.files import Folder, OwnedFolder
from aeromart.llm.scratch import append
from aeromart.runtime import compute_content_hash, log

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """A stage's output path, row count and input identifier."""

    name: str
    path: str
    rows: int
    made_from: str


def run_resumably(
    documents: DataFrame, stages: Sequence[Stage], output: str
) -> list[StageResult]:
    """Run each stage on the previous result, skipping those already checkpointed in ``output``.

    Existing output is never overwritten. Raises ``ValueError`` if a checkpoint was built from
    different documents or a different upstream stage. Stages are identified by name only, so use a
    new folder after changing a stage's logic. Empty input produces empty results.
    """
    spark, results = documents.sparkSession, []
    manifests = Folder(spark, output)
    # Cast each row to a string because map columns cannot be hashed.
    input_id = compute_content_hash(
        documents.select(F.struct("*").cast("string").alias("row"))
    )
    for name, stage in stages:
        manifest_name = f"{name}.json"
        if not manifests.has(manifest_name):
            new_result = _write(stage(documents), output, name, input_id)
            manifests.publish(manifest_name, json.dumps(asdict(new_result)))
        result = StageResult(**json.loads(manifests.read_text(manifest_name)))
        if result.made_from != input_id:
            raise ValueError(
                f"{name} in {output} was made from other input; take a new folder"
            )
        log.info("%s: %d rows in %s", name, result.rows, result.path)
        documents = spark.read.parquet(result.path)
        input_id = result.path
        results.append(result)
    return results


def _write(rows: DataFrame, output: str, name: str, input_id: str) -> StageResult:
    folder = OwnedFolder(rows.sparkSession, output, name)
    try:
        append(rows, folder.path)
    except Exception:
        folder.delete()
        raise
    row_count = rows.sparkSession.read.parquet(folder.path).count()
    return StageResult(name, folder.path, row_count, input_id)
