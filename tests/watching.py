"""Test helpers for inspecting Spark jobs, shuffle metrics and file access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from aeromart.runtime import get_checkpoint_root
from aeromart.sinks.table import Table

_JOB_GROUP_KEY = "spark.jobGroup.id"


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the maximum stage task count of each job in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty(_JOB_GROUP_KEY, job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        task_counts.append(max((stage.numTasks for stage in stages), default=0))


def track_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list populated on exit with the shuffle write row count of each stage in the block."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle writes like :func:`track_shuffle_rows`, but in compressed bytes."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty(_JOB_GROUP_KEY, job_group)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metric_values.append(getattr(status_store.lastStageAttempt(stage_id), metric)())


def list_scratch_dirs(spark: SparkSession) -> set[str]:
    return {
        entry.name
        for entry in Path(get_checkpoint_root(spark).removeprefix("file:")).iterdir()
    }


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


@contextmanager
def unreadable(files: set[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job reading them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
