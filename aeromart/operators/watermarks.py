"""Load watermarks: the last complete day loaded, per job and source.

Keys are ``{job}:{source_key}``, or just the job name for a global watermark. These watermarks only
track progress. They never drop data and are unrelated to Structured Streaming watermarks.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOB_NAME = "incremental"
LEGACY_JOB_NAME = "legacy_incremental"
BOOTSTRAP_DATE = date(2020, 1, 1)
MAX_DAYS_PER_RUN = 31


def watermark_key(job: str = JOB_NAME) -> Column:
    return F.concat(F.lit(f"{job}:"), "source_key").alias("watermark_key")


def with_watermark(
    sources: DataFrame,
    watermarks: DataFrame,
    *,
    job: str = JOB_NAME,
    name: str = "watermark_date",
) -> DataFrame:
    """Add the per-source watermark for ``job`` as the column ``name``."""
    dates = watermarks.select("watermark_key", F.col("watermark_date").alias(name))
    keyed_sources = sources.withColumn("watermark_key", watermark_key(job))
    return keyed_sources.join(dates, "watermark_key", "left").drop("watermark_key")


def with_effective_watermark(sources: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each source's ``watermark_date``, falling back to the legacy job's watermark."""
    joined = with_watermark(
        with_watermark(sources, watermarks),
        watermarks,
        job=LEGACY_JOB_NAME,
        name="former_date",
    )
    effective_date = F.coalesce("watermark_date", "former_date")
    return joined.withColumn("watermark_date", effective_date).drop("former_date")


def plan_increment(
    sources: DataFrame,
    watermarks: DataFrame,
    today: date,
    *,
    bootstrap_date: date = BOOTSTRAP_DATE,
    max_days: int = MAX_DAYS_PER_RUN,
) -> DataFrame:
    """Add each source's next date range, the reason for its start date, and its target watermark.

    Today's data is incomplete, so it is reloaded on every run and the target is capped at yesterday.
    """
    if max_days < 1:
        raise ValueError("a run must be allowed at least 1 day")
    key = F.col("watermark_key")
    global_watermark = watermarks.filter(key.isin(JOB_NAME, LEGACY_JOB_NAME)).agg(
        F.max_by("watermark_date", key == JOB_NAME)
    )
    source_date = F.col("watermark_date")
    global_date = F.col("shared_date")
    resume_date = F.coalesce(
        F.date_add(F.greatest(source_date, global_date), 1), F.lit(bootstrap_date)
    )
    is_clamped = source_date.isNotNull() & (resume_date > today)
    reason = (
        F.when(source_date.isNull() & global_date.isNull(), "bootstrap_start")
        .when(source_date.isNull(), "legacy_global_watermark")
        .when(global_date > source_date, "stored_watermark_promoted_from_legacy")
        .otherwise("stored_watermark")
    )
    from_date = F.when(is_clamped, today).otherwise(resume_date)
    to_date = F.least(F.date_add(from_date, max_days - 1), F.lit(today))
    has_work = from_date <= today
    return (
        with_effective_watermark(sources, watermarks)
        .withColumn("shared_date", global_watermark.scalar())
        .withColumns(
            {
                "reason": F.concat_ws("_", reason, F.when(is_clamped, "clamped_today")),
                "from_date": from_date,
                "to_date": to_date,
                "target_date": F.when(
                    has_work, F.least(to_date, F.lit(today - timedelta(1)))
                ),
                "has_work": has_work,
            }
        )
        .drop("shared_date")
    )


def build_watermark_updates(
    sources: DataFrame, watermarks: DataFrame, now: datetime, *, forward_only: bool
) -> DataFrame:
    """Build rows that set each watermark to ``target_date``; ``forward_only`` prevents rewinds."""
    target = F.col("target_date")
    if forward_only:
        sources = with_watermark(sources, watermarks, name="stored_date")
        target = F.greatest(target, "stored_date")
    return sources.select(
        watermark_key(), target.alias("watermark_date"), F.lit(now).alias("updated_at")
    )
