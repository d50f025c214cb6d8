"""Load errors and warnings, one row each, in the ``LOAD_FINDINGS`` schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.keys import source_key
from aeromart.functions.text import message
from aeromart.operators.checks import union_all
from aeromart.operators.runs import compute_window_coverage
from aeromart.schemas import LOAD_FINDINGS, RUN_KEY

_FINDING_FIELDS = [field for field in LOAD_FINDINGS if field.name != "created_at"]


def get_source_findings(ranges: DataFrame) -> DataFrame:
    """Report sources missing from the catalog, and each in-range blocked date of the others."""
    unknown_sources = ranges.filter("error IS NOT NULL")
    blocked = ranges.filter("error IS NULL").withColumn(
        "day", F.explode("blocked_dates")
    )
    skipped = blocked.filter("day BETWEEN from_date AND to_date")
    day = F.col("day")
    missing_message = message("station %s is not in the catalog", "station_id")
    blocked_message = message("%s is blocked and was skipped", day)
    return _findings(unknown_sources, F.col("error"), missing_message).unionByName(
        _findings(
            skipped,
            F.lit("blocked_date"),
            blocked_message,
            from_date="day",
            to_date="day",
        )
    )


def get_run_findings(
    errors: DataFrame, payload_counts: DataFrame, failed_runs: DataFrame
) -> DataFrame:
    """Report every error, plus out-of-range rows and uncovered windows for successful runs."""
    payload_columns = {"batch_id": "batch_id", "payload_id": "payload_id"}
    out_of_range = payload_counts.filter("trimmed_out_of_window > 0").join(
        failed_runs, RUN_KEY, "left_anti"
    )
    return union_all(
        [
            _findings(
                errors,
                F.col("error"),
                F.col("message"),
                position="position",
                **payload_columns,
            ),
            _findings(
                out_of_range,
                F.lit("outside_fetch_range"),
                message(
                    "%s row(s) lay outside the fetched range", "trimmed_out_of_window"
                ),
                from_date="fetch_start",
                to_date="fetch_end",
                row_count="trimmed_out_of_window",
                **payload_columns,
            ),
            _findings(
                compute_window_coverage(payload_counts).filter("verdict != 'covered'"),
                F.col("verdict"),
                message("%s..%s is %s", "window_start", "window_end", "verdict"),
                batch_id="batch_id",
                from_date="window_start",
                to_date="window_end",
            ),
        ]
    )


def _findings(rows: DataFrame, kind: Column, text: Column, **sources: str) -> DataFrame:
    columns = {"source_key": source_key(), "kind": kind, "message": text}
    columns |= {name: F.col(source) for name, source in sources.items()}
    return rows.select(
        *[
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in _FINDING_FIELDS
        ]
    )
