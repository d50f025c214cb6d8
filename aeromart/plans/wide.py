"""Simple loader that writes air-quality responses to a single wide hourly table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators import wide
from aeromart.plans.bootstrap import bootstrap
from aeromart.runtime import materialize, materialized, utc_now
from aeromart.sinks.findings import report_findings
from aeromart.sinks.staging import upsert_staged
from aeromart.sinks.warehouse import Warehouse

REPLACE, UPDATE = "replace", "update"


def load_wide(
    warehouse: Warehouse,
    payloads: DataFrame,
    stations: DataFrame,
    mode: str,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Load the valid responses and return the rejected ones with their first error.

    ``replace`` drops all existing rows, regardless of station or date. ``update`` upserts: it
    overwrites all nine measures of a matching hour, including nulls, and leaves other rows unchanged.
    """
    if mode not in (REPLACE, UPDATE):
        raise ValueError(
            f"the load mode must be {REPLACE!r} or {UPDATE!r}, not {mode!r}"
        )
    bootstrap(warehouse)
    flagged_df = wide.with_payload_flags(wide.validate_known_indicators(payloads))
    with materialized(flagged_df, "elements") as elements:
        rejected_df = materialize(wide.refusals(elements), "refusals")
        report_findings(rejected_df, "responses were refused")
        wide_df = wide.build_wide_rows(wide.repair_staggered(elements, stations))
        wide_df = wide_df.withColumn("loaded_at", F.lit(now or utc_now()))
        if mode == REPLACE:
            warehouse.wide_hours.replace(wide_df)
        else:
            upsert_staged(warehouse.wide_hours, wide_df)
    return rejected_df
