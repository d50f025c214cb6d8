"""Build, refresh, publish and validate the star schema.

Facts and checks are computed per source and day, so a refresh reads and rewrites only the
partitions whose measurements have changed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators import dimensions, facts, slots, star_checks, views
from aeromart.operators.checks import UNIQUE, CheckReport, run_checks
from aeromart.operators.star_checks import (
    ALL_CHECKS,
    KEY_CHECKS,
    ROW_COUNT_KIND,
    SCAN_SOURCE_BY_MODEL,
    CHECK_COUNT_KEY,
)
from aeromart.plans import derived
from aeromart.plans.namespaces import Namespaces, publish_namespaces
from aeromart.runtime import run_concurrently, create_literal_df, log
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT
from aeromart.sinks.table import Partitions, Step, Table
from aeromart.sinks.warehouse import STAR_DIMENSIONS, Warehouse
from aeromart.sources.seeds import Seeds

_VIEWS_WITH_STATIONS = """
    air_quality_hourly pollen_daily measurements_long measurements_long_alias
""".split()


def build_marts(
    warehouse: Warehouse, seeds: Seeds, names: Namespaces | None = None
) -> CheckReport:
    """Rebuild all seven tables, publish the views and run the checks without dropping any rows.

    Models are published in the namespaces ``names`` if given, otherwise as temp views.
    """
    refresh_marts(warehouse, seeds, rebuild=True)
    models, report = run_concurrently(
        warehouse.spark,
        partial(star_models, warehouse),
        partial(check_marts, warehouse, True),
    )
    if names:
        publish_namespaces(warehouse, names)
    else:
        publish(models)
    if any(
        (check.model, check.kind) == ("dim_station", UNIQUE) for check in report.failed
    ):
        # Duplicate stations cause join fan-out in these views, so recount their rows.
        report.row_counts.update(
            {view: models[view].count() for view in _VIEWS_WITH_STATIONS}
        )
    return report


def refresh_marts(
    warehouse: Warehouse, seeds: Seeds | None = None, *, rebuild: bool = False
) -> None:
    """Refresh the stored tables to match a full rebuild, and load ``seeds`` if given."""
    star = warehouse.star
    inventory = warehouse.inventory
    measurements = warehouse.measurements

    def refresh_table(
        table: Table, source: Table, build: Callable[[DataFrame], DataFrame]
    ) -> None:
        derived.refresh(
            warehouse, table, lambda stale: build(source.read(stale)), rebuild=rebuild
        )

    def refresh_dimensions() -> None:
        refresh_inventory(warehouse, rebuild=rebuild)
        run_concurrently(
            warehouse.spark,
            partial(refresh_table, star["dim_date"], inventory, dimensions.dim_date),
            partial(
                refresh_table,
                star["dim_indicator"],
                inventory,
                dimensions.dim_indicator,
            ),
        )

    def build_hourly_fact(readings: DataFrame) -> DataFrame:
        return facts.build_copartitioned_hourly_fact(
            readings, measurements.partitioning.columns(readings)
        )

    writes = [
        refresh_dimensions,
        partial(refresh_table, star[HOURLY_FACT], measurements, build_hourly_fact),
        partial(refresh_table, star[POLLEN_FACT], measurements, facts.pollen_fact),
    ]
    if seeds:
        writes += [
            partial(
                star["dim_station"].replace, dimensions.dim_station(seeds.register)
            ),
            partial(star["dim_wind_direction"].replace, seeds.wind_sectors),
            partial(
                star["dim_time_hour"].replace, dimensions.dim_time_hour(warehouse.spark)
            ),
        ]
    run_concurrently(warehouse.spark, *writes)


def refresh_inventory(warehouse: Warehouse, *, rebuild: bool = False) -> None:
    """Refresh the stored :func:`dimensions.daily_inventory`."""
    build = partial(inventory_rows, warehouse)
    derived.refresh(warehouse, warehouse.inventory, build, rebuild=rebuild)


def get_current_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the current inventory without writing it, recomputing only stale partitions."""
    return derived.preview_refresh(
        warehouse, warehouse.inventory, partial(inventory_rows, warehouse)
    )


def inventory_rows(warehouse: Warehouse, partitions: Partitions) -> DataFrame:
    """Compute the inventory of the given partitions from their measurements."""
    source = warehouse.measurements
    bucket = source.partitioning.bucket() if source.partitioning.buckets > 1 else None
    return dimensions.daily_inventory(source.read(partitions), bucket)


def star_models(
    warehouse: Warehouse, dates: tuple[date, date] | None = None
) -> dict[str, DataFrame]:
    """Return the seven stored tables and eight views, keyed by name.

    Views over the measurements show current data, even before a refresh. With daily partitions,
    a filter on ``observed_date`` prunes the files of other days. Passing an inclusive ``dates``
    range restricts the facts and views to it and avoids listing other files at all.
    """

    def read_table(table: Table) -> DataFrame:
        if not table.partitioning.dated_by:
            return table.read()
        return (partial(table.read_dates, *dates) if dates else table.read)(
            date_as="observed_date"
        )

    tables = {name: read_table(table) for name, table in warehouse.star.items()}
    measurements = read_table(warehouse.measurements)
    stations = tables["dim_station"]
    indicators = tables["dim_indicator"]
    sectors = dimensions.wind_sectors(tables["dim_wind_direction"])
    staged = facts.stage(measurements)
    hourly_slots = slots.hourly_slots(measurements)
    profile = facts.air_quality_profile(measurements)
    long_view = views.measurements_long(staged, profile, stations, indicators)
    return tables | {
        "stage_measurements": staged,
        "air_quality_profile": profile,
        "pollen_rollup": facts.pollen_fact(measurements),
        "hourly_slots": hourly_slots,
        "air_quality_hourly": views.air_quality_hourly(hourly_slots, stations, sectors),
        "pollen_daily": views.pollen_daily(tables[POLLEN_FACT], stations, indicators),
        "measurements_long": long_view,
        "measurements_long_alias": long_view,
    }


def publish(models: Mapping[str, DataFrame]) -> None:
    """Register the models as temp views over the current table snapshots."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def failing_stations(warehouse: Warehouse) -> DataFrame:
    """Return stations with a stored fact row, on any date, failing a relationship or grain check.

    Call this after :func:`refresh_marts`.
    """
    return star_checks.find_failing_stations(_get_station_check_counts(warehouse))


def check_fact_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows of both fact tables, flagging key check failures in ``fails_checks``."""
    tables = {name: table.read() for name, table in warehouse.star.items()}
    hourly, daily = (
        star_checks.with_key_check_flag(tables, n) for n in (HOURLY_FACT, POLLEN_FACT)
    )
    return hourly.unionByName(daily, allowMissingColumns=True)


def run_quality_gate(
    warehouse: Warehouse, now: datetime, step: Step | None = None
) -> bool:
    """Run :func:`check_marts`, append the results to ``gate_verdicts`` and return True on pass."""
    report = check_marts(warehouse)
    gate_columns = {
        "gate_number": F.lit(warehouse.gate_verdicts.snapshot().version + 1),
        "gate_passed": F.lit(report.passed),
        "stored_rows": F.lit(report.row_counts["measurements"]).cast("long"),
        "created_at": F.lit(now),
    }
    warehouse.gate_verdicts.append(
        warehouse.check_results.read().withColumns(gate_columns), step
    )
    return report.passed


def check_marts(warehouse: Warehouse, rebuild: bool = False) -> CheckReport:
    """Run all checks, write the results to ``check_results`` and log the overall outcome.

    Call this after :func:`refresh_marts`. The results cover all history, but only the dimensions
    and the partitions that changed since the last check are read, unless ``rebuild`` is set.
    """

    def collect_check_totals() -> dict[tuple[str, ...], int]:
        totals = (
            _get_station_check_counts(warehouse, rebuild)
            .groupBy(*CHECK_COUNT_KEY)
            .sum("count")
            .collect()
        )
        return {tuple(key): count for *key, count in totals}

    tables = {name: warehouse.star[name].read() for name in STAR_DIMENSIONS}
    totals, dim_report = run_concurrently(
        warehouse.spark,
        collect_check_totals,
        partial(run_checks, tables, star_checks.DIMENSION_CHECKS),
    )
    failures = {
        c: totals.get((SCAN_SOURCE_BY_MODEL.get(c.model), c.kind, c.subject), 0)
        for c in ALL_CHECKS
    }
    row_counts = {
        model: totals.get((scan, ROW_COUNT_KIND, ""), 0)
        for model, scan in SCAN_SOURCE_BY_MODEL.items()
    }
    report = CheckReport(
        failures | dim_report.failures, row_counts | dim_report.row_counts
    )
    results = [
        {
            "model": check.model,
            "check_kind": check.kind,
            "subject": check.subject,
            "failures": failure_count,
            "passed": not failure_count,
            "is_key_check": check in KEY_CHECKS,
        }
        for check, failure_count in report.failures.items()
    ]
    warehouse.check_results.replace(create_literal_df(warehouse.spark, results))
    if report.passed:
        log.info("all %d checks passed", len(results))
    else:
        names = ", ".join(f"{c.kind} of {c.model}.{c.subject}" for c in report.failed)
        log.warning(
            "%d of %d checks failed: %s", len(report.failed), len(results), names
        )
    return report


def _get_station_check_counts(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    def compute_check_counts(stale: Partitions) -> DataFrame:
        tables = {
            name: table.read(None if name in STAR_DIMENSIONS else stale)
            for name, table in warehouse.star.items()
        }
        return star_checks.compute_daily_check_counts(
            warehouse.measurements.read(stale), tables
        )

    derived.refresh(
        warehouse, warehouse.check_tallies, compute_check_counts, rebuild=rebuild
    )
    stations = warehouse.star["dim_station"].read()
    return star_checks.compute_station_check_counts(
        warehouse.check_tallies.read(), stations
    )
