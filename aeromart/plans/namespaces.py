"""Publish each warehouse in its own namespaces so that several can be queried together in SQL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from aeromart.operators.dimensions import wind_sectors
from aeromart.operators.view_statements import build_view_statements
from aeromart.plans.derived import find_stale_partitions
from aeromart.runtime import run_concurrently, log
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT
from aeromart.sinks.catalog import Namespace
from aeromart.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Namespaces:
    """The SQL namespaces for a warehouse's raw tables and marts. They may be the same."""

    raw: str
    mart: str

    @classmethod
    def named(cls, name: str) -> Namespaces:
        return cls(f"{name}_raw", f"{name}_mart")


def attach(spark: SparkSession, root: str, raw: str, mart: str) -> Warehouse:
    """Open the warehouse at ``root`` and publish it in the namespaces ``raw`` and ``mart``."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.measurements.exists():
        raise ValueError(f"there is no warehouse at {root}")
    publish_namespaces(warehouse, Namespaces(raw, mart))
    return warehouse


def publish_namespaces(warehouse: Warehouse, names: Namespaces) -> None:
    """Register all stored tables in the catalog, plus the views if the star schema is built.

    They reflect the warehouse at publish time, so republish after a load. Other warehouses'
    namespaces are unaffected.
    """
    spark = warehouse.spark
    star = warehouse.star
    tables = warehouse.existing_tables()
    raw = Namespace(spark, names.raw, warehouse.raw_path)
    mart = (
        raw
        if names.mart == names.raw
        else Namespace(spark, names.mart, warehouse.mart_path)
    )
    namespace_by_table = {
        name: raw if name in warehouse.raw_tables else mart for name in tables
    }
    run_concurrently(
        spark,
        *[
            partial(namespace_by_table[name].add_table, name, tables[name])
            for name in tables
        ],
    )
    if not star.keys() <= tables.keys():
        return

    sectors = wind_sectors(star["dim_wind_direction"].read())
    for name, statement in build_view_statements(
        names.raw, names.mart, sectors
    ).items():
        mart.add_view(name, statement)
    if any(
        find_stale_partitions(warehouse, star[fact])
        for fact in (HOURLY_FACT, POLLEN_FACT)
    ):
        log.warning(
            "%s lags behind %s until the marts are refreshed", names.mart, names.raw
        )
