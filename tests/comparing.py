"""Helpers to run SQL over a directory of extracts and compare results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeromart import queries
from aeromart.operators import dimensions, facts
from aeromart.queries import sql
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.extracts import EXTRACT_SCHEMAS
from tests import plain_python

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for info in iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in vars(import_module(info.name)).items()
    if getattr(function, "__module__", None) == info.name and name in sql.names()
}


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in sql.LABEL_FUNCTIONS:
            connection.create_function(
                name, getattr(plain_python, name), ["VARCHAR"], "VARCHAR"
            )
        for name in EXTRACT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(spark: SparkSession, data_dir: Path | str, name: str) -> int:
    """Assert that the named query matches its reference SQL, and return the row count."""
    actual = QUERIES[name](spark, str(data_dir)).drop(
        *sql.COLUMNS_NOT_IN_SQL.get(name, ())
    )
    expected = run_sql(data_dir, sql.statement(name))
    assert_same_rows(actual, expected)
    return expected.num_rows


def assert_marts_match_rebuild(warehouse: Warehouse) -> None:
    builders = {
        HOURLY_FACT: facts.hourly_fact,
        POLLEN_FACT: facts.pollen_fact,
        "dim_date": dimensions.dim_date,
        "dim_indicator": dimensions.dim_indicator,
    }
    for name, build in builders.items():
        assert_same_rows(
            warehouse.star[name].read(), build(warehouse.measurements.read())
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, tolerating float differences caused by summation order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_same_value, got, wanted)), f"\n{got}\n{wanted}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_order)


def _order(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr(non_floats), repr(rounded_floats)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
