"""Data quality checks: operators that find violations, and a runner that counts them per check."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.runtime import run_concurrently, estimate_task_count

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
GRAIN = "grain"
KEY_BYTES_PER_TASK = 16 << 20


def find_null_cells(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count the nulls in required columns, grouped by ``id_col`` and column name."""
    null_cols = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in required_cols])
    )
    return _count_occurrences(
        df.select(id_col, F.explode(null_cols).alias("column_name"))
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null values, checking each of ``columns`` independently."""
    return _count_occurrences(_unpivot_columns(df, columns, "repeated_value")).filter(
        "row_count > 1"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys, ignoring keys that contain a null.

    Nearly all keys are distinct, so map-side aggregation would only waste memory. Rows are first
    repartitioned by key, with the partition count based on input size, and then counted.
    """
    keys = (
        df.select(*key)
        .dropna()
        .repartition(estimate_task_count(df, KEY_BYTES_PER_TASK), *key)
    )
    return _count_occurrences(keys).filter("row_count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Collection[str]
) -> DataFrame:
    """Return the non-null values of ``column`` that have no exact match in ``accepted_values``."""
    return _count_occurrences(
        df.select(column).filter(~F.col(column).isin(*accepted_values))
    )


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign keys missing from the same-named column of their parent table.

    Rows are aggregated by key first, so each key enters the join once regardless of its frequency.
    """
    parent_keys = union_all(
        _unpivot_columns(parent, [name], "missing_key")
        for name, parent in parents.items()
    )
    key_counts = _count_occurrences(_unpivot_columns(df, list(parents), "missing_key"))
    return key_counts.join(parent_keys, ["column_name", "missing_key"], "left_anti")


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), tables)


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    return string_df.unpivot([], list(columns), "column_name", value_col).dropna()


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class Check:
    """A data quality assertion on ``columns`` of a named model.

    ``parent`` is the model referenced by a relationships check, and ``values`` lists the values
    allowed by an accepted-values check.
    """

    model: str
    kind: str
    columns: tuple[str, ...]
    parent: str | None = None
    values: tuple[str, ...] = ()

    @property
    def subject(self) -> str:
        return "key" if self.kind == GRAIN else self.columns[0]

    @property
    def compares_rows(self) -> bool:
        return self.kind in (UNIQUE, GRAIN)


@dataclass(frozen=True)
class CheckReport:
    """Failure counts per check and row counts per scanned model."""

    failures: dict[Check, int]
    row_counts: dict[str, int]

    @property
    def failed(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> CheckReport:
    """Run all checks concurrently and count failures. A failed check does not stop the others.

    Row-level checks on the same model share a single scan.
    """
    row_checks = {
        name: [
            check for check in checks if check.model == name and not check.compares_rows
        ]
        for name in models
    }
    uniqueness_checks = [check for check in checks if check.compares_rows]
    results = run_concurrently(
        next(iter(models.values())).sparkSession,
        *[
            partial(_count_row_failures, models, name, model_checks)
            for name, model_checks in row_checks.items()
        ],
        *[
            find_duplicate_keys(models[check.model], check.columns).count
            for check in uniqueness_checks
        ],
    )
    failures = dict(zip(uniqueness_checks, results[len(row_checks) :]))
    row_counts = {}
    for (name, model_checks), (row_count, *counts) in zip(row_checks.items(), results):
        row_counts[name] = row_count
        failures.update(zip(model_checks, counts))
    return CheckReport({check: failures[check] for check in checks}, row_counts)


def _count_row_failures(
    models: Mapping[str, DataFrame], name: str, checks: Sequence[Check]
) -> tuple[int, ...]:
    df, conditions = build_violation_conditions(models, name, checks)
    (counts,) = df.agg(F.count("*"), *map(F.count_if, conditions)).collect()
    return tuple(counts)


def build_violation_conditions(
    models: Mapping[str, DataFrame], name: str, checks: Sequence[Check]
) -> tuple[DataFrame, list[Column]]:
    """Return the model left-joined to its parent keys, and a violation condition for each check."""
    df, conditions = models[name], []
    for check in checks:
        value = F.col(check.subject)
        if check.kind == NOT_NULL:
            conditions.append(value.isNull())
        elif check.kind == ACCEPTED_VALUES:
            conditions.append(~value.isin(*check.values))
        elif check.kind == RELATIONSHIPS:
            match_col = f"{check.subject}_in_{check.parent}"
            parent_keys = (
                models[check.parent]
                .select(value)
                .distinct()
                .withColumn(match_col, F.lit(True))
            )
            salt_cols = [other.subject for other in checks]
            df = broadcast_or_salted_join(
                df, parent_keys, [check.subject], salt_cols, "left"
            )
            conditions.append(value.isNotNull() & F.isnull(match_col))
        else:
            raise ValueError(f"{check.kind!r} is not a check of single rows")
    return df, conditions
