"""Register tables under qualified names in the session catalog, with no metastore or server.

A table's folders are registered as partitions of an external table, so Spark lists only the files
left after partition pruning. The public name is a read-only view over that table, which hides
internal columns and switches to a new version atomically. Data files are never modified.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from aeromart.files import Folder
from aeromart.functions.keys import date_key_sql
from aeromart.runtime import create_scratch_folder
from aeromart.sinks.partitioning import PERIOD, period_of
from aeromart.sinks.table import Snapshot, Table

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
_OBSERVED_DATE = "observed_date"
# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Namespace:
    """A catalog namespace for the tables in one folder, created if it does not exist.

    Raises ``ValueError`` if the namespace is already in use for other tables.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a namespace is lower-case words joined by underscores, not {name!r}"
            )
        self.name = name
        self._spark = spark
        self._files = f"{name}__files"
        owner_comment = f"The tables in {Folder(spark, folder).uri}"
        for namespace in (name, self._files):
            if not spark.catalog.databaseExists(namespace):
                # Dropping a namespace deletes its location, so the location must not contain data.
                location = create_scratch_folder(spark, "namespace").uri
                clauses = f"COMMENT {_quote_sql_literal(owner_comment)} LOCATION {_quote_sql_literal(location)}"
                spark.sql(f"CREATE NAMESPACE `{namespace}` {clauses}")
            elif spark.catalog.getDatabase(namespace).description != owner_comment:
                raise ValueError(
                    f"the namespace {namespace} is in use for other tables"
                )

    def add_view(self, name: str, query: str, comment: str = "") -> None:
        view_clause = f"`{self.name}`.`{name}` COMMENT {_quote_sql_literal(comment)}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {view_clause} AS {query}")

    def add_table(self, name: str, table: Table) -> None:
        """Register a table's current snapshot. Re-registering an unchanged table is a no-op.

        Tables of readings get an ``observed_date`` column. Filtering on it or on a fact table's
        ``date_key`` prunes partitions in both daily and monthly layouts.
        """
        spark, snapshot = self._spark, table.snapshot()
        view = f"`{self.name}`.`{name}`"
        snapshot_comment = f"write {snapshot.version} {snapshot.published_at}"
        if (
            spark.catalog.tableExists(view)
            and spark.catalog.getTable(view).description == snapshot_comment
        ):
            return
        stale_tables = spark.sql(
            f"SHOW TABLES IN `{self._files}` LIKE '{name}__*'"
        ).collect()
        schema = (table.schema or StructType.fromJson(snapshot.schema)).toNullable()
        version = f"`{self._files}`.`{name}__{uuid.uuid4().hex}`"
        self._register(version, table, snapshot, schema)
        self.add_view(
            name, _build_view_sql(version, table, snapshot, schema), snapshot_comment
        )
        for row in stale_tables:
            spark.sql(f"DROP TABLE `{self._files}`.`{row.tableName}`")

    def _register(
        self, version: str, table: Table, snapshot: Snapshot, schema: StructType
    ) -> None:
        """Register the snapshot as an external table, so that dropping it deletes no data."""
        create_sql = f"CREATE TABLE {version} ({schema.toDDL()}) USING parquet"
        data_uri = f"{table.folder.uri}/data"
        locations = [
            (name, f"{data_uri}/{path}")
            for name, paths in snapshot.folders.items()
            for path in paths
        ]
        if len(locations) == 1 and not snapshot.period:
            # Spark knows the size of an unpartitioned table, so it can broadcast small dimensions.
            self._spark.sql(
                f"{create_sql} LOCATION {_quote_sql_literal(locations[0][1])}"
            )
            return
        partition_ddl = (
            f"{PERIOD} {'date' if snapshot.period else 'string'}, folder_number int"
        )
        self._spark.sql(
            f"{create_sql} PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_literal(data_uri)}"
        )
        partition_specs = [
            f"PARTITION ({PERIOD} = '{period_of(name)}', folder_number = {folder_number})"
            f" LOCATION {_quote_sql_literal(location)}"
            for folder_number, (name, location) in enumerate(locations)
        ]
        if partition_specs:
            self._spark.sql(f"ALTER TABLE {version} ADD {' '.join(partition_specs)}")


def _build_view_sql(
    version: str, table: Table, snapshot: Snapshot, schema: StructType
) -> str:
    """Build the view's query so that date filters prune partitions.

    Daily layouts expose the partition column as the date. Monthly layouts are joined to a daily
    calendar, so dynamic partition pruning can push date filters down to the file scan.
    """
    date_column = table.partitioning.dated_by
    columns = {name: f"`{name}`" for name in schema.names}

    def build_select_list(date_expr: str) -> str:
        derived_columns = {_OBSERVED_DATE: f"{date_expr} AS {_OBSERVED_DATE}"}
        if "date_key" in columns:
            derived_columns["date_key"] = date_key_sql(date_expr)
        return ", ".join((columns | derived_columns).values())

    is_local_time = date_column and schema[date_column].dataType == TimestampNTZType()
    if date_column != _OBSERVED_DATE and not is_local_time:
        return f"SELECT {', '.join(columns.values())} FROM {version}"
    if snapshot.period == "day":
        return f"SELECT {build_select_list(PERIOD)} FROM {version}"
    row_date_expr = f"CAST(`{date_column}` AS date)"
    months = sorted(set(map(period_of, snapshot.folders)))
    if not months or _NULL_PARTITION in months:
        return f"SELECT {build_select_list(row_date_expr)} FROM {version}"
    month_starts = ", ".join(f"(DATE '{month}')" for month in months)
    return f"""
        SELECT /*+ BROADCAST(days) */ {build_select_list("calendar_day")}
        FROM {version} JOIN (
            SELECT first_day, explode(sequence(first_day, last_day(first_day))) AS calendar_day
            FROM VALUES {month_starts} AS months (first_day)
        ) AS days ON {PERIOD} = first_day AND {row_date_expr} = calendar_day"""


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
