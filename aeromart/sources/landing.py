"""The landing folder: raw service responses, stored unmodified as JSON Lines.

Payloads are stored under ``payloads``, partitioned by window end month and then by shard (the
``shelf`` column). Two Parquet indexes let a load select its runs without reading response bodies.
The header index holds headers and their shards, partitioned by the same month. The much smaller
batch index lists all partitions of a batch under each month that the batch overlaps. Catalog
documents are stored alongside them.

A shard key combines a write's latest window end date in the month with a hash bucket of the source
key. Hourly writes on the same day therefore share a shard, while a large write is spread across
many. This avoids a full-month scan for either recent days of all sources or the history of a few.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeromart import schemas
from aeromart.files import Folder
from aeromart.functions.keys import source_key
from aeromart.runtime import create_empty_df

CATALOG_SCHEMAS = {
    "station_catalogs": schemas.STATION_CATALOGS,
    "indicator_catalogs": schemas.INDICATOR_CATALOGS,
}
# A body can be megabytes long, and a reader buffers up to thousands of rows from a row group.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 64}
# Target payloads per bucket within each month of a write, to keep files reasonably sized.
PAYLOADS_PER_SHARD = 256
_MAX_BUCKETS = 64
_MONTH = "window_end_month"
_SHELF = "shelf"
_REACHED = "reached_month"
_HEADERS, _BATCHES = "header_index", "batch_index"
_BATCH_INDEX_SCHEMA = f"batch_id string, {_MONTH} date, first_day date, last_day date"
_SHARDED_PAYLOAD_SCHEMA = StructType(
    [*schemas.PAYLOADS, StructField(_SHELF, StringType())]
)
_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {**_FORMAT_OPTIONS, "mode": "FAILFAST", "maxStringLen": 2**31 - 1}


def land_payloads(
    payloads: DataFrame,
    folder: str,
    *,
    new_batches: bool = False,
    per_shelf: int = PAYLOADS_PER_SHARD,
) -> None:
    """Append payloads to the landing folder without modifying existing files.

    Indexes are written first, so an interrupted write leaves no unindexed responses. If the folder
    has responses but no index, the indexes are backfilled. All earlier writes are searched for
    other partitions of these batches, unless the caller marks them as ``new_batches``.
    """
    spark = payloads.sparkSession
    sharded = _assign_shards(payloads, per_shelf)
    headers = sharded.drop("body")
    if not _has_index(spark, folder) and Folder(spark, folder).has("payloads"):
        shard = F.regexp_extract(F.input_file_name(), f"/{_SHELF}=([^/]+)/[^/]+$", 1)
        headers = headers.unionByName(
            read_headers(spark, folder).withColumn(_SHELF, shard)
        )
    _write_batch_index(headers, folder, new_batches)
    _monthly_partition_writer(headers).parquet(f"{folder}/{_HEADERS}")
    _monthly_partition_writer(sharded, _SHELF).json(f"{folder}/payloads")


def partition_month() -> Column:
    """Return a payload's month partition, derived from ``window_end``."""
    return F.trunc("window_end", "month").alias(_MONTH)


def read_headers(
    spark: SparkSession, folder: str, ranges: DataFrame | None = None
) -> DataFrame:
    """Read landed payloads without the ``body`` column.

    If ``ranges`` is given, read only the month partitions of batches with a window overlapping any
    range. These partitions contain every due run in full.
    """
    if not _has_index(spark, folder):
        return read_payloads(spark, folder).drop("body")
    months = None if ranges is None else _find_due_batch_months(spark, folder, ranges)
    return _read_header_index(spark, folder, months).drop(_SHELF)


def read_shards(folder: str, due_df: DataFrame, months: Collection[date]) -> DataFrame:
    """Read every shard that contains a ``due_df`` payload, given those payloads' window end months.

    Files in other months are never listed, and dynamic partition pruning skips the other shards.
    A month has at most 31 times ``_MAX_BUCKETS`` shards, which bounds the broadcast size. Unsharded
    files directly under a month's directory are always read.
    """
    spark = due_df.sparkSession
    root = Folder(due_df.sparkSession, f"{folder}/payloads")
    if not _has_index(spark, folder):
        return _scan_months(spark, root.path, "json", months)

    def scan(pattern: str) -> DataFrame:
        patterns = filter(
            root.has_match, (f"{_MONTH}={month}/{pattern}" for month in months)
        )
        if not (paths := sorted(f"{root.path}/{matched}" for matched in patterns)):
            return create_empty_df(spark, _SHARDED_PAYLOAD_SCHEMA)
        return spark.read.load(
            paths, "json", _SHARDED_PAYLOAD_SCHEMA, basePath=root.path, **_READ_OPTIONS
        )

    due_headers = _read_header_index(spark, folder, months).join(
        due_df, "payload_id", "left_semi"
    )
    # Dynamic partition pruning requires a filter on the small side of the join.
    shards = due_headers.filter(F.col(_SHELF) > "").select(_SHELF).distinct()
    sharded = scan(f"{_SHELF}=*").join(F.broadcast(shards), _SHELF, "left_semi")
    columns = schemas.PAYLOADS.names
    return sharded.select(*columns).union(scan("*.json*").select(*columns))


def read_payloads(
    spark: SparkSession,
    folder: str,
    *,
    source_keys: Collection[str] | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
    ending_by: date | None = None,
) -> DataFrame:
    """Read landed payloads, optionally filtered by source or by overlap with a date range.

    These filters apply to individual payloads. To load complete runs, use ``Feed.due_payloads``.
    """
    if not Folder(spark, folder).has("payloads"):
        raise ValueError(f"no responses have been landed in {folder}")
    path, months = f"{folder}/payloads", None
    if from_date or ending_by:
        start = str((from_date or date.min).replace(day=1))
        end = str(ending_by or date.max)
        months = [
            month
            for month in _list_month_partitions(spark, path)
            if start <= month <= end
        ]
    payloads = _scan_months(spark, path, "json", months)
    if source_keys:
        payloads = payloads.filter(source_key().isin(*source_keys))
    if from_date:
        payloads = payloads.filter(F.col("window_end") >= from_date)
    if to_date:
        payloads = payloads.filter(F.col("window_start") <= to_date)
    if ending_by:
        payloads = payloads.filter(F.col("window_end") <= ending_by)
    return payloads


def stream_payloads(
    spark: SparkSession, folder: str, *, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read landed payloads as a streaming DataFrame."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=max_files_per_batch
    )
    return reader.json(
        f"{folder}/payloads", schema=schemas.PAYLOADS, recursiveFileLookup=True
    )


def land_catalog(documents: DataFrame, folder: str, name: str) -> None:
    documents.select(*CATALOG_SCHEMAS[name].names).write.json(
        f"{folder}/{name}", mode="append"
    )


def read_catalog(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).json(
        f"{folder}/{name}", schema=CATALOG_SCHEMAS[name]
    )


def _has_index(spark: SparkSession, folder: str) -> bool:
    index_patterns = f"{_BATCHES}/{_REACHED}=*", f"{_HEADERS}/{_MONTH}=*"
    return all(map(Folder(spark, folder).has_match, index_patterns))


def _write_batch_index(headers: DataFrame, folder: str, new_batches: bool) -> None:
    """Append index entries recording each batch's date range within each month partition."""
    bounds = F.min("window_start").alias("first_day"), F.max("window_end").alias(
        "last_day"
    )
    entries = headers.groupBy("batch_id", partition_month()).agg(*bounds)
    if not new_batches:
        existing = _read_batch_index(headers.sparkSession, folder, None)
        entries = entries.union(
            existing.join(entries, "batch_id", "left_semi")
        ).distinct()
    start, end = (
        F.trunc(fn("first_day", "last_day"), "month") for fn in (F.least, F.greatest)
    )
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias(
        _REACHED
    )
    index_df = entries.join(entries.select("batch_id", months).distinct(), "batch_id")
    index_df.hint("rebalance", _REACHED).write.parquet(
        f"{folder}/{_BATCHES}", "append", _REACHED
    )


def _read_batch_index(
    spark: SparkSession, folder: str, months: Collection[date] | None
) -> DataFrame:
    schema = StructType.fromDDL(_BATCH_INDEX_SCHEMA)
    return _scan_months(spark, f"{folder}/{_BATCHES}", "parquet", months, schema)


def _assign_shards(payloads: DataFrame, per_shelf: int) -> DataFrame:
    """Add each payload's shard key. The collected statistics are small: one row per month."""
    with_month = payloads.select(*schemas.PAYLOADS.names, partition_month())
    buckets = F.least(F.ceil(F.count("*") / per_shelf), F.lit(_MAX_BUCKETS)).alias(
        "buckets"
    )
    stats = (
        with_month.groupBy(_MONTH)
        .agg(F.max("window_end").alias("last_day"), buckets)
        .toArrow()
    )
    joined = with_month.join(
        F.broadcast(payloads.sparkSession.createDataFrame(stats)), _MONTH, "left"
    )
    shard = F.concat_ws(
        "_", "last_day", F.pmod(F.xxhash64(source_key()), F.col("buckets"))
    )
    return joined.select(*schemas.PAYLOADS.names, shard.alias(_SHELF))


def _monthly_partition_writer(
    df: DataFrame, *subpartition_cols: str
) -> DataFrameWriter:
    with_month = df.select("*", partition_month()).hint(
        "rebalance", _MONTH, *subpartition_cols
    )
    return (
        with_month.write.options(**_FORMAT_OPTIONS)
        .partitionBy(_MONTH, *subpartition_cols)
        .mode("append")
    )


def _read_header_index(
    spark: SparkSession, folder: str, months: Collection[date] | None
) -> DataFrame:
    return _scan_months(
        spark, f"{folder}/{_HEADERS}", "parquet", months, _SHARDED_PAYLOAD_SCHEMA
    ).drop("body")


def _list_month_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each month to its partition path."""
    names = Folder(spark, path).matches("*_month=*")
    return {name.partition("=")[2]: f"{path}/{name}" for name in names}


def _scan_months(
    spark: SparkSession,
    path: str,
    file_format: str,
    months: Collection[date | str] | None,
    schema: StructType = schemas.PAYLOADS,
) -> DataFrame:
    partitions = _list_month_partitions(spark, path)
    if not (
        selected := (
            partitions if months is None else partitions.keys() & map(str, months)
        )
    ):
        return create_empty_df(spark, schema)
    paths = [partitions[month] for month in sorted(selected)]
    return spark.read.load(
        paths, file_format, schema, recursiveFileLookup=True, **_READ_OPTIONS
    )


def _find_due_batch_months(
    spark: SparkSession, folder: str, ranges: DataFrame
) -> list[date]:
    """Return the month partitions of batches that overlap ``ranges``.

    Ranges and batches are joined on day, so the number of calendar days bounds the join size.
    """

    def explode_days(start: Column | str, end: Column | str) -> Column:
        return F.explode(F.sequence(start, end)).alias("day")

    partitions = _list_month_partitions(spark, f"{folder}/{_BATCHES}")
    start = F.to_date(F.lit(min(partitions)))
    end = F.last_day(F.lit(max(partitions)))
    overlapping = ranges.filter(
        (F.col("from_date") <= end) & (F.col("to_date") >= start)
    )
    requested = overlapping.select("from_date", "to_date").distinct()
    requested = requested.select(
        explode_days(F.greatest("from_date", start), F.least("to_date", end))
    )
    requested_months = requested.select(F.trunc("day", "month")).distinct().collect()
    batches = _read_batch_index(spark, folder, [month for (month,) in requested_months])
    batch_days = batches.select("batch_id", explode_days("first_day", "last_day"))
    due_ids = (
        batch_days.join(requested.distinct(), "day", "left_semi")
        .select("batch_id")
        .distinct()
    )
    months = batches.join(due_ids, "batch_id", "left_semi").select(_MONTH).distinct()
    return [month for (month,) in months.collect()]
