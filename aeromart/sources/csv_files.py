"""Lossless CSV reads and writes for manually maintained lists, deliveries and ad hoc data.

Files larger than one input split are read in parallel, even if they contain multiline fields.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from itertools import chain, repeat

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from aeromart.runtime import estimate_input_bytes, log
from aeromart.sources.csv_records import lines_are_records, split_records

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_DIALECT_OPTIONS = {"header": True, **_QUOTE_OPTIONS}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 files with a header. Nulls become empty fields and empty strings ``""``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        **_DIALECT_OPTIONS, **_TIMESTAMP_OPTIONS, **whitespace_options
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    split_above: int | None = None,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed field.

    Input larger than ``split_above`` bytes (default: ``spark.sql.files.maxPartitionBytes``) is
    split across tasks.
    """
    return _CsvFiles(spark, path, split_above).read(schema)


def register_csv(
    spark: SparkSession,
    path: str,
    view_name: str,
    *,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Register a CSV file as a temporary view with an inferred schema.

    Integers are widened to 64 bits, and ``text_columns`` stay strings even if they look numeric.
    """
    files = _CsvFiles(spark, path)
    schema = StructType()
    for field in files.inferred_schema():
        inferred_type = (
            LongType() if field.dataType == IntegerType() else field.dataType
        )
        schema.add(
            field.name, StringType() if field.name in text_columns else inferred_type
        )
    df = files.read(schema)
    df.createOrReplaceTempView(view_name)
    return df


class _CsvFiles:
    """Reader that picks the cheapest strategy that correctly parses the CSV files at a path.

    Small inputs are not split. Large inputs are split on line boundaries if each line is a record,
    and otherwise on record boundaries found by counting quotes.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_above: int | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._records = None
        # With the default nullValue, a quoted empty string would also be read as null.
        self._options = _QUOTE_OPTIONS | {
            "nullValue": uuid.uuid4().hex,
            "multiLine": "true",
        }
        lines_df = spark.read.text(path)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        if estimate_input_bytes(lines_df) <= (
            max_partition_bytes if split_above is None else split_above
        ):
            return
        if lines_are_records(lines_df):
            self._options["multiLine"] = "false"
        elif (records_df := split_records(spark, path)) is not None:
            self._records = records_df
        else:
            log.warning(
                "the quotes in %s do not pair up, so one task reads each file", path
            )

    def inferred_schema(self) -> StructType:
        if self._records is None:
            return self._reader(header=True, inferSchema=True).csv(self._path).schema
        column_names = self._schema_of(
            self._records.filter("is_header").limit(1), header=True
        ).names
        data_schema = self._schema_of(
            self._records.filter("NOT is_header"), inferSchema=True
        )
        data_types = chain(
            (field.dataType for field in data_schema), repeat(StringType())
        )
        return StructType(list(map(StructField, column_names, data_types)))

    def read(self, schema: StructType) -> DataFrame:
        if self._records is None:
            return self._reader(header=True, **_STRICT_READ_OPTIONS).csv(
                self._path, schema
            )

        def parse_records(df: DataFrame, record_schema: StructType) -> DataFrame:
            fields = F.from_csv(
                "record", record_schema.toDDL(), self._options | _STRICT_READ_OPTIONS
            ).alias("fields")
            return df.select(fields).select("fields.*")

        header_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        headers_df = parse_records(self._records.filter("is_header"), header_schema)
        headers_df = headers_df.select(
            F.transform(F.array("*"), lambda n: F.lower(n)).alias("names")
        )
        expected_names = F.lit([name.lower() for name in schema.names])
        if invalid_header := headers_df.filter(
            F.col("names") != expected_names
        ).first():
            raise ValueError(
                f"the header {invalid_header[0]} in {self._path} is not {schema.names}"
            )
        return parse_records(self._records.filter("NOT is_header"), schema)

    def _reader(self, **options: object) -> DataFrameReader:
        return self._spark.read.options(**self._options, **options)

    def _schema_of(self, records_df: DataFrame, **options: object) -> StructType:
        """Infer the schema with the JVM reader to avoid sending records through Python workers."""
        string_encoder = getattr(
            self._spark._jvm, "org.apache.spark.sql.Encoders"
        ).STRING()
        java_dataset = getattr(records_df.select("record")._jdf, "as")(string_encoder)
        return DataFrame(
            self._reader(**options)._jreader.csv(java_dataset), self._spark
        ).schema
