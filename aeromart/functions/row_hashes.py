"""Compact encodings for ``source_row_hash``, whose 40 hex digits dominate compressed row size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_COLUMN = "source_row_hash"
_PACK_HASH_SQL = f"""
    CASE WHEN lower(hex(unhex({_HASH_COLUMN}))) = {_HASH_COLUMN} THEN concat(X'01', unhex({_HASH_COLUMN}))
         ELSE concat(X'00', CAST({_HASH_COLUMN} AS binary)) END"""
_UNPACK_HASH_SQL = f"""
    CASE WHEN startswith({_HASH_COLUMN}, X'01') THEN lower(hex(substring({_HASH_COLUMN}, 2)))
         ELSE CAST(substring({_HASH_COLUMN}, 2) AS string) END"""


def has_hash_column(df: DataFrame) -> bool:
    return (_HASH_COLUMN, "string") in df.dtypes


def pack_hashes(df: DataFrame) -> DataFrame:
    """Pack hex hashes into binary to reduce shuffle size. Other strings are stored losslessly."""
    return df.withColumn(_HASH_COLUMN, F.expr(_PACK_HASH_SQL))


def unpack_hashes(df: DataFrame) -> DataFrame:
    """Restore the hash strings encoded by :func:`pack_hashes`."""
    return df.withColumn(_HASH_COLUMN, F.expr(_UNPACK_HASH_SQL))


def parquet_options(df: DataFrame) -> dict[str, object]:
    """Return Parquet write options tuned for the hash column, if present.

    Snappy cannot compress hex digits, while the fastest Zstandard level halves their size.
    Dictionary encoding is disabled for hashes because they rarely repeat, so a dictionary would
    be built and then discarded for every file.
    """
    zstd_options = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
    return (
        zstd_options | {f"parquet.enable.dictionary#{_HASH_COLUMN}": "false"}
        if has_hash_column(df)
        else {}
    )
