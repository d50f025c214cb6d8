"""Bloom filters that separate out rows a join cannot match, without shuffling them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.skew import can_broadcast

SIEVE_WORDS = 1_000_000
# Pack several words per row, since a broadcast row costs the driver far more than an 8-byte word.
_WORDS_PER_ROW = 16


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join on all columns of ``keys`` with minimal shuffling.

    If ``keys`` is too large to broadcast, one Bloom filter is built from the keys and a second
    from the first filter's false positives. Only rows that pass both are shuffled. Both inputs
    are scanned several times, so they should be materialized tables.
    """
    join_keys = keys.columns
    if can_broadcast(keys):
        return rows.join(keys, join_keys, how)
    candidates, unmatched = split_by_keys(rows, keys)
    false_positives = (
        candidates.select(*join_keys).distinct().join(keys, join_keys, "left_anti")
    )
    unresolved, matched = split_by_keys(candidates, false_positives)
    resolved = {"left_semi": matched, "left_anti": unmatched}[how]
    return unresolved.join(keys, join_keys, how).unionByName(resolved)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, time: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches (null-safe)."""
    probed = with_bloom_match(rows, keys, time)
    may_match = F.col("may_match")
    return tuple(
        probed.filter(condition).drop("may_match")
        for condition in (may_match, ~may_match)
    )


def with_bloom_match(
    rows: DataFrame, keys: DataFrame, time: str | None = None
) -> DataFrame:
    """Add a ``may_match`` flag that is false only for rows with no match in ``keys``.

    The executors aggregate the keys into a Bloom filter of at most ``SIEVE_WORDS`` 64-bit words,
    and only the filter is broadcast. More keys only raise the false positive rate, and false
    positives are left for an exact check downstream.

    If ``time`` names a key column, half of the words index the keys with that column truncated to
    a date. There are far fewer date-level keys, so they still rule out other days when the full
    keys have saturated the rest of the filter.
    """
    key_schema = rows.select(*keys.columns).union(keys).schema
    key_columns = {
        field.name: F.col(field.name).cast(field.dataType) for field in key_schema
    }
    grains = (
        [key_columns | {time: key_columns[time].cast("date")}, key_columns]
        if time in key_columns
        else [key_columns]
    )
    hashes = [F.xxhash64(*grain.values()) for grain in grains]
    words_per_grain = _WORDS_PER_ROW // len(grains)
    row_index = F.floor(F.pmod(hashes[0], F.lit(SIEVE_WORDS)) / _WORDS_PER_ROW)
    word_indices = [
        F.pmod(key_hash, F.lit(words_per_grain)).cast("int") + i * words_per_grain
        for i, key_hash in enumerate(hashes)
    ]
    masks = [_bloom_bit_mask(key_hash) for key_hash in hashes]

    key_bits = keys.select(
        row_index.alias("sieve_row"),
        *[word_index.alias(f"slot_{i}") for i, word_index in enumerate(word_indices)],
        *[mask.alias(f"mask_{i}") for i, mask in enumerate(masks)],
    )
    words = [
        F.expr(
            f"bit_or(if(slot_{i // words_per_grain} = {i}, mask_{i // words_per_grain}, 0L))"
        )
        for i in range(_WORDS_PER_ROW)
    ]
    bloom_filter = key_bits.groupBy("sieve_row").agg(
        F.array(*words).alias("sieve_words")
    )

    probed = rows.join(
        F.broadcast(bloom_filter), row_index == F.col("sieve_row"), "left"
    )
    bit_checks = [
        F.zeroifnull(F.get("sieve_words", word_index)).bitwiseAND(mask) == mask
        for word_index, mask in zip(word_indices, masks)
    ]
    return probed.withColumn("may_match", reduce(and_, bit_checks)).drop(
        *bloom_filter.columns
    )


def _bloom_bit_mask(code: Column) -> Column:
    bit_positions = [
        F.shiftright(code, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    ]
    return reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.expr("1L"), p) for p in bit_positions],
    )
