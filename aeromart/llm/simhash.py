"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance r match on at least one of any r + 1 disjoint bit masks. Each
distinct fingerprint is therefore assigned to r + 1 buckets, buckets are hashed into shards, and
each shard's tree is probed only by its own members. Oversized buckets are split recursively on
their remaining bits, so every tree fits in a task and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm import bk_tree
from aeromart.llm.batches import make_arrow_udf_column, to_list_array
from aeromart.llm.components import with_component_ids
from aeromart.llm.corpus import wrap_rows_with_key, unwrap_rows, to_valid_utf8
from aeromart.llm.scratch import Store, stored, working_tables
from aeromart.operators.skew import heaviest, join_with_hot_key_broadcast

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TREE_SIZE = 2_048
BROADCAST_TREES = 32
HASH_SEED = 42
_PROBES_PER_SEARCH = 512
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text shorter than a
    shingle counts as one shingle, and null or blank text has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return make_arrow_udf_column(lambda: hash_batch, "long", to_valid_utf8(text))


def duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Fingerprints match within Hamming distance ``max_distance``, and the component id is the minimum
    id in the row's connected component. Null and blank texts are matched like any other. Duplicate
    rows each get a result. Rows with null ids are matched too, but a component id is null only if
    all its ids are null. Texts are not truncated, and an empty corpus returns no rows.
    """
    members = _assign_duplicate_groups(
        wrap_rows_with_key(documents), shingle_words, max_distance, tree_size
    )
    return members.select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("class_id").alias("component_id"),
    )


def deduplicate(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`duplicate_groups`.

    The row with the minimum id is kept. A hash breaks ties between different texts with that id.
    """
    keyed_df = wrap_rows_with_key(documents)
    members = _assign_duplicate_groups(keyed_df, shingle_words, max_distance, tree_size)
    min_id_members = members.filter(F.col("key.doc_id").eqNullSafe(F.col("class_id")))
    canonical_keys = min_id_members.groupBy("root").agg(F.min("key").alias("key"))
    # Match the join key types exactly so that dropDuplicates can reuse the join's shuffle.
    keyed_df = keyed_df.withColumn(
        "key", F.col("key").cast(canonical_keys.schema["key"].dataType)
    )
    return unwrap_rows(keyed_df.join(canonical_keys, "key").dropDuplicates(["key"]))


def links(nodes: DataFrame, radius: int, tree_size: int, store: Store) -> DataFrame:
    """Return edges ``(a, b)`` giving the same connected components as all pairs within ``radius``.

    The ``node`` column must hold distinct longs. The largest trees contain the dense groups and are
    slowest to search, so they are broadcast and their probes stay distributed across all tasks. At
    most ``BROADCAST_TREES`` trees of up to ``4 * tree_size`` nodes are broadcast. The rest are
    joined to their probes with a shuffle.
    """
    if not 0 <= radius < tree_size.bit_length():
        raise ValueError(
            "the tree size must be at least 2 to the power of the distance"
        )

    def build_trees(shards: pa.Array) -> pa.Array:
        parents = [bk_tree.build(shard.values.to_numpy()) for shard in shards]
        return to_list_array(
            np.concatenate(parents), np.cumsum([0, *map(len, parents)])
        )

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search_args in zip(batch["nodes"], batch["parents"], batch["probes"]):
                pairs = bk_tree.search_within_radius(
                    *[arg.values.to_numpy() for arg in search_args], radius
                )
                yield pa.record_batch(
                    list(bk_tree.compute_spanning_edges(*pairs)), ["a", "b"]
                )

    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = nodes.count() * (radius + 1) // tree_size + 1
    shard = F.pmod(F.xxhash64("mask", "bits"), F.lit(num_shards)).alias("shard")
    entries = _assign_buckets(nodes, radius, tree_size, store).select(shard, "node")
    trees = entries.groupBy("shard").agg(
        F.sort_array(F.collect_set("node")).alias("nodes")
    )
    parents = make_arrow_udf_column(lambda: build_trees, "array<int>", F.col("nodes"))
    trees = store(trees.withColumn("parents", parents), "bk-trees")

    size = F.size("nodes")
    block_starts = F.sequence(F.lit(1), size, F.lit(_PROBES_PER_SEARCH))
    blocks = F.transform(
        block_starts, lambda start: F.slice("nodes", start, _PROBES_PER_SEARCH)
    )
    probes = trees.select("shard", F.explode(blocks).alias("probes"))
    probes = probes.repartition(num_partitions, "shard", F.col("probes")[0])
    hot_shards = heaviest(
        trees.filter(size <= 4 * tree_size), ["shard"], size, BROADCAST_TREES
    )
    return join_with_hot_key_broadcast(probes, trees, hot_shards).mapInArrow(
        probe_trees, "a long, b long"
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    with working_tables() as store:
        node = fingerprint(F.col("row.text"), shingle_words).alias("node")
        members = store(keyed_df.select("key", node), "fingerprints")
        nodes = members.groupBy("node").agg(
            F.min("key.doc_id").alias("doc_id"), F.count("*").alias("members")
        )
        nodes = store(nodes, "distinct-fingerprints")
        edges = links(nodes.select("node"), radius, tree_size, store)
        return stored(
            with_component_ids(members, nodes, edges, store), "duplicate-groups"
        )


def _assign_buckets(
    nodes: DataFrame, radius: int, max_bucket_size: int, store: Store
) -> DataFrame:
    """Assign each node to ``(mask, bits)`` buckets of at most ``max_bucket_size`` nodes."""
    pending, masks, assigned_dfs = (
        nodes.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        refined_masks = F.lit([_refine_mask(mask, radius + 1) for mask in masks]).cast(
            "array<array<long>>"
        )
        mask = F.explode(
            F.map_from_arrays(F.lit(masks).cast("array<long>"), refined_masks)[
                F.col("mask")
            ]
        )
        entries = pending.select("node", mask.alias("mask"))
        entries = entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
        bucket_sizes = entries.groupBy("mask", "bits").count()
        oversized = store(
            bucket_sizes.filter(F.col("count") > max_bucket_size), "crowded-buckets"
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, assigned_dfs, entries)
        hot_keys = heaviest(oversized, ["mask", "bits"], "count")
        assigned_dfs.append(
            join_with_hot_key_broadcast(entries, oversized, hot_keys, "left_anti")
        )
        pending = store(
            join_with_hot_key_broadcast(entries, oversized, hot_keys, "left_semi"),
            "crowded-values",
        )


def _refine_mask(mask: int, num_splits: int) -> list[int]:
    """Extend the mask with each of ``num_splits`` disjoint subsets of its unset bits, as longs."""
    unset_bits = [
        bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if not mask & bit
    ]
    return [mask + sum(unset_bits[offset::num_splits]) for offset in range(num_splits)]
