"""Nearest-neighbour search by inner product, with one vantage-point tree per shard.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is
null, or its vector is null, empty, zero or has a null or non-finite component. Duplicate ids keep
the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm import vantage_tree
from aeromart.llm.query_blocks import run_queries_in_blocks
from aeromart.llm.scratch import stored

SHARD_ROWS = 8_192
BLOCK_ROWS = SHARD_ROWS
RELAXATION = 4.0
_INDEX_SCHEMA = (
    "dimensions int, shard long, size long, ids binary, vectors binary, radii binary"
)
# Keep row groups small: a tree takes megabytes, and a reader loads up to thousands of rows at once.
_INDEX_WRITE_OPTIONS = {"parquet.block.row.count.limit": 4}


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index all valid vectors and return a table that can be saved, with one row per tree.

    Vectors are hash-partitioned by id into shards of about ``shard_rows`` rows, so identical
    vectors cause no skew. This is the only time the vectors are shuffled.
    """
    num_shards = max(1, -(-vectors.count() // shard_rows))

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = _deduplicate_by_id(shard)
        order, radii = vantage_tree.build_tree(points := _to_embedding_matrix(shard))
        tree = shard.select(["dimensions", "shard"])[:1].append_column(
            "size", [[len(order)]]
        )
        ids = shard["vec_id"].to_numpy()
        for name, values in (
            ("ids", ids[order]),
            ("vectors", points[order]),
            ("radii", radii),
        ):
            tree = tree.append_column(name, [[values.tobytes()]])
        return tree

    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    groups = sharded.repartition(num_shards, "dimensions", "shard").groupBy(
        "dimensions", "shard"
    )
    return stored(
        groups.applyInArrow(build_shard_tree, _INDEX_SCHEMA),
        "vector-index",
        **_INDEX_WRITE_OPTIONS,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = RELAXATION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query, excluding the query itself.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    With ``relaxation`` 1 the search is exact; a larger factor prunes more and may miss some
    neighbours. Scores are always exact inner products in double precision, and ties go to the
    smaller id. A query with fewer than ``k`` candidates gets them all; empty input gives no rows.

    Queries are broadcast sequentially in blocks of at most ``block_rows``, so the index is not
    shuffled. Each task keeps a running top-k per query across its trees, prunes using the k-th
    score, and emits only that top-k.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_block(block: Broadcast) -> DataFrame:
        def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = _build_searches_by_dimension(block.value, k, relaxation)
            for tree in (row for batch in batches for row in batch.to_pylist()):
                if (dimensions := tree["dimensions"]) in searches:
                    vectors = np.frombuffer(tree["vectors"]).reshape(-1, dimensions)
                    ids = np.frombuffer(tree["ids"], np.int64)
                    radii = np.frombuffer(tree["radii"])
                    searches[dimensions].visit(ids, vectors, radii)
            yield from map(_to_hits_batch, searches.values())

        hits = index.mapInArrow(
            search_trees, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    unique_queries = _filter_valid_vectors(queries).groupBy("dimensions", "vec_id")
    unique_queries = unique_queries.agg(F.min("embedding").alias("embedding"))
    return run_queries_in_blocks(unique_queries, search_block, block_rows, "neighbours")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return 1.0 if (value := hit_rate.first()[0]) is None else value


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    vec_id = F.col("vec_id").cast("long")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        vec_id.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_vectors.select(
        F.size(vector).alias("dimensions"),
        vec_id.alias("vec_id"),
        vector.alias("embedding"),
    )


def _build_searches_by_dimension(
    block: pa.Table, k: int, relaxation: float
) -> dict[int, vantage_tree.KnnSearch]:
    """Group the queries by dimension and build one k-NN search per group."""
    dims = block["dimensions"].unique().to_pylist()
    queries_by_dim = {
        dim: block.filter(pc.equal(block["dimensions"], dim)) for dim in dims
    }
    return {
        dim: vantage_tree.KnnSearch(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), k, relaxation
        )
        for dim, rows in queries_by_dim.items()
    }


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    tiebreakers = (
        _to_embedding_matrix(rows).T[::-1] if len(np.unique(ids)) < len(ids) else ()
    )
    order = np.lexsort((*tiebreakers, ids))
    return rows.take(order[np.unique(ids[order], return_index=True)[1]])


def _to_hits_batch(best: vantage_tree.KnnSearch) -> pa.RecordBatch:
    query_idx, hit_idx = np.nonzero(best.filled)
    hits = {
        "vec_id": best.ids[query_idx, hit_idx],
        "score": best.scores[query_idx, hit_idx],
    }
    return pa.record_batch({"query_id": best.query_ids[query_idx]} | hits)
