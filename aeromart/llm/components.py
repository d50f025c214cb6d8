"""Find connected components of a graph with 64-bit node ids by iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.scratch import Store
from aeromart.operators.skew import heaviest, join_with_hot_key_broadcast


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a ``root`` that identifies its component.

    Each iteration relabels every node to whichever of itself and its neighbors has the lowest hash,
    then drops self-loops. Reseeding the hash roughly halves even a long chain each time, so the
    number of iterations is logarithmic in the size of the largest component.
    """
    edges = store(_normalize_edges(edges), "links")
    iterations = []
    while not edges.isEmpty():
        neighbors = edges.toDF("node", "other").union(edges.select("b", "a"))
        seed = F.lit(len(iterations))
        has_lower_hash = F.xxhash64(seed, "other") < F.xxhash64(seed, "node")
        candidate = F.when(has_lower_hash, F.col("other")).otherwise(F.col("node"))
        labels = neighbors.groupBy("node").agg(
            F.min_by(candidate, F.xxhash64(seed, candidate)).alias("root"),
            F.count("*").alias("degree"),
        )
        labels = store(labels, "contracted-nodes")
        hot_keys = heaviest(labels, ["node"], "degree")
        iterations.append((labels.drop("degree"), hot_keys))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, labels, hot_keys)
        edges = store(_normalize_edges(edges), "links")

    roots = iterations.pop()[0] if iterations else edges.toDF("node", "root")
    for labels, hot_keys in reversed(iterations):
        roots = store(_relabel_nodes(labels, "root", roots, hot_keys), "roots")
    return roots


def with_component_ids(
    members: DataFrame, nodes: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Add the ``root`` and ``class_id`` (minimum ``doc_id``) of each member's component.

    ``members`` has a ``node`` column. ``nodes`` has one row per node, with its minimum ``doc_id``
    and its ``members`` count. ``class_id`` is null only if every id in the component is null.
    """
    roots = find_connected_components(edges, store)
    nodes = nodes.select("node", "doc_id", "members").join(roots, "node", "left")
    nodes = store(nodes.withColumn("root", F.coalesce("root", "node")), "rooted-nodes")
    components = nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n")
    )
    components = store(components, "classes")
    labels = join_with_hot_key_broadcast(
        nodes, components, heaviest(components, ["root"], "n")
    )
    labels = store(labels.select("node", "root", "class_id"), "labels")
    return join_with_hot_key_broadcast(
        members, labels, heaviest(nodes, ["node"], "members")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    lookup = labels.select(F.col("node").alias(column), F.col("root").alias("new_name"))
    joined = join_with_hot_key_broadcast(df, lookup, hot_keys.toDF(column), "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
