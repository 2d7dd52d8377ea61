"""Find roots, shortest paths and connected components in a number of iterations logarithmic in the path length."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from querytoll.operators.joins import HotKeys, find_hot_keys, lookup, salted_lookup
from querytoll.operators.lineage import materialise

# Pickle the UDF by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow (`node`, `parent`) edges and return each `node` with its `root` and its `depth` in edges.

    The graph must be acyclic, with at most one parent per node. Uses pointer jumping: each iteration advances a node
    to its ancestor's current pointer, doubling the distance covered. Resolved nodes are not rewritten.
    """
    pending = materialise(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS arrived")
    )
    resolved = pending.limit(0)
    while True:
        ancestors = pending.unionByName(resolved).selectExpr(
            "node AS root", "struct(root, depth, arrived) AS next"
        )
        updated = materialise(
            salted_lookup(pending, ancestors, ["root"], "node").selectExpr(
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.arrived, true) AS arrived",
            )
        )
        pending = updated.filter("NOT arrived")
        resolved = resolved.unionByName(updated.filter("arrived"))
        if pending.isEmpty():
            return resolved.drop("arrived")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (`links`) from each `source` to every other `target` reachable by directed edges.

    Each iteration doubles the length up to which all paths are known, by extending the paths of exactly that length.
    """
    paths = materialise(
        edges.filter("source != target").distinct().selectExpr("*", "1L AS links")
    )
    length = 1
    while not (
        frontier := paths.filter(f"links = {length}").selectExpr(
            "source", "target AS middle"
        )
    ).isEmpty():
        tails = paths.selectExpr(
            "source AS middle", "target", f"links + {length} AS links"
        )
        joined = (
            salted_lookup(tails, frontier, ["middle"], "target", "inner")
            .drop("middle")
            .filter("source != target")
        )
        paths = materialise(
            paths.unionByName(joined)
            .groupBy("source", "target")
            .agg(F.min("links").alias("links"))
        )
        length *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with `root`, the smallest node in its component.

    Each iteration contracts every node into its smallest neighbour, if that is smaller, and relabels the edges,
    until no edges remain. Pass an isolated node as a self-loop.
    """
    labels = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .withColumn("root", col("node"))
    )
    edges = _shorten_paths(edges)
    while not edges.isEmpty():
        roots = find_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        labels = materialise(
            _replace_with_roots(
                labels, "root", roots, find_hot_keys(labels, [["root"]], "node")
            )
        )
        # Only `b` needs salting: after path compression, a node appears as `a` at most once per partition,
        # but a hub node appears as `b` in all its edges.
        edges = _replace_with_roots(
            edges, "b", roots, find_hot_keys(edges, [["b"]], "a")
        )
        edges = _shorten_paths(_replace_with_roots(edges, "a", roots))
    return labels.select("node", "root")


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their roots."""
    joined = lookup(
        df,
        roots.selectExpr(f"node AS {column}", "root AS _new"),
        [column],
        hot=hot_keys,
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _shorten_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition to save iterations. The result has `a` > `b` and the same connectivity."""
    distinct_edges = edges.filter("a != b").select("a", "b").distinct()
    return materialise(
        distinct_edges.mapInArrow(_link_to_smallest, distinct_edges.schema)
    )


def _link_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node in its partition-local component, using union-find."""
    if not (batch_list := list(batches)):
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("a", "b") for batch in batch_list]
    )
    nodes = endpoints.unique().sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    node_indices = np.arange(len(nodes))
    parents = node_indices.copy()
    while (parents[a] != parents[b]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[a], parents[b]),
            np.minimum(parents[a], parents[b]),
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    yield pa.record_batch([nodes, nodes.take(parents)], batch_list[0].schema).filter(
        parents != node_indices
    )
