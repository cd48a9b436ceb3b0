"""Compute connected components of arbitrarily large graphs using joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from smeltery.operators.skew import force_shuffle
from smeltery.runtime import snapshot

_HOPS_PER_PASS = 3


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Advance ``column`` one hop along ``pointers``; ``moved`` flags rows that had a pointer."""
    hops = pointers.selectExpr("node AS _from", "root AS _to")
    joined = df.join(hops, col(column) == force_shuffle("_from"), "left")
    updated = joined.withColumns(
        {column: coalesce("_to", column), "moved": isnotnull("_to")}
    )
    return updated.drop("_from", "_to")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point each node of a forest at its root. Every pass divides the depth by four."""
    while True:
        updated = pointers
        for _ in range(_HOPS_PER_PASS):
            updated = _follow_pointers(updated, "root", pointers)
        pointers = snapshot(updated, "pointers")
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each node points to its smallest neighbor, pointer jumping flattens the resulting trees, and
    the remaining edges between trees form a contracted graph for the next pass. The number of
    passes is logarithmic in component size, so long chains are cheap, and no step collects a
    component or an adjacency list in one task. Each pass is materialized to truncate its lineage.
    """

    def canonicalize_edges(df: DataFrame, left: str, right: str) -> DataFrame:
        non_loops = df.filter(col(left) != col(right))
        ordered = non_loops.select(
            greatest(left, right).alias("high"), least(left, right).alias("low")
        )
        return snapshot(ordered.distinct(), "edges")

    edges = canonicalize_edges(edges, src, dst)
    roots = None
    while True:
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        trees = _compress_paths(parents)
        if roots is None:
            roots = trees
        else:
            updated_roots = _follow_pointers(roots, "root", trees).drop("moved")
            roots = snapshot(updated_roots.unionByName(trees), "roots")
        edges = canonicalize_edges(
            _follow_pointers(_follow_pointers(edges, "high", trees), "low", trees),
            "high",
            "low",
        )
        if edges.isEmpty():
            return roots
