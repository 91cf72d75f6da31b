"""Join-based connected components, so that no component has to fit in the memory of a single process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.cluster import checkpoint_reliably
from platewise.operators.grouping import aggregate
from platewise.operators.joins import join_lookup


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Relabel each edge's endpoints with their smallest neighbours.

    Each node keeps one edge, which points to that neighbour's new label.
    """
    edges = join_lookup(
        edges, aggregate(edges, ["node"], own="min(root)"), ["node"], "own"
    )
    next_roots = aggregate(
        edges.selectExpr("node AS root", "own"), ["root"], onward="min(own)"
    )
    edges = join_lookup(edges, next_roots, ["root"], "coalesce(onward, root) AS onward")
    relabelled_edges = edges.selectExpr(
        "if(root = own, node, own) AS one",
        "onward",
        "root != own OR root != onward AS moved",
    )
    oriented_edges = relabelled_edges.selectExpr(
        "greatest(one, onward) AS node", "least(one, onward) AS root", "moved"
    )
    return aggregate(
        oriented_edges.filter("node != root"), ["node", "root"], moved="bool_or(moved)"
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. Each iteration roughly halves path lengths, and the loop runs until no edge changes.
    """
    oriented_edges = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = oriented_edges.filter("node != root")
    while True:
        edges = checkpoint_reliably(_contract_edges(edges.select("node", "root")))
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")
