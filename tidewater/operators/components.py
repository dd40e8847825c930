"""Distributed connected components with alternating large-star and small-star rounds.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014).  Plain label propagation needs as many rounds
as the graph's diameter; the star rounds shorten long chains in a logarithmic
number of rounds, so a chain of thousands of links or a hub linked from
everywhere resolves in a few dozen shuffles.

Edges are kept oriented from the larger node to the smaller.  Every round is
checkpointed into the session's shared checkpoint folder, which cuts the lineage
and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import shared_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised at the round cap instead of returning partial labels."""


def oriented_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct undirected edges as (src, dst) with src > dst; self-links dropped."""
    return (
        pairs.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
        .distinct()
    )


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    # min() is combined map-side, so a node with a huge degree costs one row per task.
    return edges.groupBy("src").agg(F.min("dst").alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    m = _smallest_neighbour(edges).select(F.col("src").alias("dst"), F.col("m").alias("mb"))
    return edges.join(m, "dst", "left").select("src", F.coalesce("mb", "dst").alias("dst")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = _smallest_neighbour(edges)
    moved = edges.join(m, "src").where(F.col("dst") != F.col("m")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(m.select("src", F.col("m").alias("dst"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no edge ends at a
    node that itself points further: each component is a star around its minimum."""
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    forked = out_degree.where(F.col("n") > 1).select("src")
    chained = edges.select(F.col("dst").alias("src")).join(out_degree.select("src"), "src", "left_semi")
    return forked.unionByName(chained).isEmpty()


def component_roots(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node to the smallest node of its connected component.

    ``nodes`` has one column ``id`` (every node, isolated ones included);
    ``edges`` has oriented columns ``src`` > ``dst``.  Returns (id, root).
    Raises ``ComponentsDidNotConverge`` at the round cap.
    """
    shared_dir(nodes.sparkSession)
    current = edges.checkpoint(eager=True)
    rounds = 0
    while not _is_star_forest(current):
        if rounds >= max_rounds:
            raise ComponentsDidNotConverge(f"no fixed point after {max_rounds} rounds")
        current = small_star(large_star(current)).checkpoint(eager=True)
        rounds += 1
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    return nodes.join(labels, "id", "left").select("id", F.coalesce("root", "id").alias("root"))


def resolve_links(links: DataFrame, a: str = "id", b: str = "new_id", sentinel: int | None = None,
                  max_rounds: int = 100) -> DataFrame:
    """Map every id of a link table to the smallest id of its component.

    With ``sentinel`` set, that value means "no link": rows holding it add no
    edge and it is not a node, but the other id of such a row is still a node.
    Output (id, new_id).
    """
    nodes = links.select(F.col(a).alias("id")).unionByName(links.select(F.col(b).alias("id")))
    pairs = links
    if sentinel is not None:
        nodes = nodes.where(F.col("id") != sentinel)
        pairs = links.where((F.col(a) != sentinel) & (F.col(b) != sentinel))
    nodes = nodes.distinct()
    roots = component_roots(nodes, oriented_edges(pairs, a, b), max_rounds)
    return roots.select("id", F.col("root").alias("new_id"))


def component_sizes(links: DataFrame, a: str = "id", b: str = "new_id", sentinel: int | None = 0,
                    max_rounds: int = 100) -> DataFrame:
    """One row per component: its smallest node, its node count and its distinct links."""
    labels = resolve_links(links, a, b, sentinel, max_rounds)
    members = labels.groupBy(F.col("new_id").alias("root")).agg(F.count(F.lit(1)).alias("members"))
    pairs = links
    if sentinel is not None:
        pairs = links.where((F.col(a) != sentinel) & (F.col(b) != sentinel))
    edges = oriented_edges(pairs, a, b)
    per_root = edges.join(labels.select(F.col("id").alias("dst"), F.col("new_id").alias("root")), "dst").groupBy(
        "root").agg(F.count(F.lit(1)).alias("links"))
    out = members.join(per_root, "root", "left")
    return out.select("root", F.col("members").cast("bigint"),
                      F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
