"""Connected components, breadth-first search (BFS) distances and k-core filtering."""

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from recprep.config import Domain
from recprep.functions.columns import all_of, total
from recprep.graph.like_graph import LikeGraph
from recprep.graph.messages import HUB_EDGES, Network
from recprep.operators.baskets import in_domain
from recprep.operators.cooccurrence import symmetrize_edges, join_endpoint_attributes
from recprep.operators.interactions import LIKE_COLUMNS, PRODUCT_KEY
from recprep.operators.skew import skew_join
from recprep.runtime import (
    SizedFrame,
    with_join_hint,
    materialize_lookup,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_with_size,
    estimate_row_bytes,
)
from recprep.sources.scratch import Scratch

# Number of BFS levels to accumulate before compacting the visited nodes into one table.
_LEVELS_PER_TABLE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (src, dst), labeled by an arbitrary member.

    Uses randomized contraction: each iteration merges every node into the first member of its
    neighborhood under a new random ordering, until no edges remain. This removes a constant
    fraction of the nodes on average, so even a long path takes a logarithmic number of iterations,
    each on a smaller graph (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    endpoint_cols = ("src_component", "dst_component")
    with Scratch(edges.sparkSession) as scratch:
        mappings, num_edges = [], math.inf
        while num_edges:
            edges = edges.select("src", "dst")
            mappings.append(
                scratch.keep(
                    _select_neighborhood_representatives(edges, step=len(mappings))
                )
            )
            edges, num_edges = materialize_with_count(
                join_endpoint_attributes(edges, mappings[-1].lookup, "node")
                .select(
                    least(*endpoint_cols).alias("src"),
                    greatest(*endpoint_cols).alias("dst"),
                )
                .filter(col("src") != col("dst"))
                .distinct()
            )
        # Compose the mappings in reverse order so that each table is joined only once.
        components = mappings.pop().rows
        for mapping in reversed(mappings):
            # Later mappings have fewer nodes, so this mapping's size is an upper bound.
            component_lookup = with_join_hint(
                components.toDF("component", "final"), mapping.size
            )
            joined = mapping.rows.join(component_lookup, "component", "left")
            components = joined.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(components)


def _select_neighborhood_representatives(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(step), node)

    min_neighbor = min_by("dst", hash_node("dst"))
    representative = when(
        hash_node("src") < hash_node(min_neighbor), col("src")
    ).otherwise(min_neighbor)
    return (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(representative)
        .toDF("node", "component")
    )


def like_components(graph: LikeGraph) -> DataFrame:
    """Return (kind, node_id, component, component_size), labeled by the smallest customer id."""
    components = connected_components(graph.links)
    # Users are indexed first and in id order, so the smallest node has the smallest customer id.
    sizes = components.groupBy("component").agg(
        F.min("node").alias("node"), F.count("*").alias("component_size")
    )
    labels = sizes.join(graph.nodes.hint("merge"), "node").select(
        "component", col("node_id").alias("name"), "component_size"
    )
    labeled_nodes = skew_join(components, materialize_with_size(labels), ["component"])
    return graph.named(
        labeled_nodes.select("node", col("name").alias("component"), "component_size")
    )


def hop_counts(
    edges: DataFrame, source_nodes: DataFrame, hub_threshold: int = HUB_EDGES
) -> DataFrame:
    """Return (node, hops) for every node reachable from ``source_nodes`` over undirected edges.

    Runs BFS from the ``node`` column until no new nodes are found. A node's neighbors are in the
    previous, current or next level, so each iteration checks two levels, not all visited nodes.
    """
    frontier, frontier_count = materialize_with_count(
        source_nodes.select("node", lit(0).alias("hops"))
    )
    visited = recent_levels = frontier
    with Network(
        symmetrize_edges(edges.select("src", "dst")), hub_threshold
    ) as network:
        for hops in count(1):
            if not frontier_count:
                return visited
            neighbors = network.send(frontier).select("dst", lit(hops))
            distances = (
                recent_levels.union(neighbors)
                .groupBy("node")
                .agg(F.min("hops").alias("hops"))
            )
            next_level, frontier_count = materialize_with_count(
                distances.filter(col("hops") == hops)
            )
            frontier, recent_levels, visited = (
                next_level,
                frontier.union(next_level),
                visited.union(next_level),
            )
            if hops % _LEVELS_PER_TABLE == 0:
                visited = materialize(visited.hint("rebalance"))


def hops_from_top_product(graph: LikeGraph, domain: Domain) -> DataFrame:
    """Return (kind, node_id, hops) from the domain's most liked product; null if unreachable."""
    like_counts = (
        graph.links.filter(in_domain(domain)).groupBy(col("dst").alias("node")).count()
    )
    return graph.named(
        hop_counts(graph.links, like_counts.orderBy(desc("count"), "node").limit(1))
    )


def compute_k_core(
    likes: DataFrame, domains: Sequence[Domain], k: int = 10
) -> DataFrame:
    """Return the k-core of distinct likes: at least ``k`` per product and per (customer, domain).

    Alternately prunes products and customers until no degree is below ``k``. Each iteration looks
    up only the likes of the pruned nodes and subtracts them from the other side's degrees. The
    likes are rematerialized only after half of them have been removed.
    """
    customers = _BipartiteSide(
        ["customer_id"], {d.count: count_if(in_domain(d)) for d in domains}, k
    )
    products = _BipartiteSide(PRODUCT_KEY, {"users": F.count("*")}, k)
    likes = materialize(likes)
    customers.count(likes)
    customers.drop_weak()
    likes, materialized_count = materialize_with_count(customers.survivors(likes))
    products.count(likes)
    side, other_side = products, customers
    while side.weak.size:
        other_side.subtract(skew_join(likes, side.weak, side.keys, "left_semi"))
        side.drop_weak()
        if 2 * side.strong_likes < materialized_count:
            likes, materialized_count = materialize_with_count(
                other_side.survivors(side.survivors(likes))
            )
        side, other_side = other_side, side
    return products.survivors(customers.survivors(likes)).select(LIKE_COLUMNS)


class _BipartiteSide:
    """Tracks the degrees of the remaining customers or products during k-core pruning."""

    def __init__(
        self, key_cols: Sequence[str], degree_exprs: Mapping[str, Column], k: int
    ):
        self.keys = list(key_cols)
        self._degrees = degree_exprs
        self._strong = all_of(col(name) >= k for name in degree_exprs)

    def count(self, likes: DataFrame) -> None:
        self._store(self._tally(likes, ""))

    def subtract(self, removed_likes: DataFrame) -> None:
        decrements = materialize_lookup(self._tally(removed_likes, "lost_"))
        new_degrees = [
            (col(name) - zeroifnull(f"lost_{name}")).alias(name)
            for name in self._degrees
        ]
        self._store(
            self._table.rows.join(decrements, self.keys, "left").select(
                *self.keys, *new_degrees
            )
        )

    def drop_weak(self) -> None:
        retained_nodes = self._table.rows.filter(self._strong)
        self._table = SizedFrame(retained_nodes, self._table.size - self.weak.size)
        self.weak = SizedFrame(self.weak.rows.limit(0), 0)

    def survivors(self, likes: DataFrame) -> DataFrame:
        """Filter ``likes`` to the nodes on this side that have not been pruned."""
        return skew_join(likes, self._table, self.keys, "left_semi")

    def _tally(self, likes: DataFrame, prefix: str) -> DataFrame:
        degree_aggs = [
            degree.alias(prefix + name) for name, degree in self._degrees.items()
        ]
        return likes.groupBy(self.keys).agg(*degree_aggs)

    def _store(self, degrees: DataFrame) -> None:
        materialized_df, metrics = materialize_with_metrics(
            degrees,
            size=total(estimate_row_bytes(degrees)),
            weak=total(when(~self._strong, estimate_row_bytes(degrees))),
            likes=total(when(self._strong, sum(map(col, self._degrees)))),
        )
        self._table, self.strong_likes = (
            SizedFrame(materialized_df, metrics["size"]),
            metrics["likes"],
        )
        self.weak = SizedFrame(materialized_df.filter(~self._strong), metrics["weak"])
