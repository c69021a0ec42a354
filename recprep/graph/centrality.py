"""PageRank, community detection and triangle counting on a domain's item co-occurrence graph.

All functions take materialized baskets: one row per user, with an array of distinct items.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from recprep.functions.columns import collect_sorted_list
from recprep.graph.messages import HUB_EDGES, Network
from recprep.operators.cooccurrence import (
    symmetrize_edges,
    item_edges,
    join_endpoint_attributes,
)
from recprep.operators.skew import skew_join
from recprep.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    ensure_min_partitions,
)

# Number of iterations to run in one Spark plan before truncating the lineage.
_STEPS_PER_CHECKPOINT = 4


def pagerank(
    baskets: DataFrame,
    items_col: str,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_iterations: int = 200,
    hub_threshold: int = HUB_EDGES,
) -> DataFrame:
    """Compute weighted PageRank as (node, score), with mean 1 and each score within ``tolerance``.

    Item-item edges are never built. Each item sends its contribution to its baskets and receives
    the sum of the other items' contributions, which shuffles k values per basket instead of k^2.

    The graph is undirected, so its spectrum is real and Chebyshev acceleration applies: it takes
    about a third of the steps of power iteration. The convergence check guarantees an error bound:
    if every residual is at most ``tolerance * (1 - damping)``, every relative error is at most
    ``tolerance``. Items that never co-occur with another item are omitted.
    """
    indexed_baskets = baskets.filter(size(items_col) > 1).withColumn(
        "dst", monotonically_increasing_id()
    )
    memberships = materialize(
        indexed_baskets.select(
            explode(items_col).alias("src"),
            "dst",
            (size(items_col) - 1).alias("others"),
        )
    )
    node_stats, metrics = materialize_with_metrics(
        memberships.groupBy(col("src").alias("node")).agg(
            F.sum("others").alias("links"),
            avg("others").alias("others"),
            F.min("dst").alias("home"),
        ),
        links=avg("links"),
        others=F.min("others"),
    )
    initial_score = 1 - damping + damping * col("links") / (metrics["links"] or 1)
    state = node_stats.withColumns({"score": initial_score, "previous": initial_score})
    # Each basket forms a clique, so the transition matrix has no eigenvalue below -1 / others.
    update_exprs = _accelerated_update(-damping / (metrics["others"] or 1), damping)

    # Carry each item's state through the shuffle on only one of its basket rows (``home``).
    state_cols = ("links", "score", "previous", "home")
    state_exprs = [
        when(col("dst") == col("home"), col(name)).alias(name) for name in state_cols
    ]
    message_cols = [
        "src",
        "dst",
        (col("score") / col("links")).alias("share"),
        *state_exprs,
    ]
    contribution = col("share")
    inflow = (F.sum(contribution).over(Window.partitionBy("dst")) - contribution).alias(
        "inflow"
    )
    residual = (1 - damping + damping * F.sum("inflow") - F.max("score")).alias(
        "residual"
    )
    state_aggs = [F.max(name).alias(name) for name in state_cols]
    with Network(memberships.drop("others"), hub_threshold) as network:
        for step in range(1, max_iterations + 1):
            messages = network.send(state).select(message_cols).select("*", inflow)
            aggregated = messages.groupBy(col("src").alias("node")).agg(
                residual, *state_aggs
            )
            state = aggregated.withColumns(update_exprs)
            if step % _STEPS_PER_CHECKPOINT == 0:
                state, metrics = materialize_with_metrics(
                    state, worst=F.max(F.abs("residual"))
                )
                if (metrics["worst"] or 0) <= tolerance * (1 - damping):
                    converged_score = col("previous") + col("residual")
                    return state.select("node", converged_score.alias("score"))
    raise ArithmeticError(
        f"PageRank is not within {tolerance} after {max_iterations} steps"
    )


def _accelerated_update(
    min_eigenvalue: float, max_eigenvalue: float
) -> dict[str, Column]:
    """Build score updates with the optimal constant step size and momentum for this spectrum."""
    step_size = 2 / (2 - max_eigenvalue - min_eigenvalue)
    spectral_radius = (max_eigenvalue - min_eigenvalue) * step_size / 2
    momentum = 2 / (1 + math.sqrt(1 - spectral_radius**2))
    score = col("score")
    previous = col("previous")
    updated_score = score + step_size * col("residual")
    return {
        "score": previous + momentum * (updated_score - previous),
        "previous": score,
    }


def label_propagation(
    baskets: DataFrame,
    items_col: str,
    num_iterations: int = 10,
    hub_threshold: int = HUB_EDGES,
) -> DataFrame:
    """Run synchronous label propagation and return (node, community, community_size).

    Each item starts with its own id as its label. In each iteration it adopts the label with the
    highest total weight among its neighbors, breaking ties by smallest label. Isolated items keep
    their initial label.
    """
    is_self_loop = col("src") == col("dst")
    # Zero-weight self-loops keep isolated items in the state without outweighing any neighbor.
    edges = materialize(
        item_edges(baskets, items_col, loops=True).withColumn(
            "weight", when(is_self_loop, 0).otherwise(col("weight"))
        )
    )
    labels = edges.filter(is_self_loop).select(
        col("src").alias("node"), col("dst").alias("community")
    )
    top_label = F.min(struct(-col("votes"), "community"))["community"].alias(
        "community"
    )
    with Network(symmetrize_edges(edges), hub_threshold) as network:
        for step in range(1, num_iterations + 1):
            grouped_messages = network.send(labels).groupBy(
                col("dst").alias("node"), "community"
            )
            labels = (
                grouped_messages.agg(F.sum("weight").alias("votes"))
                .groupBy("node")
                .agg(top_label)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_iterations:
                labels = materialize(labels)
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return skew_join(labels, materialize_with_size(sizes), ["community"]).select(
        "node", *sizes.columns
    )


def triangle_counts(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return (node, degree, triangles, clustering), with ``clustering`` set to 0 if degree < 2.

    Each edge is oriented toward its higher-degree endpoint. This leaves hubs with few outgoing
    edges, bounds adjacency list length by sqrt(2 * |E|), and finds each triangle exactly once.
    """
    edges = materialize(item_edges(baskets, items_col, loops=True).drop("weight"))
    edges_by_node = symmetrize_edges(edges).groupBy(col("src").alias("node"))
    degrees = materialize_with_size(edges_by_node.agg((count("*") - 1).alias("degree")))
    src, dst = (
        struct(col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    adjacency = materialize_with_size(
        join_endpoint_attributes(
            edges.filter(col("src") != col("dst")), degrees.lookup, "node"
        )
        .groupBy(least(src, dst)["node"].alias("low"))
        .agg(collect_sorted_list(greatest(src, dst))["node"].alias("above"))
    )
    # The third node sorts after ``middle``, so only the rest of the list is needed in the join.
    remaining_neighbors = F.slice("above", col("place") + 2, size("above")).alias(
        "above"
    )
    common_neighbors = (
        ensure_min_partitions(adjacency.rows)
        .select("*", posexplode("above").alias("place", "middle"))
        .filter(col("place") + 1 < size("above"))
        .select("low", "middle", remaining_neighbors)
        .join(adjacency.lookup.toDF("middle", "beyond"), "middle")
        .select("low", "middle", array_intersect("above", "beyond").alias("tops"))
    )
    # ``low`` and ``middle`` belong to all of the row's triangles; each node in ``tops`` to one.
    triangle_nodes = common_neighbors.select(
        size("tops").alias("found"),
        posexplode(concat(array("low", "middle"), "tops")).alias("corner", "node"),
    )
    partial_count = when(col("corner") < 2, col("found")).otherwise(1)
    triangles = triangle_nodes.groupBy("node").agg(
        F.sum(partial_count).alias("triangles")
    )
    max_triangles = col("degree") * (col("degree") - 1) / 2
    return (
        degrees.rows.join(triangles.hint("shuffle_hash"), "node", "left")
        .withColumn("clustering", try_divide("triangles", max_triangles))
        .fillna(0, ["triangles", "clustering"])
    )
