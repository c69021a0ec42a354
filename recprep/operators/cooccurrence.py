"""Item-item and user-user co-occurrence graphs built from likes."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from recprep.config import DatasetSpec, Domain
from recprep.functions.columns import explode_labeled_rows, collect_sorted_list
from recprep.operators.baskets import explode_baskets, in_domain
from recprep.operators.skew import MEMBERS_PER_BLOCK, skew_join, generate_member_pairs
from recprep.runtime import BASKETS_PER_TASK, materialize, materialize_with_size


def baskets_by_domain(
    users: DataFrame, domains: Sequence[Domain], indexed: bool = False
) -> DataFrame:
    """Return (domain, items) per user and domain. Items are indexes if ``indexed``, else ids."""
    domain_columns = {
        d.name: {"items": d.indexes if indexed else d.ids} for d in domains
    }
    return users.select(explode_labeled_rows("domain", domain_columns))


def with_item_user_counts(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Replace each product id in stored baskets with (id, fans), where ``fans`` is its user count.

    Joining the counts to likes avoids a later join on item pairs, which are far more numerous.
    Users are range-partitioned by their most popular product, so map-side aggregation can combine
    more duplicate pairs.
    """
    likes = explode_baskets(baskets, domains)
    product_key = ["product_id", "domain"]
    user_counts = materialize_with_size(
        likes.groupBy(product_key).agg(count("*").alias("row_count"))
    )
    entry = struct(col("product_id").alias("id"), col("row_count").alias("fans"))
    item_arrays = [
        collect_list(when(in_domain(d), entry)).alias(d.ids) for d in domains
    ]
    enriched_baskets = materialize(
        skew_join(likes, user_counts, product_key, counts=user_counts.rows)
        .groupBy("customer_id")
        .agg(F.max(struct("row_count", "product_id")).alias("favourite"), *item_arrays)
    )
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(enriched_baskets.count() / BASKETS_PER_TASK)
    )
    return enriched_baskets.repartitionByRange(
        num_partitions, "favourite", "customer_id"
    ).drop("favourite")


def basket_item_pairs(
    baskets: DataFrame,
    items_column: str,
    extra_columns: Sequence[str] = (),
    loops: bool = False,
) -> DataFrame:
    """Return (``extra_columns``, src, dst) for each item pair src < dst within a basket.

    ``loops`` also includes self-pairs. Baskets must be deduplicated and bounded in size, as they
    are after band filtering. Pairs are generated within each row, so popular products do not
    cause task skew.
    """
    src, dst = col("src"), col("dst")
    return (
        baskets.select(*extra_columns, items_column, explode(items_column).alias("src"))
        .select(*extra_columns, "src", explode(items_column).alias("dst"))
        .filter(src <= dst if loops else src < dst)
    )


def item_edges(
    baskets: DataFrame, items_column: str, by: Sequence[str] = (), loops: bool = False
) -> DataFrame:
    """Return edges (``by``, src, dst, weight), weighted by the count of baskets with both items."""
    pairs = basket_item_pairs(baskets, items_column, by, loops)
    return pairs.groupBy(*by, "src", "dst").agg(count("*").alias("weight"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions (self-loops once), in a single scan."""
    src = col("src")
    dst = col("dst")
    flipped = col("flipped")
    return (
        edges.withColumn("flipped", explode(lit([False, True])))
        .filter(~flipped | (src != dst))
        .withColumns(
            {
                "src": when(flipped, dst).otherwise(src),
                "dst": when(flipped, src).otherwise(dst),
            }
        )
        .drop("flipped")
    )


def join_endpoint_attributes(
    pairs: DataFrame, attributes: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Join a lookup table to both endpoints, adding ``src_<name>`` and ``dst_<name>`` columns."""
    value_columns = [name for name in attributes.columns if name not in (key, *by)]
    for endpoint in ("src", "dst"):
        renamed = attributes.withColumnsRenamed(
            {key: endpoint, **{name: f"{endpoint}_{name}" for name in value_columns}}
        )
        pairs = pairs.join(renamed, [endpoint, *by])
    return pairs


def item_graph(
    baskets: DataFrame, items_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build adjacency lists: (``by``, node, neighbors, counts, neighbors_size).

    ``counts`` is the number of baskets containing the node. Isolated nodes are kept. Edges are
    aggregated before neighbors are collected, so the task for a high-degree node receives each
    neighbor once, regardless of the edge's weight.
    """
    is_self_loop = col("src") == col("dst")
    return (
        symmetrize_edges(item_edges(baskets, items_column, by, loops=True))
        .groupBy(*by, col("src").alias("node"))
        .agg(
            collect_sorted_list(when(~is_self_loop, col("dst"))).alias("neighbors"),
            F.max(when(is_self_loop, col("weight"))).alias("counts"),
        )
        .withColumn("neighbors_size", size("neighbors"))
    )


def item_degrees(
    baskets: DataFrame, items_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, node, degree) without building adjacency lists."""
    edges = symmetrize_edges(item_edges(baskets, items_column, by, loops=True))
    degree = (count("*") - 1).cast("int").alias("degree")
    return edges.groupBy(*by, col("src").alias("node")).agg(degree)


def add_missing_nodes(graph: DataFrame, catalogue_size: int) -> DataFrame:
    """Add isolated nodes for the indexes missing from a graph built on a subset of users."""
    nodes = graph.sparkSession.range(1, catalogue_size + 1).select(
        col("id").cast("int")
    )
    return (
        nodes.toDF("node")
        .join(graph.hint("merge"), "node", "left")
        .withColumn("neighbors", coalesce("neighbors", array().cast("array<int>")))
        .fillna(0, ["counts", "neighbors_size"])
    )


def user_edges(
    likes: DataFrame,
    weight_columns: Mapping[str, str],
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Build user-user co-occurrence edges from distinct (domain, product, user) rows.

    ``weight_columns`` maps each domain to the output column counting its shared products, and
    ``weight`` is their sum. No products are filtered out, so the output is quadratic in a popular
    product's user count; see :mod:`recprep.operators.similarity` to compute only the strong edges.
    """
    pairs = generate_member_pairs(likes, ["domain", "product"], "user", block_size)
    shared_counts = [
        count_if(col("domain") == name).alias(column)
        for name, column in weight_columns.items()
    ]
    return pairs.groupBy("src", "dst").agg(*shared_counts, count("*").alias("weight"))


def cross_domain_cooccurrences(
    baskets: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Return (src, dst, weight), counting the users who like both a source and a target product."""
    return (
        baskets.select(explode(source_column).alias("src"), target_column)
        .select("src", explode(target_column).alias("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def cross_domain_edges(baskets: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Build source-to-target edges from stored baskets, keyed by product id, with their ``lift``.

    Lift is the observed weight divided by the expected weight if the two likes were independent.
    """
    edges = cross_domain_cooccurrences(
        with_item_user_counts(baskets, spec.domains), spec.source.ids, spec.target.ids
    )
    lift = col("weight") * float(baskets.count()) / col("src.fans") / col("dst.fans")
    return edges.select(
        col("src.id").alias(f"{spec.source.item}_id"),
        col("dst.id").alias(f"{spec.target.item}_id"),
        "weight",
        lift.alias("lift"),
    )
