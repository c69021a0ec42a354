"""Graph convolution: compute a weighted sum of neighbor vectors for each node."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lit

from recprep.config import MAX_RATING, MIN_RATING, Domain
from recprep.functions.columns import select_by_label
from recprep.functions.vectors import vector_sum
from recprep.graph.like_graph import LikeGraph
from recprep.operators.interactions import has_valid_rating
from recprep.runtime import materialize, materialize_with_size

STARS = range(MIN_RATING, MAX_RATING + 1)


def convolve(
    edges: DataFrame,
    vectors: DataFrame,
    dim: int,
    reverse: bool = False,
    residual_vectors: DataFrame | None = None,
) -> DataFrame:
    """Propagate (node, vector) along edges (src, dst, weight) and return each node's weighted sum.

    ``vectors`` should be a lookup table. ``reverse`` flips the edge direction, and any
    ``residual_vectors`` are added to their own nodes' sums. Map-side partial aggregation avoids
    skew on high-degree receiving nodes.
    """
    sender_col, receiver_col = ("dst", "src") if reverse else ("src", "dst")
    joined = edges.join(
        vectors.select("node", "vector").toDF(sender_col, "vector"), sender_col
    )
    messages = joined.select(col(receiver_col).alias("node"), "vector", "weight")
    if residual_vectors is not None:
        messages = messages.union(residual_vectors.select("node", "vector", lit(1.0)))
    return messages.groupBy("node").agg(
        vector_sum("vector", dim, "weight").alias("vector")
    )


def rating_profiles(reviews: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Return each product's distribution of valid star ratings as (kind, node_id, vector)."""
    kind = select_by_label("domain", {domain.name: domain.item for domain in domains})
    fractions = [
        count_if(col("star_rating") == rating) / count("*") for rating in STARS
    ]
    return (
        reviews.filter(has_valid_rating())
        .groupBy(col("product_id").alias("node_id"), kind.alias("kind"))
        .agg(array(*fractions).alias("vector"))
    )


def propagate_rating_profiles(
    graph: LikeGraph, reviews: DataFrame, domains: Sequence[Domain], num_layers: int = 3
) -> DataFrame:
    """Average the product profiles and their convolutions into (kind, node_id, star_1..star_5).

    User vectors start at zero, so the layers alternate between products and users, and each layer
    needs only one edge direction.
    """
    edges = materialize(graph.normalized_links())
    profiles = rating_profiles(reviews, domains).hint("shuffle_hash")
    layer_outputs = [
        materialize_with_size(
            graph.nodes.join(profiles, ["node_id", "kind"]).select("node", "vector")
        )
    ]
    for layer in range(num_layers):
        layer_outputs.append(
            materialize_with_size(
                convolve(edges, layer_outputs[-1].lookup, len(STARS), layer % 2 == 0)
            )
        )
    means = [
        (F.sum(get("vector", i)) / len(layer_outputs)).alias(f"star_{rating}")
        for i, rating in enumerate(STARS)
    ]
    vectors = reduce(DataFrame.union, (layer.rows for layer in layer_outputs))
    return graph.named(vectors.groupBy("node").agg(*means)).fillna(0.0)
