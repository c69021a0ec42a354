"""Embeddings from iterated random projection, and user clustering based on them.

Repeatedly averaging random vectors between baskets and products gives similar embeddings to
nodes with overlapping neighborhoods (Chen et al., "Fast and accurate network embeddings via very
sparse random projection", CIKM 2019). This needs a few passes over the likes and no edge list.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from recprep.config import DatasetSpec, Domain
from recprep.functions.vectors import random_vector, vector_sum, with_unit_length, zeros
from recprep.graph.convolution import convolve
from recprep.operators.baskets import explode_baskets
from recprep.operators.indexing import basket_entries, build_dictionary
from recprep.operators.skew import skew_join
from recprep.runtime import (
    SizedFrame,
    materialize_lookup,
    materialize,
    materialize_with_size,
    ensure_min_partitions,
)
from recprep.sources.stages import write_stage

EMBEDDING_DIM = 32


def _random_projection(edges: DataFrame, dim: int, seed: int) -> SizedFrame:
    """For each ``dst``, sum the random vectors of its ``src`` neighbors and L2-normalize."""
    vectors = edges.select(
        col("dst").alias("node"), random_vector("src", seed, dim).alias("draw")
    )
    sums = vectors.groupBy("node").agg(vector_sum("draw", dim).alias("vector"))
    return materialize_with_size(with_unit_length(sums, dim))


def _propagate_round_trip(
    edges: DataFrame, vectors: SizedFrame, dim: int
) -> SizedFrame:
    """Average vectors from ``dst`` to ``src`` and back, normalizing so hubs do not dominate."""
    src_vectors = materialize_lookup(
        with_unit_length(convolve(edges, vectors.lookup, dim, True), dim)
    )
    return materialize_with_size(
        with_unit_length(convolve(edges, src_vectors, dim), dim)
    )


def item_embeddings(
    baskets: DataFrame, domain: Domain, seed: int = 1, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Return (node, product_id, embedding) for the products in materialized baskets.

    Embeddings have unit length. Node 0 is a zero vector used for padding.
    """
    entries = basket_entries(baskets, [domain], customers=False)
    dictionary = build_dictionary(entries)
    edges = materialize(
        entries.join(dictionary.lookup(domain.item, "raw_id", "dst"), "raw_id").select(
            xxhash64("customer_id").alias("src"), "dst", lit(1.0).alias("weight")
        )
    )
    first_pass = _propagate_round_trip(edges, _random_projection(edges, dim, seed), dim)
    second_pass = _propagate_round_trip(edges, first_pass, dim)
    vectors = first_pass.rows.union(second_pass.rows)
    sums = vectors.groupBy("node").agg(vector_sum("vector", dim).alias("vector"))
    embeddings = (
        with_unit_length(sums, dim)
        .join(dictionary.lookup(domain.item, "product_id", "node"), "node")
        .select("node", "product_id", col("vector").alias("embedding"))
    )
    padding = baskets.sparkSession.range(0, 1, 1, 1).select(
        lit(0), lit(None), zeros(dim)
    )
    return embeddings.union(padding)


def cluster_users(
    baskets: DataFrame, spec: DatasetSpec, model_path: str, num_clusters: int = 20
) -> DataFrame:
    """Return (customer_id, cluster, cluster_size) by k-means on embeddings of materialized baskets.

    Users with identical likes share one node, so they get the same cluster and duplicates cannot
    bias the centroids. Saves the k-means model and the node embeddings.
    """
    basket_hash = xxhash64(spec.source.ids, lit(spec.target.name), spec.target.ids)
    product_hash = xxhash64("domain", "product_id")
    likes = explode_baskets(baskets, spec.domains, basket_hash.alias("dst"))
    edges = likes.select(product_hash.alias("src"), "dst", lit(1.0).alias("weight"))
    edges = ensure_min_partitions(materialize(edges.distinct()))
    embeddings = _propagate_round_trip(
        edges, _random_projection(edges, EMBEDDING_DIM, spec.seed), EMBEDDING_DIM
    )
    points = write_stage(embeddings.rows, f"{model_path}/tastes").select(
        "node", array_to_vector("vector").alias("features")
    )
    if points.count() > 1:
        # The points are unit vectors, so the fit stops once no centroid moves by 1% of their norm.
        kmeans = KMeans(
            k=num_clusters,
            tol=0.01,
            maxIter=200,
            seed=spec.seed,
            predictionCol="cluster",
        )
        kmeans.fit(points).write().overwrite().save(f"{model_path}/centers")
        assignments = (
            KMeansModel.load(f"{model_path}/centers").transform(points).drop("features")
        )
    else:
        assignments = points.select("node", lit(0).alias("cluster"))
    users = skew_join(
        baskets.withColumn("node", basket_hash),
        materialize_with_size(assignments),
        ["node"],
    )
    cluster_sizes = users.groupBy("cluster").agg(count("*").alias("cluster_size"))
    # One row per cluster, so the broadcast size is bounded.
    return users.join(broadcast(cluster_sizes), "cluster").select(
        "customer_id", *cluster_sizes.columns
    )
