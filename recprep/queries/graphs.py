"""Graph construction and graph analytics queries over the dense dataset."""

from pyspark.sql import DataFrame, SparkSession

from recprep.config import BOOKS, MUSIC, STANDARD, VALIDATION_BIN
from recprep.functions.folds import user_bin
from recprep.graph import centrality, connectivity
from recprep.graph.convolution import propagate_rating_profiles
from recprep.graph.like_graph import LikeGraph
from recprep.graph.walks import walk_recommendations
from recprep.operators import cooccurrence, similarity
from recprep.operators.indexing import (
    basket_entries,
    build_dictionary,
    encode_users,
    index_domain,
)
from recprep.operators.interactions import distinct_likes
from recprep.operators.similar_pairs import similar_user_pairs
from recprep.queries import tables
from recprep.runtime import materialize_baskets


def _build_like_graph(spark: SparkSession, data_dir: str) -> LikeGraph:
    return LikeGraph.from_baskets(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD.domains
    )


def item_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's item edge list, weighted by the number of users who like both items."""
    dense_users = tables.materialize_dense_baskets(spark, data_dir)
    dictionary = build_dictionary(
        basket_entries(dense_users, STANDARD.domains, customers=False)
    )
    users = encode_users(dense_users, dictionary, STANDARD.domains)
    baskets = cooccurrence.baskets_by_domain(users, STANDARD.domains, indexed=True)
    return cooccurrence.item_edges(materialize_baskets(baskets), "items", by=["domain"])


def user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges between dense users, weighted by shared likes in books, music and both."""
    edges = _build_like_graph(spark, data_dir).links
    likes = edges.withColumnsRenamed({"src": "user", "dst": "product"})
    return cooccurrence.user_edges(
        likes, {d.name: f"{d.item}_weight" for d in STANDARD.domains}
    )


def leak_free_item_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the music graph without validation users, keeping the full dataset's indexes."""
    baskets, dictionary = index_domain(
        tables.materialize_dense_baskets(spark, data_dir), MUSIC
    )
    training_baskets = baskets.filter(user_bin(STANDARD) != VALIDATION_BIN)
    graph = cooccurrence.item_graph(training_baskets, MUSIC.indexes)
    return cooccurrence.add_missing_nodes(graph, dictionary.sizes[MUSIC.item])


def cross_domain_item_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book-to-music co-occurrence edges from dense users' likes, with each edge's lift."""
    return cooccurrence.cross_domain_edges(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )


def user_item_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric, degree-normalized adjacency matrix of users, books and music."""
    return _build_like_graph(spark, data_dir).adjacency()


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbors in its item graph."""
    return similarity.similar_items(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD.domains
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dense user's ten nearest neighbors by book likes, with their music overlap."""
    return similarity.similar_users(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )


def approx_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense user pairs whose likes have Jaccard similarity >= 0.3. May miss a few pairs."""
    return similar_user_pairs(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )


def item_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each music product."""
    baskets, dictionary = index_domain(
        tables.materialize_dense_baskets(spark, data_dir), MUSIC
    )
    counts = centrality.triangle_counts(baskets, MUSIC.indexes)
    return dictionary.decode(counts, MUSIC.item, "node").withColumnRenamed(
        "node", "product_id"
    )


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each book in the weighted book graph."""
    baskets, dictionary = index_domain(
        tables.materialize_dense_baskets(spark, data_dir), BOOKS
    )
    ranks = centrality.pagerank(baskets, BOOKS.indexes)
    return dictionary.decode(ranks, BOOKS.item, "node").withColumnRenamed(
        "node", "product_id"
    )


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each music product to a community using ten iterations of label propagation."""
    baskets, dictionary = index_domain(
        tables.materialize_dense_baskets(spark, data_dir), MUSIC
    )
    labels = centrality.label_propagation(baskets, MUSIC.indexes)
    decoded_labels = dictionary.decode(labels, MUSIC.item, "community", "node")
    return decoded_labels.withColumnRenamed("node", "product_id")


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likes in the k-core: at least ten per product and ten per customer per domain."""
    likes = distinct_likes(tables.read_domain_reviews(spark, data_dir))
    return connectivity.compute_k_core(likes, STANDARD.domains)


def like_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each user and product, to detect disconnected subgraphs."""
    return connectivity.like_components(_build_like_graph(spark, data_dir))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the most liked book to each user and product."""
    return connectivity.hops_from_top_product(_build_like_graph(spark, data_dir), BOOKS)


def graph_feature_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate product rating profiles over the user-item graph with three convolution layers."""
    reviews = tables.read_domain_reviews(spark, data_dir)
    return propagate_rating_profiles(
        _build_like_graph(spark, data_dir), reviews, STANDARD.domains
    )


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new music products per dense user using approximate personalized PageRank."""
    return walk_recommendations(
        _build_like_graph(spark, data_dir), MUSIC, seed=STANDARD.seed
    )
