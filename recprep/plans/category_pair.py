"""Jobs over the category store: extract a category, pair two, and build the pair's graphs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, sort_array, when

from recprep.config import CUSTOMER, MAXIMUM_REVIEWS, MINIMUM_REVIEWS
from recprep.functions.columns import select_by_label
from recprep.functions.sampling import random_key, sample_negatives
from recprep.operators.categories import shared_customers
from recprep.operators.cooccurrence import item_edges, user_edges
from recprep.operators.indexing import build_dictionary, column_dictionary
from recprep.operators.interactions import is_positive
from recprep.plans.settings import JobError
from recprep.runtime import materialize, run_concurrently, ensure_min_partitions
from recprep.sources.files import encode_folder_name
from recprep.sources.reviews import CATEGORY_COLUMN, read_category, union_with_label
from recprep.sources.stages import read_stage, write_stage

EDGE_SCHEMA = "src int, dst int, weight bigint"


@dataclass(frozen=True)
class PairPaths:
    """Output paths for a pair of source and target categories."""

    output_path: str
    source: str
    target: str

    def __post_init__(self) -> None:
        if self.source == self.target:
            raise JobError(f"source and target are both {self.source!r}")

    @property
    def categories(self) -> tuple[str, str]:
        return self.source, self.target

    def path(self, name: str) -> str:
        return f"{self.output_path}/{encode_folder_name(self.source + self.target)}/{encode_folder_name(name)}"

    def reviews(self, category: str) -> str:
        return self.path(f"{category}_reviews")

    def product_ids(self, category: str) -> str:
        return self.path(f"{category}_product_ids")

    @property
    def customer_ids(self) -> str:
        return self.path("common_customer_ids")

    @property
    def product_edges(self) -> str:
        return self.path("product_edges")

    def customer_edges(self, side: str | None = None) -> str:
        """Return the edge list path for ``side`` ("source" or "target"), or for both if omitted."""
        return self.path(f"customer_edges_by_{side}" if side else "customer_edges")

    @property
    def samples(self) -> str:
        return self.path("positive_negative_samples")


def get_domain_path(output_path: str, category: str) -> str:
    return f"{output_path}/{encode_folder_name(category)}"


def extract_category(
    spark: SparkSession, store_path: str, category: str, output_path: str
) -> DataFrame:
    """Copy one category's reviews, unchanged, from the store to its own domain folder."""
    reviews = read_category(spark, store_path, category)
    return write_stage(reviews, get_domain_path(output_path, category))


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame]) -> None:
    run_concurrently(
        spark, lambda path: write_stage(outputs[path], path), outputs, len(outputs)
    )


def save_shared_reviews(
    source: DataFrame,
    target: DataFrame,
    paths: PairPaths,
    min_reviews: int = MINIMUM_REVIEWS,
    max_reviews: int = MAXIMUM_REVIEWS,
) -> None:
    """Save the shared customers' indexed reviews for both categories, and the ID dictionaries.

    A shared customer has ``min_reviews`` to ``max_reviews`` reviews in each category, and the same
    index in both. Products are indexed per category; a review without a product gets a null
    product index.
    """
    reviews_by_category = {paths.source: source, paths.target: target}
    eligible_customers, counts = shared_customers(
        reviews_by_category, min_reviews, max_reviews
    )
    customer_dictionary = column_dictionary(
        eligible_customers.rows, "customer_id", CUSTOMER
    )
    customer_columns = (CUSTOMER, "customer_id", "customer_id_index")

    def index_shared_reviews(category: str) -> tuple[str, DataFrame]:
        indexed_reviews = customer_dictionary.attach(
            reviews_by_category[category], *customer_columns, counts=counts
        )
        return category, materialize(indexed_reviews)

    shared_reviews = dict(
        run_concurrently(source.sparkSession, index_shared_reviews, reviews_by_category)
    )
    product_ids = {
        c: df.select(col("product_id").alias("raw_id"))
        for c, df in shared_reviews.items()
    }
    product_dictionary = build_dictionary(union_with_label(product_ids, "kind"))

    outputs = {paths.customer_ids: customer_dictionary.of(*customer_columns)}
    for category, reviews in shared_reviews.items():
        product_columns = (category, "product_id", "product_id_index")
        outputs[paths.product_ids(category)] = product_dictionary.of(*product_columns)
        outputs[paths.reviews(category)] = product_dictionary.attach(
            reviews, *product_columns, "left"
        )
    _write_all(source.sparkSession, outputs)


def read_shared_reviews(spark: SparkSession, paths: PairPaths) -> DataFrame:
    """Read and union the saved reviews of both categories, labeled by ``product_category``."""
    return union_with_label(
        {c: spark.read.parquet(paths.reviews(c)) for c in paths.categories},
        CATEGORY_COLUMN,
    )


def count_rows(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    """Count the rows in each of a few Parquet folders, without reading any columns."""
    dfs_by_name = {
        name: spark.read.schema("unread int").parquet(p) for name, p in paths.items()
    }
    counts = dict(
        union_with_label(dfs_by_name, "name").groupBy("name").count().collect()
    )
    return {name: counts.get(name, 0) for name in paths}


def save_pair_graphs(spark: SparkSession, paths: PairPaths, seed: int = 1) -> None:
    """Build and save a pair's edge lists and samples from its saved reviews and dictionaries."""
    positive_index = when(is_positive(), col("product_id_index"))
    # The pair's review count limits keep these baskets small.
    baskets = ensure_min_partitions(
        materialize(
            read_shared_reviews(spark, paths)
            .groupBy(CATEGORY_COLUMN, "customer_id", "customer_id_index")
            .agg(sort_array(collect_set(positive_index)).alias("positives"))
        )
    )
    catalogue_sizes = count_rows(
        spark, {c: paths.product_ids(c) for c in paths.categories}
    )
    key = random_key("negatives", seed, CATEGORY_COLUMN, "customer_id")
    negatives = sample_negatives(
        col("positives"), select_by_label(CATEGORY_COLUMN, catalogue_sizes), key
    )

    likes = baskets.select(
        col(CATEGORY_COLUMN).alias("domain"),
        explode("positives").alias("product"),
        col("customer_id_index").alias("user"),
    )
    customer_edges = materialize(
        user_edges(likes, {paths.source: "source", paths.target: "target"})
    )

    outputs = {
        paths.product_edges: item_edges(baskets, "positives", by=[CATEGORY_COLUMN]),
        paths.samples: baskets.withColumn("negatives", negatives),
        paths.customer_edges(): customer_edges.select("src", "dst", "weight"),
    }
    for side in ("source", "target"):
        side_edges = customer_edges.select("src", "dst", col(side).alias("weight"))
        outputs[paths.customer_edges(side)] = side_edges.filter(col("weight") > 0)
    _write_all(spark, outputs)


def read_pair_edges(spark: SparkSession, paths: PairPaths) -> DataFrame:
    """Read and union all five saved edge lists of a pair, labeled by ``edge_set``."""
    product_edges = read_stage(
        spark, paths.product_edges, f"{CATEGORY_COLUMN} string, {EDGE_SCHEMA}"
    )
    edge_sets = {"customers": read_stage(spark, paths.customer_edges(), EDGE_SCHEMA)}
    for side, category in zip(("source", "target"), paths.categories):
        side_edges = read_stage(spark, paths.customer_edges(side), EDGE_SCHEMA)
        edge_sets[f"customers_by_{side}"] = side_edges
        edge_sets[f"{side}_products"] = product_edges.filter(
            col(CATEGORY_COLUMN) == category
        ).drop(CATEGORY_COLUMN)
    return union_with_label(edge_sets, "edge_set")


def get_pair_counts(spark: SparkSession, paths: PairPaths) -> dict[str, int]:
    """Count the customers, reviews and products in a pair's saved outputs."""
    return count_rows(
        spark,
        {
            "customers": paths.customer_ids,
            "source_reviews": paths.reviews(paths.source),
            "target_reviews": paths.reviews(paths.target),
            "source_products": paths.product_ids(paths.source),
            "target_products": paths.product_ids(paths.target),
        },
    )
