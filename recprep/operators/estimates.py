"""Approximate metrics from bounded-size sketches, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    theta_intersection,
    theta_union,
    when,
    year,
)

from recprep.functions.columns import collect_sorted_list
from recprep.functions.sketches import (
    estimate_cardinality,
    merge_salt,
    merge_sketches,
    build_sketch,
)
from recprep.operators.cooccurrence import join_endpoint_attributes
from recprep.operators.interactions import is_positive
from recprep.operators.skew import skew_join, generate_member_pairs
from recprep.operators.statistics import count_likes_per_id, quantiles
from recprep.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_size,
    ensure_min_partitions,
)
from recprep.sources.reviews import CATEGORY_COLUMN

# 0.8% standard error in at most 128 KiB, for sketches per category.
CATEGORY_PRECISION = 14
# 3% standard error in at most 8 KiB, for sketches per customer and product.
PRODUCT_PRECISION = 10

MAX_BULK_ACCOUNTS = 100

UPPER_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def reach_summaries(reviews: DataFrame) -> DataFrame:
    """Compute the review count and customer and product sketches per category and year."""
    return (
        reviews.filter(col("review_date").isNotNull())
        .groupBy(
            CATEGORY_COLUMN, year("review_date").alias("review_year"), merge_salt()
        )
        .agg(
            count("*").alias("rows"),
            build_sketch("customer_id", CATEGORY_PRECISION).alias("users"),
            build_sketch("product_id", CATEGORY_PRECISION).alias("items"),
        )
        .groupBy(CATEGORY_COLUMN, "review_year")
        .agg(
            F.sum("rows").alias("row_count"),
            merge_sketches("users", CATEGORY_PRECISION).alias("users_sketch"),
            merge_sketches("items", CATEGORY_PRECISION).alias("items_sketch"),
        )
    )


def cumulative_reach(summaries: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct customers and products from the summaries alone."""
    cumulative_window = Window.partitionBy(CATEGORY_COLUMN).orderBy("review_year")
    sides = ("users", "items")
    cumulative_sketches = {
        side: merge_sketches(f"{side}_sketch", CATEGORY_PRECISION).over(
            cumulative_window
        )
        for side in sides
    }
    return summaries.select(
        CATEGORY_COLUMN,
        "review_year",
        "row_count",
        *(estimate_cardinality(f"{side}_sketch").alias(side) for side in sides),
        *(
            estimate_cardinality(cumulative_sketches[side]).alias(f"{side}_to_date")
            for side in sides
        ),
    )


def audience_overlap(reviews: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of positive reviewers for each category pair.

    Reviews are aggregated to one sketch per category before the pairwise comparison.
    """
    audiences = materialize_with_size(
        reviews.filter(is_positive() & col("customer_id").isNotNull())
        .groupBy(CATEGORY_COLUMN, merge_salt())
        .agg(build_sketch("customer_id", CATEGORY_PRECISION).alias("sketch"))
        .groupBy(CATEGORY_COLUMN)
        .agg(merge_sketches("sketch", CATEGORY_PRECISION).alias("sketch"))
    )
    categories = audiences.rows.select(CATEGORY_COLUMN, lit(0).alias("shop"))
    pairs = generate_member_pairs(categories, ["shop"], CATEGORY_COLUMN)
    union_size = estimate_cardinality(
        theta_union("src_sketch", "dst_sketch", CATEGORY_PRECISION)
    )
    intersection_size = estimate_cardinality(
        theta_intersection("src_sketch", "dst_sketch")
    )
    return join_endpoint_attributes(pairs, audiences.lookup, CATEGORY_COLUMN).select(
        col("src").alias("category_a"),
        col("dst").alias("category_b"),
        least(intersection_size, union_size).alias("shared_users"),
        union_size.alias("either_users"),
    )


def estimate_item_degrees(
    likes: DataFrame, precision: int = PRODUCT_PRECISION
) -> DataFrame:
    """Estimate (product_id, counts, neighbors_size) for one domain's co-occurrence graph.

    A product's neighborhood is the union of its customers' baskets. Merging basket sketches is
    linear in the number of likes, whereas enumerating edges is quadratic in basket size.

    To avoid shuffling a bulk account's full sketch once per product, each product records only
    the ids of the bulk accounts that like it (at most :data:`MAX_BULK_ACCOUNTS`). Their sketches
    are merged in after the shuffle.
    """
    likes, row_count = materialize_with_count(likes.select("customer_id", "product_id"))
    likes = ensure_min_partitions(likes)
    exceeds_threshold = count("*") > max(2**precision, row_count / MAX_BULK_ACCOUNTS)
    sketch = build_sketch("product_id", precision).alias("sketch")
    baskets = materialize_with_size(
        likes.groupBy("customer_id").agg(sketch, exceeds_threshold.alias("bulk"))
    )

    is_bulk = col("bulk")
    products = (
        skew_join(likes, baskets, ["customer_id"])
        .withColumn("sketch", when(~is_bulk, col("sketch")))
        .groupBy("product_id")
        .agg(
            count("*").alias("counts"),
            merge_sketches("sketch", precision).alias("sketch"),
            collect_sorted_list(when(is_bulk, col("customer_id"))).alias("accounts"),
        )
    )
    products = ensure_min_partitions(materialize(products))
    bulk_sketches = (
        products.select("accounts")
        .distinct()
        .withColumn("customer_id", explode("accounts"))
        .join(baskets.lookup.filter(is_bulk), "customer_id")
        .groupBy("accounts")
        .agg(merge_sketches("sketch", precision).alias("bulk_sketch"))
    )
    neighborhood_size = estimate_cardinality(
        coalesce(theta_union("sketch", "bulk_sketch", precision), "sketch")
    )
    return skew_join(
        products, materialize_with_size(bulk_sketches), ["accounts"], "left"
    ).select(
        "product_id",
        "counts",
        greatest(neighborhood_size - 1, lit(0)).alias("neighbors_size"),
    )


def activity_quantiles(likes: DataFrame, by: str = CATEGORY_COLUMN) -> DataFrame:
    """Compute upper quantiles and the maximum of likes per customer and per product, by group."""
    quantile_columns = [
        value.alias(name) for name, value in quantiles("likes", UPPER_QUANTILES).items()
    ]
    return (
        count_likes_per_id(likes, by)
        .groupBy(by, "side")
        .agg(count("*").alias("n"), *quantile_columns, F.max("likes").alias("maximum"))
    )
