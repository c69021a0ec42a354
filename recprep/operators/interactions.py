"""Derive likes from reviews and compute product popularity.

A *like* is a distinct (customer, product) pair with non-null ids and at least one positive
review. A low rating for the same pair does not cancel it. Ids are compared exactly, without
trimming or case folding, and the same product id in two domains identifies two products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, count_distinct

from recprep.config import MAX_RATING, MIN_RATING, NEUTRAL_RATING, Domain
from recprep.functions.columns import select_by_label
from recprep.operators.skew import skew_join, filter_keys_by_aggregate

PRODUCT_KEY = ["product_id", "domain"]
LIKE_COLUMNS = ["domain", "customer_id", "product_id"]
# Stored tables are partitioned by their first key column, which must have high cardinality.
LIKE_KEY = ["customer_id", "domain", "product_id"]


def has_valid_rating() -> Column:
    return col("star_rating").between(MIN_RATING, MAX_RATING)


def is_positive(threshold: float = NEUTRAL_RATING) -> Column:
    return col("star_rating") > threshold


def supports_like() -> Column:
    """Check whether a review is positive and has non-null customer and product ids."""
    return (
        is_positive() & col("customer_id").isNotNull() & col("product_id").isNotNull()
    )


def positive_pairs(reviews: DataFrame, threshold: float = NEUTRAL_RATING) -> DataFrame:
    """Count positive ``reviews`` per customer-product pair. Null ids are grouped as one value."""
    return (
        reviews.filter(is_positive(threshold))
        .groupBy(LIKE_COLUMNS)
        .agg(count("*").alias("reviews"))
    )


def like_rows(reviews: DataFrame, by: str = "domain") -> DataFrame:
    """Return (``by``, customer_id, product_id) per review supporting a like, keeping duplicates."""
    return reviews.filter(supports_like()).select(by, "customer_id", "product_id")


def distinct_likes(reviews: DataFrame, by: str = "domain") -> DataFrame:
    """Return deduplicated likes. Shuffling on the full pair avoids skew from any single id."""
    return like_rows(reviews, by).distinct()


def product_popularity(likes: DataFrame, approximate: bool = False) -> DataFrame:
    """Count the distinct ``users`` who like each product. The input may contain duplicates.

    ``approximate`` saves one shuffle at the cost of about 3% error.
    """
    return likes.groupBy(PRODUCT_KEY).agg(
        _count_distinct_users(approximate).alias("users")
    )


def _count_distinct_users(approximate: bool) -> Column:
    if approximate:
        return approx_count_distinct("customer_id", rsd=0.03)
    return count_distinct("customer_id")


def popularity_threshold(domains: Sequence[Domain]) -> Column:
    """Return the minimum user count for a product to be popular in the row's domain."""
    return select_by_label(
        "domain", {domain.name: domain.min_users for domain in domains}
    )


def with_popularity(
    likes: DataFrame, min_users: Column | int = 1, approximate: bool = False
) -> DataFrame:
    """Add each product's ``users`` count to like rows and drop products below ``min_users``.

    Aggregating and joining back spreads a hot key across many tasks, whereas a window would
    put all of its rows in one partition.
    """
    user_count = _count_distinct_users(approximate)
    popular_products, counts = filter_keys_by_aggregate(
        likes, PRODUCT_KEY, user_count >= min_users, user_count.alias("users")
    )
    return skew_join(likes, popular_products, PRODUCT_KEY, counts=counts).select(
        *likes.columns, "users"
    )
