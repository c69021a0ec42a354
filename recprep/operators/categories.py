"""Customer overlap between categories.

Unlike the dense dataset, which counts likes, these operators count every ingested review,
regardless of its rating or product.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, struct

from recprep.config import MAXIMUM_REVIEWS, MINIMUM_REVIEWS
from recprep.functions.columns import all_of, jaccard
from recprep.operators.cooccurrence import basket_item_pairs
from recprep.operators.skew import filter_keys_by_aggregate
from recprep.runtime import SizedFrame, materialize
from recprep.sources.reviews import CATEGORY_COLUMN, union_with_label


def shared_customers(
    sides: Mapping[str, DataFrame],
    min_reviews: int = MINIMUM_REVIEWS,
    max_reviews: int = MAXIMUM_REVIEWS,
) -> tuple[SizedFrame, DataFrame]:
    """Return customers whose review count on every side is nonzero and within the given bounds.

    Also returns the counts that ``skew_join`` needs to select their reviews in one more pass.
    """
    labelled = union_with_label(
        {name: reviews.select("customer_id") for name, reviews in sides.items()}, "side"
    )
    within_bounds = all_of(
        count_if(col("side") == name).between(max(min_reviews, 1), max_reviews)
        for name in sides
    )
    return filter_keys_by_aggregate(
        labelled.filter(col("customer_id").isNotNull()), ["customer_id"], within_bounds
    )


def category_overlap(
    reviews: DataFrame,
    min_reviews: int = MINIMUM_REVIEWS,
    max_reviews: int = MAXIMUM_REVIEWS,
) -> DataFrame:
    """Count the shared customers for each pair of categories that has at least one.

    ``banded_users`` counts those a run with these bounds would keep. Reviews are first aggregated
    per customer and category, so even high-volume accounts have at most one entry per category.
    """
    customer_categories = (
        reviews.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", col(CATEGORY_COLUMN).alias("name"))
        .agg(count("*").between(min_reviews, max_reviews).alias("banded"))
        .groupBy("customer_id")
        .agg(collect_list(struct("name", "banded")).alias("categories"))
    )
    overlaps = materialize(
        basket_item_pairs(customer_categories, "categories", loops=True)
        .groupBy(
            col("src.name").alias("category_a"), col("dst.name").alias("category_b")
        )
        .agg(
            count("*").alias("shared_users"),
            count_if(col("src.banded") & col("dst.banded")).alias("banded_users"),
        )
    )
    is_self_pair = col("category_a") == col("category_b")
    category_sizes = overlaps.filter(is_self_pair).select("category_a", "shared_users")
    return (
        overlaps.filter(~is_self_pair)
        .join(category_sizes.toDF("category_a", "users_a"), "category_a")
        .join(category_sizes.toDF("category_b", "users_b"), "category_b")
        .select(
            *overlaps.columns,
            jaccard("shared_users", "users_a", "users_b").alias("jaccard")
        )
    )
