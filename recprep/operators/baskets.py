"""Build baskets: sorted arrays of the products that a customer likes in a domain.

*Dense* users are customers whose basket sizes fall within every domain's band (``min_likes`` to
``max_likes``). This bounds the work per row for any operation that fans out from their baskets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    size,
    sort_array,
    when,
)

from recprep.config import Domain
from recprep.functions.columns import all_of, explode_labeled_rows, collect_sorted_list
from recprep.operators.interactions import (
    LIKE_COLUMNS,
    is_positive,
    like_rows,
    popularity_threshold,
    with_popularity,
)
from recprep.operators.skew import (
    salted_distinct_semi_join,
    skew_join,
    filter_keys_by_aggregate,
    estimate_num_tasks,
)
from recprep.runtime import materialize

_MAX_BITMASK_BAND = 60


def in_domain(domain: Domain) -> Column:
    return col("domain") == domain.name


def within_bands(domains: Sequence[Domain], prefix: str = "") -> Column:
    """Return whether a row's like counts fall within every domain's band."""
    return all_of(
        col(prefix + d.count).between(d.min_likes, d.max_likes) for d in domains
    )


def like_counts(likes: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Count each customer's distinct likes, one column per domain."""
    counts = [count_if(in_domain(d)).cast("int").alias(d.count) for d in domains]
    return likes.groupBy("customer_id").agg(*counts)


def dense_baskets(reviews: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Return one row per dense user, with the basket and its size for each domain.

    Products are filtered first and users second, once each, so a retained product may end up with
    fewer users than its threshold. High-volume accounts are dropped before baskets are aggregated.
    """
    likes = like_rows(reviews)
    if any(domain.min_users > 1 for domain in domains):
        likes = materialize(
            with_popularity(likes, popularity_threshold(domains)).drop("users")
        )
    candidates, counts = filter_keys_by_aggregate(
        likes, ["customer_id"], all_of(map(_may_be_dense, domains))
    )
    baskets = (
        skew_join(likes, candidates, ["customer_id"], "left_semi", counts)
        .groupBy("customer_id")
        .agg(*(sort_array(collect_set(_product_in(d))).alias(d.ids) for d in domains))
    )
    return with_counts(baskets, domains).filter(within_bands(domains))


def _may_be_dense(domain: Domain) -> Column:
    """Return an aggregate prefilter on a customer's likes, true for all dense users and few others.

    The row count is an upper bound on distinct likes, and the popcount of a 64-bit mask of product
    hashes is a lower bound. Neither causes false negatives, and an account with a few hundred
    likes sets too many bits to pass. Wider bands fall back to an exact distinct count.
    """
    if domain.max_likes > _MAX_BITMASK_BAND:
        return count_distinct(_product_in(domain)).between(
            domain.min_likes, domain.max_likes
        )
    bit = when(in_domain(domain), expr("shiftleft(1L, hash(product_id))"))
    return (count(bit) >= domain.min_likes) & (
        bit_count(bit_or(bit)) <= domain.max_likes
    )


def cross_domain_likes(reviews: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Return one row per like for customers with a positive review in every domain.

    Each row includes the customer's like count per domain. Likes are never collected into arrays.
    """
    positive_reviews = reviews.filter(is_positive() & col("customer_id").isNotNull())
    pairs = materialize(positive_reviews.select(LIKE_COLUMNS).distinct())
    sizes = [
        count(_product_in(domain)).cast("int").alias(domain.count) for domain in domains
    ]
    shared_users, counts = filter_keys_by_aggregate(
        pairs, ["customer_id"], _in_all_domains(domains), *sizes
    )
    likes = skew_join(pairs.dropna(), shared_users, ["customer_id"], counts=counts)
    return likes.select(*LIKE_COLUMNS, *(domain.count for domain in domains))


def _in_all_domains(domains: Sequence[Domain]) -> Column:
    return all_of(bool_or(in_domain(domain)) for domain in domains)


def cross_domain_baskets(reviews: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Return the full baskets of customers with a positive review in every domain.

    A basket is empty if all of its positive reviews lack a product id. No bands apply, so rows for
    high-volume accounts can be arbitrarily large. Other customers and duplicates are removed in
    parallel beforehand, so each task receives only the data that it outputs. The partition count
    scales with the input, so more reviews produce more tasks rather than larger ones.
    """
    likes = reviews.filter(is_positive() & col("customer_id").isNotNull()).select(
        LIKE_COLUMNS
    )
    shared_users, counts = filter_keys_by_aggregate(
        likes, ["customer_id"], _in_all_domains(domains)
    )
    num_partitions = estimate_num_tasks(counts)
    pairs = salted_distinct_semi_join(
        num_partitions, likes, shared_users, ["customer_id"], counts
    )
    by_customer = pairs.repartition(num_partitions, "customer_id").groupBy(
        "customer_id"
    )
    return with_counts(by_customer.agg(*basket_columns(domains)), domains)


def basket_columns(domains: Sequence[Domain]) -> list[Column]:
    """Return aggregates that collect a customer's deduplicated likes into one basket per domain."""
    return [
        collect_sorted_list(_product_in(domain)).alias(domain.ids) for domain in domains
    ]


def _product_in(domain: Domain) -> Column:
    return when(in_domain(domain), col("product_id"))


def with_counts(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    return baskets.withColumns({domain.count: size(domain.ids) for domain in domains})


def explode_baskets(
    baskets: DataFrame, domains: Sequence[Domain], *extra_columns: Column | str
) -> DataFrame:
    """Explode baskets to long format: (customer_id, ``extra_columns``, domain, product_id)."""
    domain_rows = explode_labeled_rows(
        "domain", {domain.name: {"product_id": domain.ids} for domain in domains}
    )
    stacked = baskets.select("customer_id", *extra_columns, domain_rows)
    return stacked.withColumn("product_id", explode("product_id"))


def basket_schema(domains: Sequence[Domain]) -> str:
    """Return the DDL schema of the saved dense users table."""
    id_fields = [f"{domain.ids} array<string>" for domain in domains]
    count_fields = [f"{domain.count} int" for domain in domains]
    return ", ".join(["customer_id string", *id_fields, *count_fields])
