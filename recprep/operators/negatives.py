"""Negative sampling in long format, for accounts too large to fit in one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
)

from recprep.config import Domain
from recprep.functions import sampling
from recprep.operators.indexing import with_group_row_number
from recprep.operators.skew import (
    skew_join,
    filter_keys_by_aggregate,
    get_shuffle_partitions,
)
from recprep.operators.training import indexed_likes
from recprep.runtime import materialize, materialize_with_size

# Maximum number of likes collected into one array, and of draws generated from one row.
MAX_LIKES_PER_ROW = 2000

_CUSTOMER_KEY = ["customer_id"]


def negative_rows(
    reviews: DataFrame,
    domain: Domain,
    seed: int,
    max_likes_per_row: int = MAX_LIKES_PER_ROW,
) -> DataFrame:
    """Sample one negative index per like, as (customer_id, draw_no, negative, negative_count).

    The negatives match ``sample_all_customers`` and are numbered in ascending order. Accounts
    exceeding ``max_likes_per_row`` get identical samples, but computed across many tasks.
    """
    likes, catalogue_size = indexed_likes(reviews, domain)
    likes = materialize(likes)
    random_key = sampling.random_key(domain.negatives, seed, "customer_id")
    like_count = count("*")
    bulk_accounts, counts = filter_keys_by_aggregate(
        likes, _CUSTOMER_KEY, like_count > max_likes_per_row, like_count.alias("held")
    )

    negatives = sampling.sample_negatives(col("liked"), catalogue_size, random_key)
    samples = (
        skew_join(likes, bulk_accounts, _CUSTOMER_KEY, "left_anti", counts)
        .groupBy(_CUSTOMER_KEY)
        .agg(collect_list("index").alias("liked"))
        .withColumn("negatives", negatives)
        .select("*", posexplode_outer("negatives").alias("place", "negative"))
        .filter(col("place").isNotNull())
        .select("customer_id", col("place") + 1, "negative", size("negatives"))
    )
    if not bulk_accounts.rows.isEmpty():
        bulk_likes = materialize(
            skew_join(likes, bulk_accounts, _CUSTOMER_KEY, "left_semi", counts)
        )
        samples = samples.union(
            _sample_negatives_exploded(
                bulk_accounts.rows, bulk_likes, lit(catalogue_size), random_key
            )
        )
    return samples.toDF("customer_id", "draw_no", "negative", "negative_count")


def _sample_negatives_exploded(
    accounts: DataFrame, likes: DataFrame, catalogue_size: Column, random_key: Column
) -> DataFrame:
    """Compute the equivalent of ``sample_negatives`` using one row per array element."""
    like_count = col("held")
    sample_size = col("wanted")
    accounts = accounts.withColumn(
        "wanted", least(like_count, catalogue_size - like_count).cast("int")
    )

    def exclude_liked(candidates: DataFrame) -> DataFrame:
        return candidates.join(
            likes.hint("merge"), ["customer_id", "index"], "left_anti"
        )

    sparse_accounts = accounts.filter(sampling.is_sparse(like_count, catalogue_size))
    draws = materialize(
        _explode_range(
            sparse_accounts,
            sampling.draws_needed(sample_size, like_count, catalogue_size),
        )
        .groupBy(
            "customer_id",
            sampling.draw_index(catalogue_size, random_key, col("n")).alias("index"),
            "wanted",
        )
        .agg(F.min("n").cast("long").alias("turn"))
        .transform(exclude_liked)
    )
    fully_sampled = materialize_with_size(
        draws.groupBy("customer_id", "wanted")
        .count()
        .filter(col("count") >= sample_size)
    )
    fallback_candidates = _explode_range(
        accounts.join(fully_sampled.lookup, _CUSTOMER_KEY, "left_anti"), catalogue_size
    ).select(
        "customer_id",
        col("n").alias("index"),
        "wanted",
        sampling.random_sort_key(random_key, col("n")),
    )
    candidates = skew_join(draws, fully_sampled, _CUSTOMER_KEY, "left_semi").union(
        exclude_liked(fallback_candidates)
    )
    samples = with_group_row_number(candidates, _CUSTOMER_KEY, ["turn"]).filter(
        col("number") <= sample_size
    )
    numbered_samples = with_group_row_number(
        samples.drop("number"), _CUSTOMER_KEY, ["index"]
    )
    return numbered_samples.select(
        "customer_id", col("number").cast("int"), "index", "wanted"
    )


def _explode_range(accounts: DataFrame, max_n: Column) -> DataFrame:
    """Emit one row per account and ``n`` in 1..``max_n``, in chunks spread across partitions."""
    chunk_starts = explode(sequence(lit(1), max_n, lit(MAX_LIKES_PER_ROW)))
    chunks = accounts.withColumn("start", chunk_starts)
    chunk_end = col("start") + least(lit(MAX_LIKES_PER_ROW - 1), max_n - col("start"))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(accounts), "customer_id", "start"
    )
    return repartitioned.withColumn("n", explode(sequence("start", chunk_end)))
