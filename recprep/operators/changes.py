"""Apply a review change log (inserts, updates, deletes) and compute like and edge deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from recprep.config import Domain
from recprep.operators.cooccurrence import basket_item_pairs, baskets_by_domain
from recprep.operators.interactions import LIKE_COLUMNS, like_rows
from recprep.operators.skew import skew_join, get_shuffle_partitions
from recprep.runtime import SizedFrame, materialize_with_size

REVIEW_KEY = ["review_id", "domain"]
REVIEW_VALUE_COLUMNS = ["customer_id", "product_id", "star_rating", "review_date"]
EDGE_KEY = ["src", "dst", "domain"]


def get_latest_changes(changes: DataFrame, domains: Sequence[Domain]) -> SizedFrame:
    """Return the change with the highest ``change_id`` for each review in the given domains.

    The latest change fully determines the review's state: it either overwrites all values,
    including with nulls, or marks the review as deleted (``withdrawn``). Out-of-order and
    duplicate changes therefore do not affect the result.
    """
    is_delete = col("change_type") == "delete"
    values = [when(~is_delete, col(name)).alias(name) for name in REVIEW_VALUE_COLUMNS]
    state = struct(*values, "change_id", is_delete.alias("withdrawn"))
    return materialize_with_size(
        changes.withColumnRenamed("product_category", "domain")
        .filter(col("domain").isin([domain.name for domain in domains]))
        .groupBy(REVIEW_KEY)
        .agg(max_by(state, "change_id").alias("state"))
        .select(*REVIEW_KEY, "state.*")
    )


def apply_changes(reviews: DataFrame, latest_changes: SizedFrame) -> DataFrame:
    """Apply the latest upserts and deletes. Unchanged rows are kept, including duplicates."""
    unchanged = skew_join(reviews, latest_changes, REVIEW_KEY, "left_anti")
    return (
        latest_changes.rows.filter(~col("withdrawn"))
        .select(reviews.columns)
        .unionByName(unchanged)
    )


def compute_support_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net change (``shift``) in each like's review count when reviews are replaced."""
    return _sum_deltas(
        _union_signed_deltas(like_rows(before), like_rows(after)), LIKE_COLUMNS
    )


def compute_edge_deltas(
    before: DataFrame, after: DataFrame, domains: Sequence[Domain]
) -> DataFrame:
    """Return the edge weight deltas (src, dst, domain, shift) from replacing dense baskets."""
    deltas = _union_signed_deltas(
        baskets_by_domain(before, domains), baskets_by_domain(after, domains)
    )
    # Unchanged baskets cancel out here, before they are exploded into item pairs.
    baskets = _sum_deltas(deltas, ["domain", "items"]).repartition(
        get_shuffle_partitions(deltas)
    )
    return _sum_deltas(
        basket_item_pairs(baskets, "items", ["domain", "shift"]), EDGE_KEY
    )


def _union_signed_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    return removed.withColumn("shift", lit(-1)).union(added.withColumn("shift", lit(1)))


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        deltas.groupBy(*keys)
        .agg(F.sum("shift").alias("shift"))
        .filter(col("shift") != 0)
    )
