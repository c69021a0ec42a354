"""Incrementally refresh saved reviews, dense users, edges and dictionaries as reviews change.

Each refresh writes only changed rows and produces the same result as a full rebuild. It is
idempotent and can be restarted at any point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from recprep.config import Domain
from recprep.functions.columns import all_of
from recprep.operators.baskets import basket_schema, dense_baskets, like_counts
from recprep.operators.changes import (
    EDGE_KEY,
    REVIEW_KEY,
    apply_changes,
    compute_edge_deltas,
    compute_support_deltas,
)
from recprep.operators.cooccurrence import baskets_by_domain, item_edges
from recprep.operators.indexing import ENTRY_KEY, build_dictionary
from recprep.operators.interactions import distinct_likes, supports_like
from recprep.operators.skew import distinct_semi_join, skew_join
from recprep.runtime import (
    SizedFrame,
    create_literal_df,
    materialize,
    materialize_with_size,
    materialize_baskets,
)
from recprep.sources.keyed_table import KeyedTable
from recprep.sources.schemas import RATING_COLUMNS

_EDGE_KEY_SCHEMA = "domain string, src string, dst string"


class StoredReviews:
    """The reviews of all domains, each with its last applied ``change_id``.

    A deleted review is kept as a tombstone, so that an older change cannot restore it.
    """

    SCHEMA = (
        "domain string, review_id bigint, customer_id string, product_id string, "
        "star_rating int, review_date date, change_id bigint, withdrawn boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, REVIEW_KEY)

    def create(self, reviews: DataFrame) -> None:
        initial_metadata = {
            "change_id": lit(None).cast("long"),
            "withdrawn": lit(False),
        }
        self.table.create(reviews.withColumns(initial_metadata))

    def read(
        self, as_of: int | None = None, only: SizedFrame | None = None
    ) -> DataFrame:
        return self.table.read(as_of, only).filter(~col("withdrawn")).drop("withdrawn")

    def merge(
        self, latest_changes: SizedFrame, version: int | None = None
    ) -> DataFrame:
        """Upsert and return the changes that are newer than the stored rows."""
        return self.exchange(latest_changes, version)[1]

    def exchange(
        self, latest_changes: SizedFrame, version: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Merge changes with a single table read and return the (replaced, upserted) rows."""
        stored = materialize(
            self.table.read(None if version is None else version - 1, latest_changes)
        )
        applied_ids = stored.select(
            *REVIEW_KEY, col("change_id").alias("applied_id")
        ).dropna()
        is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
        newer_changes = latest_changes.rows.join(
            applied_ids, REVIEW_KEY, "left"
        ).filter(is_newer)
        upserted = self.table.merge(newer_changes, version=version)
        return (
            skew_join(
                stored,
                SizedFrame(upserted, latest_changes.size),
                REVIEW_KEY,
                "left_semi",
            ),
            upserted,
        )


def basket_table(
    spark: SparkSession, path: str, domains: Sequence[Domain]
) -> KeyedTable:
    """Return a keyed table of dense users and their baskets."""
    if any(domain.min_users > 1 for domain in domains):
        raise ValueError("baskets can be kept current only without popularity pruning")
    return KeyedTable(spark, path, basket_schema(domains), ["customer_id"])


def edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table of weighted edges between product ids."""
    return KeyedTable(spark, path, f"{_EDGE_KEY_SCHEMA}, weight bigint", EDGE_KEY)


def dictionary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table of id-to-index mappings for all kinds of id."""
    return KeyedTable(
        spark, path, "kind string, raw_id string, id_index int", ENTRY_KEY
    )


def refresh_dense_users(
    users: KeyedTable,
    reviews: DataFrame,
    latest_changes: SizedFrame,
    domains: Sequence[Domain],
) -> DataFrame:
    """Apply the latest changes to saved dense users. ``reviews`` is the pre-change snapshot.

    One pass finds the customers whose likes are affected, and a second fetches their likes.
    Returns every user who is dense before or after, with a ``status`` of "entered", "left",
    "changed" or "unchanged" and their like counts after the changes.
    """
    previous_version = users.version
    positive_reviews = reviews.filter(supports_like()).select(
        *REVIEW_KEY, *RATING_COLUMNS
    )
    deltas = compute_support_deltas(
        distinct_semi_join(positive_reviews, latest_changes, REVIEW_KEY),
        latest_changes.rows,
    )
    affected_keys = materialize_with_size(deltas.select("customer_id").distinct())
    old_reviews = materialize(
        distinct_semi_join(positive_reviews, affected_keys, ["customer_id"])
    )
    new_reviews = materialize(
        distinct_semi_join(
            apply_changes(old_reviews, latest_changes), affected_keys, ["customer_id"]
        )
    )

    old_baskets = struct(*(domain.ids for domain in domains)).alias("old")
    old_users = users.read(previous_version, only=affected_keys).select(
        "customer_id", old_baskets
    )
    status = (
        when(col("old").isNull(), "entered")
        .when(col(domains[0].ids).isNull(), "left")
        .when(~all_of(col("old")[d.ids] == col(d.ids) for d in domains), "changed")
    )
    joined = old_users.join(dense_baskets(new_reviews, domains), "customer_id", "full")
    changed_users = materialize(
        joined.withColumn("status", status).dropna(subset="status").drop("old")
    )
    is_removed = col("status") == "left"
    users.merge(changed_users, deleted=is_removed)

    statuses = changed_users.select("customer_id", "status")
    count_columns = [domain.count for domain in domains]
    current_users = (
        users.read()
        .join(statuses, "customer_id", "left")
        .fillna({"status": "unchanged"})
    )
    new_counts = like_counts(distinct_likes(new_reviews), domains)
    removed_users = (
        statuses.filter(is_removed)
        .join(new_counts, "customer_id", "left")
        .fillna(0, count_columns)
    )
    return removed_users.unionByName(current_users.select(removed_users.columns))


def save_edges(
    edges: KeyedTable, baskets: KeyedTable, domains: Sequence[Domain]
) -> None:
    """Create the edge table from a basket table's dense users, with the same version number."""
    dense_users = materialize_baskets(baskets.read())
    weighted_edges = item_edges(
        baskets_by_domain(dense_users, domains), "items", by=["domain"]
    )
    edges.create(weighted_edges, baskets.version)


def refresh_edges(
    edges: KeyedTable, baskets: KeyedTable, domains: Sequence[Domain]
) -> DataFrame:
    """Incrementally update an edge table to the version of its source basket table.

    Only the dense baskets that changed since the edge table's version are expanded. Edges whose
    weight falls to 0 are deleted. Returns (domain, src, dst, old_weight, new_weight) for the edges
    whose weight changed.
    """
    current_version = edges.version
    target_version = baskets.version
    if current_version == target_version:
        return create_literal_df(
            edges.spark, [], f"{_EDGE_KEY_SCHEMA}, old_weight bigint, new_weight bigint"
        )
    changed_keys = baskets.changed_keys(since=current_version)
    old_baskets, new_baskets = (
        baskets.read(version, changed_keys)
        for version in (current_version, target_version)
    )
    deltas = compute_edge_deltas(old_baskets, new_baskets, domains).withColumnRenamed(
        "shift", "weight"
    )
    changed_edges = edges.add(deltas, target_version, deleted=col("weight") == 0)
    return changed_edges.select("domain", "src", "dst", "old_weight", "new_weight")


def extend_dictionaries(dictionaries: KeyedTable, ids: DataFrame) -> DataFrame:
    """Assign the next available indexes to current (kind, raw_id) values that have none.

    Indexes are never changed or reused, so trained embedding tables stay valid. Returns all
    entries with a ``status`` of "kept", "retired" or "added".
    """
    current_ids = materialize(ids.select(ENTRY_KEY).distinct())
    stored_entries = dictionaries.read()
    max_indexes = dict(stored_entries.groupBy("kind").max("id_index").collect())
    new_dictionary = build_dictionary(
        current_ids.join(stored_entries, ENTRY_KEY, "left_anti"), after=max_indexes
    )
    added = dictionaries.merge(new_dictionary.entries).withColumn(
        "status", lit("added")
    )
    existing = stored_entries.join(
        current_ids.withColumn("status", lit("kept")).hint("merge"), ENTRY_KEY, "left"
    )
    return existing.fillna({"status": "retired"}).unionByName(added)
