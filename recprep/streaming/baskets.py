"""Streaming jobs that incrementally maintain dense users and their co-occurrence edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recprep.config import Domain
from recprep.operators.baskets import (
    basket_columns,
    like_counts,
    with_counts,
    within_bands,
)
from recprep.operators.interactions import LIKE_KEY, like_rows
from recprep.plans.refresh import basket_table, edge_table, refresh_edges
from recprep.runtime import SizedFrame, materialize_with_size
from recprep.sources import files
from recprep.sources.keyed_table import KeyedTable
from recprep.sources.schemas import RATING_SCHEMA
from recprep.streaming.job import TableStreamJob


class DenseUserStream(TableStreamJob):
    """Upsert dense customers, and delete them once a like count exceeds its min/max band.

    State holds one row per like plus exact per-customer counts, and baskets are aggregated only
    for customers within the bands. The job can therefore be restarted with different bands:
    the next batch then re-evaluates all customers.
    """

    schema = RATING_SCHEMA

    def __init__(self, spark: SparkSession, base_path: str, domains: Sequence[Domain]):
        super().__init__(spark, base_path)
        self.domains = domains
        likes_schema = ", ".join(f"{name} string" for name in LIKE_KEY)
        self.likes = KeyedTable(spark, f"{base_path}/likes", likes_schema, LIKE_KEY)
        counts_schema = ", ".join(
            ["customer_id string", *(f"{d.count} bigint" for d in domains)]
        )
        self.counts = KeyedTable(
            spark, f"{base_path}/counts", counts_schema, ["customer_id"]
        )
        self.users = basket_table(spark, f"{base_path}/dense_users", domains)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return like_rows(stream_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        incoming_likes = materialize_with_size(batch_df.distinct())
        existing_df = self.likes.read(version - 1, only=incoming_likes)
        new_likes_df = self.likes.merge(
            incoming_likes.rows.join(existing_df, LIKE_KEY, "left_anti"),
            version=version,
        )
        count_changes_df = self.counts.add(
            like_counts(new_likes_df, self.domains), version
        )
        if self.users.version >= version:
            return
        dense_flags = (
            self._judge_all(version)
            if self._bands_changed(version)
            else self._judge(count_changes_df)
        )
        dense_users = SizedFrame(dense_flags.rows.filter("dense"), dense_flags.size)
        likes_df = self.likes.read(version, only=dense_users)
        baskets_df = likes_df.groupBy("customer_id").agg(*basket_columns(self.domains))
        deletes_df = dense_flags.rows.filter(~col("dense"))
        changes_df = with_counts(baskets_df, self.domains).unionByName(
            deletes_df, allowMissingColumns=True
        )
        self.users.merge(changes_df, deleted=~col("dense"), version=version)

    def _judge(self, count_changes_df: DataFrame) -> SizedFrame:
        """Return (customer_id, dense) for customers with new likes who are or were dense."""
        was_dense, is_dense = (
            within_bands(self.domains, prefix) for prefix in ("old_", "new_")
        )
        return materialize_with_size(
            count_changes_df.filter(was_dense | is_dense).select(
                "customer_id", is_dense.alias("dense")
            )
        )

    def _judge_all(self, version: int) -> SizedFrame:
        dense_df = self.counts.read(version).filter(within_bands(self.domains))
        flags_df = dense_df.select("customer_id", lit(True).alias("dense")).union(
            self.users.read().select("customer_id", lit(False))
        )
        return materialize_with_size(
            flags_df.groupBy("customer_id").agg(F.max("dense").alias("dense"))
        )

    def _bands_changed(self, version: int) -> bool:
        """Record this version's bands and return whether the previous version's may differ."""
        log_dir = f"{self.folder}/bands"
        current_bands = ",".join(
            f"{d.name}:{d.min_likes}-{d.max_likes}" for d in self.domains
        )
        log_files = [
            name for name in files.list_names(self.spark, log_dir) if name.isdigit()
        ]
        latest_entry = (
            files.read_text(self.spark, f"{log_dir}/{log_files[-1]}")
            if log_files
            else "0 none"
        )
        start_version, logged_bands = latest_entry.split()
        if logged_bands != current_bands:
            files.write_text(
                self.spark,
                f"{log_dir}/{len(log_files):06d}",
                f"{version} {current_bands}",
            )
        return version > 1 and (
            logged_bands != current_bands or int(start_version) == version
        )

    def result(self) -> DataFrame:
        return self.users.read()


class ItemEdgeStream(DenseUserStream):
    """Maintain (domain, src, dst, weight), retracting weight from customers who exceed a band."""

    def __init__(self, spark: SparkSession, base_path: str, domains: Sequence[Domain]):
        super().__init__(spark, base_path, domains)
        self.edges = edge_table(spark, f"{base_path}/edges")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        super().apply(batch_df, version)
        refresh_edges(self.edges, self.users, self.domains)

    def result(self) -> DataFrame:
        return self.edges.read()
