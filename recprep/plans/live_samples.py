"""Incrementally refresh saved samples while keeping them compatible with a trained model.

Indexes and bins are stable, and a negative is retained for as long as it is valid. The dense
users, dictionaries and samples are three keyed tables under one folder. A refresh writes only
changed rows, is idempotent, and can be restarted at any point.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    posexplode,
    size,
    when,
)

from recprep.config import CUSTOMER, DatasetSpec
from recprep.functions.columns import (
    all_of,
    explode_labeled_rows,
    select_by_label,
    collect_sorted_list,
)
from recprep.functions.folds import user_bin
from recprep.functions.sampling import random_key, sample_negatives, shuffle_indexes
from recprep.operators.baskets import dense_baskets
from recprep.operators.indexing import (
    ENTRY_KEY,
    Dictionary,
    basket_entries,
    build_dictionary,
    encode_users,
    index_and_bin,
)
from recprep.operators.skew import skew_join
from recprep.operators.training import draw_samples, sample_schema
from recprep.plans import refresh
from recprep.plans.settings import JobError
from recprep.runtime import SizedFrame, materialize, materialize_with_size
from recprep.sources.keyed_table import KeyedTable

_INDEX_KEYS = ["kind", "id_index"]


class LiveSamples:
    """The samples of a dataset without popularity pruning, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spec: DatasetSpec):
        self.folder = folder
        self.spec = spec
        self.users = refresh.basket_table(spark, f"{folder}/live_users", spec.domains)
        self.dictionaries = refresh.dictionary_table(
            spark, f"{folder}/live_dictionaries"
        )
        schema = sample_schema(spec)
        self.samples = KeyedTable(
            spark, f"{folder}/live_samples", schema, ["customer_id"]
        )

    def create(self, reviews: DataFrame) -> None:
        """Write the initial snapshot. The folder must not already contain one."""
        self.users.create(dense_baskets(reviews, self.spec.domains))
        users, dictionary = index_and_bin(self.users.read(), self.spec)
        self.dictionaries.create(dictionary.entries)
        self.samples.create(draw_samples(users, dictionary.sizes, self.spec))

    def refresh(self, reviews: DataFrame, latest_changes: SizedFrame) -> None:
        """Apply the latest change per review. ``reviews`` is the snapshot before the changes."""
        if self.samples.version < 0:
            raise JobError(f"{self.folder} holds no samples to refresh")
        domains = self.spec.domains
        refresh.refresh_dense_users(self.users, reviews, latest_changes, domains)
        ids = basket_entries(self.users.read(), domains)
        entries = materialize_with_size(
            refresh.extend_dictionaries(self.dictionaries, ids)
        )
        is_retired = col("status") == "retired"

        affected_keys = self._affected(
            materialize_with_size(entries.rows.filter(is_retired).select(_INDEX_KEYS))
        )
        old_samples = materialize(self.samples.read(only=affected_keys))
        dictionary = Dictionary(entries.rows.drop("status"), Counter(), entries.size)
        users = materialize(
            encode_users(self.users.read(only=affected_keys), dictionary, domains).join(
                old_samples.select("customer_id", *(d.negatives for d in domains)),
                "customer_id",
                "left",
            )
        )
        sampled_negatives = self._top_up(
            users, entries.rows.filter(~is_retired & (col("kind") != CUSTOMER))
        )
        negative_columns = {d.negatives: coalesce(d.item, array()) for d in domains}
        new_samples = materialize(
            users.join(sampled_negatives, "customer_id", "left")
            .withColumns({**negative_columns, "bin": user_bin(self.spec)})
            .select(old_samples.columns)
        )
        deleted_keys = old_samples.select("customer_id").join(
            new_samples, "customer_id", "left_anti"
        )
        changes = new_samples.subtract(old_samples).unionByName(
            deleted_keys, allowMissingColumns=True
        )
        self.samples.merge(
            changes, deleted=col("bin").isNull(), version=self.users.version
        )

    def _indexes(self, samples: DataFrame) -> DataFrame:
        """Return a (customer_id, kind, liked, id_index) row for every positive and negative."""
        arrays = {
            d.item: {"arrays": array(d.negatives, d.indexes)} for d in self.spec.domains
        }
        return (
            samples.select("customer_id", explode_labeled_rows("kind", arrays))
            .select(
                "customer_id", "kind", posexplode("arrays").alias("liked", "id_index")
            )
            .withColumn("liked", col("liked").cast("boolean"))
            .withColumn("id_index", explode("id_index"))
        )

    def _affected(self, retired_indexes: SizedFrame) -> SizedFrame:
        """Return the ids of users with changed likes, a retired negative, or too few negatives."""
        samples = self.samples.read()
        has_enough_negatives = all_of(
            size(d.negatives) == size(d.indexes) for d in self.spec.domains
        )
        retired_negatives = skew_join(
            self._indexes(samples).filter(~col("liked")), retired_indexes, _INDEX_KEYS
        )
        return materialize_with_size(
            self.users.changed_keys(since=self.samples.version)
            .rows.union(retired_negatives.select("customer_id"))
            .union(samples.filter(~has_enough_negatives).select("customer_id"))
            .distinct()
        )

    def _top_up(self, users: DataFrame, products: DataFrame) -> DataFrame:
        """Return each user's still-valid and newly sampled negatives, in one array per kind.

        Retired indexes leave gaps, so sampling uses a contiguous product index (``slot``).
        """
        slot_dictionary = build_dictionary(products)
        slots = materialize_with_size(
            slot_dictionary.entries.withColumnRenamed("id_index", "slot")
            .join(products.hint("merge"), ENTRY_KEY)
            .select(*_INDEX_KEYS, "slot")
        )
        catalogue_size = select_by_label(
            "kind", {d.item: slot_dictionary.sizes[d.item] for d in self.spec.domains}
        )
        sampling_key = random_key(
            f"refresh {self.users.version}", self.spec.seed, "kind", "customer_id"
        )
        valid_negatives = shuffle_indexes(
            array_except("unliked", "liked"), sampling_key
        )
        excluded_slots = concat("liked", "kept")
        missing_count = size("liked") - size("kept")
        negative_slots = (
            skew_join(self._indexes(users), slots, _INDEX_KEYS)
            .groupBy("customer_id", "kind")
            .agg(
                _collect_sorted_if("slot", col("liked")),
                _collect_sorted_if("slot", ~col("liked")),
            )
            .toDF("customer_id", "kind", "liked", "unliked")
            .withColumn("kept", F.slice(valid_negatives, 1, size("liked")))
            .withColumn(
                "added",
                sample_negatives(
                    excluded_slots, catalogue_size, sampling_key, missing_count
                ),
            )
            .select(
                "customer_id",
                "kind",
                explode_outer(concat("kept", "added")).alias("slot"),
            )
        )
        kinds = [domain.item for domain in self.spec.domains]
        return (
            negative_slots.join(slots.lookup, ["kind", "slot"])
            .groupBy("customer_id")
            .agg(
                *(
                    _collect_sorted_if("id_index", col("kind") == kind).alias(kind)
                    for kind in kinds
                )
            )
        )

    def traced(self, since: int = 0) -> DataFrame:
        """Decode samples to product ids per domain and user, adding version ``since``'s negatives."""
        domains = self.spec.domains
        old_negatives = self.samples.read(since).select(
            "customer_id", *(col(d.negatives).alias(f"old_{d.item}") for d in domains)
        )
        columns_by_kind = {
            d.item: {
                "positives": d.indexes,
                "negatives": d.negatives,
                "old_negatives": coalesce(f"old_{d.item}", array()),
            }
            for d in domains
        }
        # Most negatives are unchanged, so look up each index once and flag the arrays containing it.
        array_columns = ["positives", "old_negatives", "negatives"]
        membership_flags = [
            array_contains(name, col("id_index")).alias(name) for name in array_columns
        ]
        users = materialize(
            self.samples.read()
            .join(old_negatives.hint("merge"), "customer_id", "left")
            .select("customer_id", explode_labeled_rows("kind", columns_by_kind))
        )
        indexes = users.withColumn(
            "id_index", explode(array_distinct(concat(*array_columns)))
        )
        indexes = indexes.select("customer_id", *_INDEX_KEYS, *membership_flags)
        domain = select_by_label("kind", {d.item: d.name for d in domains})
        return (
            skew_join(
                indexes, materialize_with_size(self.dictionaries.read()), _INDEX_KEYS
            )
            .groupBy(domain.alias("domain"), "customer_id")
            .agg(
                *(
                    _collect_sorted_if("raw_id", col(name)).alias(name)
                    for name in array_columns
                )
            )
            .filter(size("positives") > 0)
            .withColumn("negative_count", size("negatives"))
        )


def _collect_sorted_if(column: str, condition: Column) -> Column:
    return collect_sorted_list(when(condition, col(column)))
