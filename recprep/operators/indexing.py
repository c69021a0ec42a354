"""Assign contiguous indexes in id order and dictionary-encode baskets with them.

Indexes start at 1, reserving 0 for the padding row of an embedding table. Ids are sorted
lexicographically, so "10" comes before "2".
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
)

from recprep.config import CUSTOMER, DatasetSpec, Domain
from recprep.functions.columns import (
    explode_labeled_rows,
    select_by_label,
    collect_sorted_list,
)
from recprep.functions.folds import user_bin
from recprep.operators.baskets import with_counts
from recprep.operators.skew import skew_join
from recprep.runtime import (
    SizedFrame,
    materialize,
    materialize_with_size,
    estimate_row_bytes,
    materialize_baskets,
)

ENTRY_KEY = ["kind", "raw_id"]
MAX_INDEX = 2**31 - 1

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class Dictionary:
    """Materialized (kind, raw_id, id_index) entries, with the number of ids of each kind."""

    entries: DataFrame
    sizes: Counter
    measured_bytes: int

    def of(self, kind: str, id_column: str, index_column: str) -> DataFrame:
        """Return the entries of one kind, aliased to the given column names."""
        return self.entries.filter(col("kind") == kind).select(
            col("raw_id").alias(id_column), col("id_index").alias(index_column)
        )

    def lookup(self, kind: str, id_column: str, index_column: str) -> DataFrame:
        """Return the result of :meth:`of`, prepared as the lookup side of a join."""
        return self.measured(self.of(kind, id_column, index_column)).lookup

    def attach(
        self,
        df: DataFrame,
        kind: str,
        id_column: str,
        index_column: str,
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join one kind's indexes to ``df``, which may be skewed on ``id_column``."""
        indexes = self.measured(self.of(kind, id_column, index_column))
        joined = skew_join(df, indexes, [id_column], how, counts)
        return joined.select(*df.columns, index_column)

    def decode(self, df: DataFrame, kind: str, *columns: str) -> DataFrame:
        """Replace the indexes in the given columns with their original ids."""
        decoded = df
        for column in columns:
            decoded = decoded.withColumnRenamed(column, "_index")
            decoded = decoded.join(self.lookup(kind, column, "_index"), "_index").drop(
                "_index"
            )
        return decoded.select(df.columns)

    def measured(self, subset: DataFrame) -> SizedFrame:
        """Wrap a subset of the entries, using the full dictionary's size as an upper bound."""
        return SizedFrame(subset, self.measured_bytes)


def _sort_and_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> tuple[SizedFrame, list[Row]]:
    """Return rows with a global ``number``, plus ordered row counts per partition and ``by``.

    After a range sort, each partition numbers its own rows. Only the per-partition counts are
    collected to compute the global offsets. The sorted rows are materialized first, because
    recomputing the sort could produce different partition boundaries.
    """
    row_id = monotonically_increasing_id()
    sorted_df = materialize(df.orderBy(*order_by).withColumn("number", row_id))
    partition_id = shiftright("number", _ROW_OFFSET_BITS).cast("int")
    stats_df = sorted_df.groupBy(partition_id.alias("partition"), *by).agg(
        F.min("number").alias("first"),
        count("*").alias("rows"),
        F.sum(estimate_row_bytes(sorted_df)).alias("size"),
    )
    partition_stats = sorted(stats_df.collect(), key=lambda stats: stats.first)
    offsets = np.zeros(
        max((stats.partition for stats in partition_stats), default=0) + 2, np.int64
    )
    for stats in partition_stats:
        offsets[stats.partition + 1] += stats.rows
    row_number = (
        get(lit(offsets.cumsum()), partition_id)
        + col("number") % 2**_ROW_OFFSET_BITS
        + 1
    )
    return (
        SizedFrame(
            sorted_df.withColumn("number", row_number),
            sum(s.size for s in partition_stats),
        ),
        partition_stats,
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> SizedFrame:
    """Add ``number``, a distributed ``row_number`` (1..n) over the unique key ``order_by``."""
    return _sort_and_number(df, order_by, by=())[0]


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``number``, 1..n per group by the unique key ``order_by``, for groups of any size."""
    numbered = with_row_number(df, [*group_by, *order_by]).rows
    aggregates = [F.min("number").alias("_first"), count("*").alias("row_count")]
    group_stats = materialize_with_size(numbered.groupBy(*group_by).agg(*aggregates))
    row_number = (col("number") - col("_first") + 1).alias("number")
    return skew_join(numbered, group_stats, group_by, counts=group_stats.rows).select(
        *df.columns, row_number
    )


def build_dictionary(
    ids: DataFrame, after: Mapping[str, int] | None = None
) -> Dictionary:
    """Index the distinct non-null ``raw_id`` values of each ``kind`` in a single sort.

    Assumes a small number of kinds. Indexes start at 1, or at ``after[kind] + 1`` if provided.
    """
    distinct_ids = ids.select(ENTRY_KEY).filter(col("raw_id").isNotNull()).distinct()
    numbered, partition_stats = _sort_and_number(distinct_ids, ENTRY_KEY, by=["kind"])
    sizes, offsets = Counter(), {}
    for stats in partition_stats:
        last_index = (after or {}).get(stats.kind, 0)
        offsets.setdefault(stats.kind, last_index - sizes.total())
        sizes[stats.kind] += stats.rows
        if last_index + sizes[stats.kind] > MAX_INDEX:
            raise OverflowError(f"more {stats.kind} ids than a 32-bit index can number")
    index = col("number") + (select_by_label("kind", offsets) if offsets else 0)
    entries = numbered.rows.select(*ENTRY_KEY, index.cast("int").alias("id_index"))
    return Dictionary(entries, sizes, numbered.size)


def column_dictionary(df: DataFrame, column: str, kind: str) -> Dictionary:
    """Build a dictionary from a single column's values."""
    return build_dictionary(
        df.select(lit(kind).alias("kind"), col(column).alias("raw_id"))
    )


def dense_index(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``, numbered 1..n in ``<column>_index``."""
    return column_dictionary(df, column, column).of(column, column, f"{column}_index")


def with_index(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_index`` to every row. Equal values share an index; nulls get a null index."""
    dictionary = column_dictionary(df, column, column)
    return dictionary.attach(df, column, column, f"{column}_index", "left")


def basket_entries(
    baskets: DataFrame, domains: Sequence[Domain], customers: bool = True
) -> DataFrame:
    """Return (customer_id, kind, raw_id) for each liked product and, optionally, each customer."""
    columns_by_kind = {domain.item: {"raw_id": col(domain.ids)} for domain in domains}
    if customers:
        columns_by_kind[CUSTOMER] = {"raw_id": array("customer_id")}
    stacked = baskets.select(
        "customer_id", explode_labeled_rows("kind", columns_by_kind)
    )
    return stacked.withColumn("raw_id", explode("raw_id"))


def encode_users(
    baskets: DataFrame, dictionary: Dictionary, domains: Sequence[Domain]
) -> DataFrame:
    """Add the customer index and the encoded baskets, using one join for all kinds of id.

    Each domain's id and index arrays are sorted and indexes follow id order, so the arrays align.
    """

    def value_for_kind(kind: str, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    arrays = []
    for domain in domains:
        arrays.append(
            collect_sorted_list(value_for_kind(domain.item, "raw_id")).alias(domain.ids)
        )
        arrays.append(
            collect_sorted_list(value_for_kind(domain.item, "id_index")).alias(
                domain.indexes
            )
        )
    indexes = dictionary.measured(dictionary.entries)
    return (
        skew_join(basket_entries(baskets, domains), indexes, ENTRY_KEY)
        .groupBy("customer_id")
        .agg(
            F.max(value_for_kind(CUSTOMER, "id_index")).alias("customer_id_index"),
            *arrays,
        )
    )


def index_domain(baskets: DataFrame, domain: Domain) -> tuple[DataFrame, Dictionary]:
    """Return one domain of stored baskets as materialized index arrays, plus their dictionary.

    Graph algorithms run much faster on indexes, which preserve the sort order of the ids.
    """
    dictionary = build_dictionary(basket_entries(baskets, [domain], customers=False))
    encoded = encode_users(baskets, dictionary, [domain]).select(
        "customer_id", domain.indexes
    )
    return materialize_baskets(encoded), dictionary


def index_and_bin(
    baskets: DataFrame, spec: DatasetSpec
) -> tuple[DataFrame, Dictionary]:
    """Return the *indexed users* for stored baskets, plus the dictionary built from their ids.

    Each row contains a user's ids, indexes, counts and bin.
    """
    dictionary = build_dictionary(basket_entries(baskets, spec.domains))
    users = with_counts(encode_users(baskets, dictionary, spec.domains), spec.domains)
    return (
        users.withColumn("bin", user_bin(spec)).select(*_indexed_column_types(spec)),
        dictionary,
    )


def _indexed_column_types(spec: DatasetSpec) -> dict[str, str]:
    column_types = {"customer_id": "string", "customer_id_index": "int"}
    column_types |= {domain.count: "int" for domain in spec.domains}
    for domain in spec.domains:
        column_types |= {domain.ids: "array<string>", domain.indexes: "array<int>"}
    return column_types | {"bin": "int"}


def indexed_schema(spec: DatasetSpec) -> str:
    """Return the DDL schema of saved indexed users."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in _indexed_column_types(spec).items()
    )


def encode_likes(likes: DataFrame, dictionary: Dictionary, domain: Domain) -> DataFrame:
    """Encode one domain's distinct likes with an existing dictionary, even for unseen customers.

    Returns one row per customer who likes a known product, with ids and indexes in index order.
    Products missing from the dictionary are dropped and counted in ``unknown_<domain>``.
    """
    is_known = col("index").isNotNull()
    encoded = (
        dictionary.attach(likes, domain.item, "product_id", "index", "left")
        .groupBy("customer_id")
        .agg(
            collect_sorted_list(when(is_known, struct("index", "product_id"))).alias(
                "known"
            ),
            count_if(~is_known).cast("int").alias("unknown"),
        )
    )
    return encoded.filter(size("known") > 0).select(
        "customer_id",
        col("known.product_id").alias(domain.ids),
        col("known.index").alias(domain.indexes),
        col("unknown").alias(f"unknown_{domain.name}"),
    )
