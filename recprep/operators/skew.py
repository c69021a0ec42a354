"""Skew-resistant operators that avoid sending an entire group to a single task."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from recprep.functions.columns import explode_labeled_rows, total
from recprep.functions.sketches import merge_salt
from recprep.runtime import (
    SizedFrame,
    fits_broadcast,
    materialize,
    materialize_with_size,
)

# Approximate block size. Cross joining two blocks yields about 250,000 rows.
MEMBERS_PER_BLOCK = 500

# A join key with at least this fraction of the rows is hot, and is salted across up to MAX_SALTS tasks.
HOT_KEY_FRACTION = 0.002
MAX_SALTS = 1024

# With precomputed key counts, the most frequent keys with at least this many rows are hot.
HOT_KEY_ROW_THRESHOLD = 1000
_MAX_HOT_KEYS = 500

# Target number of narrow rows per sort or deduplication task, when the row count is known.
ROWS_PER_TASK = 250_000

# Number of 64-bit words in the Bloom filter. A fixed count bounds the broadcast size.
_BLOOM_FILTER_WORDS = 1 << 19


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit on the map side too, so a group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for steps that must not be coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(counts: DataFrame) -> int:
    """Estimate the task count from the sum of ``row_count``, with at least one task per core."""
    [num_rows] = counts.agg(total("row_count")).first()
    return max(
        math.ceil(num_rows / ROWS_PER_TASK),
        counts.sparkSession.sparkContext.defaultParallelism,
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_fraction: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return (column_name, key_value, row_count) for values in at least ``min_fraction`` of rows.

    Builds a frequent-items sketch per column in one pass, so no keys are shuffled. There are no
    false negatives, no value below ``min_fraction - tolerance`` is reported, and the count error
    is less than ``tolerance`` times the number of rows.
    """
    cutoff = min_fraction - tolerance / 2
    # One more item than can pass the cutoff, because null may occupy a slot in the sketch.
    max_results = math.ceil(1 / cutoff) + 1
    max_items_tracked = math.ceil(10 / tolerance)

    def call_approx_top_k(step: str, column: str, size: int) -> Column:
        return call_function(f"approx_top_k_{step}", col(column), lit(size))

    sketches = [
        call_approx_top_k("accumulate", name, max_items_tracked).alias(name)
        for name in columns
    ]
    return (
        df.groupBy(merge_salt())
        .agg(count("*").alias("rows"), *sketches)
        .select(
            "rows",
            explode_labeled_rows(
                "column_name", {name: {"sketch": name} for name in columns}
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            call_approx_top_k("combine", "sketch", max_items_tracked).alias("sketch"),
        )
        .select(
            "rows",
            "column_name",
            inline(call_approx_top_k("estimate", "sketch", max_results)),
        )
        .toDF("rows", "column_name", "key_value", "row_count")
        .filter(
            col("key_value").isNotNull() & (col("row_count") >= cutoff * col("rows"))
        )
        .drop("rows")
    )


def is_hot_key() -> Column:
    """Return whether a key's ``row_count`` meets the hot key threshold of :func:`skew_join`."""
    return col("row_count") >= HOT_KEY_ROW_THRESHOLD


def filter_keys_by_aggregate(
    df: DataFrame, keys: Sequence[str], condition: Column, *extra_aggs: Column
) -> tuple[SizedFrame, DataFrame]:
    """Return the keys that satisfy an aggregate ``condition``, and key counts for joining them back.

    Both are computed in one pass. ``extra_aggs`` become additional columns of the first result.
    """
    filter_aggs = [condition.alias("passed"), count("*").alias("row_count")]
    key_stats = materialize_with_size(
        df.groupBy(*keys)
        .agg(*extra_aggs, *filter_aggs)
        .filter(col("passed") | is_hot_key())
    )
    passing_keys = key_stats.rows.filter("passed").drop("passed", "row_count")
    return SizedFrame(passing_keys, key_stats.size), key_stats.rows


def split_by_bloom_filter(
    df: DataFrame, table: SizedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``table`` and the rest.

    A table that is too large to broadcast is summarized in a Bloom filter, so only candidate
    matches enter the exact join. Beyond roughly ten million keys, the filter rejects few rows.
    """
    key_types_match = df.select(*keys).dtypes == table.rows.select(*keys).dtypes
    if fits_broadcast(df.sparkSession, table.size) or not key_types_match:
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = table.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(bloom_filter))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def distinct_semi_join(
    df: DataFrame, table: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose key is in ``table``, in a single pass over ``df``.

    Before a shuffle join, rows are deduplicated on the map side. A hot key's partition then
    reflects its true size, which adaptive query execution (AQE) uses to split it.
    """
    if fits_broadcast(df.sparkSession, table.size):
        return df.join(table.lookup, list(keys), "left_semi").distinct()
    candidates, _ = split_by_bloom_filter(df, table, keys)
    return candidates.distinct().join(table.lookup, list(keys), "left_semi")


def skew_join(
    df: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may have skewed join keys.

    A small table is broadcast. Otherwise hot keys come from the materialized (keys, row_count) in
    ``counts``, which only needs keys with at least ``HOT_KEY_ROW_THRESHOLD`` rows, or from an
    extra pass if it is omitted. Their rows are salted by input partition ID, which is stable
    across task retries and spreads even exact duplicates, and the table's rows are replicated for
    every salt. AQE alone would miss skew caused by duplicates, because it uses compressed size.
    """
    num_salts = _num_salts(df, table, keys, counts)
    if num_salts is None:
        return df.join(table.lookup, list(keys), how)
    salted, replicated = _add_salt(df, table, num_salts)
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def salted_distinct_semi_join(
    num_partitions: int,
    df: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    counts: DataFrame,
) -> DataFrame:
    """Return the distinct rows whose key is in ``table``, using ``num_partitions`` partitions.

    Hot keys are salted as in :func:`skew_join`, and rows are deduplicated first within each salt,
    then across salts. A table that is small enough is broadcast instead.
    """
    if fits_broadcast(df.sparkSession, table.size):
        return distinct_semi_join(df, table, keys)
    num_salts = _num_salts(df, table, keys, counts)
    join_keys = [*keys, "_salt"]
    candidates, _ = split_by_bloom_filter(df, table, keys)
    join_sides = _add_salt(
        candidates, table, lit(1) if num_salts is None else num_salts
    )
    salted, replicated = (
        side.repartition(num_partitions, *join_keys) for side in join_sides
    )
    deduplicated = (
        salted.join(replicated.hint("merge"), join_keys, "left_semi")
        .distinct()
        .select(df.columns)
    )
    return (
        deduplicated
        if num_salts is None
        else deduplicated.repartition(num_partitions, *df.columns).distinct()
    )


def _num_salts(
    df: DataFrame, table: SizedFrame, keys: Sequence[str], counts: DataFrame | None
) -> Column | None:
    """Return the number of salts for each row's join key, or None if no salting is needed."""
    if fits_broadcast(df.sparkSession, table.size):
        return None
    key_hash = xxhash64(*keys)
    if counts is None:
        heavy_hitters = find_heavy_hitters(
            df.select(key_hash.alias("key")), ["key"], HOT_KEY_FRACTION
        )
    else:
        top_keys = (
            counts.filter(is_hot_key()).orderBy(desc("row_count")).limit(_MAX_HOT_KEYS)
        )
        heavy_hitters = top_keys.select(key_hash.alias("key_value"))
    hot_hashes = [row.key_value for row in heavy_hitters.collect()]
    if not hot_hashes:
        return None
    return when(
        key_hash.isin(hot_hashes), min(get_shuffle_partitions(df), MAX_SALTS)
    ).otherwise(1)


def _add_salt(
    df: DataFrame, table: SizedFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    return salted, table.rows.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )


def find_hot_groups(
    df: DataFrame, group_cols: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return a (``group_cols``, group_rows) lookup table of groups with over ``threshold`` rows.

    Returns None if there are no such groups, so callers can omit skew handling from the plan.
    """
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    hot_groups = materialize_with_size(
        group_sizes.filter(col("group_rows") > threshold)
    )
    return hot_groups.lookup if hot_groups.size else None


def pieces(rows_per_bucket: int) -> Column:
    """Return the bucket count for a row's group, after a left join with :func:`find_hot_groups`."""
    return coalesce(ceil(col("group_rows") / rows_per_bucket), lit(1)).cast("int")


def generate_member_pairs(
    memberships: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return (``group_cols``, src, dst) with src < dst for every pair of members in a group.

    Use this when the pairs themselves are the output. ``memberships`` must be deduplicated and
    cheap to read twice. A hot group is split into blocks, and each block pair is partitioned
    independently, so the pairs for one popular product are generated across the cluster.

    Block pairs are partitioned by the MinHash of their members. Those with many members in common
    then tend to share a task, which combines their duplicate pairs before any shuffle.
    """
    group_cols = list(group_cols)
    hot_groups = find_hot_groups(memberships, group_cols, block_size)
    num_partitions = get_shuffle_partitions(memberships)
    if hot_groups is not None:
        with_block_counts = memberships.join(hot_groups, group_cols, "left").withColumn(
            "blocks", pieces(block_size)
        )
        block_pairs = _generate_block_pairs(with_block_counts, group_cols, member_col)
    else:
        grouped = memberships.repartition(num_partitions, *group_cols).groupBy(
            group_cols
        )
        block_pairs = grouped.agg(
            collect_list(member_col).alias("members")
        ).withColumns(
            {"others": col("members"), "block": lit(0), "other_block": lit(0)}
        )
    min_hash = array_min(transform("members", lambda member: xxhash64(member)))
    return (
        block_pairs.repartition(num_partitions, min_hash, "block", "other_block")
        .withColumn("one", explode("members"))
        .withColumn("other", explode("others"))
        .filter((col("block") < col("other_block")) | (col("one") < col("other")))
        .select(*group_cols, least("one", "other"), greatest("one", "other"))
        .toDF(*group_cols, "src", "dst")
    )


def _generate_block_pairs(
    memberships: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Pair each block of a group with itself and with every later block."""
    blocks = materialize(
        memberships.groupBy(
            *group_cols,
            "blocks",
            pmod(F.hash(member_col), col("blocks")).alias("block"),
        ).agg(collect_list(member_col).alias("members"))
    )
    self_pairs = blocks.withColumns(
        {"other_block": col("block"), "others": col("members")}
    )
    right_blocks = self_pairs.filter(col("block") > 0).select(
        *group_cols, "other_block", "others"
    )
    last_block = col("blocks") - 1
    cross_pairs = (
        blocks.filter(col("block") < last_block)
        .withColumn("other_block", explode(sequence(col("block") + 1, last_block)))
        .join(right_blocks.hint("merge"), [*group_cols, "other_block"])
    )
    return self_pairs.unionByName(cross_pairs)
