"""Mergeable Theta sketches for approximate distinct counts of ids.

A Theta sketch retains the smallest hashes of its input, so it is exact for small sets and, unlike
HyperLogLog, gives the same estimate regardless of input order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

_SALT_BUCKETS = 1024


def merge_salt() -> Column:
    """Return a salt column to group by in the first stage of a two-stage sketch merge.

    Each input task produces its own sketch, and a large table produces too many for a single
    task to merge.
    """
    return (spark_partition_id() % _SALT_BUCKETS).alias("merge_group")


def build_sketch(id_col: str, precision: int) -> Column:
    """Aggregate a group's non-null ids into a sketch of at most 2^``precision`` hashes.

    The standard error is 2^(-``precision`` / 2).
    """
    # Prefix each id because sketches ignore the empty string, which is a valid id.
    return theta_sketch_agg(concat(lit("#"), col(id_col)), precision)


def merge_sketches(sketch_col: str, precision: int) -> Column:
    """Aggregate a group's sketches into their union."""
    return theta_union_agg(sketch_col, precision)


def estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the number of distinct ids in a sketch."""
    return theta_sketch_estimate(sketch)
