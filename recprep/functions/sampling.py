"""Negative sampling as a column expression, with no catalogue table, shuffle or Python UDF."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    transform,
    when,
    xxhash64,
)

# A basket is sparse if the catalogue is more than this many times its size.
_SPARSE_RATIO = 4
_EXTRA_DRAWS = 16
_INDEX_BITS = 31


def random_key(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Derive a deterministic 64-bit pseudorandom key from a namespace, a seed and key columns."""
    return xxhash64(lit(f"{namespace}|{seed}"), *key_cols)


def random_below(
    upper_bound: Column | int, key: Column, *extra_keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, ``upper_bound``)."""
    return pmod(xxhash64(key, *extra_keys), lit(upper_bound))


def sample_negatives(
    positives: Column,
    catalogue_size: Column | int,
    key: Column,
    num_negatives: Column | int | None = None,
) -> Column:
    """Sample a sorted array of distinct indexes in 1..``catalogue_size``, excluding ``positives``.

    ``positives`` must contain distinct indexes in that range. Returns ``num_negatives`` entries
    (by default, one per positive), or all available negatives if there are fewer. Sampling is
    uniform over all such sets and deterministic for a given ``key``.

    Cost scales with basket size rather than catalogue size. Sparse baskets use rejection sampling:
    draw with replacement and keep the first distinct negatives. Oversampling keeps the probability
    of too few negatives below 10^-12 per row. Those rows, and all dense baskets, fall back to a
    random permutation of all negatives.
    """
    num_items = lit(catalogue_size).cast("int")
    num_positives = F.size(positives)
    sample_size = least(
        num_positives if num_negatives is None else lit(num_negatives),
        num_items - num_positives,
    )
    effective_size = greatest(num_positives, sample_size).cast("double")

    attempts = sequence(lit(1), draws_needed(sample_size, effective_size, num_items))
    draws = transform(attempts, lambda attempt: draw_index(num_items, key, attempt))
    complete_samples = F.filter(
        array(array_except(draws, positives)), lambda a: F.size(a) >= sample_size
    )
    sparse_candidates = when(
        is_sparse(effective_size, num_items), get(complete_samples, 0)
    )

    fallback_candidates = shuffle_indexes(
        array_except(sequence(lit(1), num_items), positives), key
    )
    negatives = sort_array(
        F.slice(coalesce(sparse_candidates, fallback_candidates), 1, sample_size)
    )
    return when(sample_size > 0, negatives).otherwise(array().cast("array<int>"))


def is_sparse(basket_size: Column, catalogue_size: Column) -> Column:
    """Check whether a basket is sparse enough for rejection sampling to be the cheaper method."""
    return catalogue_size > _SPARSE_RATIO * basket_size.cast("double")


def draws_needed(
    sample_size: Column, basket_size: Column, catalogue_size: Column
) -> Column:
    """Estimate the draws a sparse basket needs to get ``sample_size`` distinct negatives."""
    size = basket_size.cast("double")
    return (
        sample_size + _EXTRA_DRAWS + 8 * size * (size + _EXTRA_DRAWS) / catalogue_size
    ).cast("int")


def draw_index(catalogue_size: Column, key: Column, attempt: Column) -> Column:
    return (random_below(catalogue_size, key, attempt) + 1).cast("int")


def random_sort_key(key: Column, index: Column) -> Column:
    """Build a pseudorandom sort key. Storing the index in the low bits makes each key unique."""
    return shiftleft(xxhash64(key, -index), _INDEX_BITS) + index


def shuffle_indexes(indexes: Column, key: Column) -> Column:
    """Permute an array of indexes by sorting on their pseudorandom sort keys."""
    sort_keys = transform(indexes, lambda index: random_sort_key(key, index))
    return transform(
        sort_array(sort_keys), lambda k: pmod(k, 2**_INDEX_BITS).cast("int")
    )
