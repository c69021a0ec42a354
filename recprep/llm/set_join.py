"""Exact Jaccard similarity self-join that finds sets similar to an earlier set.

With tokens ordered from rare to common, two similar sets must share one of their first few tokens
(prefix filter). Their sizes must be close (length filter), and enough tokens must follow the shared
one in both sets (positional filter); see Xiao et al., "Efficient similarity joins for near
duplicate detection", WWW 2008. Their parity bitmaps cannot differ in more bits than the sets differ
in tokens (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Candidate pairs that pass all four
filters are verified against the actual tokens. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from recprep.operators.indexing import with_group_row_number
from recprep.runtime import (
    SizedFrame,
    with_join_hint,
    materialize_lookup,
    materialize,
    materialize_with_size,
)

RARITY_BITS = 20

_HASH_BITS = 32
# A 64-bit parity bitmap is not selective enough from this set size up, so it is extended to 128.
_WIDE_BITMAP_MIN_SIZE = 72
# Factor by which the search depth in the posting lists grows on each iteration.
_REACH = 8


def token_hashes(tokens: Column) -> Column:
    """Return the distinct 32-bit hashes of a token array, which the filters operate on."""
    return array_distinct(transform(tokens, lambda token: F.hash(token)))


def _build_rarity_table(df: DataFrame, bits: int) -> Column:
    """Build a lookup table that remaps hashes to sort by ascending frequency across all rows.

    The leading ``bits`` of a hash select its slot, and XOR with the slot's entry replaces them with
    the slot's frequency rank. The table has a fixed size, so every task can hold it and sort sets
    locally without a shuffle. Slot collisions only overestimate token frequency: the ordering
    affects performance but not the result.
    """
    mask, shift = 2**bits - 1, _HASH_BITS - bits
    hashes = df.select(explode("hashes").alias("hash"))
    slots = hashes.select(shiftrightunsigned("hash", shift).alias("slot"))
    all_slots = df.sparkSession.range(0, 2**bits, 1, 1).select(col("id").cast("int"))
    counts = slots.union(all_slots).groupBy("slot").count()

    def build_entry(slot_and_rank: Column, slot: Column) -> Column:
        signed_rank = slot_and_rank.bitwiseAND(mask).cast("int") - 2 ** (bits - 1)
        return shiftleft(signed_rank.bitwiseXOR(slot), shift)

    by_count = sort_array(collect_list(shiftleft("count", bits) + col("slot")))
    ranked = transform(
        by_count, lambda packed, rank: shiftleft(packed.bitwiseAND(mask), bits) + rank
    )
    return materialize(
        counts.agg(transform(sort_array(ranked), build_entry).alias("table"))
    ).scalar()


def build_signatures(
    df: DataFrame, threshold: Fraction, bits: int = RARITY_BITS
) -> DataFrame:
    """Replace each set's ``hashes`` with its signature: (size, parity, upper_parity, prefix).

    Expects materialized input with non-empty ``hashes``. ``size`` includes one virtual token common
    to all sets, which keeps the filters from dropping a pair when two of its shared tokens have a
    hash collision.
    """

    def remap_hash(token_hash: Column) -> Column:
        entry = get("rarity", shiftrightunsigned(token_hash, _HASH_BITS - bits))
        return token_hash.bitwiseXOR(coalesce(entry, lit(0)))

    def flip_bit(bitmap: Column, token: Column) -> Column:
        # shiftleft uses only the token's six lowest bits as the shift distance.
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), token))

    def flip_upper_bit(bitmap: Column, token: Column) -> Column:
        return call_function(
            "if", token.bitwiseAND(64) == 0, bitmap, flip_bit(bitmap, token)
        )

    size = F.size("hashes") + 1
    empty_bitmap = lit(0).cast("long")
    signature_cols = {
        "size": size.cast("long"),
        "parity": aggregate("hashes", empty_bitmap, flip_bit),
        "upper_parity": when(
            size >= _WIDE_BITMAP_MIN_SIZE,
            aggregate("hashes", empty_bitmap, flip_upper_bit),
        ),
        "prefix": F.slice("hashes", 1, size - _ceil_fraction(threshold, size) + 1),
    }
    # A lambda cannot reference a subquery directly, so add it as a column the optimizer inlines.
    return (
        df.withColumn("rarity", _build_rarity_table(df, bits))
        .withColumn("hashes", sort_array(transform("hashes", remap_hash)))
        .withColumns(signature_cols)
        .drop("rarity", "hashes")
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    """Return ceil(fraction * size), using integer arithmetic to avoid floating-point error."""
    scaled = size.cast("long") * fraction.numerator + fraction.denominator - 1
    return call_function("div", scaled, lit(fraction.denominator)).cast("int")


def find_near_duplicate_sets(
    sets: DataFrame, fetch_tokens: Callable[[DataFrame], DataFrame], threshold: Fraction
) -> DataFrame:
    """Return the ``place`` of every set whose similarity to an earlier set meets the threshold.

    ``sets`` is materialized ``build_signatures`` output with a unique ``set_id`` and ``place``.
    ``fetch_tokens`` returns (set_id, tokens) for a subset of those rows, so tokens are only
    shuffled for sets that pass the filters.

    The large join is a semi join that only identifies sets with at least one candidate. Those sets
    then probe their posting lists from the earliest entry, in growing batches, until they find a
    match or exhaust the lists. This avoids generating all pairs in a cluster of near duplicates.
    """
    candidate_sets = materialize(_find_candidate_sets(sets, threshold))
    tokens = materialize(fetch_tokens(candidate_sets))
    previous_token = get("prefix", col("position") - 1).alias("previous")
    postings = candidate_sets.withColumn("position", explode("positions"))
    postings = _build_postings(
        postings, get("prefix", "position"), previous_token, "place"
    )
    ranked = materialize_with_size(
        with_group_row_number(postings, ["token"], ["place"])
    )

    results = [candidate_sets.select("place").limit(0)]
    pending = ranked
    prev_depth = 0
    while pending.size:
        depth = max(prev_depth * _REACH, 1)
        batch = _with_other_prefix(
            ranked.rows.filter(col("number").between(prev_depth + 1, depth))
        )
        # Sets that also share the previous token are compared in that token's posting list.
        previous_differs = coalesce(col("previous") != col("other_previous"), lit(True))
        join_condition = (
            _passes_filters(threshold)
            & (col("number") > col("other_number"))
            & previous_differs
        )
        pairs = pending.rows.join(with_join_hint(batch, ranked.size), join_condition)
        candidates = materialize_with_size(
            pairs.select("set_id", "place", "other_set_id").distinct()
        )
        remaining = pending.rows.filter(col("number") > depth + 1)
        if candidates.size:
            matched = materialize_with_size(
                _verify_candidates(candidates, tokens, threshold)
            )
            remaining = remaining.join(matched.lookup, "set_id", "left_anti")
            results.append(matched.rows.select("place"))
        pending = materialize_with_size(remaining)
        prev_depth = depth
    return reduce(DataFrame.union, results)


def _find_candidate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that have a candidate, with the ``positions`` of the matching prefix tokens.

    A shorter prefix is sufficient for the smaller set of a pair.
    """
    size = col("size").cast("int")
    short_prefix = F.slice(
        "prefix", 1, size - _ceil_fraction(2 * threshold / (1 + threshold), size) + 1
    )
    larger, smaller = (
        _build_postings(
            sets.select("*", posexplode(prefix).alias("position", "token")),
            col("token"),
        )
        for prefix in (col("prefix"), short_prefix)
    )
    sort_key = struct("size", "set_id")
    other_sort_key = struct("other_size", "other_set_id")
    is_candidate = _passes_filters(threshold)
    larger_matches = materialize_with_size(
        larger.join(
            _with_other_prefix(smaller).hint("merge"),
            is_candidate & (sort_key > other_sort_key),
            "left_semi",
        )
    )
    smaller_matches = smaller.join(
        _with_other_prefix(larger_matches.lookup),
        is_candidate & (sort_key < other_sort_key),
        "left_semi",
    )
    positions = collect_set((col("size") - col("rest")).cast("int")).alias("positions")
    positions_by_set = (
        larger_matches.rows.union(smaller_matches).groupBy("set_id").agg(positions)
    )
    return sets.join(materialize_lookup(positions_by_set), "set_id")


def _build_postings(
    df: DataFrame, token: Column, *extra_cols: Column | str
) -> DataFrame:
    """Select the columns the filters need for a set's token at ``position``.

    ``rest`` counts the tokens from that position onward. Low-cardinality columns are kept adjacent
    so they compress better in a shuffle.
    """
    suffix_length = (col("size") - col("position")).alias("rest")
    key_cols = token.alias("token"), "set_id"
    return df.select(
        "size", suffix_length, "upper_parity", "parity", *key_cols, *extra_cols
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets of ``size`` and ``other_size`` with this overlap meet the threshold."""
    weight = threshold.numerator + threshold.denominator
    return overlap * weight >= (col("size") + col("other_size")) * threshold.numerator


def _passes_filters(threshold: Fraction) -> Column:
    """Check whether two postings pass the prefix, bitmap, length and positional filters."""

    def within_hamming_bound(distance: Column) -> Column:
        slack = threshold.denominator - threshold.numerator
        weight = threshold.denominator + threshold.numerator
        return distance * weight <= (col("size") + col("other_size")) * slack

    parity_diff = col("parity").bitwiseXOR(col("other_parity"))
    upper_diff = col("upper_parity").bitwiseXOR(col("other_upper_parity"))
    return (
        (col("token") == col("other_token"))
        & within_hamming_bound(bit_count(parity_diff))
        & _meets_threshold(least("size", "other_size"), threshold)
        & _meets_threshold(least("rest", "other_rest"), threshold)
        & within_hamming_bound(
            zeroifnull(
                bit_count(upper_diff) + bit_count(upper_diff.bitwiseXOR(parity_diff))
            )
        )
    )


def _verify_candidates(
    candidates: SizedFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (set_id, place) for sets whose exact similarity to a candidate meets the threshold."""
    token_sets = tokens.withColumn("size", F.size("tokens").cast("long"))
    pairs = candidates.rows
    for join_key, sets in (
        ("other_set_id", _with_other_prefix(token_sets)),
        ("set_id", token_sets),
    ):
        candidate_ids = with_join_hint(
            candidates.rows.select(join_key).distinct(), candidates.size
        )
        pairs = pairs.join(
            sets.join(candidate_ids, join_key, "left_semi").hint("merge"), join_key
        )
    overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
    return (
        pairs.filter(_meets_threshold(overlap, threshold))
        .select("set_id", "place")
        .distinct()
    )
