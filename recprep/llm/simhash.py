"""Detect near-duplicate documents with SimHash and an exact, tiled Hamming distance search.

The Hamming distance between two fingerprints is at least the difference of their popcounts. The
same bound holds for the summed popcount differences of their halves, thirds or finer segments.
Distinct fingerprints are therefore grouped into tiles with equal popcounts. Tile pairs whose
popcounts differ by more than the radius are pruned, and the rest are compared exhaustively with
NumPy XOR and bit count. More segments prune more tile pairs but never change the result.

Edge cases: null, empty or blank text has fingerprint zero and is matched like any other. Texts are
never truncated. Null ids sort last, so a group's id is null only if it has no other id. Rows with
duplicate ids are each fingerprinted from their own text. Empty input produces empty output, and
other columns are never read, regardless of their names.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    zip_with,
)

from recprep.graph.connectivity import connected_components
from recprep.llm.batches import make_text_udf
from recprep.llm.documents import (
    document_key,
    deduplicate_documents,
    text_or_empty,
    exclude_documents,
)
from recprep.operators.skew import skew_join, get_shuffle_partitions
from recprep.runtime import materialize, materialize_with_size

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 2048

# Approximate cost of shuffling a fingerprint to another tile, measured in comparisons.
_SHUFFLE_COST = 500
_SHINGLES_PER_CHUNK = 2**16 - 1
_ROWS_PER_CHUNK = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted, and a
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest document id in the connected component.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, the one with the smallest id."""
    grouped = _assign_duplicate_groups(docs, shingle_words, radius)
    is_canonical = col("key") == col("first")
    canonical_docs = exclude_documents(docs, grouped.filter(~is_canonical))
    duplicate_keys = (
        grouped.filter(is_canonical).groupBy("key").count().filter(col("count") > 1)
    )
    return (
        deduplicate_documents(canonical_docs)
        if duplicate_keys.count()
        else canonical_docs
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return (key, fingerprint, first) for every row, where ``first`` is its group's minimum key."""
    simhash_udf = make_text_udf(partial(simhash, shingle_words=shingle_words), "long")
    hashed_docs = materialize(
        docs.select(
            document_key().alias("key"),
            simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        materialize(find_fingerprint_edges(fingerprints, radius))
    )
    # Singleton groups need no entry, which keeps the final lookup table small.
    members = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "group").hint("merge"), "fingerprint", "left"
        )
        .filter(col("group").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "key", coalesce("group", "fingerprint").alias("group"))
    )
    canonical_keys = materialize_with_size(
        members.groupBy("group").agg(F.min("key").alias("first"))
    )
    labels = materialize_with_size(
        skew_join(members, canonical_keys, ["group"]).select("fingerprint", "first")
    )
    labeled_docs = skew_join(hashed_docs, labels, ["fingerprint"], "left")
    return labeled_docs.withColumn("first", coalesce("first", "key"))


def find_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    num_segments: int | None = None,
) -> DataFrame:
    """Return one (src, dst) edge for each pair of fingerprints within the Hamming radius.

    Expects materialized input with distinct ``fingerprint`` values. A cell holds the fingerprints
    with the same segment popcounts. To limit skew, large cells are split into tiles of about
    ``tile_size`` that are partitioned independently, so no task receives a whole large cell.
    """
    if radius < 0:
        raise ValueError("the radius cannot be negative")
    num_segments = num_segments or _choose_segment_count(fingerprints.count(), radius)
    cell_assignments = fingerprints.select(
        "fingerprint", _segment_popcounts(num_segments).alias("cell")
    )
    num_tiles = ceil(F.count("*") / tile_size).cast("int")
    cells = materialize_with_size(
        cell_assignments.groupBy("cell").agg(num_tiles.alias("tiles"))
    )
    tiles = materialize(
        skew_join(cell_assignments, cells, ["cell"])
        .groupBy("cell", pmod(F.hash("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    offsets = array(
        *(
            lit(list(offset))
            for offset in _forward_neighbor_offsets(num_segments, radius)
        )
    )
    is_same_cell = forall("step", lambda delta: delta == 0)
    first_tile = when(is_same_cell, col("home_tile")).otherwise(0)
    probe_tiles = (
        tiles.toDF("home", "home_tile", "visitors")
        .withColumn("step", explode(offsets))
        .withColumn(
            "cell", zip_with("home", "step", lambda count, delta: count + delta)
        )
        .join(cells.lookup, "cell")
        .withColumn("tile", explode(sequence(first_tile, col("tiles") - 1)))
        .withColumn("itself", is_same_cell & (col("tile") == col("home_tile")))
        .repartition(get_shuffle_partitions(fingerprints), "cell", "tile")
    )
    tile_pairs = probe_tiles.join(tiles.hint("merge"), ["cell", "tile"])
    return tile_pairs.select("visitors", "members", "itself").mapInArrow(
        partial(_compare_tiles, radius=radius), "src long, dst long"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_same_tile in zip(*batch.columns, strict=True):
            src, dst = _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if is_same_tile.as_py():
                src, dst = src[src < dst], dst[src < dst]
            if len(src):
                yield pa.record_batch({"src": src, "dst": dst})


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    matches = []
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        diff_bits = (left[start : start + _ROWS_PER_CHUNK, None] ^ right).view(
            np.uint64
        )
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    return left[left_indices], right[right_indices]


def _segment_bounds(num_segments: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        BITS * segment // num_segments for segment in range(num_segments + 1)
    )


def _segment_popcounts(num_segments: int) -> Column:
    def extract_bits(low: int, high: int) -> Column:
        return shiftrightunsigned(
            shiftleft("fingerprint", BITS - high), BITS - high + low
        )

    return array(
        *(
            bit_count(extract_bits(low, high))
            for low, high in _segment_bounds(num_segments)
        )
    )


def _forward_neighbor_offsets(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Return the popcount offsets reachable within ``radius`` bit flips, one per opposite pair."""
    offsets = [()]
    for _ in range(num_segments):
        remaining_flips = {offset: radius - sum(map(abs, offset)) for offset in offsets}
        offsets = [
            (*offset, delta)
            for offset, limit in remaining_flips.items()
            for delta in range(-limit, limit + 1)
        ]
    return [offset for offset in offsets if offset >= (0,) * num_segments]


def _choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Choose a segment count that balances smaller cells against shuffling to more neighbors."""

    def estimate_cost(num_segments: int) -> float:
        widths = (high - low for low, high in _segment_bounds(num_segments))
        same_cell_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        return len(_forward_neighbor_offsets(num_segments, radius)) * (
            _SHUFFLE_COST + num_fingerprints * same_cell_prob
        )

    num_segments = 1
    while num_segments < BITS and estimate_cost(num_segments + 1) < 0.9 * estimate_cost(
        num_segments
    ):
        num_segments += 1
    return num_segments
