"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

A sketch grows with its text, and all texts are sampled with the same threshold. The sketch of a
union is therefore the union of the sketches. Unlike fixed-size sketches, these can estimate the
containment of a short text in a very long one (Irber et al., "Lightweight compositional analysis
of metagenomes with FracMinHash", 2022).

Shingles are character-based, so short texts and scripts without spaces produce enough of them.
Case and whitespace are normalized.

Edge cases: null, empty or blank text has an empty sketch, and short text may have one too.
Similarity is 1 between two empty sketches and 0 between an empty and a non-empty sketch. Text
shorter than a shingle is treated as one shingle, and long text is never truncated. Each row gets
the sketch of its own text, even if its id is null or duplicated. Empty input produces an empty
result. Other columns are ignored, regardless of their names.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from recprep.llm.batches import make_text_udf
from recprep.llm.hashing import code_points, window_hashes
from recprep.operators.skew import skew_join
from recprep.runtime import materialize_with_size

SHINGLE_CHARS = 12

# Hashes are sampled at a rate of 1 / SCALE.
SCALE = 16

_HASH_RANGE = 2**63


def _hash_threshold(scale: int) -> int:
    """Return the largest hash kept at the given scale."""
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return _HASH_RANGE // scale - 1


def _sample_shingle_hashes(text: str, shingle_chars: int, threshold: int) -> np.ndarray:
    symbols = code_points(" ".join(text.lower().split())).astype(np.uint64)
    hashes = window_hashes(symbols, max(min(shingle_chars, len(symbols)), 1)) >> 1
    sampled = np.sort(hashes[hashes <= threshold]).view(np.int64)
    return sampled[np.diff(sampled, prepend=-1) != 0]


def sketch(
    text: Column | str, shingle_chars: int = SHINGLE_CHARS, scale: int = SCALE
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``1 / scale`` of the hash range."""
    sample_hashes = partial(
        _sample_shingle_hashes,
        shingle_chars=shingle_chars,
        threshold=_hash_threshold(scale),
    )
    return make_text_udf(sample_hashes, "array<long>")(coalesce(text, lit("")))


def fingerprint_documents(
    docs: DataFrame, shingle_chars: int = SHINGLE_CHARS, scale: int = SCALE
) -> DataFrame:
    """Return (doc_id, sketch, shingles) per row. ``shingles`` is the estimated distinct count."""
    sketches = docs.select(
        "doc_id", sketch("text", shingle_chars, scale).alias("sketch")
    )
    return sketches.withColumn("shingles", size("sketch").cast("long") * scale)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference."""
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches."""
    overlap = size(array_intersect(left, right))
    return coalesce(try_divide(overlap, size(left) + size(right) - overlap), lit(1.0))


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return sort_array(array_union(left, right))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to the one a larger ``scale`` would have produced."""
    return F.filter(hashes, lambda value: value <= _hash_threshold(scale))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def merge_sketches_by_group(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``sketch`` per group, returning (``by``, hash) rows because the size is unbounded."""
    return sketches.select(*by, explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (doc_id, containment) for stored sketches against a merged corpus sketch.

    ``corpus`` is the output of ``merge_sketches_by_group``. Rows with the same id count as one
    document, and an empty sketch has containment 0.
    """
    corpus_hashes = materialize_with_size(
        corpus.select("hash", lit(1.0).alias("known")).distinct()
    )
    doc_hashes = sketches.select("doc_id", explode_outer("sketch").alias("hash"))
    joined = skew_join(doc_hashes, corpus_hashes, ["hash"], "left")
    return joined.groupBy("doc_id").agg(avg(zeroifnull("known")).alias("containment"))
