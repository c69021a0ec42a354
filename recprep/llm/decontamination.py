"""Detect overlap between training documents and a benchmark using winnowing.

Winnowing keeps only the minimum k-gram hash in each window of words (Schleimer, Wilkerson and
Aiken, "Winnowing", SIGMOD 2003). Identical windows have the same minimum, so a join on fingerprints
has no false negatives. Each hit is expanded to the windows that selected it. These candidates are
verified against the benchmark word for word, and the matches are merged into spans.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item shorter than a window is matched in its entirety.

Edge cases: null or empty text has no words, in either input. Text is never truncated. Equal minimum
hashes form a single fingerprint. Each document row gets the result for its own text, even if its
id is null or duplicated. Item ids are deduplicated, and an item with a null id contributes to spans
but is not listed. An empty benchmark produces no matches, and an empty document table produces an
empty result. Other columns are ignored, regardless of their names.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from recprep.llm.arrays import let
from recprep.llm.batches import make_text_udf
from recprep.llm.documents import document_key, text_or_empty, exclude_documents
from recprep.llm.hashing import window_hashes
from recprep.runtime import materialize_lookup, materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)

# A fingerprint is the minimum hash of the ``width``-word windows starting at first..stop-1.
_FINGERPRINT_SCHEMA = "n_words long, hash array<long>, width array<long>, first array<long>, stop array<long>"
_WINDOWS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "phrase": pa.binary()})
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def winnow(text: bytes, widths: Sequence[int], gram_words: int) -> tuple:
    """Return the word count and the fingerprints as hash, width, first and stop arrays."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, _words(text)), np.uint64)
    fingerprints = [np.empty((4, 0), np.int64)]
    for width in widths:
        n_windows = len(word_hashes) - width + 1
        if n_windows > 0:
            grams = window_hashes(word_hashes, min(width, gram_words)).view(np.int64)
            shifted = (
                grams[i : i + n_windows] for i in range(len(grams) - n_windows + 1)
            )
            mins = reduce(np.minimum, shifted)
            bounds = np.concatenate(
                [[0], np.flatnonzero(mins[1:] != mins[:-1]) + 1, [n_windows]]
            )
            first, stop = bounds[:-1], bounds[1:]
            fingerprints.append(
                np.array([mins[first], np.full_like(first, width), first, stop])
            )
    return len(word_hashes), *np.concatenate(fingerprints, axis=1)


def _expand_hits_to_windows(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Expand each text's fingerprint hits to the (start, end, phrase) windows that selected them."""

    def expand_hits(text: bytes, text_hits: list[dict]) -> pa.Array:
        words = _words(text)
        windows = [
            (
                start,
                start + hit["width"],
                b" ".join(words[start : start + hit["width"]]),
            )
            for hit in text_hits
            for start in range(hit["first"], hit["stop"])
        ]
        return pa.array([windows], _WINDOWS_TYPE)

    pairs = zip(texts, hits, strict=True)
    return pa.concat_arrays(
        [expand_hits(text.as_py(), text_hits.as_py()) for text, text_hits in pairs]
    )


def _explode_windows(text: Column, hits: Column) -> Column:
    expand_udf = arrow_udf(
        _expand_hits_to_windows, "array<struct<start: long, end: long, phrase: binary>>"
    )
    # A non-outer explode would add a filter that evaluates the UDF a second time.
    return inline_outer(expand_udf(text, hits))


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, n_words, copies) per document and (key, start, end, item_id) per match."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    text = text_or_empty().cast("binary")

    def winnow_item(item: bytes) -> tuple:
        return winnow(item, [max(min(len(_words(item)), window_words), 1)], gram_words)

    fingerprinted = benchmark.withColumn(
        "marks", make_text_udf(winnow_item, _FINGERPRINT_SCHEMA)(text)
    )
    items = materialize(fingerprinted.select("item_id", "text", "marks.*"))
    widths = sorted(
        row[0] for row in items.select(explode("width")).distinct().collect()
    )
    fingerprints = make_text_udf(
        partial(winnow, widths=widths, gram_words=gram_words), _FINGERPRINT_SCHEMA
    )(text)
    item_hashes = items.select(
        explode("hash").alias("least"), lit(True).alias("wanted")
    ).distinct()
    phrases = items.select(
        "item_id", _explode_windows(text, arrays_zip("width", "first", "stop"))
    )
    phrases = phrases.select("phrase", "item_id").dropna(subset="phrase").distinct()

    # Keep each document's first fingerprint even without a hit, to preserve its word count.
    is_first = zeroifnull("at") == 0
    hit = struct(*(get(name, "at").alias(name) for name in ("width", "first", "stop")))
    doc_hits = materialize(
        docs.select(document_key().alias("key"), fingerprints.alias("marks"))
        .select("key", "marks.*")
        .select("*", posexplode_outer("hash").alias("at", "least"))
        .select("key", "n_words", "least", is_first.alias("opens"), hit.alias("hit"))
        .join(materialize_lookup(item_hashes), "least", "left")
        .filter(col("opens") | col("wanted"))
        .groupBy("key", "n_words")
        .agg(
            count_if("opens").alias("copies"),
            collect_set(when(col("wanted"), col("hit"))).alias("hits"),
        )
    )
    candidates = materialize_lookup(
        doc_hits.filter(size("hits") > 0).select("key", "hits")
    )
    matches = (
        docs.select(document_key().alias("key"), "text")
        .join(candidates, "key")
        .select("key", _explode_windows(text, col("hits")))
        .join(materialize_lookup(phrases), "phrase")
    )
    return doc_hits.drop("hits"), matches.drop("phrase")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous (start, end) spans, end exclusive."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return (doc_id, n_words, spans, item_ids) for each row, given an (item_id, text) benchmark.

    ``spans`` are the maximal (start, end) ranges of word positions covered by windows of
    ``window_words`` words that also occur in a benchmark item. ``item_ids`` lists those items in
    ascending order. ``gram_words`` trades off the number of fingerprints against false-positive
    candidates and never affects the result.
    """
    doc_stats, matches = _find_matching_windows(
        docs, benchmark, window_words, gram_words
    )
    positions = transform(
        collect_set(struct("start", "end")),
        lambda w: sequence(w["start"], w["end"] - 1),
    )
    overlaps = matches.groupBy("key").agg(
        let(sort_array(array_distinct(flatten(positions))), _positions_to_spans).alias(
            "spans"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        doc_stats.join(overlaps.hint("merge"), "key", "left")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select("key.doc_id", "n_words", "spans", "item_ids")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents that share a window with the benchmark, leaving other rows unchanged."""
    return exclude_documents(
        docs, _find_matching_windows(docs, benchmark, window_words, gram_words)[1]
    )
