"""Remove exact and near-duplicate lines across a corpus.

Lines are delimited by line feeds. A line's tokens are its distinct lowercase words, split on
spaces, tabs and carriage returns. A line is removed if its Jaccard similarity to any earlier line,
removed or not, meets the threshold. Lines are ordered by document id and then by line number. The
similarity join is exact, and only built-in Spark functions run on the executors.

Edge cases: null text stays null, and blank lines are always kept. Lines and texts are never
truncated. Null ids sort last, and different texts with the same id are ordered deterministically.
Rows with the same id and text are treated as one document and all get the same result. Empty input
produces empty output, and other columns are passed through regardless of their names.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recprep.llm.documents import document_key
from recprep.llm.set_join import (
    RARITY_BITS,
    find_near_duplicate_sets,
    build_signatures,
    token_hashes,
)
from recprep.operators.skew import skew_join, filter_keys_by_aggregate
from recprep.runtime import (
    SizedFrame,
    fits_broadcast,
    materialize_lookup,
    materialize,
    materialize_with_size,
)
from recprep.sources.scratch import Scratch

SIMILARITY_THRESHOLD = 0.8


def _words(line: Column) -> Column:
    # Splitting on a single literal character is several times faster than splitting on a regex,
    # and checking for a character is several times faster than replacing it.
    replaced = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    normalized = when(line.contains("\t") | line.contains("\r"), replaced).otherwise(
        line
    )
    return array_remove(split(lower(normalized), " "), "")


def _has_words(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n")) != ""


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as it is materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _find_duplicate_lines(
    docs: DataFrame, threshold: float, rarity_bits: int
) -> SizedFrame:
    """Return (key, removed): the sorted duplicate line numbers of each document that has any."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("key"), "text")

    def fetch_tokens(candidates: DataFrame) -> DataFrame:
        requested_lines = collect_list(struct("set_id", "place.number")).alias("asked")
        return (
            texts.join(
                materialize_lookup(
                    candidates.groupBy("place.key").agg(requested_lines)
                ),
                "key",
            )
            .select("asked", split("text", "\n").alias("lines"))
            .select("lines", inline("asked"))
            .select("set_id", get("lines", "number").alias("line"))
            .distinct()
            .select("set_id", array_distinct(_words(col("line"))).alias("tokens"))
        )

    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    ).select(
        struct("key", "number").alias("place"),
        xxhash64("line").alias("digest"),
        token_hashes(_words(col("line"))).alias("hashes"),
    )
    with Scratch(docs.sparkSession) as scratch, _eager_shuffle_cleanup(
        docs.sparkSession
    ):
        try:
            non_blank_lines = lines.persist(StorageLevel.DISK_ONLY).filter(
                size("hashes") > 0
            )
            signatures = build_signatures(non_blank_lines, threshold_ratio, rarity_bits)
            all_sets = scratch.keep(
                signatures.withColumn("set_id", monotonically_increasing_id())
            ).rows
        finally:
            lines.unpersist()
        exact_duplicates = _find_exact_duplicates(all_sets)
        excluded_ids = materialize_with_size(exact_duplicates.select("set_id"))
        sets = all_sets.join(excluded_ids.lookup, "set_id", "left_anti")
        if not fits_broadcast(docs.sparkSession, excluded_ids.size):
            # The sets are read several times, so materialize them to avoid repeating the shuffle.
            sets = scratch.keep(sets).rows
        duplicates = exact_duplicates.select("place").union(
            find_near_duplicate_sets(sets, fetch_tokens, threshold_ratio)
        )
        removed_lines = sort_array(collect_set("place.number")).alias("removed")
        return materialize_with_size(
            duplicates.dropna().groupBy("place.key").agg(removed_lines)
        )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return (set_id, place) for every occurrence of an identical line after the first.

    The similarity join can skip these. ``place`` is null when a duplicated input row repeats the
    first occurrence, because that is the same line and must not be removed.
    """
    dedup_keys = ["digest", "parity"]
    duplicate_keys, counts = filter_keys_by_aggregate(lines, ["digest"], count("*") > 1)
    candidates = lines.select(*dedup_keys, "place", "set_id")
    candidates = materialize(
        skew_join(candidates, duplicate_keys, ["digest"], "left_semi", counts)
    )
    first_seen = materialize_with_size(
        candidates.groupBy(dedup_keys).agg(
            F.min(struct("place", "set_id")).alias("first")
        )
    )
    duplicates = skew_join(candidates, first_seen, dedup_keys).filter(
        col("set_id") != col("first.set_id")
    )
    duplicate_location = when(col("place") != col("first.place"), col("place"))
    return materialize(duplicates.select("set_id", duplicate_location.alias("place")))


def _rewrite_documents(
    docs: DataFrame, threshold: float, rarity_bits: int
) -> DataFrame:
    """Return (row, removed, text): the original row, removed line numbers and deduplicated text."""
    lines = split("row.text", "\n")
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    return (
        docs.select(document_key().alias("key"), struct("*").alias("row"))
        .join(_find_duplicate_lines(docs, threshold, rarity_bits).lookup, "key", "left")
        .withColumn("lines", when(col("removed").isNotNull(), lines))
        .select("row", "removed", coalesce(deduped_text, "row.text").alias("text"))
    )


def dedup_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Deduplicate lines and return (doc_id, text, removed_lines) for every row.

    ``removed_lines`` holds the zero-based numbers of the removed lines.
    """
    removed_lines = coalesce("removed", array()).alias("removed_lines")
    return _rewrite_documents(docs, threshold, rarity_bits).select(
        "row.doc_id", "text", removed_lines
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Remove duplicate lines from each row, and drop rows that lose all their words as a result."""
    rewritten = _rewrite_documents(docs, threshold, rarity_bits)
    remaining = rewritten.filter(col("removed").isNull() | _has_words(col("text")))
    updated_row = col("row").withField("text", col("text"))
    return remaining.select(updated_row.alias("row")).select("row.*")
