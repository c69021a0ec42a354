"""Helpers for document keys, holdout folds, exclusion and deduplication.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, and neither
has to be unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, to_json, xxhash64

from recprep.operators.skew import top_k
from recprep.runtime import materialize_lookup


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a non-null join key that matches only rows with the same id and text.

    Keys sort by id with nulls last, then by the hash of the text.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("content"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the decimal id's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose document key is in the ``key`` column of ``excluded``, keeping all columns."""
    keys = materialize_lookup(excluded.select("key").distinct())
    return docs.join(keys, document_key() == keys["key"], "left_anti")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, keeping the row whose JSON serialization sorts first."""
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return top_k(rows, ["key"], [to_json("row")], 1).select("row.*")
