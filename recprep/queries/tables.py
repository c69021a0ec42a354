"""Paths and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from recprep.config import BOOKS, MUSIC, STANDARD, DatasetSpec
from recprep.operators.baskets import dense_baskets
from recprep.runtime import materialize_baskets
from recprep.sources.reviews import read_changes, read_domains, read_reviews, read_store

REVIEW_TABLES = ("book_reviews", "music_reviews", "raw_reviews")

# The category pair used by the single-pair queries.
SOURCE_CATEGORY = "Digital_Music_Purchase"
TARGET_CATEGORY = "Digital_Video_Download"


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def domain_paths(data_dir: str) -> dict[str, str]:
    return {
        BOOKS.name: path(data_dir, "book_reviews"),
        MUSIC.name: path(data_dir, "music_reviews"),
    }


def reviews(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_reviews(spark, path(data_dir, table))


def read_domain_reviews(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read book and music ratings into one DataFrame, including any ``extra_columns``."""
    return read_domains(spark, domain_paths(data_dir), extra_columns)


def read_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews for all categories outside the book and music domains."""
    return read_store(spark, path(data_dir, "raw_reviews"))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, path(data_dir, "review_changes"))


def materialize_dense_baskets(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STANDARD
) -> DataFrame:
    """Build the dense users' baskets and checkpoint them for reuse."""
    return materialize_baskets(
        dense_baskets(read_domain_reviews(spark, data_dir), spec.domains)
    )
