"""Read and write review tables: one Parquet directory per domain, or a multi-category store."""

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from recprep.runtime import create_literal_df
from recprep.sources.files import list_names
from recprep.sources.schemas import (
    CATEGORY_REVIEW_SCHEMA,
    CHANGE_COLUMNS,
    RATING_COLUMNS,
    REVIEW_SCHEMA,
    require_columns,
)

CATEGORY_COLUMN = "product_category"

# Spark's names for the null/empty-value partition and the streaming sink's commit log.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINK_METADATA_DIR = "_spark_metadata"


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a review table, failing fast if a rating column is missing or has the wrong type."""
    return require_columns(spark.read.parquet(path), RATING_COLUMNS, path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a change log of review inserts, updates and deletes."""
    return require_columns(spark.read.parquet(path), CHANGE_COLUMNS, path)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "domain"
) -> DataFrame:
    """Union DataFrames with the same columns, recording each one's name in ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def read_domains(
    spark: SparkSession, paths: Mapping[str, str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read several domains as one DataFrame of (domain, customer_id, product_id, star_rating)."""
    columns = [*RATING_COLUMNS, *extra_columns]
    return union_with_label(
        {
            name: read_reviews(spark, path).select(columns)
            for name, path in paths.items()
        }
    )


def write_store(reviews_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write reviews as Parquet, partitioned by category.

    There is no shuffle: each task writes the rows it read, regardless of category skew.
    """
    reviews_df.write.partitionBy(CATEGORY_COLUMN).parquet(path, mode)


def _open_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load and validate the store. An empty category partition value is read back as null."""
    try:
        store_df = spark.read.load(path, "parquet", schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        store_df = spark.read.schema(CATEGORY_REVIEW_SCHEMA).parquet(path)
    if dict(store_df.dtypes).get(CATEGORY_COLUMN, "string") != "string":
        # Spark inferred partition values such as 007 as numbers, so reread them as strings.
        corrected_schema = store_df.withColumn(
            CATEGORY_COLUMN, col(CATEGORY_COLUMN).cast("string")
        ).schema
        store_df = spark.read.schema(corrected_schema).parquet(path)
    return require_columns(
        store_df, {**RATING_COLUMNS, CATEGORY_COLUMN: (StringType,)}, path
    )


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the reviews of all categories, whether or not the store is partitioned.

    If ``schema`` is omitted, it is inferred from the files.
    """
    return _open_store(spark, path, schema).fillna({CATEGORY_COLUMN: ""})


def read_category(spark: SparkSession, store_path: str, category: str) -> DataFrame:
    """Read one category's reviews, without the category column.

    In a partitioned store, both rows and schema come only from that category's partition, so
    files in other partitions cannot affect the result or fail the read. A missing partition
    yields an empty DataFrame with the standard review schema.
    """
    category_filter = col(CATEGORY_COLUMN) == category
    if not category:
        category_filter |= col(CATEGORY_COLUMN).isNull()
    entry_names = list_names(spark, store_path)
    partition_dirs = {
        unquote(name): name
        for name in entry_names
        if name.startswith(f"{CATEGORY_COLUMN}=")
    }
    if not partition_dirs:
        return (
            _open_store(spark, store_path).filter(category_filter).drop(CATEGORY_COLUMN)
        )
    partition_dir = partition_dirs.get(
        f"{CATEGORY_COLUMN}={category or _HIVE_DEFAULT_PARTITION}"
    )
    if partition_dir is None:
        return create_literal_df(spark, [], REVIEW_SCHEMA)
    partition_df = read_reviews(spark, f"{store_path}/{partition_dir}").drop(
        CATEGORY_COLUMN
    )
    if _SINK_METADATA_DIR not in entry_names:
        return partition_df
    # Read from the root: only the streaming sink's log there records which files were committed.
    schema = partition_df.withColumn(CATEGORY_COLUMN, lit(category)).schema
    return (
        spark.read.schema(schema)
        .parquet(store_path)
        .filter(category_filter)
        .drop(CATEGORY_COLUMN)
    )
