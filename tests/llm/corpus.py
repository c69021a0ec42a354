"""Helpers for building small document tables. All generated words and texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recprep.runtime import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"

# Disable broadcast joins and partition coalescing to exercise the code paths used on a cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row rank count first fingerprint component_id score fit verdict length piece offset "
    "tokens place number line lines removed block spans hash host sketch part speaker of _salt"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns that collide with internal names."""
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``tests.support.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_dir()}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
