"""Helpers for comparing Spark results with DuckDB and plain Python reference implementations."""

import inspect
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import current_thread

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from recprep import DatasetSpec, Domain
from recprep.queries.definitions import with_shared_ctes
from recprep.runtime import create_literal_df
from tests.shop import SCHEMAS

# SQL expression that hashes a like to its split bucket.
SPLIT_SQL = (
    "('0x' || md5('split|1|' || customer_id || '|' || product_id)[:15])::BIGINT % 10"
)

TINY_SPEC = DatasetSpec(Domain("books", "book", 2, 3), Domain("music", "music", 1, 2))

# Each customer's book and music reviews as product:stars, where "?" is null.
_TINY_REVIEWS = {
    "10": ("b1:5 b2:4 b2:5 ?:5", "m1:5 m2:4"),
    "2": ("b1:4 b2:5 b3:3", "m2:5"),
    "3": ("b2:5 b3:4 b4:5", "m3:4"),
    "4": ("b1:5 b2:5 b3:5 b5:5", "m1:5"),
    "5": ("b1:5 b6:?", "m1:5"),
    "6": ("b1:5 b3:5", "m1:2"),
    "7": ("", "m2:5"),
    None: ("b1:5", "m1:5"),
}
RATINGS_SCHEMA = "domain string, customer_id string, product_id string, star_rating int"


def tiny_reviews(spark: SparkSession) -> DataFrame:
    """Return 28 reviews whose results under :data:`TINY_SPEC` can be computed by hand."""
    rows = [
        (
            domain,
            customer,
            None if product == "?" else product,
            None if stars == "?" else int(stars),
        )
        for customer, customer_reviews in _TINY_REVIEWS.items()
        for domain, domain_reviews in zip(("books", "music"), customer_reviews)
        for product, stars in (review.split(":") for review in domain_reviews.split())
    ]
    return create_literal_df(spark, rows, RATINGS_SCHEMA)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT in DuckDB over the tables in ``data_dir`` and the shared CTEs."""
    return connect_duckdb(data_dir).execute(with_shared_ctes(query)).fetchall()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def group_by_key(pairs: list[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def get_liked_products(
    data_dir: str, domain: str, cte_name: str = "dense_likes"
) -> dict[str, set[str]]:
    """Return each customer's liked products in a domain, read from one of the shared CTEs."""
    query = f"SELECT customer_id, product_id FROM {cte_name} WHERE domain = '{domain}'"
    return group_by_key(run_reference_sql(data_dir, query))


def build_id_index(ids) -> dict[str, int]:
    return {raw_id: index for index, raw_id in enumerate(sorted(ids), start=1)}


def reference_encode_baskets(
    baskets: dict[str, set[str]],
) -> tuple[dict[str, list[int]], int]:
    """Return the baskets encoded as sorted product indexes, and the catalogue size."""
    index = build_id_index(set().union(*baskets.values()))
    return {
        customer: sorted(map(index.get, items)) for customer, items in baskets.items()
    }, len(index)


def assert_valid_negatives(
    negatives: list[int], positives: list[int], catalogue_size: int
) -> None:
    assert len(negatives) == min(len(positives), catalogue_size - len(positives))
    assert negatives == sorted(set(negatives) - set(positives))
    assert all(1 <= index <= catalogue_size for index in negatives)


def build_incidence_matrix(baskets: dict) -> tuple[np.ndarray, dict, dict]:
    """Return the binary customer-product matrix with its row and column index mappings."""
    customer_index = {customer: row for row, customer in enumerate(sorted(baskets))}
    product_index = {
        product: column
        for column, product in enumerate(sorted(set().union(*baskets.values())))
    }
    matrix = np.zeros((len(customer_index), len(product_index)))
    for customer, basket in baskets.items():
        matrix[
            customer_index[customer], [product_index[product] for product in basket]
        ] = 1
    return matrix, customer_index, product_index


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the arguments of calls from this thread."""
    calls = []
    original_func = getattr(module, name)
    caller_thread = current_thread()

    def spy(*args):
        if current_thread() is caller_thread:
            calls.append(args)
        return original_func(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def parametrize_queries(names: str | list[str], *datasets: str):
    """Parametrize a test over queries and datasets, passing the query name as ``query``."""
    cases = [
        pytest.param(
            name, marks=pytest.mark.query(name, dataset), id=f"{name}-{dataset}"
        )
        for dataset in datasets
        for name in ([names] if isinstance(names, str) else names)
    ]
    return pytest.mark.parametrize("query", cases)
