"""Summary statistics for reviews and datasets, returned as typed DataFrames."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from recprep.config import Domain
from recprep.functions.columns import explode_labeled_rows, total
from recprep.operators.baskets import explode_baskets, in_domain
from recprep.runtime import create_literal_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def fill_missing_groups(
    report: DataFrame, groups: Mapping[str, Sequence], zero: Sequence[str] | None = None
) -> DataFrame:
    """Return the report with one row for every combination of the listed group values.

    Missing groups get 0 in the ``zero`` columns (all by default) and null elsewhere.
    """
    dtypes = dict(report.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in groups)
    expected_groups = create_literal_df(
        report.sparkSession, product(*groups.values()), schema
    )
    return expected_groups.join(report, list(groups), "left").fillna(0, zero)


def _summary_aggregates(column: str) -> dict[str, Column]:
    return {
        "n": count(column),
        "mean": avg(column),
        "stddev": stddev_samp(column),
        "minimum": F.min(column),
        "maximum": F.max(column),
    }


def _aggregate_per_column(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, Column]], by: Sequence[str]
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and ``column_name``."""
    structs = [
        struct(lit(column).alias("column_name"), *(v.alias(k) for k, v in aggs.items()))
        for column, aggs in aggs_by_column.items()
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("rows")).select(*by, inline("rows"))
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, minimum and maximum of numeric columns."""
    return _aggregate_per_column(
        df, {column: _summary_aggregates(column) for column in columns}, by
    )


def quantiles(column: str, probabilities: Mapping[str, float]) -> dict[str, Column]:
    """Build named approximate quantile aggregates that share one mergeable sketch."""
    values = percentile_approx(column, list(probabilities.values()), QUANTILE_ACCURACY)
    return {name: get(values, index) for index, name in enumerate(probabilities)}


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the :func:`describe` statistics, approximate quartiles and any ``extra_aggs``."""

    def build_aggs(column: str) -> dict[str, Column]:
        base_aggs = _summary_aggregates(column)
        maximum = base_aggs.pop("maximum")
        return {
            **base_aggs,
            **quantiles(column, QUARTILES),
            "maximum": maximum,
            **extra_aggs,
        }

    return _aggregate_per_column(
        df, {column: build_aggs(column) for column in columns}, by
    )


def non_null_counts(
    df: DataFrame, columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return (column_name, non_null) for each column, with ``extra_aggs`` on every row."""
    return _aggregate_per_column(
        df, {c: {"non_null": count(c), **extra_aggs} for c in columns}, ()
    )


def explode_user_item_ids() -> Column:
    """Explode an interaction into two (side, id) rows: one for the customer, one for the product."""
    return explode_labeled_rows(
        "side", {"customer": {"id": "customer_id"}, "product": {"id": "product_id"}}
    )


def count_likes_per_id(likes: DataFrame, by: str = "domain") -> DataFrame:
    """Count already distinct likes per customer and per product, as (``by``, side, id, likes)."""
    return (
        likes.select(by, explode_user_item_ids())
        .groupBy(by, "side", "id")
        .agg(count("*").alias("likes"))
    )


def matrix_shape(likes: DataFrame, by: str = "domain") -> DataFrame:
    """Return (``by``, interactions, users, items) for the user-item matrix of distinct likes."""
    is_customer = col("side") == "customer"
    return (
        count_likes_per_id(likes, by)
        .groupBy(by)
        .agg(
            F.sum(when(is_customer, col("likes"))).alias("interactions"),
            count_if(is_customer).alias("users"),
            count_if(~is_customer).alias("items"),
        )
    )


def interaction_density(likes: DataFrame, by: str = "domain") -> DataFrame:
    """Return :func:`matrix_shape` with the matrix density as a percentage."""
    num_cells = col("users").cast("double") * col("items")
    density_percent = 100.0 * col("interactions") / num_cells
    return matrix_shape(likes, by).withColumn("density_percent", density_percent)


def dataset_totals(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Count users, and each domain's likes and distinct products, in one pass. Returns one row."""
    ids_by_domain = {domain.name: {"ids": col(domain.ids)} for domain in domains}
    # Add one null-domain placeholder per user, so the same aggregation also counts users.
    ids_by_domain[None] = {"ids": array(lit(""))}
    product_counts = (
        baskets.select(explode_labeled_rows("domain", ids_by_domain))
        .select("domain", explode("ids").alias("product_id"))
        .groupBy("domain", "product_id")
        .agg(count("*").alias("likes"))
    )
    likes = col("likes")
    return product_counts.agg(
        total(when(col("domain").isNull(), likes)).alias("users"),
        *(total(when(in_domain(d), likes)).alias(f"total_{d.name}") for d in domains),
        *(count_if(in_domain(d)).alias(f"distinct_{d.name}") for d in domains),
    )


def domain_coverage(
    baskets: DataFrame, likes: DataFrame, domains: Sequence[Domain]
) -> DataFrame:
    """Count the baskets' users and products per domain, with their share of those in ``likes``."""
    basket_counts = matrix_shape(explode_baskets(baskets, domains)).select(
        "domain", col("users").alias("users_count"), col("items").alias("items_count")
    )
    joined = matrix_shape(likes).join(basket_counts.hint("merge"), "domain", "left")
    return fill_missing_groups(
        joined, {"domain": [domain.name for domain in domains]}
    ).select(
        "domain",
        "users_count",
        "items_count",
        try_divide("users_count", "users").alias("user_share"),
        try_divide("items_count", "items").alias("item_share"),
    )
