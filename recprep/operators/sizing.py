"""Dataset size reports: parameter sweeps, the pruning funnel and yearly growth.

The sweeps and the funnel evaluate all their settings in one pass. Each customer-product pair has
one weight per setting, so extra settings never duplicate or rescan the data.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    posexplode,
    when,
    year,
)

from recprep.config import DatasetSpec, Domain
from recprep.functions.columns import all_of
from recprep.operators.baskets import (
    explode_baskets,
    dense_baskets,
    in_domain,
    like_counts,
    within_bands,
)
from recprep.operators.interactions import (
    LIKE_COLUMNS,
    PRODUCT_KEY,
    distinct_likes,
    is_positive,
    popularity_threshold,
    supports_like,
)
from recprep.operators.skew import skew_join
from recprep.operators.statistics import explode_user_item_ids, fill_missing_groups
from recprep.runtime import create_literal_df, materialize, materialize_with_size

FUNNEL_STAGES = ["reviews", "positive", "likes", "popular", "shared", "dense"]


def _size_histogram(pairs: DataFrame, weights: Sequence[Column]) -> DataFrame:
    """Count customers and products by size, as (setting, domain, side, size, ids, weight).

    An id's size is the sum of its pairs' weights. Null ids count toward ``weight`` but not ``ids``.
    """
    weight_names = [f"weight_{setting_index}" for setting_index in range(len(weights))]
    weight_columns = [
        weight.cast("long").alias(name) for name, weight in zip(weight_names, weights)
    ]
    return (
        pairs.select(*LIKE_COLUMNS, *weight_columns)
        .select("domain", *weight_names, explode_user_item_ids())
        .groupBy("id", "side", "domain")
        .agg(array(*(F.sum(name) for name in weight_names)).alias("sizes"))
        .select("*", posexplode("sizes").alias("setting", "size"))
        .filter(col("size") > 0)
        .groupBy("setting", "domain", "side", "size")
        .agg(count("id").alias("ids"), F.sum("size").alias("weight"))
    )


def _conditional_sum(
    value: Column | str, side: str, domain: Domain | None = None
) -> Column:
    condition = col("side") == side
    if domain:
        condition &= in_domain(domain)
    return F.sum(when(condition, col(value) if isinstance(value, str) else value))


def pruning_funnel(reviews: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return (domain, stage, row_count, users, items) for each stage in :data:`FUNNEL_STAGES`."""
    pairs = materialize(
        reviews.groupBy(LIKE_COLUMNS).agg(
            count("*").alias("reviews"),
            count_if(is_positive()).alias("positive"),
            (count_if(supports_like()) > 0).alias("likes"),
        )
    )
    popular_products = (
        pairs.groupBy(PRODUCT_KEY)
        .agg((count_if("likes") >= popularity_threshold(spec.domains)).alias("popular"))
        .filter("popular")
    )
    pairs = skew_join(
        pairs, materialize_with_size(popular_products), PRODUCT_KEY, "left"
    ).withColumn("popular", col("likes") & col("popular"))
    customers = like_counts(pairs.filter("popular"), spec.domains).select(
        "customer_id",
        all_of(col(domain.count) > 0 for domain in spec.domains).alias("shared"),
        within_bands(spec.domains).alias("dense"),
    )
    shared_customers = materialize_with_size(customers.filter("shared"))
    pairs = skew_join(pairs, shared_customers, ["customer_id"], "left").withColumns(
        {stage: col("popular") & col(stage) for stage in ("shared", "dense")}
    )
    metrics = (
        _size_histogram(pairs, [col(stage) for stage in FUNNEL_STAGES])
        .groupBy("domain", get(lit(FUNNEL_STAGES), "setting").alias("stage"))
        .agg(
            _conditional_sum("weight", "customer").alias("row_count"),
            _conditional_sum("ids", "customer").alias("users"),
            _conditional_sum("ids", "product").alias("items"),
        )
    )
    groups = {
        "domain": [domain.name for domain in spec.domains],
        "stage": FUNNEL_STAGES,
    }
    return fill_missing_groups(metrics, groups)


def _sweep_report(
    histogram: DataFrame,
    spec: DatasetSpec,
    settings: Sequence[tuple[int, int]],
    suffix: str,
) -> DataFrame:
    catalogue_size = _conditional_sum("ids", "product", spec.source).over(
        Window.partitionBy("setting")
    )
    negative_count = least("size", col("catalogue") - col("size"))
    triplet_count = _conditional_sum(
        col("weight") * negative_count, "customer", spec.source
    )
    metrics = (
        histogram.withColumn("catalogue", catalogue_size)
        .groupBy("setting")
        .agg(
            _conditional_sum("ids", "customer", spec.source).alias("users"),
            *(
                _conditional_sum("weight", "product", d).alias(f"total_{d.name}")
                for d in spec.domains
            ),
            *(
                _conditional_sum("ids", "product", d).alias(f"distinct_{d.name}")
                for d in spec.domains
            ),
            triplet_count.alias(f"{spec.source.item}_triplets"),
        )
    )
    settings_df = create_literal_df(
        histogram.sparkSession,
        ((setting_index, *setting) for setting_index, setting in enumerate(settings)),
        f"setting int, {spec.source.item}_{suffix} int, {spec.target.item}_{suffix} int",
    )
    return (
        settings_df.join(metrics.hint("merge"), "setting", "left")
        .drop("setting")
        .fillna(0)
    )


def band_sweep(
    reviews: DataFrame,
    spec: DatasetSpec,
    source_minimums: Sequence[int],
    target_minimums: Sequence[int],
) -> DataFrame:
    """Compute dataset totals and source triplet counts for each combination of minimum likes."""

    def with_min_likes(minimums: Sequence[int]) -> list[Domain]:
        return [
            replace(domain, min_likes=minimum)
            for domain, minimum in zip(spec.domains, minimums)
        ]

    settings = list(product(source_minimums, target_minimums))
    baskets = dense_baskets(
        reviews, with_min_likes([min(source_minimums), min(target_minimums)])
    )
    likes = explode_baskets(baskets, spec.domains, spec.source.count, spec.target.count)
    conditions = [within_bands(with_min_likes(setting)) for setting in settings]
    return _sweep_report(_size_histogram(likes, conditions), spec, settings, "min")


def popularity_sweep(
    reviews: DataFrame, spec: DatasetSpec, thresholds: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute dataset totals for each (source, target) pair of popularity thresholds."""

    def is_popular(setting: Sequence[int]) -> Column:
        domains = [
            replace(d, min_users=minimum) for d, minimum in zip(spec.domains, setting)
        ]
        return col("users") >= popularity_threshold(domains)

    def is_dense(setting_index: int) -> Column:
        meets_threshold = get("popular", setting_index)
        return all_of(
            count_if(in_domain(d) & meets_threshold).between(d.min_likes, d.max_likes)
            for d in spec.domains
        )

    setting_indexes = range(len(thresholds))
    likes = materialize(distinct_likes(reviews))
    products = (
        likes.groupBy(PRODUCT_KEY)
        .agg(count("*").alias("users"))
        .select(*PRODUCT_KEY, array(*map(is_popular, thresholds)).alias("popular"))
    )
    likes = skew_join(likes, materialize_with_size(products), PRODUCT_KEY)
    customers = likes.groupBy("customer_id").agg(
        array(*map(is_dense, setting_indexes)).alias("dense")
    )
    eligible_customers = customers.filter(array_contains("dense", True))
    likes = skew_join(likes, materialize_with_size(eligible_customers), ["customer_id"])
    conditions = [get("popular", i) & get("dense", i) for i in setting_indexes]
    report = _sweep_report(
        _size_histogram(likes, conditions), spec, thresholds, "threshold"
    )
    return report.drop(f"{spec.source.item}_triplets")


def yearly_growth(reviews: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute year-end totals for the dense dataset, with counts of users entering and leaving it.

    A like is dated by its earliest positive review with a non-null date. Users leave when they
    exceed a band's upper bound. Each customer contributes only one delta per active year, and the
    running totals are computed over one row per year.
    """
    yearly_counts = (
        reviews.filter(supports_like() & col("review_date").isNotNull())
        .groupBy(LIKE_COLUMNS)
        .agg(year(F.min("review_date")).alias("review_year"))
        .groupBy("customer_id", "review_year")
        .agg(*(count_if(in_domain(d)).alias(f"new_{d.name}") for d in spec.domains))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("review_year")
    yearly_counts = yearly_counts.withColumns(
        {d.count: F.sum(f"new_{d.name}").over(customer_window) for d in spec.domains}
    )

    def previous_count(domain: Domain) -> Column:
        return col(domain.count) - col(f"new_{domain.name}")

    is_dense = within_bands(spec.domains)
    was_dense = all_of(
        previous_count(d).between(d.min_likes, d.max_likes) for d in spec.domains
    )
    is_dense_int = is_dense.cast("int")
    was_dense_int = was_dense.cast("int")
    like_deltas = {
        f"total_{d.name}": col(d.count) * is_dense_int
        - previous_count(d) * was_dense_int
        for d in spec.domains
    }
    yearly_deltas = yearly_counts.groupBy("review_year").agg(
        count_if(is_dense & ~was_dense).alias("entered"),
        count_if(was_dense & ~is_dense).alias("outgrown"),
        *(F.sum(delta).alias(name) for name, delta in like_deltas.items()),
    )
    cumulative_window = Window.orderBy("review_year")
    return yearly_deltas.select(
        "review_year",
        F.sum(col("entered") - col("outgrown")).over(cumulative_window).alias("users"),
        "entered",
        "outgrown",
        *(F.sum(name).over(cumulative_window).alias(name) for name in like_deltas),
    )
