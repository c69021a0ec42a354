"""Reports for profiling the reviews and tuning dataset settings."""

from pyspark.sql import DataFrame, SparkSession

from recprep.config import BOOKS, PRUNED, STANDARD
from recprep.functions.columns import explode_labeled_rows
from recprep.operators import (
    audits,
    categories,
    estimates,
    sizing,
    skew,
    statistics,
    training,
)
from recprep.operators.baskets import dense_baskets, in_domain
from recprep.operators.cooccurrence import baskets_by_domain, item_degrees
from recprep.operators.indexing import index_and_bin
from recprep.operators.interactions import distinct_likes
from recprep.queries import tables
from recprep.queries.preparation import dense_users
from recprep.runtime import materialize, new_scratch_path
from recprep.sources.reviews import CATEGORY_COLUMN, union_with_label
from recprep.sources.stages import write_stage

NUMERIC_COLUMNS = ["star_rating", "helpful_votes", "total_votes"]
_DOMAINS = {"domain": [domain.name for domain in STANDARD.domains]}


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the dense user count and per-domain like and distinct product counts."""
    baskets = dense_baskets(
        tables.read_domain_reviews(spark, data_dir), STANDARD.domains
    )
    return statistics.dataset_totals(baskets, STANDARD.domains)


def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense dataset's user and product counts and their share of each full domain."""
    reviews = tables.read_domain_reviews(spark, data_dir)
    baskets = dense_baskets(reviews, STANDARD.domains)
    return statistics.domain_coverage(
        baskets, distinct_likes(reviews), STANDARD.domains
    )


def interaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of each category's customer-product matrix as a percentage."""
    likes = distinct_likes(
        tables.read_category_reviews(spark, data_dir), CATEGORY_COLUMN
    )
    return statistics.interaction_density(likes, CATEGORY_COLUMN)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of ratings and votes per domain."""
    reviews = tables.read_domain_reviews(
        spark, data_dir, "helpful_votes", "total_votes"
    )
    return union_with_label(
        {
            domain.name: statistics.describe(
                reviews.filter(in_domain(domain)), NUMERIC_COLUMNS
            )
            for domain in STANDARD.domains
        }
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the book reviews."""
    reviews = tables.reviews(spark, data_dir, "book_reviews")
    return statistics.non_null_counts(reviews, reviews.columns)


def _summary_by_domain(df: DataFrame, column: str) -> DataFrame:
    summary = statistics.summarize(df, [column], by=["domain"]).drop("column_name")
    return statistics.fill_missing_groups(summary, _DOMAINS, zero=["n"])


def basket_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of likes per dense user in each domain."""
    sizes = explode_labeled_rows(
        "domain", {domain.name: {"likes": domain.count} for domain in STANDARD.domains}
    )
    return _summary_by_domain(dense_users(spark, data_dir).select(sizes), "likes")


def graph_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the degree distribution of each domain's item graph."""
    baskets = baskets_by_domain(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD.domains
    )
    return _summary_by_domain(item_degrees(baskets, "items", by=["domain"]), "degree")


def pruning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and products remaining after each pruning step."""
    return sizing.pruning_funnel(tables.read_domain_reviews(spark, data_dir), PRUNED)


def band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset size for sixteen combinations of minimum like counts."""
    reviews = tables.read_domain_reviews(spark, data_dir)
    return sizing.band_sweep(reviews, STANDARD, (5, 10, 12, 20), (5, 9, 10, 15))


def popularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pruned dataset size for six pairs of popularity thresholds."""
    thresholds = [(1, 1), (10, 8), (25, 20), (50, 40), (100, 80), (200, 160)]
    return sizing.popularity_sweep(
        tables.read_domain_reviews(spark, data_dir), PRUNED, thresholds
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer overlap per category pair, to help select source and target domains."""
    return categories.category_overlap(tables.read_category_reviews(spark, data_dir))


def yearly_dataset_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dense dataset's year-end sizes and the users entering or exceeding its bounds."""
    return sizing.yearly_growth(
        tables.read_domain_reviews(spark, data_dir, "review_date"), STANDARD
    )


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user bin's size and its likes of cold-start products absent from other bins."""
    return audits.fold_balance(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )


def sampled_negative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sampled book negatives to ratings to separate explicit dislikes from unrated books."""
    users, dictionary = index_and_bin(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )
    samples = training.draw_samples(users, dictionary.sizes, STANDARD)
    negatives = materialize(samples.select("customer_id", BOOKS.negatives))
    return audits.audit_negatives(
        negatives, dictionary, tables.read_domain_reviews(spark, data_dir), BOOKS
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per category from persisted sketches.

    Includes both yearly and cumulative counts.
    """
    summaries = estimates.reach_summaries(tables.read_category_reviews(spark, data_dir))
    return estimates.cumulative_reach(
        write_stage(summaries, new_scratch_path(spark, "reach"))
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of customers with likes per category pair, including books and music."""
    domain_reviews = tables.read_domain_reviews(spark, data_dir).withColumnRenamed(
        "domain", CATEGORY_COLUMN
    )
    category_reviews = tables.read_category_reviews(spark, data_dir).select(
        domain_reviews.columns
    )
    return estimates.audience_overlap(domain_reviews.union(category_reviews))


def approx_item_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's degree in the co-occurrence graph built from all customers."""
    book_reviews = union_with_label(
        {BOOKS.name: tables.reviews(spark, data_dir, "book_reviews")}
    )
    return estimates.estimate_item_degrees(distinct_likes(book_reviews))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of likes per customer and product, to tune bands and thresholds."""
    likes = distinct_likes(
        tables.read_category_reviews(spark, data_dir), CATEGORY_COLUMN
    )
    return estimates.activity_quantiles(likes)


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products with at least 0.5% of a review table's rows."""
    key_columns = ["customer_id", "product_id"]
    heavy_hitters = {
        table: skew.find_heavy_hitters(
            tables.reviews(spark, data_dir, table), key_columns
        )
        for table in tables.REVIEW_TABLES
    }
    return union_with_label(heavy_hitters, "table_name")
