"""Standalone queries for each preparation step, from reviews to training examples."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recprep.config import BOOKS, MUSIC, PRUNED, STANDARD, Domain
from recprep.functions.folds import subset_for_bin, user_bin
from recprep.operators import baskets, indexing, interactions, negatives, training
from recprep.plans.dataset import save_vocabularies
from recprep.queries import tables
from recprep.runtime import materialize, new_scratch_path, ensure_min_partitions
from recprep.sources.reviews import read_category, union_with_label
from recprep.sources.schemas import RATING_COLUMNS


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings for both domains after validating the table schemas."""
    return tables.read_domain_reviews(spark, data_dir)


def scan_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews in the source category."""
    return read_category(
        spark, tables.path(data_dir, "raw_reviews"), tables.SOURCE_CATEGORY
    )


def positive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-product pairs rated above three stars, with their contributing reviews."""
    return interactions.positive_pairs(tables.read_domain_reviews(spark, data_dir))


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated likes (positive interactions) for both domains."""
    return interactions.distinct_likes(tables.read_domain_reviews(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each like with its product's user count."""
    return interactions.with_popularity(
        materialize(distinct_interactions(spark, data_dir))
    )


def popular_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter likes to books with at least 100 users and music products with at least 80."""
    likes = materialize(distinct_interactions(spark, data_dir))
    return interactions.with_popularity(
        likes, interactions.popularity_threshold(PRUNED.domains)
    )


def cross_domain_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book and music baskets, of any size, of customers with likes in both domains."""
    return baskets.cross_domain_baskets(
        tables.read_domain_reviews(spark, data_dir), STANDARD.domains
    )


def cross_domain_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per like for customers with likes in both domains, at any account size."""
    return baskets.cross_domain_likes(
        tables.read_domain_reviews(spark, data_dir), STANDARD.domains
    )


def dense_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like counts for customers who like 12 to 55 books and 9 to 33 music products."""
    counts = baskets.like_counts(
        distinct_interactions(spark, data_dir), STANDARD.domains
    )
    return counts.filter(baskets.within_bands(STANDARD.domains))


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each domain's vocabulary of products liked by dense users."""
    dense_baskets = baskets.dense_baskets(
        tables.read_domain_reviews(spark, data_dir), STANDARD.domains
    )
    return union_with_label(
        save_vocabularies(
            dense_baskets, new_scratch_path(spark, "vocabulary"), STANDARD
        )
    )


def customer_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous index, ordered by ID, to the customers across all review tables."""
    id_dfs = (
        tables.reviews(spark, data_dir, table).select("customer_id")
        for table in tables.REVIEW_TABLES
    )
    return indexing.dense_index(reduce(DataFrame.union, id_dfs), "customer_id")


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous product index to the book ratings."""
    ratings = tables.reviews(spark, data_dir, "book_reviews").select(*RATING_COLUMNS)
    return indexing.with_index(ratings, "product_id")


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all customers' liked books with the dataset's indexes to score out-of-sample users."""
    reviews = tables.read_domain_reviews(spark, data_dir)
    dense_baskets = baskets.dense_baskets(reviews, STANDARD.domains)
    dictionary = indexing.build_dictionary(
        indexing.basket_entries(dense_baskets, [BOOKS], customers=False)
    )
    likes = interactions.distinct_likes(reviews.filter(baskets.in_domain(BOOKS)))
    return indexing.encode_likes(likes, dictionary, BOOKS)


def indexed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dense user with their index, encoded baskets and bin."""
    return indexing.index_and_bin(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )[0]


def user_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer in the category store to one of ten reproducible random folds."""
    customers = (
        tables.read_category_reviews(spark, data_dir)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    return customers.withColumn("bin", user_bin(STANDARD))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dense user's bin and whether that bin is held out for validation."""
    binned_users = dense_users(spark, data_dir).select(
        "customer_id", user_bin(STANDARD).alias("bin")
    )
    return binned_users.withColumn("subset", subset_for_bin())


def negatives_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an array of music negatives per customer, with one negative per positive."""
    reviews = tables.reviews(spark, data_dir, "music_reviews")
    return training.sample_all_customers(reviews, MUSIC, STANDARD.seed)


def negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one music negative per positive for each customer, returning one row per negative."""
    reviews = tables.reviews(spark, data_dir, "music_reviews")
    return negatives.negative_rows(reviews, MUSIC, STANDARD.seed)


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dense user's positives and an equal number of negatives in both domains."""
    users, dictionary = indexing.index_and_bin(
        tables.materialize_dense_baskets(spark, data_dir), STANDARD
    )
    return training.draw_samples(users, dictionary.sizes, STANDARD)


def _build_domain_triplets(
    spark: SparkSession, data_dir: str, domain: Domain
) -> DataFrame:
    samples, _ = training.sample_one_domain(
        tables.materialize_dense_baskets(spark, data_dir), domain, STANDARD
    )
    return training.make_triplets(samples, domain, STANDARD)


def positive_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of the dense users' book positives to one of ten reproducible random folds."""
    positives = training.assign_positive_splits(
        indexed_users(spark, data_dir), BOOKS, STANDARD
    )
    return positives.select(
        col("customer_id_index").alias("user"), "bin", "positive", "split"
    )


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (user, positive, negative) book triplets with the user's bin and positive's split."""
    return _build_domain_triplets(spark, data_dir, BOOKS)


def music_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the equivalent of :func:`triplets` for the target (music) domain."""
    return _build_domain_triplets(spark, data_dir, MUSIC)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set for the pruned dataset without writing any stage outputs."""
    users, dictionary = indexing.index_and_bin(
        tables.materialize_dense_baskets(spark, data_dir, PRUNED), PRUNED
    )
    samples = training.draw_samples(users, dictionary.sizes, PRUNED, carry=[BOOKS.ids])
    return training.make_training_set(
        ensure_min_partitions(materialize(samples)), PRUNED
    )
