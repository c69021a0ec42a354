"""End-to-end batch job queries. Each returns rows read back from the job's output."""

from pyspark.sql import DataFrame, SparkSession

from recprep.config import BOOKS, CUSTOMER, MUSIC, PRUNED, STANDARD
from recprep.operators import training
from recprep.plans import category_pair, dataset, training_set
from recprep.plans.jobs import run_job
from recprep.plans.settings import Settings
from recprep.queries import tables
from recprep.runtime import new_scratch_path
from recprep.sources.reviews import CATEGORY_COLUMN, union_with_label, write_store
from recprep.sources.stages import write_stage


def _settings(spark: SparkSession, data_dir: str, label: str) -> Settings:
    return Settings(
        output_path=new_scratch_path(spark, label),
        inputs=tables.domain_paths(data_dir),
        store_path=tables.path(data_dir, "raw_reviews"),
        requests_path=tables.path(data_dir, "domain_pairs"),
        changes_path=tables.path(data_dir, "review_changes"),
        source_domain=tables.SOURCE_CATEGORY,
        target_domain=tables.TARGET_CATEGORY,
    )


def batch_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dataset outputs and return each dense user's indexes, negatives and bin."""
    outputs = run_job(spark, "dataset", _settings(spark, data_dir, "dataset"))
    negatives = outputs.samples.select(
        "customer_id", BOOKS.negatives, MUSIC.negatives, "bin"
    )
    return outputs.users.drop("bin").join(negatives, "customer_id")


def item_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indexed users, then build and write each domain's adjacency lists."""
    settings = _settings(spark, data_dir, "item-graphs")
    reviews = tables.read_domain_reviews(spark, data_dir)
    dataset.save_indexed_users(reviews, settings.output_path, STANDARD)
    return union_with_label(run_job(spark, "item_graphs", settings))


def popular_dense_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out unpopular products and write the remaining dense users to at most five files."""
    users, _ = run_job(
        spark, "dense_users", _settings(spark, data_dir, "dense"), max_files=5
    )
    return users


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stages through the training set: book triplets with each user's music arrays."""
    stages = run_job(spark, "training_set", _settings(spark, data_dir, "training"))
    return stages["training_set"].rows


def holdout_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validation and train/test tables and report their users and non-null counts."""
    settings = _settings(spark, data_dir, "holdout")
    run_job(spark, "training_set", settings)
    return training_set.holdout_report(run_job(spark, "holdout", settings))


def train_test_resplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train/test triplets with a fold each and return per-fold counts for each positive."""
    baskets = tables.materialize_dense_baskets(spark, data_dir, PRUNED)
    samples, dictionary = training.sample_one_domain(baskets, BOOKS, PRUNED)
    triplets = training.resplit_train_test(
        training.make_triplets(samples, BOOKS, PRUNED), PRUNED
    )
    counts = training.count_triplets_per_split(
        write_stage(triplets, new_scratch_path(spark, "resplit")), PRUNED
    )
    decoded_df = dictionary.decode(
        dictionary.decode(counts, BOOKS.item, "positive"), CUSTOMER, "user"
    )
    return decoded_df.withColumnsRenamed(
        {"user": "customer_id", "positive": "product_id"}
    )


def saved_resplit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set, then derive the train/test table with a new fold per triplet."""
    settings = _settings(spark, data_dir, "saved-resplit")
    run_job(spark, "training_set", settings)
    return run_job(spark, "resplit", settings)


def saved_dataset_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pruned users and graphs, then report the output's coverage, density and degrees."""
    settings = _settings(spark, data_dir, "saved-report")
    dataset.save_indexed_users(
        tables.read_domain_reviews(spark, data_dir), settings.output_path, PRUNED
    )
    run_job(spark, "item_graphs", settings)
    return run_job(spark, "report", settings)


def samples_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples, apply the change log and return the samples decoded to product IDs."""
    settings = _settings(spark, data_dir, "live-samples")
    run_job(spark, "live_samples", settings)
    return run_job(spark, "refresh", settings).traced()


def category_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a review store partitioned by category, then extract the source category."""
    base_path = new_scratch_path(spark, "extract")
    write_store(tables.read_category_reviews(spark, data_dir), f"{base_path}/store")
    return run_job(
        spark,
        "review",
        store_path=f"{base_path}/store",
        category=tables.SOURCE_CATEGORY,
        output_path=f"{base_path}/domains",
    )


def shared_user_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indexed reviews of customers with 3 to 50 reviews in both categories."""
    output_paths = run_job(spark, "cross_domain", _settings(spark, data_dir, "shared"))
    return category_pair.read_shared_reviews(spark, output_paths).select(
        CATEGORY_COLUMN,
        "review_id",
        "customer_id",
        "product_id",
        "star_rating",
        "customer_id_index",
        "product_id_index",
    )


def pair_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a category pair's reviews, edges and samples, and return the five edge lists."""
    settings = _settings(spark, data_dir, "pair-graph")
    run_job(spark, "cross_domain", settings)
    return category_pair.read_pair_edges(spark, run_job(spark, "graph", settings))


def configured_pairs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three category jobs for each requested pair and summarize their outputs."""
    return run_job(spark, "pairs", _settings(spark, data_dir, "pairs"))


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count the invalid and duplicate rows in all review tables."""
    paths = {table: tables.path(data_dir, table) for table in tables.REVIEW_TABLES}
    return run_job(
        spark,
        "validate",
        inputs=paths,
        output_path=new_scratch_path(spark, "validation"),
    )
