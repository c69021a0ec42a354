"""Data quality checks for a dataset's inputs, folds and negative samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from recprep.config import NEUTRAL_RATING, DatasetSpec, Domain
from recprep.functions.folds import user_bin
from recprep.operators.baskets import explode_baskets, in_domain
from recprep.operators.indexing import Dictionary
from recprep.operators.interactions import has_valid_rating
from recprep.operators.skew import skew_join
from recprep.operators.statistics import fill_missing_groups
from recprep.runtime import materialize, materialize_with_size

OK = "ok"


def with_outcome(reviews: DataFrame, row_id: str) -> DataFrame:
    """Add an ``outcome`` column: the row's first validation error, otherwise "ok" or "repeat".

    The earliest loaded valid row of each review is "ok". ``row_id`` must be unique, even for
    otherwise identical rows. Only duplicated reviews are joined back, so the wide rows are not
    shuffled as long as there are few duplicates.
    """

    def is_null_or_empty(column: str) -> Column:
        return col(column).isNull() | (col(column) == "")

    validation_error = (
        when(is_null_or_empty("customer_id"), "missing_customer")
        .when(is_null_or_empty("product_id"), "missing_product")
        .when(col("star_rating").isNull(), "missing_rating")
        .when(~has_valid_rating(), "bad_rating")
    )
    first_valid_id = F.min(
        when(validation_error.isNull(), struct("loaded_at", row_id))
    )[row_id]
    duplicates = materialize_with_size(
        reviews.groupBy("review_id")
        .agg(count("*").alias("row_count"), first_valid_id.alias("first_row"))
        .filter(col("row_count") > 1)
    )
    dedup_status = when(col(row_id) != col("first_row"), "repeat").otherwise(OK)
    joined = skew_join(reviews, duplicates, ["review_id"], "left", duplicates.rows)
    return joined.select(
        *reviews.columns, coalesce(validation_error, dedup_status).alias("outcome")
    )


def fold_balance(baskets: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute size and cold-start statistics per domain and bin of materialized baskets.

    ``cold_items`` counts products unique to a bin, which a model validated on it never trains on.
    """
    binned = baskets.withColumn("bin", user_bin(spec))
    is_cold = count("*").over(Window.partitionBy("product_id", "domain")) == 1
    bin_stats = (
        explode_baskets(binned, spec.domains, "bin")
        .groupBy("product_id", "domain", "bin")
        .agg(count("*").alias("likes"))
        .withColumn("cold", is_cold)
        .groupBy("domain", "bin")
        .agg(
            F.sum("likes").alias("likes"),
            count("*").alias("items"),
            count_if("cold").alias("cold_items"),
            F.sum(when(col("cold"), col("likes"))).alias("cold_likes"),
        )
    )
    user_counts = binned.groupBy("bin").agg(count("*").alias("users"))
    groups = {
        "domain": [domain.name for domain in spec.domains],
        "bin": range(spec.bins),
    }
    return fill_missing_groups(user_counts.join(bin_stats.hint("merge"), "bin"), groups)


def audit_negatives(
    samples: DataFrame, dictionary: Dictionary, reviews: DataFrame, domain: Domain
) -> DataFrame:
    """Join each negative in materialized samples to its product and the customer's highest rating.

    ``disliked_<domain>`` counts all indexed products that the customer rated but did not like,
    showing how many explicit negatives were available to the sampler.
    """
    disliked_col = f"disliked_{domain.name}"
    products = dictionary.lookup(domain.item, "product_id", "negative")
    sampled_users = materialize_with_size(samples.select("customer_id"))
    dislikes = materialize(
        skew_join(
            reviews.filter(in_domain(domain)),
            sampled_users,
            ["customer_id"],
            "left_semi",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("star_rating").alias("best_rating"))
        .filter(col("best_rating") <= NEUTRAL_RATING)
        .join(products, "product_id")
        .drop("product_id")
    )
    counts = dislikes.groupBy("customer_id").agg(
        count("*").cast("int").alias(disliked_col)
    )
    return (
        samples.join(counts, "customer_id", "left")
        .select(
            "customer_id",
            disliked_col,
            posexplode(domain.negatives).alias("place", "negative"),
        )
        .join(dislikes, ["customer_id", "negative"], "left")
        .join(products, "negative")
        .select(
            "customer_id",
            (col("place") + 1).alias("negative_rank"),
            "negative",
            "product_id",
            "best_rating",
            coalesce(disliked_col, lit(0)).alias(disliked_col),
        )
    )
