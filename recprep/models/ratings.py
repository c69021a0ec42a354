"""Star-rating prediction from customer and product biases."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    var_pop,
    zeroifnull,
)

from recprep.config import (
    MAX_RATING,
    MIN_RATING,
    NEUTRAL_RATING,
    TEST_SPLIT,
    DatasetSpec,
)
from recprep.functions.folds import like_split
from recprep.graph.messages import Network
from recprep.operators.interactions import has_valid_rating
from recprep.operators.skew import skew_join
from recprep.runtime import (
    create_literal_df,
    materialize,
    materialize_with_size,
    run_concurrently,
    ensure_min_partitions,
)
from recprep.sources.stages import read_stage, write_stage


@dataclass(frozen=True)
class BiasModel:
    """Baseline model: rating = ``mean`` + customer bias + product bias. Unknown ids have bias 0."""

    mean: float
    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, shrinkage: float = 2.0, tolerance: float = 0.005
    ) -> "BiasModel":
        """Fit materialized (customer_id, product_id, rating) rows by alternating ridge regression.

        ``shrinkage`` is a pseudo-count of zero-bias ratings that regularizes rare ids. Training
        stops once an iteration explains less than ``tolerance`` of the rating variance.
        """
        global_mean = coalesce(avg("rating"), lit(float(NEUTRAL_RATING)))
        mean, variance = ratings.agg(global_mean, zeroifnull(var_pop("rating"))).first()
        error = col("rating") - mean - col("bias")
        bias = F.sum(error) / (F.count("*") + shrinkage)
        # Derive the residual sum of squares from aggregates to avoid joining the ratings again.
        count = F.count("*")
        rss = F.sum(error * error) - 2 * bias * F.sum(error) + count * bias * bias
        aggregates = [bias.alias("bias"), rss.alias("residue"), count.alias("ratings")]
        loss = zeroifnull(F.sum("residue") / F.sum("ratings"))

        edges = ratings.select("customer_id", "product_id", "rating").toDF(
            "src", "dst", "rating"
        )
        messages = edges.withColumn("bias", lit(0.0))
        losses = [math.inf, variance]
        dst_node = col("dst").alias("node")
        with Network(edges) as to_products, Network(
            edges.toDF("dst", "src", "rating")
        ) as to_customers:
            while losses[-2] - losses[-1] > tolerance * variance:
                products = materialize(
                    messages.groupBy(dst_node).agg(bias.alias("bias"))
                )
                customers = materialize(
                    to_customers.send(products).groupBy(dst_node).agg(*aggregates)
                )
                losses.append(customers.agg(loss).first()[0])
                customers = customers.select("node", "bias")
                messages = to_products.send(customers)
        return cls(
            mean,
            customers.toDF("customer_id", "bias"),
            products.toDF("product_id", "bias"),
        )

    def save(self, path: str) -> None:
        spark = self.customers.sparkSession
        mean_df = create_literal_df(spark, [(self.mean,)], "mean double")
        tables = {
            "mean": mean_df,
            "customers": self.customers,
            "products": self.products,
        }
        run_concurrently(
            spark, lambda name: write_stage(tables[name], f"{path}/{name}"), tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        return cls(
            read_stage(spark, f"{path}/mean", "mean double").first()[0],
            read_stage(spark, f"{path}/customers", "customer_id string, bias double"),
            read_stage(spark, f"{path}/products", "product_id string, bias double"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction``, clipped to the rating scale, to (customer_id, product_id) rows."""
        predictions = pairs.withColumn("prediction", lit(self.mean))
        bias_adjusted = col("prediction") + coalesce("bias", lit(0.0))
        for join_key, biases in (
            ("customer_id", self.customers),
            ("product_id", self.products),
        ):
            joined = skew_join(
                predictions, materialize_with_size(biases), [join_key], "left"
            )
            predictions = joined.withColumn("prediction", bias_adjusted).drop("bias")
        clipped = least(greatest("prediction", lit(MIN_RATING)), lit(MAX_RATING))
        return predictions.select(*pairs.columns, clipped.alias("prediction"))


def predict_test_ratings(
    reviews: DataFrame, spec: DatasetSpec, model_path: str
) -> DataFrame:
    """Fit and save a model on one domain's non-test pairs, then predict the test split.

    A pair's ``rating`` is the mean of its valid ratings.
    """
    pairs = (
        reviews.filter(has_valid_rating())
        .dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(avg("star_rating").alias("rating"))
    )
    split_pairs = ensure_min_partitions(
        materialize(pairs.withColumn("is_test", like_split(spec) == TEST_SPLIT))
    )
    BiasModel.fit(split_pairs.filter(~col("is_test"))).save(model_path)
    model = BiasModel.load(reviews.sparkSession, model_path)
    return model.predict(split_pairs.filter("is_test").drop("is_test"))
