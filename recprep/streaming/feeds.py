"""Append-only streaming jobs that commit each batch's files exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    floor,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from recprep.operators.interactions import is_positive, supports_like
from recprep.sources.files import list_names
from recprep.sources.reviews import CATEGORY_COLUMN, read_store
from recprep.sources.schemas import CATEGORY_REVIEW_SCHEMA, RATING_SCHEMA
from recprep.sources.stages import is_write_complete, write_stage
from recprep.streaming.job import StreamJob, TableStreamJob, first_sightings

_SECONDS_PER_DAY = 24 * 60 * 60


class CategoryIngest(StreamJob):
    """Append incoming reviews, unchanged, to a store partitioned by category."""

    schema = CATEGORY_REVIEW_SCHEMA

    @property
    def store_path(self) -> str:
        return f"{self.folder}/store"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = stream_df.writeStream.format("parquet").partitionBy(CATEGORY_COLUMN)
        return sink.option("path", self.store_path)

    def result(self) -> DataFrame:
        return read_store(self.spark, self.store_path, self.schema)


def ingest_report(store_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Report total, positive and late rows, distinct reviews and last load time per category.

    Days are computed in UTC, regardless of the session time zone.
    """
    loaded_day = floor(unix_seconds("loaded_at") / _SECONDS_PER_DAY)
    return store_df.groupBy(CATEGORY_COLUMN).agg(
        count("*").alias("row_count"),
        count_distinct("review_id").alias("reviews"),
        count_if(is_positive()).alias("positive_rows"),
        count_if(loaded_day - unix_date("review_date") > late_after_days).alias(
            "late_rows"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )


class LikeFeed(TableStreamJob):
    """Deduplicate one domain's likes, writing each to the directory of its first batch.

    State is keyed by (customer_id, product_id), so no customer or product becomes a hot key.
    """

    schema = RATING_SCHEMA
    output_mode = "update"
    stateful = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        likes_df = first_sightings(
            stream_df.filter(supports_like()), ["customer_id", "product_id"]
        )
        return likes_df.filter("is_new").drop("is_new")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        path = f"{self.folder}/likes/{version:010d}"
        if not is_write_complete(self.spark, path):
            write_stage(batch_df, path)

    def result(self) -> DataFrame:
        feed_dir = f"{self.folder}/likes"
        batch_paths = (
            f"{feed_dir}/{name}" for name in list_names(self.spark, feed_dir)
        )
        reader = self.spark.read.schema("customer_id string, product_id string")
        return reader.parquet(
            *(path for path in batch_paths if is_write_complete(self.spark, path))
        )
