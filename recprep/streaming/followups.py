"""As-of join of two review streams to find target products liked soon after a source product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    floor,
    struct,
    unix_date,
    when,
)

from recprep.config import DatasetSpec
from recprep.operators.baskets import in_domain
from recprep.operators.interactions import LIKE_COLUMNS, supports_like
from recprep.operators.skew import skew_join
from recprep.runtime import materialize, materialize_with_size
from recprep.sources.keyed_table import KeyedTable
from recprep.sources.schemas import RATING_SCHEMA
from recprep.streaming.job import TableStreamJob

_CUSTOMER_PERIOD_KEYS = ["customer_id", "period"]


def _period_bit(offset: int = 0) -> Column:
    """Return a 64-bit mask with bit ``(period + offset) % 64`` set."""
    return expr(f"shiftleft(1L, int(pmod(period + {offset}, 64)))")


class FollowupStream(TableStreamJob):
    """Match each dated target like to the customer's latest source like up to ``days`` earlier.

    Ties are broken by the smallest product ID. Either side may arrive late or out of order, and
    a better match replaces the previous one.

    Events are bucketed into periods of ``days + 1`` days, so a match falls in the same or the
    previous period. Each batch reprocesses the periods adjacent to its events, and each period
    has at most one candidate per day, regardless of how active the customer is.
    """

    schema = f"{RATING_SCHEMA}, review_date date"

    def __init__(
        self, spark: SparkSession, base_path: str, spec: DatasetSpec, days: int = 30
    ):
        super().__init__(spark, base_path)
        self.spec = spec
        self.days = days
        self.events = KeyedTable(
            spark,
            f"{base_path}/events",
            "domain string, customer_id string, product_id string, review_date date, period bigint",
            [*_CUSTOMER_PERIOD_KEYS, "review_date", "product_id", "domain"],
        )
        source = spec.source.item
        target = spec.target.item
        self.matches = KeyedTable(
            spark,
            f"{base_path}/matches",
            f"customer_id string, {target}_id string, {target}_date date, "
            f"{source}_id string, {source}_date date",
            ["customer_id", f"{target}_id", f"{target}_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        period = floor(unix_date("review_date") / (self.days + 1))
        dated_likes_df = stream_df.filter(
            supports_like() & col("review_date").isNotNull()
        )
        return dated_likes_df.select(
            *LIKE_COLUMNS, "review_date", period.alias("period")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        new_df = self.events.merge(batch_df.distinct(), version=version)
        events_df = (
            new_df.unionByName(self._affected(new_df, version - 1))
            if version > 1
            else new_df
        )
        self.matches.merge(self._match(events_df), version=version)

    def _affected(self, new_df: DataFrame, as_of_version: int) -> DataFrame:
        """Return the stored events that affect the same periods as the new events.

        A target event affects its own period; a source event also affects the next. Each
        customer's affected periods are tracked in a 64-bit mask. Periods 64 apart share a bit
        and are reprocessed together, which is harmless because it yields the same matches.
        """
        next_period_bit = when(in_domain(self.spec.source), _period_bit(1)).otherwise(0)
        period_mask = _period_bit().bitwiseOR(next_period_bit)
        customer_masks = materialize_with_size(
            new_df.groupBy("customer_id").agg(bit_or(period_mask).alias("due"))
        )
        stored_df = skew_join(
            self.events.inserted(as_of_version, customer_masks),
            customer_masks,
            ["customer_id"],
        )
        return materialize(
            stored_df.filter(period_mask.bitwiseAND(col("due")) != 0).drop("due")
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        candidates_df = (
            events_df.filter(in_domain(self.spec.source))
            .groupBy(*_CUSTOMER_PERIOD_KEYS, col("review_date").alias("day"))
            .agg(F.min("product_id").alias("product"))
            .groupBy(_CUSTOMER_PERIOD_KEYS)
            .agg(collect_list(struct("day", "product")).alias("offers"))
        )
        targets_df = events_df.filter(in_domain(self.spec.target)).withColumn(
            "period", explode(array("period", col("period") - 1))
        )
        candidates_in_window = F.filter(
            "offers",
            lambda candidate: datediff("review_date", candidate.day).between(
                0, self.days
            ),
        )
        source = self.spec.source.item
        target = self.spec.target.item
        return (
            skew_join(
                targets_df, materialize_with_size(candidates_df), _CUSTOMER_PERIOD_KEYS
            )
            .withColumn("best", array_max(candidates_in_window))
            .filter(col("best").isNotNull())
            .groupBy("customer_id", "product_id", "review_date")
            .agg(F.max("best").alias("best"))
            .select(
                "customer_id",
                col("product_id").alias(f"{target}_id"),
                col("review_date").alias(f"{target}_date"),
                col("best.product").alias(f"{source}_id"),
                col("best.day").alias(f"{source}_date"),
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()
