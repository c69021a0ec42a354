"""Utilities for checkpointing, sizing and broadcasting intermediate results.

Lineage is always truncated with reliable checkpoints on shared storage, so losing an executor
only requires rerunning its active tasks.
"""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.recprep.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A dense user's baskets explode into several hundred edges, so each task produces 1-2 million.
BASKETS_PER_TASK = 4000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_checkpoint_dir(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="recprep-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Disable a Spark 4.1 optimization that can produce incorrect results.

    Spark skips the shuffle after a union of co-partitioned inputs, but does not always preserve
    that partitioning when it reuses their exchanges. This is the only config change that the
    library leaves in place on an externally created session.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for plans that read it repeatedly."""
    get_checkpoint_dir(df.sparkSession)
    disable_union_output_partitioning(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value) + word_size, word_size)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if not isinstance(data_type, ArrayType):
        return word_size
    element_type = data_type.elementType
    if isinstance(element_type, (StringType, BinaryType, StructType, ArrayType)):
        payload_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )
    else:
        payload_bytes = word_size * array_size(value)
    return word_size + coalesce(payload_bytes, word_size)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and the size is below the broadcast threshold."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes < int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join hint to the lookup side: broadcast if small enough, otherwise sort-merge.

    Spark's size estimate ignores the fan-out of ``explode``, so without a hint it may broadcast
    the wrong side. For sort-merge joins, adaptive query execution splits skewed partitions.
    """
    can_broadcast = fits_broadcast(df.sparkSession, size_bytes)
    return df.hint("broadcast" if can_broadcast else "merge")


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame and its estimated size in bytes.

    Apply transformations to ``rows``, and use ``lookup`` only as a direct join input: Spark
    propagates join hints to derived DataFrames, even when they are much larger.
    """

    rows: DataFrame
    size: int

    @property
    def lookup(self) -> DataFrame:
        return with_join_hint(self.rows, self.size)


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize a DataFrame and estimate its size in bytes in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, size=F.sum(estimate_row_bytes(df))
    )
    return SizedFrame(materialized_df, metrics["size"] or 0)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a size-based join hint. Use it only as a join's lookup side."""
    return materialize_with_size(df).lookup


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Give a materialized or saved DataFrame at least one partition per core before a fan-out."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def materialize_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize baskets in partitions small enough for a task to count their edges in memory.

    Spark sizes partitions by input bytes, which does not account for downstream fan-out.
    """
    materialized_df = materialize(baskets)
    num_partitions = math.ceil(materialized_df.count() / BASKETS_PER_TASK)
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    if num_partitions > max(parallelism, materialized_df.rdd.getNumPartitions()):
        return materialize(materialized_df.repartition(num_partitions))
    return ensure_min_partitions(materialized_df)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameter or report rows, embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so stragglers do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
