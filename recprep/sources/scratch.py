"""Temporary Parquet tables in the cluster's shared directory."""

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recprep.runtime import SizedFrame, new_scratch_path, estimate_row_bytes
from recprep.sources.files import resolve_hadoop_path


class Scratch:
    """Context manager for a temporary directory that is deleted on exit.

    Unlike a checkpoint, a table read back from Parquet reports its actual size rather than the
    source plan's estimate, and is bound to this session regardless of which session wrote it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def keep(self, df: DataFrame) -> SizedFrame:
        """Materialize ``df`` and return it with its size. Valid until the context exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        observation = Observation()
        df.observe(
            observation, F.sum(estimate_row_bytes(df)).alias("size")
        ).write.parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        return SizedFrame(materialized_df, observation.get["size"] or 0)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)
