"""The validation job: separate valid reviews from invalid and duplicate ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from recprep.operators.audits import OK, with_outcome
from recprep.runtime import run_concurrently
from recprep.sources.files import encode_folder_name
from recprep.sources.reviews import union_with_label
from recprep.sources.schemas import DELIVERY_COLUMNS, require_columns

_ROW_ID = "_row_id"
_STATUS_PARTITION_COLUMN = "shelf"


def validate_tables(
    spark: SparkSession, tables: Mapping[str, str], output_path: str
) -> DataFrame:
    """Validate each table and write every row once, unchanged, under ``validated/<name>``.

    Valid rows go to ``shelf=ok/outcome=ok``, and all others to ``shelf=quarantine``, partitioned
    by outcome. The schemas of all tables are checked before anything is written. Returns
    (table_name, outcome, row_count, share), with counts read from the written output.
    """
    input_dfs = {
        name: require_columns(spark.read.parquet(path), DELIVERY_COLUMNS, name)
        for name, path in tables.items()
    }

    def validate_and_write(name: str) -> tuple[str, DataFrame]:
        # The file path and row index give an id that is stable across reads and task retries.
        row_id = struct(
            xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        validated_df = with_outcome(
            input_dfs[name].withColumn(_ROW_ID, row_id), _ROW_ID
        ).drop(_ROW_ID)
        status = when(col("outcome") == OK, OK).otherwise("quarantine")
        output_df = validated_df.withColumn(_STATUS_PARTITION_COLUMN, status)
        path = f"{output_path}/validated/{encode_folder_name(name)}"
        output_df.write.partitionBy(_STATUS_PARTITION_COLUMN, "outcome").parquet(
            path, mode="overwrite"
        )
        return name, spark.read.schema(output_df.schema).parquet(path).select("outcome")

    outcomes = union_with_label(
        dict(run_concurrently(spark, validate_and_write, input_dfs)), "table_name"
    )
    counts = outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return counts.withColumn("share", col("row_count") / table_row_count)
