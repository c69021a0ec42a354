"""Tests for persisted stages, keyed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit

from recprep import runtime
from recprep.runtime import create_literal_df
from recprep.sources.files import write_text
from recprep.sources.keyed_table import KeyedTable
from recprep.sources.schemas import SchemaError
from recprep.sources.scratch import Scratch
from recprep.sources.stages import StagedBuild, read_stage, write_stage
from tests.support import physical_plan, override_conf

TABLE_SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["key"], compact_every=3)
    table.create(
        create_literal_df(
            spark, [("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", 3)], TABLE_SCHEMA
        )
    )
    return table


def merge(table, changes, **options):
    table.merge(
        create_literal_df(table.spark, changes, TABLE_SCHEMA),
        col("value") < 0,
        **options
    )


def test_read_stage_rejects_schema_mismatch(spark, tmp_path):
    write_stage(spark.range(3), str(tmp_path))
    with pytest.raises(
        SchemaError, match="id is bigint, expected int; column name is missing"
    ):
        read_stage(spark, str(tmp_path), "id int, name string")


def test_completed_stage_from_stale_build_is_not_reused(spark, tmp_path):
    def run_build(stage_names: str, num_rows: int, resume: bool = False):
        build = StagedBuild(spark, str(tmp_path), "same settings", resume)
        return [
            build.stage(name, "id bigint", lambda: spark.range(num_rows))
            for name in stage_names
        ]

    run_build("ab", num_rows=1)
    run_build("a", num_rows=2)
    resumed_stages = run_build("ab", num_rows=3, resume=True)
    assert [(stage.reused, stage.rows.count()) for stage in resumed_stages] == [
        (True, 2),
        (False, 3),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "anything").startswith(checkpoint_dir)
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).rows.inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    "width, join", [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_size_threshold(spark, width, join):
    lookup_df = spark.range(10).withColumn("texts", array(lit("x" * width), lit(None)))
    with override_conf(spark, {runtime.BROADCAST_SETTING: "5000"}):
        assert join in physical_plan(
            spark.range(5).join(runtime.materialize_lookup(lookup_df), "id")
        )
