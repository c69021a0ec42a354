"""The training-set job: six saved stages from reviews to triplets with target-domain context."""

import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from recprep.config import PRUNED, DatasetSpec
from recprep.functions.folds import TRAIN_TEST, VALIDATION
from recprep.operators import training
from recprep.operators.baskets import basket_schema, dense_baskets
from recprep.operators.cooccurrence import item_graph
from recprep.operators.indexing import index_and_bin, indexed_schema
from recprep.operators.statistics import non_null_counts
from recprep.plans.dataset import (
    DENSE_USERS_FOLDER,
    GRAPH_SCHEMA,
    INDEXED_USERS_FOLDER,
    graph_folder,
    read_inputs,
)
from recprep.runtime import run_concurrently, ensure_min_partitions
from recprep.sources.reviews import union_with_label
from recprep.sources.stages import SavedStage, StagedBuild, read_stage, write_stage

log = logging.getLogger(__name__)

# Output folders under the base path. Training code depends on these names.
SAMPLES_FOLDER = "positive_negative_reviews"
TRIPLETS_FOLDER = "user_positive_negative_explode"
TRAINING_SET_FOLDER = "dataset_bin_split"
RESPLIT_FOLDER = "train_test_pq"


def iter_training_stages(
    spark: SparkSession,
    base_path: str,
    spec: DatasetSpec = PRUNED,
    inputs: Mapping[str, str] | None = None,
    resume: bool = False,
    builder: type[StagedBuild] = StagedBuild,
) -> Iterator[tuple[str, SavedStage]]:
    """Save the stages in order, yielding (name, stage) as each one completes.

    Every stage reads saved upstream output, so bins and negatives are consistent across stages.
    With ``resume``, stages completed by an earlier run with the same settings are reused.
    """
    build = builder(
        spark, base_path, repr((spec, sorted((inputs or {}).items()))), resume
    )

    dense_users = build.stage(
        DENSE_USERS_FOLDER,
        basket_schema(spec.domains),
        lambda: dense_baskets(
            read_inputs(spark, base_path, spec, inputs), spec.domains
        ),
    )
    yield "dense_users", dense_users

    indexed_users = build.stage(
        INDEXED_USERS_FOLDER,
        indexed_schema(spec),
        lambda: index_and_bin(dense_users.rows, spec)[0],
    )
    yield "indexed_users", indexed_users

    graph = build.stage(
        graph_folder(spec.target),
        GRAPH_SCHEMA,
        lambda: item_graph(
            ensure_min_partitions(indexed_users.rows), spec.target.indexes
        ),
    )
    yield graph_folder(spec.target), graph

    def build_samples() -> DataFrame:
        sizes = training.get_catalogue_sizes(indexed_users.rows, spec)
        return training.draw_samples(
            indexed_users.rows, sizes, spec, carry=[spec.source.ids]
        )

    samples_schema = f"{training.sample_schema(spec)}, {spec.source.ids} array<string>"
    samples = build.stage(SAMPLES_FOLDER, samples_schema, build_samples)
    yield "samples", samples

    triplets = build.stage(
        TRIPLETS_FOLDER,
        training.TRIPLET_SCHEMA,
        lambda: training.make_triplets(
            ensure_min_partitions(samples.rows), spec.source, spec
        ),
    )
    yield "triplets", triplets

    training_set = build.stage(
        TRAINING_SET_FOLDER,
        training.training_schema(spec),
        lambda: training.attach_target(triplets.rows, samples.rows, spec),
    )
    yield "training_set", training_set


def build_training_set(
    spark: SparkSession,
    base_path: str,
    spec: DatasetSpec = PRUNED,
    inputs: Mapping[str, str] | None = None,
    resume: bool = False,
) -> dict[str, SavedStage]:
    """Run :func:`iter_training_stages` to completion and return the stages in order."""
    stages = {}
    for name, stage in iter_training_stages(spark, base_path, spec, inputs, resume):
        log.info("%s %s at %s", "reused" if stage.reused else "saved", name, stage.path)
        stages[name] = stage
    return stages


def stage_report(stages: Mapping[str, SavedStage]) -> DataFrame:
    """Return (stage, stage_no, row_count, reused), with counts read from the saved output."""
    reports = {
        name: stage.rows.agg(
            lit(stage_no).alias("stage_no"),
            count("*").alias("row_count"),
            lit(stage.reused).alias("reused"),
        )
        for stage_no, (name, stage) in enumerate(stages.items(), start=1)
    }
    return union_with_label(reports, "stage")


def export_holdout(
    spark: SparkSession, base_path: str, spec: DatasetSpec = PRUNED
) -> dict[str, DataFrame]:
    """Split the saved training set into the folders ``validation`` and ``train_test``.

    The user's bin determines the subset, so no user is in both.
    """
    training_set = read_stage(
        spark, f"{base_path}/{TRAINING_SET_FOLDER}", training.training_schema(spec)
    )
    target_columns = [spec.target.indexes, spec.target.negatives]

    def write_subset(subset: str) -> tuple[str, DataFrame]:
        subset_df = training_set.filter(col("subset") == subset)
        examples = subset_df.select(
            "user", "bin", "positive", "negative", "split", *target_columns
        )
        return subset, write_stage(examples, f"{base_path}/{subset}")

    return dict(run_concurrently(spark, write_subset, [VALIDATION, TRAIN_TEST]))


def export_resplit(
    spark: SparkSession, base_path: str, spec: DatasetSpec = PRUNED
) -> DataFrame:
    """Export the train/test subset of the saved training set with a new split per row."""
    target_schema = (
        f"{spec.target.indexes} array<int>, {spec.target.negatives} array<int>"
    )
    schema = f"{training.TRIPLET_SCHEMA}, {target_schema}"
    training_set = read_stage(spark, f"{base_path}/{TRAINING_SET_FOLDER}", schema)
    return write_stage(
        training.resplit_train_test(training_set, spec), f"{base_path}/{RESPLIT_FOLDER}"
    )


def holdout_report(subsets: Mapping[str, DataFrame]) -> DataFrame:
    """Return (subset, column_name, non_null, users) for the exported subsets."""
    counts = {
        name: non_null_counts(df, df.columns, users=count_distinct("user"))
        for name, df in subsets.items()
    }
    return union_with_label(counts, "subset")
