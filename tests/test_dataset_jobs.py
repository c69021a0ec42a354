"""Tests for the dataset and training-set jobs: output layout, rows and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from recprep.operators.baskets import dense_baskets
from recprep.operators.indexing import index_and_bin
from recprep.operators.training import assign_positive_splits
from recprep.plans import dataset, training_set
from recprep.sources.schemas import SchemaError
from tests.support import (
    TINY_SPEC,
    tiny_reviews,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("tiny")
    reviews_df = tiny_reviews(spark)
    for domain in ("books", "music"):
        reviews_df.filter(reviews_df.domain == domain).drop("domain").write.parquet(
            f"{base_dir}/{domain}"
        )
    return base_dir


@pytest.fixture
def base(inputs, tmp_path):
    return shutil.copytree(inputs, tmp_path / "base")


@pytest.fixture(scope="module")
def unbroken(spark, inputs, tmp_path_factory):
    base_dir = shutil.copytree(inputs, tmp_path_factory.mktemp("unbroken") / "base")
    return base_dir, training_set.build_training_set(spark, str(base_dir), TINY_SPEC)


def list_parquet_files(path) -> set[str]:
    return {file.name for file in Path(path).glob("*.parquet")}


def test_missing_column_fails_job_before_writing(spark, base):
    tiny_reviews(spark).drop("star_rating").write.parquet(
        f"{base}/music", mode="overwrite"
    )
    with pytest.raises(SchemaError, match="music: column star_rating is missing"):
        dataset.build_dataset(spark, str(base), TINY_SPEC)
    assert {entry.name for entry in base.iterdir()} == {"books", "music"}


def test_save_dense_users_respects_max_files_and_reports_totals(spark, base):
    _, totals = dataset.save_dense_users(spark, str(base), TINY_SPEC, max_files=1)
    assert list(totals.values()) == [3, 7, 4, 4, 3]
    assert len(list_parquet_files(base / "dense_reviews")) == 1


def test_stages_are_not_reused_when_settings_change(spark, unbroken, tmp_path):
    base_dir = shutil.copytree(unbroken[0], tmp_path / "base")
    stages = training_set.iter_training_stages(
        spark, str(base_dir), replace(TINY_SPEC, seed=2), resume=True
    )
    assert not next(stages)[1].reused


@pytest.mark.parametrize("job", [training_set.export_resplit, dataset.report_dataset])
def test_downstream_job_reports_missing_paths_and_columns(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="Path does not exist"):
        job(spark, str(tmp_path))
    for name in (training_set.TRAINING_SET_FOLDER, dataset.INDEXED_USERS_FOLDER):
        spark.range(1).write.parquet(f"{tmp_path}/{name}")
    with pytest.raises(SchemaError, match="is missing"):
        job(spark, str(tmp_path))
