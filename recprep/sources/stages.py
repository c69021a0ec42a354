"""Persist stage outputs as Parquet so that downstream steps can resume from them."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recprep.sources import files
from recprep.sources.schemas import SchemaError

_MANIFEST_FILE = "_STAGE.json"


def write_stage(df: DataFrame, path: str, max_files: int | None = None) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads from it.

    Setting ``max_files`` adds a shuffle of the output rows but, unlike ``coalesce``, does not
    reduce upstream parallelism.
    """
    output_df = df.repartition(max_files) if max_files else df
    output_df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_stage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a saved stage, validating its columns and types against ``schema``."""
    stage_df = spark.read.parquet(path)
    actual_types = dict(stage_df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return stage_df.select(*expected_types)


@dataclass(frozen=True)
class SavedStage:
    """A stage's saved output, its path, and whether it was reused from a previous run."""

    rows: DataFrame
    path: str
    reused: bool


class StagedBuild:
    """A resumable sequence of stages under one base directory.

    Each completed stage gets a manifest with the build ID and settings. With ``resume``, stages
    are reused in order as long as their manifests match. A stage that is missing, partially
    written or left over from another build is recomputed, along with all subsequent stages.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, settings: str, resume: bool = False
    ):
        self._spark = spark
        self._base_path = base_path
        self._settings = settings
        self._reusing = resume
        self._receipt: dict[str, str] | None = None

    def stage(
        self,
        stage_dir: str,
        schema: str,
        build_fn: Callable[[], DataFrame],
        max_files: int | None = None,
    ) -> SavedStage:
        """Return the next stage, calling ``build_fn`` only if no saved output can be reused."""
        path = f"{self._base_path}/{stage_dir}"
        self._reusing = self._reusing and self._adopt(path)
        if not self._reusing:
            self._receipt = self._receipt or {
                "build": uuid.uuid4().hex,
                "settings": self._settings,
            }
            write_stage(build_fn(), path, max_files)
            files.write_text(
                self._spark, f"{path}/{_MANIFEST_FILE}", json.dumps(self._receipt)
            )
        return SavedStage(read_stage(self._spark, path, schema), path, self._reusing)

    def _adopt(self, path: str) -> bool:
        manifest = json.loads(
            files.read_text(self._spark, f"{path}/{_MANIFEST_FILE}") or "{}"
        )
        if self._receipt is None and manifest.get("settings") == self._settings:
            self._receipt = manifest
        return manifest == self._receipt
