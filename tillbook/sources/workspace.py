"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result there and reading it back truncates its lineage, so it survives executor loss
and stays valid when its source tables are overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local_mode
from tillbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Other applications share the checkpoint directory, so this process uses its own subdirectory.
_PROCESS_FOLDER = f"tillbook-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def clean_up(spark: SparkSession) -> None:
    """Delete this process's `new_folder` paths, invalidating any DataFrames that read from them."""
    _remove(spark, f"{shared_root(spark)}/{_PROCESS_FOLDER}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet so it can be reused after this call without recomputation."""
    spark = df.sparkSession
    return _write_and_read(spark, df, new_folder(spark, "rows"))


class ScratchDir:
    """A temporary directory for intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._path = (
            f"{parent}/{uuid.uuid4().hex}" if parent else new_folder(spark, "scratch")
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    @property
    def path(self) -> str:
        """The directory's path."""
        return self._path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The result stays readable until the directory is deleted."""
        return _write_and_read(self._spark, df, f"{self._path}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory, which this instance owns exclusively."""
        _remove(self._spark, self._path)


def _remove(spark: SparkSession, owned_dir: str) -> None:
    file_system, path = files.locate(spark, owned_dir)
    file_system.delete(path, True)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    files.parquet_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
