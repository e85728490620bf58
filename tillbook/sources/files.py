"""Helpers for directory listings, marker files and Parquet writes on Spark's Hadoop file system."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager, closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.session import preferring

# High-cardinality columns, for which Parquet would build a dictionary only to discard it.
_NEARLY_UNIQUE_COLUMNS = (
    "purchase_id",
    "prod_item_id",
    "transaction_datetime",
    "order_date",
)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first, second = (
        file_system.makeQualified(hadoop_path)
        for file_system, hadoop_path in (locate(spark, path), locate(spark, other))
    )
    return first.equals(second)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob `pattern`, relative to `folder`."""
    file_system, hadoop_path = locate(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM to avoid one Py4J call per path across years of daily partitions.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    lines = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in lines.split("\n"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = locate(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to `target`, which must not already exist."""
    file_system, source = locate(spark, path)
    destination = locate(spark, target)[1]
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temp file and rename, so readers never see a partial write."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    file_system, hadoop_path = locate(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for `rows` with encoding and compression tuned to the library's columns."""
    encoding_opts = {
        f"parquet.enable.dictionary#{name}": False for name in _NEARLY_UNIQUE_COLUMNS
    }
    # Spark's default codec, Snappy, cannot compress hex digests or the digits of IDs.
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    return rows.write.options(compression=codec, **encoding_opts)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per directory."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def without_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit shuffle partition coalescing for writes rebalanced by output partition.

    Coalescing would not reduce the file count and would make one task write the files serially.
    """
    return preferring(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits for partitioned writes that have no shuffle.

    Each task sorts its entire split, which can expand to twenty times its size on disk.
    """
    return preferring(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
