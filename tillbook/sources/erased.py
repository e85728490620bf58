"""Suppression list that stops later loads from restoring buyers erased from a job's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small
from tillbook.sources import files


class ErasedBuyers:
    """An append-only list with one line per erased buyer: the SHA-256 hash of the ID string."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def exist(self) -> bool:
        """Return whether any buyer has been erased."""
        return bool(files.glob_paths(self._spark, self._path, "part-*"))

    def add(self, requests_df: DataFrame) -> None:
        """Append the hash of each `buyer_id` in `requests_df` that is not already in the list."""
        new_hashes_df = (
            requests_df.select(_buyer_id_hash().alias("digest")).dropna().distinct()
        )
        if self.exist():
            new_hashes_df = new_hashes_df.join(self._read(), "digest", "left_anti")
        if not new_hashes_df.isEmpty():
            new_hashes_df.write.mode("append").text(self._path)

    def hide(self, df: DataFrame, blank: str | None = None) -> DataFrame:
        """Mask erased buyers in `df` by replacing their `buyer_id` with `blank`."""
        if not self.exist():
            return df
        erased_df = self._read()
        erased_df = broadcast_if_small(erased_df, erased_df.count())
        masked_buyer_id = F.when(F.isnull("digest"), F.col("buyer_id")).otherwise(blank)
        joined_df = df.join(erased_df, _buyer_id_hash() == F.col("digest"), "left")
        return joined_df.withColumn("buyer_id", masked_buyer_id).drop("digest")

    def _read(self) -> DataFrame:
        return self._spark.read.text(self._path).toDF("digest").distinct()


def _buyer_id_hash() -> Column:
    return F.sha2(F.col("buyer_id").cast("string"), 256)
