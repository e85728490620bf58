"""Persistent table metadata, such as the attributes that a table tracks."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tillbook.sources import files


class Settings:
    """Versioned JSON settings for a table. Each change writes a new file; reads use the latest."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._folder = f"{table_path}/_settings"

    def get(self, name: str, default: Any = None) -> Any:
        """Return the value of a setting, or `default` if it is not set."""
        return self._read(self._editions()).get(name, default)

    def update(self, values: Mapping[str, Any]) -> None:
        """Merge `values` into the current settings, skipping the write if nothing changes."""
        versions = self._editions()
        current = self._read(versions)
        if current != {**current, **values}:
            path = f"{self._folder}/{len(versions):08d}.json"
            files.write_text(self._spark, path, json.dumps({**current, **values}))

    def _editions(self) -> list[str]:
        return files.glob_paths(self._spark, self._folder, "*.json")

    def _read(self, versions: list[str]) -> dict[str, Any]:
        if not versions:
            return {}
        return json.loads(
            files.read_text(self._spark, f"{self._folder}/{versions[-1]}")
        )
