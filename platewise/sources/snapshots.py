"""Snapshots of related tables and JSON documents, such as fitted statistics or a model and its training history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.cluster import run_concurrently
from platewise.sources import filesystem, formats

# Written last as a commit marker. A snapshot without it is incomplete.
_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot, stored in a directory named by timestamp and run ID."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, dict]

    @classmethod
    def save(
        cls,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, DataFrame],
        documents: Mapping[str, Any],
    ) -> Snapshot:
        """Write a new snapshot under ``root``: each table as Parquet and each document as JSON."""
        path = f"{root}/{filesystem.generate_run_name()}"
        writes = (
            partial(formats.create_writer(df, "parquet").save, f"{path}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
        for name, document in documents.items():
            filesystem.write_json(spark, f"{path}/{name}.json", document)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        filesystem.write_json(spark, f"{path}/{_MANIFEST_FILE}", schemas)
        return cls(spark, path, schemas)

    @classmethod
    def newest(
        cls, spark: SparkSession, root: str, *table_names: str
    ) -> Snapshot | None:
        """Return the latest committed snapshot under ``root`` that contains all the given tables, or None."""
        for manifest_path in reversed(
            filesystem.find(spark, root, f"*/{_MANIFEST_FILE}")
        ):
            schemas = filesystem.read_json(spark, f"{root}/{manifest_path}")
            if all(name in schemas for name in table_names):
                return cls(spark, f"{root}/{manifest_path.partition('/')[0]}", schemas)
        return None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.schemas}

    def document(self, name: str) -> Any:
        return filesystem.read_json(self.spark, f"{self.path}/{name}.json")
