"""Export tables as plain directories of files that any tool can read and that a rerun overwrites.

Spark's overwrite mode deletes existing data before the write finishes. This module instead writes to a staging
directory next to the table and swaps it in once the write is complete::

    features/part-00000-....csv
    features/_TABLE
    _features.superseded/2024-05-01-.../

A failure before the swap leaves the previous table intact, and an interrupted swap is completed by the next job that
opens the table. Nothing is deleted: replaced files are archived for a retention policy to clean up. Concurrent writes
to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.functions.literals import quoted
from platewise.sources import filesystem, formats
from platewise.sources.formats import Partition, create_empty_df, parse_partition_path

# Written last as a commit marker. A staged write without it is incomplete.
_METADATA_FILE = "_TABLE"


def _get_sibling_path(path: str, suffix: str) -> str:
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}_{name}.{suffix}"


def _list_partition_dirs(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> list[str]:
    return filesystem.find(spark, path, "/".join(f"{name}=*" for name in partition_by))


def _commit_staged_writes(spark: SparkSession, path: str) -> None:
    """Move each completed staged write into place, either whole or by partition with the metadata file last."""
    staging_root = _get_sibling_path(path, "drafts")
    for marker_path in filesystem.find(spark, staging_root, f"*/{_METADATA_FILE}"):
        run_name = marker_path.partition("/")[0]
        metadata = filesystem.read_json(spark, f"{staging_root}/{marker_path}")
        subpaths = [""]
        if metadata["keeps_other_partitions"] and filesystem.exists(spark, path):
            partition_dirs = _list_partition_dirs(
                spark, f"{staging_root}/{run_name}", metadata["partition_by"]
            )
            subpaths = [f"/{name}" for name in (*partition_dirs, _METADATA_FILE)]
        for subpath in subpaths:
            if filesystem.exists(spark, path + subpath):
                filesystem.move(
                    spark,
                    path + subpath,
                    f"{_get_sibling_path(path, 'superseded')}/{run_name}{subpath}",
                )
            filesystem.move(
                spark, f"{staging_root}/{run_name}{subpath}", path + subpath
            )


@dataclass(frozen=True)
class Export:
    """An exported table at ``path``, optionally partitioned by the ``partition_by`` columns."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Export | None:
        """Commit pending writes and return the table at ``path`` with its saved layout, or None if there is none."""
        _commit_staged_writes(spark, path)
        if not filesystem.find(spark, path, _METADATA_FILE):
            return None
        metadata = filesystem.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(spark, path, metadata["file_format"], metadata["partition_by"])

    @property
    def partitions(self) -> dict[Partition, str]:
        """Map each partition to its directory."""
        partition_dirs = _list_partition_dirs(self.spark, self.path, self.partition_by)
        return {
            parse_partition_path(directory): f"{self.path}/{directory}"
            for directory in partition_dirs
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, using the schema it was written with."""
        schema = StructType.fromJson(
            filesystem.read_json(self.spark, f"{self.path}/{_METADATA_FILE}")["schema"]
        )
        paths = (
            [self.path]
            if partitions is None
            else sorted(map(self.partitions.get, partitions))
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            formats.create_reader(self.spark, self.file_format, schema)
            .option("basePath", self.path)
            .load(paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def replace(
        self, rows: DataFrame, keep_other_partitions: bool = False, gzip: bool = False
    ) -> Export:
        """Overwrite the whole table or, with ``keep_other_partitions``, only the partitions present in ``rows``.

        Raises FileExistsError if the path is non-empty and is not an exported table. ``gzip`` compresses CSV files.
        """
        existing = Export.find(self.spark, self.path)
        if existing is None and filesystem.is_non_empty(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that no job wrote as a table, so it is not replaced"
            )
        layout = {
            "file_format": self.file_format,
            "partition_by": list(self.partition_by),
        }
        if keep_other_partitions and existing not in (
            None,
            Export(self.spark, self.path, **layout),
        ):
            raise ValueError(
                f"{self.path} holds {existing.file_format} files partitioned by {existing.partition_by}"
            )

        staging_path = (
            f"{_get_sibling_path(self.path, 'drafts')}/{filesystem.generate_run_name()}"
        )
        formats.create_writer(rows, self.file_format, gzip).partitionBy(
            *self.partition_by
        ).save(staging_path)
        metadata = {
            **layout,
            "schema": rows.schema.jsonValue(),
            "keeps_other_partitions": keep_other_partitions,
        }
        filesystem.write_json(self.spark, f"{staging_path}/{_METADATA_FILE}", metadata)
        _commit_staged_writes(self.spark, self.path)
        return self
