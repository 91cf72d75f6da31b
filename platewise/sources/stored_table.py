"""Parquet tables with atomic commits and idempotent batch writes.

A merge must update several partitions atomically and detect batches that were already applied. Each write therefore
goes to a new directory, and a small commit file then lists the directories that make up the table::

    archive/write=2024-05-01-.../game_year=2023/part-00000-....parquet
    archive/_commits/00000001.json

A job that fails mid-write leaves the previous version intact. Files are never modified or deleted;
``superseded_folders`` lists what a retention policy can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from platewise import cluster
from platewise.functions.literals import quoted
from platewise.sources import filesystem
from platewise.sources.formats import Partition, create_empty_df, parse_partition_path


@dataclass(frozen=True)
class _Commit:
    number: int
    partition_by: list[str]
    schema: dict
    folders: list[str]
    batch: int | None


def _read_latest_commit(spark: SparkSession, path: str) -> _Commit | None:
    commit_files = filesystem.find(spark, path, "_commits/*.json")
    return (
        _Commit(**filesystem.read_json(spark, f"{path}/{commit_files[-1]}"))
        if commit_files
        else None
    )


def _parse_partition(folder: str) -> Partition:
    return parse_partition_path(folder)[1:]


class StoredTable:
    """A Parquet table at ``path``, optionally partitioned by the ``partition_by`` columns.

    A partition is due for compaction once it has accumulated ``max_writes`` appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_writes: float = inf,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.max_writes = max_writes
        self._commit = commit = _read_latest_commit(spark, self.path)
        if commit and commit.partition_by != self.partition_by:
            raise ValueError(f"{path} is partitioned by {commit.partition_by}")

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Open the table at ``path`` with its existing partitioning, or return None if it does not exist."""
        commit = _read_latest_commit(spark, path)
        return cls(spark, path, commit.partition_by) if commit else None

    @property
    def exists(self) -> bool:
        return self._commit is not None

    @property
    def last_batch(self) -> int | None:
        return self._commit.batch if self._commit else None

    @property
    def partitions(self) -> set[Partition]:
        return {_parse_partition(folder) for folder in self._live}

    @property
    def _live(self) -> list[str]:
        return self._commit.folders if self._commit else []

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the batch is already committed. Batch IDs must be strictly increasing."""
        return (
            batch is not None
            and self.last_batch is not None
            and batch <= self.last_batch
        )

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the current version's data directories, which other tools can read as plain Parquet."""
        return [
            f"{self.path}/{folder}"
            for folder in self._live
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def superseded_folders(self) -> list[str]:
        """Return the directories of overwritten or uncommitted writes."""
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(self._folders_of("*")) - set(self._live))
        ]

    def partitions_in(self, rows: DataFrame) -> set[Partition]:
        """Return the existing partitions whose values appear in ``rows``."""
        if not self._live:
            return set()
        partition_exprs = (
            f"coalesce(cast({column} AS string), '')" for column in self.partition_by
        )
        return {
            tuple(row) for row in rows.selectExpr(*partition_exprs).distinct().collect()
        } & self.partitions

    def overgrown_partitions_in(self, rows: DataFrame) -> set[Partition]:
        write_counts = Counter(map(_parse_partition, self._live))
        compaction_candidates = {
            partition
            for partition, count in write_counts.items()
            if count >= self.max_writes
        }
        return compaction_candidates and compaction_candidates & self.partitions_in(
            rows
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the table or selected partitions. If ``schema`` is given, a missing table reads as empty."""
        if self._commit:
            schema = StructType.fromJson(self._commit.schema)
        elif schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = self.folders(partitions)
        if not folders:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def clustered(
        self, rows: DataFrame, *sort_columns: str, row_count: int = 0
    ) -> DataFrame:
        """Cluster rows to avoid small files, sorted by ``sort_columns`` descending. Skewed partitions are split.

        If ``row_count`` is too large for one task to sort, the rows are range-partitioned into task-sized chunks.
        """
        sort_keys = [*self.partition_by, *map(desc, sort_columns)]
        value_count = row_count * len(rows.columns)
        if value_count > cluster.VALUES_PER_TASK:
            return rows.repartitionByRange(
                cluster.estimate_num_partitions(self.spark, value_count), *sort_keys
            ).sortWithinPartitions(*sort_keys)
        return rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *sort_keys
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Overwrite the entire table with ``rows``."""
        return self.write(rows, self.partitions, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        return self.write(rows, (), batch)

    def write(
        self,
        rows: DataFrame,
        overwrite_partitions: Collection[Partition] | None = None,
        batch: int | None = None,
    ) -> StoredTable:
        """Atomically add ``rows`` and drop the existing rows in ``overwrite_partitions``.

        By default, every partition that receives rows is overwritten. An already committed batch is skipped.
        """
        if self.has_batch(batch):
            return self
        write_id = filesystem.generate_run_name()
        rows.write.partitionBy(self.partition_by).parquet(
            f"{self.path}/write={write_id}"
        )
        new_folders = self._folders_of(write_id)
        overwritten = (
            {_parse_partition(folder) for folder in new_folders}
            if overwrite_partitions is None
            else overwrite_partitions
        )
        commit = _Commit(
            number=self._commit.number + 1 if self._commit else 1,
            partition_by=self.partition_by,
            schema=rows.schema.jsonValue(),
            folders=[
                folder
                for folder in self._live
                if _parse_partition(folder) not in overwritten
            ]
            + new_folders,
            batch=self.last_batch if batch is None else batch,
        )
        filesystem.write_json(
            self.spark, f"{self.path}/_commits/{commit.number:08d}.json", asdict(commit)
        )
        self._commit = commit
        return self

    def _folders_of(self, write_id: str) -> list[str]:
        glob_parts = [
            f"write={write_id}",
            *(f"{column}=*" for column in self.partition_by),
        ]
        return filesystem.find(self.spark, self.path, "/".join(glob_parts))
