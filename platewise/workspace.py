"""Input and output access for a single job run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from os import PathLike, fspath
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.cluster import checkpoint_reliably, shared_folder
from platewise.config import JobConfig
from platewise.sources import filesystem, park_json
from platewise.sources.exports import Export
from platewise.sources.merging import ChangeLog
from platewise.sources.pitch_files import (
    has_pitch_files,
    read_pitch_files,
    select_partitions,
)
from platewise.sources.stored_table import StoredTable
from platewise.sources.tables import detect_file_format, read_table

log = logging.getLogger(__name__)

# Every job accepts either a full configuration or the path to the directory of input tables.
Source = JobConfig | str | PathLike


class Workspace:
    """Resolves table names to paths. ``output_dir`` defaults to a per-run subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.config = (
            source
            if isinstance(source, JobConfig)
            else JobConfig(data_dir=fspath(source))
        )
        self._run = filesystem.generate_run_name()

    def input_path(self, name: str) -> str:
        if name in self.config.inputs:
            return self.config.inputs[name].rstrip("/")
        if self.config.data_dir is None:
            raise ValueError(
                f"the configuration has neither a data_dir nor an input named {name}"
            )
        return f"{self.config.data_dir.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.input_path(name))

    def read_for_many_passes(self, name: str) -> DataFrame:
        """Read a table for reuse. CSV is checkpointed to parse it once; Parquet is read in place so scans can prune."""
        df = self.read(name)
        return (
            checkpoint_reliably(df)
            if detect_file_format(self.spark, self.input_path(name)) == "csv"
            else df
        )

    @cached_property
    def appearances(self) -> DataFrame:
        return self.read_for_many_passes("plate_appearances")

    def pitches(self, allow_any_header: bool = False) -> DataFrame:
        """Read raw pitches for the configured seasons and teams, from CSV pitch files or a single table."""
        path = self.input_path("pitches")
        seasons = self.config.seasons
        teams = self.config.teams
        if has_pitch_files(self.spark, path):
            return read_pitch_files(self.spark, path, seasons, teams, allow_any_header)
        pitches_df = self.read("pitches")
        for column, allowed_values in (("season", seasons), ("team", teams)):
            if allowed_values is not None:
                pitches_df = pitches_df.where(col(column).isin(list(allowed_values)))
        if seasons is not None or teams is not None:
            available_partitions = (
                pitches_df.selectExpr("cast(season AS string)", "team")
                .distinct()
                .collect()
            )
            select_partitions(set(map(tuple, available_partitions)), seasons, teams)
        return pitches_df

    def park_editions(self) -> DataFrame:
        return park_json.read_editions(self.spark, self.input_path("park_factor_files"))

    def park_factors(self) -> DataFrame:
        return park_json.get_current_factors(self.park_editions())

    @cached_property
    def output_dir(self) -> str:
        """The output root. Cached because a local session's shared directory changes at its first checkpoint."""
        return (
            self.config.output_dir
            or f"{shared_folder(self.spark)}/platewise/{self._run}"
        ).rstrip("/")

    def output_path(self, name: str) -> str:
        return (
            self.config.outputs[name].rstrip("/")
            if name in self.config.outputs
            else f"{self.output_dir}/{name}"
        )

    def export(
        self, name: str, file_format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> Export:
        """Return a plain-file output table that each run overwrites."""
        return Export(self.spark, self.output_path(name), file_format, partition_by)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return an output table that supports incremental batch merges."""
        return StoredTable(
            self.spark,
            self.output_path(name),
            partition_by,
            self.config.writes_per_compaction,
        )

    def journal(
        self,
        name: str,
        id_column: str = "game_pk",
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ChangeLog:
        """Return a change log that batches append to."""
        return ChangeLog(self.table(name), id_column, fold)

    def quarantine(self, name: str) -> Export:
        """Return the quarantine table for a job's rejected rows."""
        return self.export(f"quarantine/{name}")

    def report(self, name: str, report_df: DataFrame) -> None:
        """Write a human-readable CSV report."""
        table = self.export(f"reports/{name}", "csv").replace(
            report_df.hint("rebalance")
        )
        log.info("report %s is in %s", name, table.path)

    def note(self, name: str, **metrics: Any) -> None:
        """Log run metrics and save them as JSON in the reports directory."""
        metrics_dir = self.output_path(f"reports/{name}")
        filesystem.write_json(
            self.spark, f"{metrics_dir}/{filesystem.generate_run_name()}.json", metrics
        )
        log.info("%s: %s", name, metrics)

    def summary(self, rows: Iterable[Sequence[Any]], schema_ddl: str) -> DataFrame:
        """Build a job's small result DataFrame from driver-side rows and a DDL schema string."""
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )
