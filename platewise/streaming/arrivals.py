"""Read tables as file streams and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from zlib import crc32

from pyspark.sql import DataFrame

from platewise.schemas import TABLE_SCHEMAS
from platewise.sources import filesystem, formats
from platewise.sources.stored_table import StoredTable
from platewise.sources.tables import detect_file_format, find_output
from platewise.workspace import Workspace


def read_table_stream(
    workspace: Workspace, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream from a table's configured inbox directory, falling back to the table's own files (e.g. for a backfill).

    Single files and job outputs are rewritten on update, which Spark would either miss or reprocess in full, so their
    new rows are staged first. Columns are selected here because a micro-batch's plan cannot prune the source scan.
    """
    spark, config = workspace.spark, workspace.config
    if name in config.inboxes:
        return _read_file_stream(
            workspace, name, config.inboxes[name], config.files_per_batch
        ).selectExpr(*columns)

    path = workspace.input_path(name)
    staging_dir = workspace.output_path(
        f"replay/{name}-{crc32(','.join(columns).encode()):08x}"
    )
    if (
        filesystem.is_file(spark, path)
        or find_output(spark, path)
        or filesystem.exists(spark, staging_dir)
    ):
        latest_increment = _stage_new_rows(
            workspace.read(name).selectExpr(*columns),
            path,
            staging_dir,
            config.replay_batches,
        )
        path = f"{staging_dir}/ready/*"
        files = filesystem.find(spark, latest_increment, "*.parquet")
    else:
        files = workspace.read(name).inputFiles()
    files_per_batch = min(
        max(round(len(files) / config.replay_batches), 1), config.files_per_batch
    )
    return _read_file_stream(workspace, name, path, files_per_batch).selectExpr(
        *columns
    )


def _read_file_stream(
    workspace: Workspace, name: str, path: str, files_per_batch: int
) -> DataFrame:
    reader = workspace.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    schema = TABLE_SCHEMAS[name]
    if detect_file_format(workspace.spark, path) != "csv":
        return reader.load(path, "parquet", schema)
    raw_df = reader.load(
        path,
        "csv",
        formats.build_string_schema(schema.names),
        **formats.CSV_READ_OPTIONS,
    )
    return raw_df.selectExpr(*formats.strict_cast_exprs(schema))


def _stage_new_rows(
    df: DataFrame, source_path: str, staging_dir: str, num_files: int
) -> str:
    """Stage any new rows if the table at ``source_path`` has changed, and return the latest increment's path."""
    spark = df.sparkSession
    increments = filesystem.find(spark, staging_dir, "ready/*")
    fingerprint = filesystem.compute_fingerprint(spark, source_path)
    if increments and increments[-1].endswith(f"-{fingerprint}"):
        return f"{staging_dir}/{increments[-1]}"
    if increments:
        staged_df = spark.read.schema(df.schema).parquet(
            *(f"{staging_dir}/{increment}" for increment in increments)
        )
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{source_path} has lost rows that a stream has counted; start again with a new output folder"
            )
        df = df.exceptAll(staged_df)
    temp_path = f"{staging_dir}/drafts/{filesystem.generate_run_name()}"
    ready_path = f"{staging_dir}/ready/{len(increments):08d}-{fingerprint}"
    df.write.option("maxRecordsPerFile", ceil(df.count() / num_files)).parquet(
        temp_path
    )
    filesystem.move(spark, temp_path, ready_path)
    return ready_path


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target_table: StoredTable,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each available batch. It must write ``target_table``, whose path holds the checkpoint."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target_table.path}/_stream")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists:
        process_batch(
            formats.create_empty_df(stream_df.sparkSession, stream_df.schema), -1
        )
