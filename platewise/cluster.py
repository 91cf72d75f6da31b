"""Spark utilities for session configuration, checkpointing, caching and parallelism."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from math import ceil
from threading import Lock, RLock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance settings applied by `session_builder`. Jobs themselves leave the session configuration unchanged.
SESSION_SETTINGS = {
    # Plate appearances compress to a few bytes each, so even small files and shuffles are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, Spark's file-based size estimates can be far too low to choose broadcast joins safely.
    "spark.sql.autoBroadcastJoinThreshold": "4m",
    # Use a shuffled hash join when runtime partition sizes are small enough, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse compiled code for stages with the same plan, such as those repeated in every batch or iteration.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, which a stage with a hundred columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Send packed matrices to Python in small Arrow batches so that both sides can reuse their buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A feature table needs more generated classes than the default cache holds, and a shared class loader lets
    # streaming micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Target number of values (rows x columns) per sort or aggregation task, roughly 200 MB in memory.
VALUES_PER_TASK = 20_000_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_FOLDER_LOCK, _SETTING_LOCK = Lock(), RLock()


def session_builder(app_name: str = "platewise") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="platewise-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting: on a cluster, a temporary folder would exist on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _FOLDER_LOCK:
        return _get_local_temp_dir().name


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. If contexts overlap, only the one that changed the value restores it."""
    with _SETTING_LOCK:
        previous = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if previous is None:
                spark.conf.unset(name)
            elif previous != value:
                spark.conf.set(name, previous)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make queries created in this context delete shuffle files on completion instead of at garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap generated methods at the JIT size limit for actions in this context, unless the session sets its own."""
    return _override_conf(
        spark,
        _HUGE_METHOD_LIMIT_KEY,
        spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None)
        or SESSION_SETTINGS[_HUGE_METHOD_LIMIT_KEY],
    )


def _delete_directory(spark: SparkSession, own_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that later passes survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    with _SETTING_LOCK, _enable_shuffle_cleanup(rows.sparkSession):
        query = rows.select("*")
    return query.checkpoint()


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame with ``checkpoint_reliably`` and delete the checkpoint when the context exits."""
    checkpointed_df = checkpoint_reliably(rows)
    spark = rows.sparkSession
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        _delete_directory(spark, checkpoint_path)


def _write_temp_parquet(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write Parquet to a new path under the shared directory and return the reloaded DataFrame and that path."""
    spark = rows.sparkSession
    temp_path = f"{shared_folder(spark)}/columns-{uuid4().hex}"
    # Dictionary encoding saves little on 4-byte floats and hides repeated values from the compression codec.
    write_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "float"
    }
    with _enable_shuffle_cleanup(spark), limit_codegen_method_size(spark):
        rows.write.options(**write_options).parquet(temp_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(temp_path), temp_path


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint like ``checkpoint_reliably``, but as Parquet, which is far smaller for wide, repetitive data."""
    return _write_temp_parquet(rows)[0]


@contextmanager
def kept_in_columns(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame like ``checkpoint_to_parquet`` and delete the checkpoint when the context exits."""
    checkpointed_df, checkpoint_path = _write_temp_parquet(rows)
    try:
        yield checkpointed_df
    finally:
        _delete_directory(rows.sparkSession, checkpoint_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, or the default parallelism if that is higher."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_partitions(spark: SparkSession, values: int) -> int:
    """Estimate the partition count needed to fit the given number of values in memory and use every core.

    Spark relies on file and shuffle sizes, which are poor indicators of memory use for highly compressible data.
    """
    return max(ceil(values / VALUES_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into a fixed number of partitions before work that is expensive relative to data size.

    AQE considers only data size and would otherwise coalesce the partitions into a few overloaded tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def spread(rows: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the source scan has too few partitions.

    Large inputs already have enough partitions and are returned without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= num_cores
        else rows
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    This keeps straggler tasks from leaving the cluster idle. If set, ``at_once`` limits the concurrency.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
