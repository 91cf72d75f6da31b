"""File listing and small-file I/O on any Hadoop-compatible file system. These helpers never delete or overwrite."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from contextlib import closing
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def generate_run_name() -> str:
    """Generate a unique name from the UTC timestamp and a random run ID. Names sort chronologically."""
    return f"{datetime.now(UTC):%Y-%m-%d-%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes three Py4J round trips each.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    matches = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_non_empty(spark: SparkSession, path: str) -> bool:
    return is_file(spark, path) or bool(find(spark, path, "*"))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash that changes whenever a data file at or under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{new_path} was already written by another job")


def to_json(document: Any) -> str:
    return json.dumps(document, indent=2, default=str)


def read_header_line(spark: SparkSession, path: str, max_bytes: int = 16_384) -> str:
    """Read the first line of a plain or gzipped UTF-8 text file, stripping any byte order mark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        head_bytes = bytes(stream.readNBytes(max_bytes))
    if path.endswith(".gz"):
        head_bytes = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
            head_bytes, max_bytes
        )
    return (
        head_bytes.partition(b"\n")[0]
        .decode("utf-8-sig", errors="replace")
        .removesuffix("\r")
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(to_json(document).encode())
    move(spark, temp_path, path)
