"""Read input tables with their declared schemas, detecting the storage format automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.functions.literals import quoted
from platewise.schemas import FEATURE_TABLES, TABLE_SCHEMAS, build_feature_table_schema
from platewise.sources import filesystem, formats
from platewise.sources.exports import Export
from platewise.sources.snapshots import Snapshot
from platewise.sources.stored_table import StoredTable

_CSV_FILES = "*.{csv,csv.gz}"


def find_output(spark: SparkSession, path: str) -> Export | StoredTable | None:
    """Return the job output table at ``path``, or None if there is none."""
    return Export.find(spark, path) or StoredTable.find(spark, path)


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return an export's recorded format, or infer it: csv for CSV files, text for a .json file, else parquet."""
    if export := Export.find(spark, path):
        return export.file_format
    if path.endswith(".json"):
        return "text"
    while partition_dirs := filesystem.find(spark, path, "*=*"):
        path = f"{path}/{partition_dirs[0]}"
    return (
        "csv"
        if path.endswith((".csv", ".csv.gz"))
        or filesystem.find(spark, path, _CSV_FILES)
        else "parquet"
    )


def _read_files(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Read the files at ``path``. Without a schema, treat them as a feature table and infer its columns."""
    file_format = detect_file_format(spark, path)
    if file_format != "csv":
        return (
            formats.create_reader(spark, file_format, schema).load(path)
            if schema
            else spark.read.parquet(path)
        )
    schema = schema or build_feature_table_schema(
        spark.read.options(**formats.CSV_READ_OPTIONS).csv(path).columns
    )
    return formats.read_csv(spark, path, schema)


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table from Parquet, CSV with a header, another job's output, or the latest model snapshot."""
    schema = TABLE_SCHEMAS.get(name)
    if table := find_output(spark, path):
        df = table.read()
    elif snapshot := Snapshot.newest(spark, path, name):
        df = snapshot.table(name)
    elif schema or name in FEATURE_TABLES:
        df = _read_files(spark, path, schema)
    else:
        raise FileNotFoundError(f"no job has written a {name} table to {path}")
    return df.selectExpr(*map(quoted, schema.names)) if schema else df
