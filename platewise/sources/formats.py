"""File readers and writers configured to preserve values across a write/read round trip."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from platewise.functions.literals import literal, quoted
from platewise.functions.numbers import nan_to_null
from platewise.sources import filesystem

# Partition values as strings, in partition column order. Null is represented by an empty string.
Partition = tuple[str, ...]

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# charToEscapeQuoteEscaping defaults to NUL, which would make the reader drop NUL characters from quoted values.
CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "enforceSchema": "false",
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}
# With column pruning enabled, the parser cannot detect records with too few or too many fields.
CSV_READ_OPTIONS |= {"mode": "FAILFAST", "columnPruning": "false"}

MALFORMED = "_malformed"

_ZERO_FRACTION_PATTERN = literal(r"(?<=[0-9])\.0*\z")


def parse_partition_path(path: str) -> Partition:
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType
) -> DataFrameReader:
    """Create a reader for files known to match ``schema``. For external CSV files, use ``read_csv``."""
    options = {"wholetext": "true"} if file_format == "text" else {}
    if file_format == "csv":
        # Strings may contain line breaks, so files are only splittable when the schema has no string columns.
        has_string_columns = any(
            isinstance(field.dataType, StringType) for field in schema
        )
        options = {**CSV_READ_OPTIONS, "multiLine": has_string_columns}
    return spark.read.format(file_format).schema(schema).options(**options)


def create_writer(
    df: DataFrame, file_format: str, gzip: bool = False
) -> DataFrameWriter:
    """Create a writer for a new directory. CSV has one missing-value marker, so empty strings and NaN become null.

    ``gzip`` writes .csv.gz files instead of uncompressed CSV.
    """
    if file_format == "parquet":
        return df.write.format(file_format).option("compression", "zstd")
    if file_format != "csv":
        return df.write.format(file_format)
    columns = [
        (quoted(field.name), isinstance(field.dataType, DoubleType))
        for field in df.schema
    ]
    cleaned_df = df.selectExpr(
        *(
            f"{nan_to_null(name)} AS {name}" if is_double else name
            for name, is_double in columns
        )
    )
    return cleaned_df.write.format("csv").options(
        **_CSV_WRITE_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    )


def csv_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([filesystem.read_header_line(spark, file)])))


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _resolve_csv_options(spark: SparkSession, paths: str | list[str]) -> dict[str, str]:
    """Return read options that split large files across tasks, unless quoted line breaks require ``multiLine``."""
    lines_df = spark.read.text(paths)
    if (
        lines_df.rdd.getNumPartitions()
        <= spark.read.text(paths, wholetext=True).rdd.getNumPartitions()
    ):
        return CSV_READ_OPTIONS
    has_unclosed_quote = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return (
        CSV_READ_OPTIONS
        if lines_df.where(has_unclosed_quote).count()
        else CSV_READ_OPTIONS | {"multiLine": "false"}
    )


def read_csv_text(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str],
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV with every column as a string. The read fails if a file's header does not match ``columns``.

    It also fails on a record with too few or too many fields, unless a pushed-down filter drops the record first or
    ``keep_malformed`` is set, which stores its raw text in the ``MALFORMED`` column.
    """
    options = _resolve_csv_options(spark, paths)
    if keep_malformed:
        columns = [*columns, MALFORMED]
        options = options | {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": MALFORMED,
        }
    return spark.read.load(paths, "csv", build_string_schema(columns), **options)


def try_cast_sql(field: StructField) -> str:
    """Build SQL that casts the field's string column to its declared type, yielding null for invalid values.

    Integers may end in ".0", as pandas writes them in columns with nulls. They are never cast through a double.
    """
    expr = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        expr = f"if(contains({expr}, '.'), regexp_replace({expr}, {_ZERO_FRACTION_PATTERN}, ''), {expr})"
    return f"try_cast({expr} AS {field.dataType.simpleString()})"


def first_invalid_column_sql(schema: StructType) -> str:
    """Build SQL that returns the name of the first column that fails its cast, or null if all are valid."""
    cases = (
        f"WHEN {quoted(f.name)} IS NOT NULL AND {try_cast_sql(f)} IS NULL THEN {literal(f.name)}"
        for f in schema
    )
    return f"CASE {' '.join(cases)} END"


def strict_cast_exprs(schema: StructType) -> list[str]:
    """Build casts from string columns to their declared types. Invalid values fail the job instead of becoming null."""

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        error_prefix = (
            f"{field.name} must be of type {field.dataType.simpleString()}, but is "
        )
        error_expr = (
            f"if({name} IS NULL, NULL, raise_error({literal(error_prefix)} || {name}))"
        )
        return (
            name
            if isinstance(field.dataType, StringType)
            else f"coalesce({try_cast_sql(field)}, {error_expr}) AS {name}"
        )

    return [build_cast_expr(field) for field in schema]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_csv_text(spark, path, schema.names).selectExpr(
        *strict_cast_exprs(schema)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV with a header and infer its schema. ``overrides`` sets the column types that are known in advance."""
    inferred_df = spark.read.options(
        **_resolve_csv_options(spark, path), inferSchema="true"
    ).csv(path)
    if unknown_columns := sorted(set(overrides or ()) - set(inferred_df.columns)):
        raise ValueError(f"{path} has no columns named {unknown_columns}")
    schema = inferred_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in (overrides or {}).items()}
    ).schema
    return read_csv(spark, path, schema)
