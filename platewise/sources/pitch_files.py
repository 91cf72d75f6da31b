"""Read and write raw pitch files: 92-column CSV with a header, partitioned by season and pitching team."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platewise.cluster import estimate_num_partitions
from platewise.functions.literals import literal, quoted
from platewise.operators.skew import estimate_skew, with_salt
from platewise.schemas import (
    APPEARANCES_SCHEMA,
    PITCH_FILE_SCHEMA,
    PITCH_FILE_HEADER,
    PITCH_FILE_KEY,
    CHRONOLOGICAL_ORDER,
)
from platewise.sources import filesystem, formats
from platewise.sources.exports import Export
from platewise.sources.formats import Partition, create_empty_df

_COLUMN_BY_HEADER = dict(zip(PITCH_FILE_HEADER, PITCH_FILE_SCHEMA.names))
_HEADER_TO_COLUMN_EXPRS = [
    f"{quoted(header)} AS {quoted(name)}" for header, name in _COLUMN_BY_HEADER.items()
]
_COLUMN_TO_HEADER_EXPRS = [
    f"{quoted(name)} AS {quoted(header)}" for header, name in _COLUMN_BY_HEADER.items()
]

_MAX_CONCURRENT_HEADER_READS = 16

_WILDCARD = "*"
_PLAIN_CSV_GLOB = "[0-9][0-9][0-9][0-9]/*.csv"
_PARTITIONED_FILES = "season=*/team=*/*.{csv,csv.gz}"
_PATH_PATTERN = literal(r"([0-9]+)/(?:team=([^/]*)/[^/]*|([^/]*))\.csv(?:\.gz)?\z")


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


# The file path is URL-encoded and partition directory names have their own escaping, so those are decoded twice.
_PATH_SUFFIX = "substring_index(_metadata.file_path, '/', -3)"
_SEASON, _FOLDER, _FILE = (
    f"regexp_extract({_PATH_SUFFIX}, {_PATH_PATTERN}, {group})" for group in (1, 2, 3)
)
_PARTITION_EXPRS = [
    f"int({_SEASON}) AS season",
    f"{_url_decode_sql(_url_decode_sql(_FOLDER))} || {_url_decode_sql(_FILE)} AS team",
]


class PitchFile(NamedTuple):
    path: str
    header: tuple[str, ...]

    @property
    def further(self) -> list[str]:
        return [name for name in self.header if name not in _COLUMN_BY_HEADER]

    @property
    def missing(self) -> list[str]:
        return [name for name in PITCH_FILE_HEADER if name not in self.header]


def write_pitch_files(pitches_df: DataFrame, path: str, gzip: bool = False) -> Export:
    """Overwrite the season and team partitions present in ``pitches_df``, sorting each file newest first."""
    skew = estimate_skew(pitches_df, PITCH_FILE_KEY)
    (hot_keys,), num_partitions = skew.hot_keys, estimate_num_partitions(
        pitches_df.sparkSession, skew.rows * len(pitches_df.columns)
    )
    salted_df = with_salt(
        pitches_df.selectExpr(*_COLUMN_TO_HEADER_EXPRS, *PITCH_FILE_KEY),
        PITCH_FILE_KEY,
        hot_keys,
    )
    repartitioned_df = salted_df.repartition(
        num_partitions, *PITCH_FILE_KEY, "_salt"
    ).drop("_salt")
    sorted_df = repartitioned_df.sortWithinPartitions(
        *PITCH_FILE_KEY, *map(desc, CHRONOLOGICAL_ORDER)
    )
    export = Export(pitches_df.sparkSession, path, "csv", PITCH_FILE_KEY)
    return export.replace(sorted_df, keep_other_partitions=True, gzip=gzip)


def _list_files_by_partition(
    spark: SparkSession, path: str
) -> dict[Partition, list[str]]:
    files = defaultdict(list)
    for name in filesystem.find(spark, path, _PLAIN_CSV_GLOB):
        files[tuple(name.removesuffix(".csv").split("/"))].append(f"{path}/{name}")
    for name in filesystem.find(spark, path, _PARTITIONED_FILES):
        files[formats.parse_partition_path(name)[:2]].append(f"{path}/{name}")
    return files


def has_pitch_files(spark: SparkSession, path: str) -> bool:
    export = Export.find(spark, path)
    return (
        export.file_format == "csv"
        if export
        else bool(_list_files_by_partition(spark, path))
    )


def list_pitch_files(
    spark: SparkSession,
    path: str,
    seasons: Sequence[int] | None,
    teams: Sequence[str] | None,
    any_header: bool,
) -> list[PitchFile]:
    """List the requested files and validate their headers. Columns may appear in any order.

    A header must contain exactly the declared columns or, with ``any_header``, at least the 23 required for cleaning.
    """
    files_by_partition = _list_files_by_partition(spark, path)
    paths = [
        file
        for partition in sorted(select_partitions(files_by_partition, seasons, teams))
        for file in files_by_partition[partition]
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        files = list(
            map(PitchFile, paths, pool.map(partial(formats.csv_header, spark), paths))
        )
    for file in files:
        mismatched_columns = [*file.missing, *file.further]
        if any_header:
            reserved_names = {*PITCH_FILE_SCHEMA.names, *PITCH_FILE_KEY}
            collisions = [
                name for name in file.further if name.lower() in reserved_names
            ]
            mismatched_columns = [
                name for name in file.missing if name in APPEARANCES_SCHEMA.names
            ] + collisions
        if mismatched_columns or len(set(file.header)) < len(file.header):
            error_detail = sorted(mismatched_columns) or "a repeated column"
            raise ValueError(
                f"the header of {file.path} differs from the declared columns in {error_detail}"
            )
    return files


def read_as_text(
    spark: SparkSession, files: Sequence[PitchFile], keep_malformed: bool = False
) -> DataFrame:
    """Read declared and extra columns as strings, adding ``season`` and ``team``. Missing columns are null."""
    paths_by_header = defaultdict(list)
    for file in files:
        paths_by_header[file.header].append(file.path)
    base_schema = (
        formats.build_string_schema(PITCH_FILE_SCHEMA.names)
        .add("season", "integer")
        .add("team", "string")
    )
    dfs = [
        create_empty_df(
            spark,
            (
                base_schema.add(formats.MALFORMED, "string")
                if keep_malformed
                else base_schema
            ),
        )
    ]
    for header, paths in paths_by_header.items():
        raw_df = formats.read_csv_text(spark, paths, header, keep_malformed)
        # Skip the unnamed index column that pandas writes.
        columns = (
            f"{quoted(name)} AS {quoted(_COLUMN_BY_HEADER.get(name, name))}"
            for name in raw_df.columns
            if name
        )
        dfs.append(raw_df.selectExpr(*columns, *_PARTITION_EXPRS))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_pitch_files(
    spark: SparkSession,
    path: str,
    seasons: Sequence[int] | None = None,
    teams: Sequence[str] | None = None,
    any_header: bool = False,
) -> DataFrame:
    """Read the given seasons and teams (all by default), deriving ``season`` and ``team`` from the file paths.

    Supports both ``<season>/<team>.csv`` files and ``season=<season>/team=<team>`` partition directories. The read
    fails if a value cannot be cast to its column's type.
    """
    if export := Export.find(spark, path):
        partitions = (
            None
            if seasons is None and teams is None
            else select_partitions(export.partitions, seasons, teams)
        )
        return export.read(partitions).selectExpr(
            *_HEADER_TO_COLUMN_EXPRS, *PITCH_FILE_KEY
        )
    raw_df = read_as_text(
        spark, list_pitch_files(spark, path, seasons, teams, any_header)
    )
    return raw_df.selectExpr(
        *formats.strict_cast_exprs(PITCH_FILE_SCHEMA), *PITCH_FILE_KEY
    )


def select_partitions(
    available: Collection[Partition],
    seasons: Sequence[int] | None,
    teams: Sequence[str] | None,
) -> set[Partition]:
    """Filter partitions by season and team. Raises FileNotFoundError if a requested combination has no match."""
    if seasons is None and teams is None:
        return set(available)
    selected, missing = set(), []
    for season, team in product(
        [_WILDCARD] if seasons is None else map(str, seasons),
        [_WILDCARD] if teams is None else teams,
    ):
        matches = {
            partition
            for partition in available
            if season in (_WILDCARD, partition[0]) and team in (_WILDCARD, partition[1])
        }
        selected |= matches
        if not matches:
            missing.append(f"{season}/{team}")
    if missing:
        raise FileNotFoundError(f"no pitch file for {', '.join(missing)}")
    return selected
