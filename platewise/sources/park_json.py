"""Read and write park factor files, each a JSON document nested by team, stat and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platewise.functions.parsing import parse_json_strict, whole_number
from platewise.operators.grouping import aggregate
from platewise.sources.exports import Export
from platewise.sources.tables import detect_file_format, read_table

_FACTOR_JSON_SCHEMA = "map<string, map<string, map<string, int>>>"


def read_editions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``edition`` and ``doc`` from a table of park factor files. A standalone document is treated as edition 1."""
    if detect_file_format(spark, path) != "text":
        return read_table(spark, "park_factor_files", path).select("edition", "doc")
    return spark.read.text(path, wholetext=True).selectExpr(
        "1L AS edition", "value AS doc"
    )


def unnest_editions(editions_df: DataFrame) -> DataFrame:
    """Flatten documents to one row per edition, team, stat and season, dropping any that do not match the schema."""
    seasons_are_integers = f"forall(map_keys(seasons), season -> {whole_number('season', 'int')} IS NOT NULL)"
    is_valid = f"forall(map_values(teams), stats -> forall(map_values(stats), seasons -> {seasons_are_integers}))"
    return (
        editions_df.selectExpr(
            "edition", f"{parse_json_strict('doc', _FACTOR_JSON_SCHEMA)} AS teams"
        )
        .selectExpr("edition", f"explode(if({is_valid}, teams, NULL)) AS (team, stats)")
        .selectExpr("edition", "team", "explode(stats) AS (stat, seasons)")
        .selectExpr("edition", "team", "stat", "explode(seasons) AS (season, factor)")
        .selectExpr(
            "edition", "team", "stat", "cast(season AS int) AS season", "factor"
        )
    )


def get_current_factors(editions_df: DataFrame) -> DataFrame:
    """Return ``team``, ``stat``, ``season`` and ``factor`` from the latest edition. Older editions are not parsed."""
    return unnest_editions(editions_df.orderBy(desc("edition")).limit(1)).drop(
        "edition"
    )


def _json_object_agg_sql(key: str, value: str) -> str:
    """Build a SQL aggregate that collects a group into a key-sorted map, to be serialized as a JSON object."""
    key_comparator = (
        "(a, b) -> CASE WHEN a.key < b.key THEN -1 WHEN a.key > b.key THEN 1 ELSE 0 END"
    )
    return f"map_from_entries(array_sort(collect_list(struct({key} AS key, {value} AS value)), {key_comparator}))"


def write_factors(factors_df: DataFrame, path: str) -> Export:
    """Write park factors as the next edition at ``path``. Document size scales with teams and seasons, not games."""
    stats_df = aggregate(
        factors_df,
        ["team", "stat"],
        seasons=_json_object_agg_sql("string(season)", "factor"),
    )
    teams_df = aggregate(
        stats_df, ["team"], stats=_json_object_agg_sql("stat", "seasons")
    )
    json_df = teams_df.selectExpr(
        f"to_json({_json_object_agg_sql('team', 'stats')}, map('pretty', 'true')) AS value"
    )
    return Export(factors_df.sparkSession, path, "text").replace(json_df)
