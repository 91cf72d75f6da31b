"""Exploratory profiling of loaded data: counts, missing values, ranges and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from platewise.operators import profiling
from platewise.operators.grouping import count_duplicates
from platewise.operators.head_to_head import PAIR_KEY
from platewise.operators.ordering import get_top_n_rows, with_row_numbers
from platewise.operators.sketches import approximate_quantiles
from platewise.schemas import PITCH_KEY, CHRONOLOGICAL_ORDER
from platewise.workspace import Source, Workspace

SPEED_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def player_history(
    spark: SparkSession, source: Source, batter: int | None = None
) -> DataFrame:
    """Return a batter's dates and outcomes, numbered chronologically. Defaults to the batter with most appearances."""
    appearances_df = Workspace(spark, source).appearances
    if batter is None:
        top_batter_row = (
            count_duplicates(appearances_df.select("batter"))
            .orderBy(desc("copies"), "batter")
            .first()
        )
        batter = top_batter_row.batter if top_batter_row else None
    history_df = appearances_df.filter(col("batter") == batter).select(
        "batter", *CHRONOLOGICAL_ORDER, "events"
    )
    numbered_df = with_row_numbers(
        history_df, ["batter"], CHRONOLOGICAL_ORDER, "turn_number"
    )
    return numbered_df.select("turn_number", "batter", "game_date", "events")


def rows_with_null(
    spark: SparkSession, source: Source, column: str = "on_3b"
) -> DataFrame:
    """Return the plate appearances where ``column`` is missing, to trace values that cleaning should have filled."""
    return profiling.filter_missing(Workspace(spark, source).appearances, column)


def latest_rows(spark: SparkSession, source: Source, num_rows: int = 5) -> DataFrame:
    """Return the newest and oldest plate appearances, to verify the date range of the loaded data.

    ``table_end`` is "oldest" or "newest", and ``place`` is the row's rank from that end.
    """
    appearances_df = Workspace(spark, source).appearances
    oldest_df = get_top_n_rows(
        appearances_df, CHRONOLOGICAL_ORDER, num_rows
    ).withColumn("table_end", lit("oldest"))
    newest_df = get_top_n_rows(
        appearances_df, CHRONOLOGICAL_ORDER, num_rows, descending=True
    ).withColumn("table_end", lit("newest"))
    return oldest_df.unionByName(newest_df).select(
        "table_end", "place", *appearances_df.columns
    )


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each raw event name, outcome code and pitching hand.

    Returns one row per column and value, ranked by frequency. Values are compared exactly, so misspellings stand out.
    """
    workspace = Workspace(spark, source)
    tables = {
        "pitches": workspace.pitches(),
        "plate_appearances": workspace.appearances,
    }
    source_columns = [
        ("pitches", "events"),
        ("plate_appearances", "events"),
        ("plate_appearances", "p_throws"),
    ]
    count_dfs = (
        profiling.count_values(tables[table], column).selectExpr(
            f"'{table}.{column}' AS source_column", "*"
        )
        for table, column in source_columns
    )
    return profiling.union_by_name(*count_dfs)


def count_distinct_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct counts of outcomes, players, games and matchups, per season and overall.

    The counts show whether every outcome is covered, and how large the fitted tables will be.
    """
    entity_keys = {
        "outcomes": ["events"],
        "batters": ["batter"],
        "pitchers": ["pitcher"],
        "games": ["game_pk"],
        "matchups": PAIR_KEY,
    }
    return profiling.count_distinct(
        Workspace(spark, source).appearances, "game_year", entity_keys
    )


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report each raw pitch column's data type and missing value count, per season.

    NaN counts as missing. The null rates show the season in which tracking of a measurement began.
    """
    return profiling.count_missing(Workspace(spark, source).pitches(), "season")


def grouped_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and sum of the exit velocities allowed by each pitcher.

    Rows without a measurement count only towards ``row_count``. A pitcher with no measurements gets nulls.
    """
    summary_df = profiling.summarise_groups(
        Workspace(spark, source).appearances, "pitcher", "launch_speed"
    )
    return summary_df.withColumnsRenamed(
        {name: f"speed_{name}" for name in ("count", "mean", "median", "sum")}
    )


def normalize_by_mean(
    spark: SparkSession,
    source: Source,
    column: str = "launch_speed",
    mean: float | None = None,
    name: str = "speed_ratio",
) -> DataFrame:
    """Divide a column by the given mean. Defaults to exit velocity divided by its league average."""
    appearances_df = Workspace(spark, source).appearances
    mean = (
        profiling.compute_column_mean(appearances_df, column) if mean is None else mean
    )
    return profiling.divide_by_mean(appearances_df, column, mean, name).select(
        *PITCH_KEY, name
    )


def approx_exit_velocity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate exit velocity percentiles per season and outcome, to detect changes in tracking.

    Each estimate is an observed value. ``speed_count`` is exact.
    """
    appearances_df = Workspace(spark, source).appearances
    quantiles_df = approximate_quantiles(
        appearances_df, ["game_year", "events"], "launch_speed", SPEED_PERCENTILES
    )
    return quantiles_df.withColumnRenamed("value_count", "speed_count")
