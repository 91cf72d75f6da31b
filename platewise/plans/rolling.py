"""Fitting, looking up and exporting the players' rolling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import checkpoint_reliably, run_concurrently
from platewise.functions.literals import literal
from platewise.functions.numbers import nan_to_null
from platewise.functions.outcomes import points_to_weight
from platewise.operators.counters import DAILY_COUNTERS, report_name, aggregate_counters
from platewise.operators.daily_series import (
    densify_daily_counters,
    expand_runs_to_arrays,
    compute_rolling_runs,
)
from platewise.operators.features import LONG_WINDOW, SHORT_WINDOW, FeatureSet
from platewise.operators.ordering import with_moving_average, with_row_numbers
from platewise.operators.rolling import (
    LONG_TERM_STATS,
    PLATOON_SERIES,
    SHORT_TERM_STATS,
    RollingHistory,
)
from platewise.operators.skew import find_hot_keys
from platewise.schemas import PITCH_KEY, CHRONOLOGICAL_ORDER
from platewise.sources.statistics import save_statistics
from platewise.vocabulary import ROLES
from platewise.workspace import Source, Workspace

PACKED_STATS = ("pa", "woba", "ppa", "pwoba")


def rolling_block(
    spark: SparkSession, source: Source, role: str, days: int, stats: Sequence[str]
) -> DataFrame:
    """Fit and save the rolling statistics for one role and window, then join them to every appearance.

    The window covers the ``days`` calendar days before the game, within the training range. All statistics are 0 for
    an empty window and for games before the first full window has elapsed. Rates are named ``rate_<stat>``.
    """
    workspace = Workspace(spark, source)
    history = RollingHistory(role, {days: stats}, workspace.config.training_range)
    appearances = workspace.appearances
    fitted, (hot_keys,) = run_concurrently(
        spark,
        lambda: save_statistics(
            appearances, [history], workspace.output_path("statistics")
        ),
        lambda: find_hot_keys(appearances, history.key),
    )
    df = history.attach(appearances, fitted[history.name], hot_keys)
    return df.selectExpr(
        *PITCH_KEY,
        role,
        "game_date",
        *(f"{role}_{days}_{s} AS {report_name(s)}" for s in stats),
    )


def batter_365_block(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batter's 17 long-term statistics for each appearance."""
    return rolling_block(spark, source, "batter", LONG_WINDOW, LONG_TERM_STATS)


def pitcher_365_block(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 17 long-term statistics allowed by the pitcher for each appearance."""
    return rolling_block(spark, source, "pitcher", LONG_WINDOW, LONG_TERM_STATS)


def batter_30_block(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batter's eight short-term statistics for each appearance."""
    return rolling_block(spark, source, "batter", SHORT_WINDOW, SHORT_TERM_STATS)


def pitcher_30_block(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eight short-term statistics allowed by the pitcher for each appearance."""
    return rolling_block(spark, source, "pitcher", SHORT_WINDOW, SHORT_TERM_STATS)


def daily_player_totals(spark: SparkSession, source: Source) -> DataFrame:
    """The counters per player, role and day from which every rolling statistic is derived.

    ``n_<stat>`` counts an outcome, ``points`` sums the wOBA weights and ``ev_`` stands for exit velocity. The
    suffixes _l and _r mean against left- and right-handers. Idle days have no row.
    """
    appearances = Workspace(spark, source).appearances
    counter_exprs = [
        f"{points_to_weight(c)} AS {c}" if c.startswith("points") else c
        for c in DAILY_COUNTERS
    ]
    batters, pitchers = (
        aggregate_counters(
            appearances, [role, "game_date"], DAILY_COUNTERS, role
        ).selectExpr(
            f"'{role}' AS player_type", f"{role} AS player", "game_date", *counter_exprs
        )
        for role in ROLES
    )
    return batters.unionByName(pitchers)


def densify_daily_series(
    spark: SparkSession, source: Source, role: str = "pitcher"
) -> DataFrame:
    """Return each player's daily appearances, strikeouts and wOBA weight, zero-filled over the training range.

    Intended for tools that expect evenly spaced time series; the feature jobs do not need it.
    """
    workspace = Workspace(spark, source)
    series = densify_daily_counters(
        workspace.appearances,
        role,
        ["pa", "n_so", "points"],
        workspace.config.training_range,
    )
    return series.selectExpr(
        role, "game_date", "pa", "n_so", f"{points_to_weight('points')} AS points"
    )


def pack_rolling_series(
    spark: SparkSession,
    source: Source,
    role: str = "pitcher",
    days: int = LONG_WINDOW,
    stats: Sequence[str] = PACKED_STATS,
) -> DataFrame:
    """Export rolling statistics as JSON: a row per player, an array per statistic, an element per day.

    Element 0 belongs to the first day after the warm-up and the last to the end of the training range, so a consumer
    without Spark can look a day up by position. Any of the 17 long-term ``stats`` can be chosen. A platoon statistic
    gives two arrays: its plain name is against left-handers, and with an r in front against right-handers.
    """
    workspace = Workspace(spark, source)
    history = RollingHistory(role, {days: stats}, workspace.config.training_range)
    series = {stat: PLATOON_SERIES.get(stat, (stat,))[0] for stat in stats}
    series |= {
        f"r{stat}": PLATOON_SERIES[stat][1] for stat in stats if stat in PLATOON_SERIES
    }
    runs = checkpoint_reliably(
        compute_rolling_runs(
            workspace.appearances,
            role,
            days,
            list(series.values()),
            history.training_range,
        )
    )
    packed = expand_runs_to_arrays(runs, role, series)
    workspace.export(f"series/{role}-{days}", "json").replace(packed)
    return packed


def lookup_rolling_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Look up long-term batter and short-term pitcher statistics for planned matchups, including on off days.

    Statistics default to 0 for unknown players. ``day_index`` is the date's index in ``pack_rolling_series`` arrays.
    """
    workspace = Workspace(spark, source)
    training_range = workspace.config.training_range
    batter_stats = ("pa", "woba", "mev", "pwoba", "ppa")
    pitcher_stats = ("pa", "woba")
    feature_set = FeatureSet(
        [
            RollingHistory("batter", {LONG_WINDOW: batter_stats}, training_range),
            RollingHistory("pitcher", {SHORT_WINDOW: pitcher_stats}, training_range),
        ]
    )
    return feature_set.answer(
        workspace.read("planned_matchups"), feature_set.fit(workspace.appearances)
    ).selectExpr(
        "matchup_id",
        f"datediff(game_date, {literal(training_range.after_warm_up(LONG_WINDOW))}) AS day_index",
        *(f"batter_{LONG_WINDOW}_{stat} AS batter_{stat}" for stat in batter_stats),
        *(f"pitcher_{SHORT_WINDOW}_{stat} AS pitcher_{stat}" for stat in pitcher_stats),
    )


def rolling_row_mean(spark: SparkSession, source: Source, balls: int = 3) -> DataFrame:
    """Compute the moving average of exit velocity over the last ``balls`` measured balls hit off each pitcher.

    ``ball_number`` numbers a pitcher's measured balls chronologically across seasons. Partial windows are excluded.
    """
    appearances = Workspace(spark, source).appearances
    batted_balls = appearances.filter(
        f"{nan_to_null('launch_speed')} IS NOT NULL"
    ).select("pitcher", *CHRONOLOGICAL_ORDER, "launch_speed")
    numbered = with_row_numbers(
        batted_balls, ["pitcher"], CHRONOLOGICAL_ORDER, "ball_number"
    )
    moving_averages = with_moving_average(
        numbered, ["pitcher"], "ball_number", "launch_speed", balls
    )
    return moving_averages.selectExpr(
        "pitcher", "ball_number", "game_date", "mean AS mean_speed"
    )
