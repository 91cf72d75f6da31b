"""Streaming jobs that incrementally update player statistics from plate appearances arriving in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.outcomes import points_to_weight
from platewise.operators.counters import (
    EPSILON,
    combine,
    get_required_counters,
    report_columns,
    aggregate_counters,
)
from platewise.operators.features import SHORT_WINDOW
from platewise.operators.head_to_head import (
    PAIR_KEY,
    PAIR_STATS,
    qualifying_pair_predicate,
)
from platewise.streaming.arrivals import read_table_stream, process_available_batches
from platewise.workspace import Source, Workspace


def _read_appearances_stream(workspace: Workspace, *columns: str) -> DataFrame:
    return read_table_stream(
        workspace, "plate_appearances", ["game_date", "events", *columns]
    )


def stream_daily_player_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update each batter's daily counters. A batch writes only the game dates it contains.

    Returns one row per batter and game date. As in the batch jobs, input rows are not deduplicated.
    """
    workspace = Workspace(spark, source)
    group_keys = ["batter", "game_date"]
    totals_log = workspace.journal(
        "daily_batter_totals", "batter", partial(combine, keys=group_keys)
    )
    counters = [
        "pa",
        "n_1b",
        "n_2b",
        "n_3b",
        "n_hr",
        "n_so",
        "points",
        "ev_count",
        "ev_max",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.add(aggregate_counters(batch_df, group_keys, counters), batch_id)

    process_available_batches(
        _read_appearances_stream(workspace, "batter", "launch_speed"),
        process_batch,
        totals_log.table,
    )
    return totals_log.read().selectExpr(
        "batter",
        "game_date",
        "pa",
        "n_1b + n_2b + n_3b + n_hr AS hits",
        "n_so",
        f"{points_to_weight('points')} AS points",
        "ev_count",
        "ev_max",
    )


def stream_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update all-time batter-pitcher totals. Non-qualifying pairs are kept, as they may qualify later.

    Returns one row per pair with its observed statistics; ``is_fitted`` flags the pairs the feature jobs would use.
    """
    workspace = Workspace(spark, source)
    totals_log = workspace.journal(
        "head_to_head_totals", "batter", partial(combine, keys=PAIR_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.add(
            aggregate_counters(
                batch_df, PAIR_KEY, [*get_required_counters(PAIR_STATS), "last_date"]
            ),
            batch_id,
        )

    process_available_batches(
        _read_appearances_stream(workspace, *PAIR_KEY), process_batch, totals_log.table
    )
    return totals_log.read().selectExpr(
        *PAIR_KEY,
        *report_columns(PAIR_STATS),
        "last_date",
        f"{qualifying_pair_predicate()} AS is_fitted",
    )


def stream_rolling_form(
    spark: SparkSession, source: Source, days: int = SHORT_WINDOW
) -> DataFrame:
    """Maintain rolling statistics as of the day after each pitcher's latest game, and publish each batch's changes.

    The window only moves forward, so the state compacts to at most ``days`` rows of daily counters per pitcher.
    """
    workspace = Workspace(spark, source)
    group_keys = ["pitcher", "game_date"]
    stats = ["pa", "hr", "bb", "so", "woba", "mev"]

    def compact_to_window(daily_df: DataFrame) -> DataFrame:
        combined_df = combine(daily_df, group_keys).selectExpr(
            "*", "max(game_date) OVER (PARTITION BY pitcher) AS latest"
        )
        return combined_df.filter(f"game_date > latest - {days}").drop("latest")

    def compute_rolling_stats(daily_df: DataFrame) -> DataFrame:
        totals_df = combine(
            daily_df.withColumnRenamed("game_date", "last_date"), ["pitcher"]
        )
        return totals_df.selectExpr(
            "pitcher", "last_date + 1 AS as_of", *report_columns(stats, epsilon=EPSILON)
        )

    window_log = workspace.journal(
        f"pitcher_form/last-{days}-days", "pitcher", compact_to_window
    )
    updates_log = workspace.journal(f"pitcher_form/changes-{days}", "pitcher")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_log.add(
            aggregate_counters(batch_df, group_keys, get_required_counters(stats)),
            batch_id,
        )
        updates_log.add(
            compute_rolling_stats(window_log.read_for(batch_df)).selectExpr(
                "*", f"{batch_id}L AS batch"
            ),
            batch_id,
        )

    process_available_batches(
        _read_appearances_stream(workspace, "pitcher", "launch_speed"),
        process_batch,
        window_log.table,
    )
    return compute_rolling_stats(window_log.read())
