"""Derive in-game context from pitch sequences. All inputs must be deduplicated to the latest version of each pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.functions.game_state import INNING_HALVES, is_base_occupied
from platewise.functions.literals import is_in
from platewise.functions.numbers import all_not_null, nan_to_null
from platewise.operators.cleaning import RUNNER_COLUMNS
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small, join_lookup
from platewise.schemas import PITCH_KEY

# The player id column for each fielding position, numbered from 1. A batter with no position is a designated hitter.
POSITIONS = ("pitcher", *(f"fielder_{position}" for position in range(2, 10)))
DESIGNATED_HITTER = 10

# A later inning may end as soon as the game is decided, which would understate run expectancy.
LAST_FULL_INNING = 8

SITUATION_KEY = ("game_year", "outs_when_up", *RUNNER_COLUMNS)
PLAY_COLUMNS = (
    *PITCH_KEY,
    *SITUATION_KEY,
    "inning",
    "inning_topbot",
    "events",
    "bat_score",
    "post_bat_score",
)

_HALF_INNING_PARTITION = "PARTITION BY game_pk, inning, inning_topbot"


def with_pitch_counts(df: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add ``pitches_before``: the pitcher's pitch count over earlier plate appearances in the same game."""
    appearance_key = ["game_pk", "pitcher", "at_bat_number"]
    running_total = (
        "sum(thrown) OVER (PARTITION BY game_pk, pitcher ORDER BY at_bat_number)"
    )
    pitch_counts = aggregate(pitches, appearance_key, thrown="count(*)").selectExpr(
        *appearance_key, f"{running_total} - thrown AS pitches_before"
    )
    return join_lookup(df, pitch_counts, appearance_key, "pitches_before")


def with_fielding_positions(df: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add ``fielding_position``: the batter's first recorded position in the game, or designated hitter if there is none."""
    fielders = pitches.selectExpr(
        *PITCH_KEY, f"posexplode(array({', '.join(POSITIONS)})) AS (position, batter)"
    )
    join_key = ["game_pk", "batter"]
    first_positions = aggregate(
        fielders,
        join_key,
        position="min(struct(at_bat_number, pitch_number, position)).position",
    )
    return join_lookup(
        df,
        first_positions,
        join_key,
        f"coalesce(position + 1, {DESIGNATED_HITTER}) AS fielding_position",
    )


def extract_plays(pitches: DataFrame) -> DataFrame:
    """Return pitches with an outcome in a full inning, with their ``SITUATION_KEY`` and the half-inning's ``runs_to_come``."""
    plays = pitches.filter(
        f"""{all_not_null(["events", "bat_score", "post_bat_score"])} AND {is_in("inning_topbot", INNING_HALVES)}
        AND inning BETWEEN 1 AND {LAST_FULL_INNING} AND outs_when_up BETWEEN 0 AND 2"""
    )
    return plays.selectExpr(
        f"* EXCEPT ({', '.join(SITUATION_KEY)})",
        "int(game_year) AS game_year",
        "int(outs_when_up) AS outs_when_up",
        *(
            f"{is_base_occupied(nan_to_null(runner))} AS {runner}"
            for runner in RUNNER_COLUMNS
        ),
        f"max(post_bat_score) OVER ({_HALF_INNING_PARTITION}) - bat_score AS runs_to_come",
    )


def compute_run_expectancy(plays: DataFrame) -> DataFrame:
    run_aggs = {
        "expected_runs": "avg(runs_to_come)",
        "scoring_share": "avg(int(runs_to_come > 0))",
    }
    return aggregate(plays, SITUATION_KEY, play_count="count(*)", **run_aggs)


def with_run_values(plays: DataFrame) -> DataFrame:
    """Add ``runs_before`` (the play's run expectancy) and ``runs_after`` (runs scored plus the next play's run expectancy)."""
    plays_with_expectancy = plays.join(
        broadcast_if_small(compute_run_expectancy(plays)), list(SITUATION_KEY)
    )
    next_expected_runs = f"lead(expected_runs, 1, 0D) OVER ({_HALF_INNING_PARTITION} ORDER BY at_bat_number, pitch_number)"
    runs_after = f"post_bat_score - bat_score + {next_expected_runs}"
    return plays_with_expectancy.selectExpr(
        "*", "expected_runs AS runs_before", f"{runs_after} AS runs_after"
    )
