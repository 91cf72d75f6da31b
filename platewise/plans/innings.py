"""In-game features and run values derived from play-by-play data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import checkpoint_reliably
from platewise.functions.outcomes import outcome_code, points_to_weight, woba_points
from platewise.operators import innings
from platewise.operators.cleaning import CLEANING_STATUS
from platewise.operators.grouping import aggregate
from platewise.operators.revisions import newest_versions
from platewise.schemas import PITCH_KEY
from platewise.workspace import Source, Workspace


def _read_latest_pitches(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    return newest_versions(
        Workspace(spark, source).read("pitches").selectExpr(*columns, "fetched_at")
    )


def in_game_features(spark: SparkSession, source: Source) -> DataFrame:
    """Add the pitcher's running pitch count and the batter's fielding position to each appearance.

    Both use all pitches of the game. Positions run from 1 for the pitcher to 9, and 10 is the designated hitter.
    """
    columns = (
        *PITCH_KEY,
        "batter",
        *innings.POSITIONS,
        f"{CLEANING_STATUS} = 'kept' AS ends_turn",
    )
    pitches = checkpoint_reliably(_read_latest_pitches(spark, source, *columns))
    appearances = pitches.filter("ends_turn").select(*PITCH_KEY, "batter", "pitcher")
    return innings.with_fielding_positions(
        innings.with_pitch_counts(appearances, pitches), pitches
    ).selectExpr(
        "game_pk",
        "try_cast(at_bat_number AS int) AS at_bat_number",
        "try_cast(pitch_number AS int) AS pitch_number",
        f"* EXCEPT ({', '.join(PITCH_KEY)})",
    )


def run_expectancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the expected runs in the rest of a half inning for each base-out state, per season.

    ``scoring_share`` is how often any run scores. Only innings 1-8 are used, since they are always played in full.
    """
    return innings.compute_run_expectancy(
        innings.extract_plays(
            _read_latest_pitches(spark, source, *innings.PLAY_COLUMNS)
        )
    )


def outcome_run_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each outcome's run value per season, alongside the fixed wOBA weight used for all seasons.

    A play's run value is the runs scored plus the change in run expectancy.
    """
    plays = checkpoint_reliably(
        innings.extract_plays(
            _read_latest_pitches(spark, source, *innings.PLAY_COLUMNS)
        )
    )
    encoded_plays = innings.with_run_values(plays).selectExpr(
        "* EXCEPT (events)", f"{outcome_code('events')} AS events"
    )
    return aggregate(
        encoded_plays.filter("events IS NOT NULL"),
        ["game_year", "events"],
        play_count="count(*)",
        runs_before="avg(runs_before)",
        runs_after="avg(runs_after)",
        run_value="avg(runs_after) - avg(runs_before)",
        woba_weight=points_to_weight(woba_points("events")),
    )
