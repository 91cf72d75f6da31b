"""Parse ballpark factors from stored leaderboard pages and derive the five park features of a plate appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from platewise.config import ParkCorrection
from platewise.functions.html import extract_assigned_array, extract_first_script_in_div
from platewise.functions.literals import literal
from platewise.functions.parsing import parse_json_strict, whole_number
from platewise.operators.counters import aggregate_counters
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small
from platewise.schemas import PITCH_KEY
from platewise.vocabulary import (
    NEUTRAL_PARK_FACTOR,
    OUTCOME_OF_STAT,
    PARK_STATS,
    UNKNOWN_TEAM,
)

FACTOR_KEY = ["team", "stat", "season"]
PARK_FEATURES = tuple(f"park_{stat.lower()}" for stat in PARK_STATS)

_INDEX_FIELD_BY_STAT = {stat: f"index_{stat.lower()}" for stat in PARK_STATS}
_RECORD_FIELDS = ("name_display_club", "venue_name", *_INDEX_FIELD_BY_STAT.values())


def extract_records(
    pages_df: DataFrame, clubs_df: DataFrame, corrections: Sequence[ParkCorrection] = ()
) -> DataFrame:
    """Return one row per leaderboard record, with its team code. Pages without valid data yield no rows."""
    json_expr = extract_assigned_array(
        extract_first_script_in_div("html", "article-template"), "data"
    )
    schema = f"array<struct<{', '.join(f'{name}: string' for name in _RECORD_FIELDS)}>>"
    records_df = (
        pages_df.selectExpr(
            "cast(season AS int) AS season",
            f"posexplode({parse_json_strict(json_expr, schema)})",
        )
        .selectExpr("season", "pos + 1 AS record_number", "col.*")
        .withColumnRenamed("name_display_club", "club_name")
        .join(broadcast_if_small(clubs_df), "club_name", "left")
        .fillna({"team": UNKNOWN_TEAM})
    )
    for correction in corrections:
        condition = f"season = {correction.season} AND venue_name = {literal(correction.venue_name)}"
        overrides = {"club_name": correction.club_name, "team": correction.team}
        records_df = records_df.withColumns(
            {
                name: expr(f"if({condition}, {literal(value)}, {name})")
                for name, value in overrides.items()
            }
        )
    index_exprs = (
        f"{whole_number(name, 'int')} AS {name}"
        for name in _INDEX_FIELD_BY_STAT.values()
    )
    return records_df.selectExpr(
        "season", "record_number", "club_name", "venue_name", "team", *index_exprs
    )


def find_pages_without_records(pages_df: DataFrame, records_df: DataFrame) -> DataFrame:
    return pages_df.select("season", "fetched_at").join(
        records_df.select("season").distinct(), "season", "left_anti"
    )


def _build_neutral_records(records_df: DataFrame, clubs_df: DataFrame) -> DataFrame:
    """Build a neutral default for each listed team and each season with records, ordered before scraped records."""
    seasons_df = records_df.select("season").distinct()
    listed_teams = clubs_df.agg(collect_set("team")).scalar()
    index_exprs = (
        f"{NEUTRAL_PARK_FACTOR} AS {name}" for name in _INDEX_FIELD_BY_STAT.values()
    )
    return seasons_df.withColumn("teams", listed_teams).selectExpr(
        "season", "explode(teams) AS team", "0 AS record_number", *index_exprs
    )


def build_imputed_factors(records_df: DataFrame, clubs_df: DataFrame) -> DataFrame:
    """Return the last listed factor per team, stat and season with records. Missing teams get a neutral factor."""
    map_entries = ", ".join(
        f"{literal(stat)}, {name}" for stat, name in _INDEX_FIELD_BY_STAT.items()
    )
    latest_df = aggregate(
        records_df.unionByName(
            _build_neutral_records(records_df, clubs_df), allowMissingColumns=True
        ),
        ["season", "team"],
        factors=f"max_by(map({map_entries}), record_number)",
        imputed="max(record_number) = 0",
    )
    return latest_df.selectExpr("*", "explode(factors) AS (stat, factor)").select(
        *FACTOR_KEY, "factor", "imputed"
    )


def check_factor_coverage(
    records_df: DataFrame, factors_df: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Report the team count, records with an unknown club, and expected seasons missing for each team and stat."""
    team_count_df = factors_df.selectExpr(
        "'team_count' AS finding", "count(DISTINCT team) AS amount"
    )
    unmatched_df = records_df.filter(col("team") == UNKNOWN_TEAM)
    unknown_df = unmatched_df.selectExpr(
        "'unknown_club' AS finding", "season", "club_name"
    )
    missing_df = aggregate(
        factors_df, ["team", "stat"], present="collect_set(season)"
    ).selectExpr(
        "'missing_season' AS finding",
        "team",
        "stat",
        f"explode(array_except(cast(array({', '.join(map(str, seasons))}) AS array<int>), present)) AS season",
        "cast(size(present) AS bigint) AS amount",
    )
    findings_df = team_count_df.unionByName(
        unknown_df, allowMissingColumns=True
    ).unionByName(missing_df, allowMissingColumns=True)
    return findings_df.select("finding", *FACTOR_KEY, "club_name", "amount")


def upsert_factors(stored_df: DataFrame, scraped_df: DataFrame) -> DataFrame:
    """Upsert scraped factors into the stored ones. Stored values are never deleted or overwritten by imputed ones."""
    existing_df = stored_df.filter("factor IS NOT NULL").withColumnRenamed(
        "factor", "old_factor"
    )
    updates_df = scraped_df.filter("factor IS NOT NULL")
    factor_expr = "if(imputed, coalesce(old_factor, factor), coalesce(factor, old_factor)) AS factor"
    change_expr = "CASE WHEN old_factor IS NULL THEN 'added' WHEN factor != old_factor THEN 'changed' ELSE 'kept' END"
    merged_df = existing_df.join(updates_df, FACTOR_KEY, "full").selectExpr(
        *FACTOR_KEY, "old_factor", factor_expr
    )
    return merged_df.selectExpr("*", f"{change_expr} AS change_kind")


def compute_observed_factors(appearances_df: DataFrame) -> DataFrame:
    """Compute 100 * home rate / away rate per home team, ``game_year`` and stat.

    Batters from both teams are included, and appearances are deduplicated.
    """
    counter_by_stat = {stat: f"n_{stat.lower()}" for stat in PARK_STATS}
    counters = ["pa", *counter_by_stat.values()]
    matchup_key = ["game_year", "home_team", "away_team"]
    matchups_df = aggregate_counters(
        appearances_df.select(*PITCH_KEY, *matchup_key, "events").distinct(),
        matchup_key,
        counters,
    )
    by_side_df = matchups_df.selectExpr(
        "*", "stack(2, 'home', home_team, 'away', away_team) AS (side, team)"
    )
    total_exprs = {
        f"{side}_{name}": f"sum(if(side = '{side}', {name}, 0))"
        for side in ("home", "away")
        for name in counters
    }
    map_entries = ", ".join(
        f"'{stat}', try_divide(100 * (home_{name} / home_pa), try_divide(away_{name}, away_pa))"
        for stat, name in counter_by_stat.items()
    )
    return (
        aggregate(by_side_df, ["team", "game_year"], **total_exprs)
        .filter("team IS NOT NULL AND home_pa > 0")
        .selectExpr(
            "team",
            "game_year",
            "home_pa",
            "away_pa",
            f"explode(map({map_entries})) AS (stat, observed_factor)",
        )
    )


def build_park_lookup(factors_df: DataFrame) -> DataFrame:
    """Pivot factors into the five park features per ``home_team`` and ``game_year``, dropping incomplete rows."""
    feature_exprs = {
        name: f"max(if(stat = '{stat}', factor, NULL))"
        for name, stat in zip(PARK_FEATURES, PARK_STATS)
    }
    parks_df = aggregate(factors_df, ["team", "season"], **feature_exprs).dropna()
    return broadcast_if_small(
        parks_df.withColumnsRenamed({"team": "home_team", "season": "game_year"})
    )


def with_park_factors(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add the home ballpark's features from a ``build_park_lookup`` result. Unmatched rows get nulls."""
    return df.join(lookup_df, ["home_team", "game_year"], "left")


def aggregate_daily_neutral_hits(
    appearances_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Aggregate appearances and raw and park-neutral hits per batter and day.

    Appearances are counted separately for parks with and without hit factors. Hits count only in parks with them.
    """
    column_by_outcome = {
        OUTCOME_OF_STAT[stat]: f"park_{stat}" for stat in ("1b", "2b", "3b", "hr")
    }
    when_clauses = " ".join(
        f"WHEN '{outcome}' THEN {column}"
        for outcome, column in column_by_outcome.items()
    )
    enriched_df = with_park_factors(appearances_df, lookup_df).selectExpr(
        "*",
        f"(least({', '.join(column_by_outcome.values())}) > 0) IS TRUE AS rated",
        f"if(rated, CASE events {when_clauses} END, NULL) AS factor",
    )
    return aggregate(
        enriched_df,
        ["batter", "game_date"],
        rated_pa="count_if(rated)",
        unrated_pa="count_if(NOT rated)",
        hits="count(factor)",
        neutral_sum=f"sum({NEUTRAL_PARK_FACTOR}D / factor)",
    )
