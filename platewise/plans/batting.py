"""Descriptive statistics for players and game situations, used to guide feature design."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.game_state import HANDS, is_base_occupied
from platewise.functions.literals import is_in
from platewise.models.clustering import with_clusters
from platewise.operators.cleaning import RUNNER_COLUMNS
from platewise.operators.counters import (
    combine,
    get_required_counters,
    report_columns,
    aggregate_counters,
)
from platewise.operators.grouping import aggregate
from platewise.operators.per_player import (
    ON_BASE_STREAK,
    PlayerStatistic,
    apply_per_player,
)
from platewise.operators.ratings import adjusted_woba
from platewise.schemas import PITCH_KEY
from platewise.workspace import Source, Workspace


def _deduplicate_appearances(appearances_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plate appearances on the pitch key and ``columns``, projecting first so only those are shuffled."""
    return appearances_df.selectExpr(*PITCH_KEY, *columns).distinct()


def season_batting_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute regular-season batting lines, for reconciling the data with published totals.

    Returns one row per batter and season. Duplicate plate appearances count once. Walks, hit-by-pitches and
    sacrifices do not count as at-bats.
    """
    regular_season_df = Workspace(spark, source).appearances.filter("game_type = 'R'")
    counters = get_required_counters(
        ["1b", "2b", "3b", "hr", "bb", "so", "hbp", "sf", "sh", "woba"]
    )
    game_totals_df = aggregate_counters(
        _deduplicate_appearances(regular_season_df, "batter", "game_year", "events"),
        ["batter", "game_year", "game_pk"],
        counters,
    )
    season_totals_df = combine(
        game_totals_df.drop("game_pk").selectExpr("*", "1 AS games"),
        ["batter", "game_year"],
    )
    return season_totals_df.selectExpr(
        "batter",
        "game_year",
        "games",
        "pa",
        "pa - n_bb - n_hbp - n_sf - n_sh AS at_bats",
        "n_1b + n_2b + n_3b + n_hr AS hits",
        "n_hr AS home_runs",
        "n_bb AS walks",
        "n_so AS strikeouts",
        "try_divide(hits, at_bats) AS batting_average",
        "try_divide(n_1b + 2 * n_2b + 3 * n_3b + 4 * n_hr, at_bats) AS slugging",
        *report_columns(["woba"]),
    )


def situational_outcome_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each outcome's rate per base-out state, and its lift over the overall rate.

    Duplicate plate appearances count once, and rows with an invalid number of outs are excluded.
    """
    state_columns = ["outs_when_up", *RUNNER_COLUMNS]
    valid_df = Workspace(spark, source).appearances.filter(
        "outs_when_up BETWEEN 0 AND 2"
    )
    deduplicated_df = _deduplicate_appearances(
        valid_df,
        "outs_when_up",
        *(f"{is_base_occupied(base)} AS {base}" for base in RUNNER_COLUMNS),
        "events",
    )
    return aggregate(
        deduplicated_df, [*state_columns, "events"], event_count="count(*)"
    ).selectExpr(
        "*",
        f"sum(event_count) OVER (PARTITION BY {', '.join(state_columns)}) AS pa",
        "event_count / pa AS event_rate",
        "event_rate / (sum(event_count) OVER (PARTITION BY events) / sum(event_count) OVER ()) AS lift",
    )


def platoon_advantage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute outcome rates by batter and pitcher handedness, with wOBA indexed to a season average of 100.

    Only rows where both ``stand`` and ``p_throws`` are L or R are used. Duplicate plate appearances count once.
    """
    stats = ["pa", "hr", "bb", "so", "woba"]
    valid_df = Workspace(spark, source).appearances.filter(
        f"{is_in('stand', HANDS)} AND {is_in('p_throws', HANDS)}"
    )
    group_keys = ["game_year", "stand", "p_throws"]
    season_window = "OVER (PARTITION BY game_year)"
    woba_index_sql = f"try_divide(100 * points / pa, sum(points) {season_window} / sum(pa) {season_window}) AS woba_index"
    platoon_totals_df = aggregate_counters(
        _deduplicate_appearances(valid_df, *group_keys, "events"),
        group_keys,
        get_required_counters(stats),
    )
    return platoon_totals_df.selectExpr(
        *group_keys, *report_columns(stats), woba_index_sql
    )


def player_custom_stat(
    spark: SparkSession,
    source: Source,
    statistic: PlayerStatistic = ON_BASE_STREAK,
    role: str = "batter",
) -> DataFrame:
    """Apply a user-defined statistic to each player's history. Defaults to the longest on-base streak.

    The streak counts consecutive playing days on which the player reached base. Days off do not break it, and ties
    go to the earliest streak.
    """
    return apply_per_player(Workspace(spark, source).appearances, role, statistic)


def opponent_adjusted_woba(spark: SparkSession, source: Source) -> DataFrame:
    """Rate batters and pitchers per season by wOBA, adjusted for opponent strength.

    ``adjusted_woba`` is the player's expected wOBA against average opponents, regressed towards the league mean.
    Smaller samples are regressed more.
    """
    return adjusted_woba(Workspace(spark, source).appearances)


def hitter_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 4, min_pa: int = 10
) -> DataFrame:
    """Cluster batter seasons by outcome rates into hitter types, such as power and contact hitters.

    Returns one row per batter and season with at least ``min_pa`` plate appearances. Clustering is deterministic.
    """
    workspace = Workspace(spark, source)
    group_keys = ["batter", "game_year"]
    stats = ["1b", "hr", "bb", "so"]
    season_totals_df = aggregate_counters(
        workspace.appearances, group_keys, get_required_counters(stats)
    ).filter(f"pa >= {min_pa}")
    rates_df = season_totals_df.selectExpr(*group_keys, "pa", *report_columns(stats))
    return with_clusters(
        rates_df,
        group_keys,
        [f"rate_{stat}" for stat in stats],
        num_clusters,
        workspace.config.seed,
    )
