"""Reports on rolling player performance and the underlying sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.numbers import exact_product, fraction_sort_keys
from platewise.functions.outcomes import POINTS_PER_UNIT
from platewise.operators.counters import (
    EPSILON,
    combine,
    report_columns,
    statistic_expr,
    aggregate_counters,
)
from platewise.operators.features import LONG_WINDOW, SHORT_WINDOW, after_warm_up
from platewise.operators.grouping import aggregate
from platewise.operators.head_to_head import PAIR_DAY_KEY
from platewise.operators.joins import broadcast_if_small, join_lookup
from platewise.operators.rolling import guarded_rate, with_trailing_totals
from platewise.vocabulary import ROLES
from platewise.workspace import Source, Workspace

# Minimum number of appearances for a window's rates to be meaningful.
MIN_SAMPLE = 10

_WINDOW_NAMES = {SHORT_WINDOW: "short", LONG_WINDOW: "long"}


def _build_playing_day_totals(
    workspace: Workspace, role: str, counters: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Return daily counters, ``<counter>_short`` and ``<counter>_long`` per player and playing day after the warm-up.

    Totals that a report does not use are pruned from its query plan.
    """
    training_range = workspace.config.training_range
    daily_counts = aggregate_counters(
        workspace.appearances, [role, "game_date", *extra_keys], counters, role
    )
    totals = with_trailing_totals(
        daily_counts, [role], dict.fromkeys(_WINDOW_NAMES, counters), training_range
    )
    renames = {
        f"{counter}_{days}": f"{counter}_{name}"
        for days, name in _WINDOW_NAMES.items()
        for counter in counters
    }
    return after_warm_up(totals, training_range).withColumnsRenamed(renames)


def rolling_rate_min_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each batter's long-term singles rate per playing day, falling back to a fixed rate for small samples.

    Without the fallback, a newcomer who went one for one would look like the best hitter in the league.
    """
    totals = _build_playing_day_totals(
        Workspace(spark, source), "batter", ["pa", "n_1b"]
    )
    rate_expr = guarded_rate("n_1b_long", "pa_long", MIN_SAMPLE)
    return totals.selectExpr(
        "batter",
        "game_date",
        "pa_long AS pa",
        "n_1b_long AS singles",
        f"{rate_expr} AS guarded_rate",
    )


def rolling_platoon_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each batter's long-term splits against left- and right-handed pitchers per playing day.

    The features cover only the hand being faced; lineup selection needs both. ``pa_other`` counts unknown handedness.
    """
    counters = ["pa", "pa_l", "pa_r", "points_l", "points_r"]
    return _build_playing_day_totals(
        Workspace(spark, source), "batter", counters
    ).selectExpr(
        "batter",
        "game_date",
        "pa_l_long AS pa_l",
        "pa_r_long AS pa_r",
        "pa_long - pa_l_long - pa_r_long AS pa_other",
        *report_columns(["woba_l", "woba_r"], "_long", EPSILON),
    )


def hot_and_cold_batters(
    spark: SparkSession, source: Source, margin: float = 0.05
) -> DataFrame:
    """Label a batter hot or cold when short-term wOBA differs from long-term wOBA by at least ``margin``.

    Returns one row per batter and playing day with at least ``MIN_SAMPLE`` appearances in the short window.
    """
    totals = _build_playing_day_totals(
        Workspace(spark, source), "batter", ["pa", "points"]
    )
    # Cross-multiply to avoid floating-point error when the difference is exactly the margin.
    scaled_diff = f"{exact_product('points_short', 'pa_long')} - {exact_product('points_long', 'pa_short')}"
    threshold = exact_product(
        f"{round(margin * POINTS_PER_UNIT)} * pa_short", "pa_long"
    )
    return totals.filter(f"pa_short >= {MIN_SAMPLE}").selectExpr(
        "batter",
        "game_date",
        f"pa_short AS pa_{SHORT_WINDOW}",
        f"pa_long AS pa_{LONG_WINDOW}",
        f"{statistic_expr('woba', '_short')} AS woba_{SHORT_WINDOW}",
        f"{statistic_expr('woba', '_long')} AS woba_{LONG_WINDOW}",
        f"CASE WHEN {scaled_diff} >= {threshold} THEN 'hot' WHEN {scaled_diff} <= -{threshold} THEN 'cold' ELSE 'level' END AS form",
    )


def rolling_woba_leaders(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the top batters and pitchers on each opening day by trailing-year wOBA. Lower is better for pitchers.

    A player needs ``MIN_SAMPLE`` appearances. Ties are broken by larger sample, then by lower id.
    """
    workspace = Workspace(spark, source)
    lookback_dates_expr = (
        f"explode(sequence(opening_day - {LONG_WINDOW}, opening_day - 1)) AS game_date"
    )
    calendar = broadcast_if_small(
        workspace.read("season_openers").selectExpr(
            "int(season) AS season", lookback_dates_expr
        )
    )
    unpivot_expr = (
        "stack(2, 'batter', batter, 'pitcher', pitcher) AS (player_type, player)"
    )
    player_events = workspace.appearances.join(calendar, "game_date").selectExpr(
        "season", "events", unpivot_expr
    )
    players = aggregate_counters(
        player_events, ["season", "player_type", "player"], ["pa", "points"]
    ).filter(f"pa >= {MIN_SAMPLE}")
    sort_keys = ", ".join(
        f"if(player_type = 'batter', -1, 1) * ({key})"
        for key in fraction_sort_keys("points", "pa")
    )
    rank_expr = f"row_number() OVER (PARTITION BY season, player_type ORDER BY {sort_keys}, pa DESC, player) AS place"
    ranked = players.selectExpr(
        "season", "player_type", rank_expr, "player", *report_columns(["pa", "woba"])
    )
    return ranked.filter(f"place <= {top_n}")


def rolling_woba_vs_outcome(
    spark: SparkSession, source: Source, bands: int = 20
) -> DataFrame:
    """Compute observed wOBA, bucketed by the batter's and the pitcher's long-term wOBA.

    If form is predictive, ``actual_woba`` rises with both bands. Both players need ``MIN_SAMPLE`` appearances.
    """
    workspace = Workspace(spark, source)
    matchups = aggregate_counters(workspace.appearances, PAIR_DAY_KEY, ["pa", "points"])
    band_expr = f"cast({bands} * points_long DIV ({POINTS_PER_UNIT} * pa_long) AS int)"
    for role in ROLES:
        totals = _build_playing_day_totals(workspace, role, ["pa", "points"]).filter(
            f"pa_long >= {MIN_SAMPLE}"
        )
        band_lookup = totals.selectExpr(
            role, "game_date", f"{band_expr} AS {role}_band"
        )
        matchups = join_lookup(
            matchups, band_lookup, [role, "game_date"], f"{role}_band"
        )
    band_totals = combine(
        matchups.drop(*PAIR_DAY_KEY).dropna(), ["batter_band", "pitcher_band"]
    )
    return band_totals.selectExpr(
        "batter_band",
        "pitcher_band",
        "pa AS row_count",
        f"{statistic_expr('woba')} AS actual_woba",
    )


def audit_cold_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the training rows whose rolling features have little or no history, per season, role and window.

    A model cannot tell a rate of 0 from an unknown player, so high counts indicate that a longer window is needed.
    """
    workspace = Workspace(spark, source)
    unpivot_expr = f"stack(2, {SHORT_WINDOW}, pa_short, {LONG_WINDOW}, pa_long) AS (window_days, history)"
    batters, pitchers = (
        _build_playing_day_totals(workspace, role, ["pa"], "game_year").selectExpr(
            "game_year", f"'{role}' AS player_type", "pa", unpivot_expr
        )
        for role in ROLES
    )
    return aggregate(
        batters.unionByName(pitchers),
        ["game_year", "player_type", "window_days"],
        row_count="sum(pa)",
        empty_rows="sum(if(history = 0, pa, 0))",
        thin_rows=f"sum(if(history > 0 AND history < {MIN_SAMPLE}, pa, 0))",
        mean_pa="sum(double(pa) * history) / sum(pa)",
    )
