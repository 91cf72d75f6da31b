"""DuckDB SQL queries for the results of the head-to-head jobs."""

from platewise.plans.shared_sql import (
    FITTED_PAIRS,
    HEAD_TO_HEAD_STATS,
    PAIR_AGGREGATES,
    POINT_IN_TIME_PAIRS,
    select_without_prefix,
)

_PAIR_STAT_COLUMNS = select_without_prefix("h2h", HEAD_TO_HEAD_STATS)

ALL_TIME_RECORDS = f"SELECT batter, pitcher, concat(batter, pitcher) AS matchup_key, {_PAIR_STAT_COLUMNS} FROM ({FITTED_PAIRS})"

UNFILTERED_RECORDS = f"""
    SELECT batter, pitcher, {_PAIR_STAT_COLUMNS} FROM (SELECT batter, pitcher, {PAIR_AGGREGATES} FROM plate_appearances GROUP BY ALL)
"""

PLANNED_MATCHUP_RECORDS = f"""
    SELECT matchup_id, is_fitted, {_PAIR_STAT_COLUMNS}
    FROM (
        SELECT matchup_id, fitted.batter IS NOT NULL AS is_fitted, coalesce(COLUMNS('^h2h_'), 0)
        FROM planned_matchups LEFT JOIN ({FITTED_PAIRS}) AS fitted USING (batter, pitcher)
    )
"""

POINT_IN_TIME_RECORDS = f"SELECT batter, pitcher, game_date, {_PAIR_STAT_COLUMNS} FROM ({POINT_IN_TIME_PAIRS})"

PAIR_OUTCOME_COUNTS = """
    SELECT batter, pitcher, events, count(*) AS event_count,
        (sum(count(*)) OVER (PARTITION BY batter, pitcher))::BIGINT AS pa, event_count / pa AS event_rate
    FROM plate_appearances
    GROUP BY batter, pitcher, events
    QUALIFY events IN ('s', 'd', 'hr', 'w', 'so')
"""

LEAK_COUNTS = """
    WITH pairs AS (
        SELECT batter, pitcher, count(DISTINCT events) AS outcomes,
            min(game_date) AS first_day, max(game_date) AS last_day,
            bool_or(events IN ('s', 'd', 'hr', 'w', 'so'))
                AND bool_or(events IN ('w', 'hbp', 's', 'd', 't', 'hr')) AS kept
        FROM plate_appearances GROUP BY ALL
    )
    SELECT game_year, count(*) AS row_count, count(*) FILTER (NOT kept) AS zeroed_rows,
        count(*) FILTER (kept AND outcomes = 1) AS revealing_rows,
        count(*) FILTER (game_date < last_day) AS future_rows,
        count(*) FILTER (game_date = first_day) AS first_day_rows
    FROM plate_appearances JOIN pairs USING (batter, pitcher)
    GROUP BY ALL
"""
