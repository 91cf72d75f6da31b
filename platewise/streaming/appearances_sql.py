"""DuckDB batch queries that compute the final state of each plate appearance stream."""

from platewise.plans.shared_sql import (
    HEAD_TO_HEAD_STATS,
    PAIR_QUALIFIES,
    PAIR_AGGREGATES,
    SPEED,
    WOBA_WEIGHT,
    stat_count_sql,
    select_without_prefix,
)

DAILY_BATTER_TOTALS = f"""
    SELECT batter, game_date, count(*) AS pa, count(*) FILTER (events IN ('s', 'd', 't', 'hr')) AS hits,
        {stat_count_sql("so")} AS n_so, sum({WOBA_WEIGHT})::DOUBLE AS points, count({SPEED}) AS ev_count, max({SPEED}) AS ev_max
    FROM plate_appearances GROUP BY ALL
"""

HEAD_TO_HEAD_RECORDS = f"""
    SELECT batter, pitcher, {select_without_prefix("h2h", HEAD_TO_HEAD_STATS)}, last_date, {PAIR_QUALIFIES} AS is_fitted
    FROM (SELECT batter, pitcher, {PAIR_AGGREGATES}, max(game_date) AS last_date FROM plate_appearances GROUP BY ALL)
"""

LATEST_PITCHER_FORM = f"""
    SELECT pitcher, as_of, count(*) AS pa, {stat_count_sql("hr")} / (pa + 1e-7) AS rate_hr,
        {stat_count_sql("bb")} / (pa + 1e-7) AS rate_bb, {stat_count_sql("so")} / (pa + 1e-7) AS rate_so,
        sum({WOBA_WEIGHT})::DOUBLE / (pa + 1e-7) AS woba, greatest(max({SPEED}), 0) AS mev
    FROM (SELECT *, max(game_date) OVER (PARTITION BY pitcher) + 1 AS as_of FROM plate_appearances)
    WHERE game_date >= as_of - 30
    GROUP BY pitcher, as_of
"""
