"""DuckDB reference queries for the rolling statistics jobs."""

from platewise.plans.shared_sql import (
    APPEARANCE_KEY,
    LONG_TERM_STATS,
    SHORT_TERM_STATS,
    SPEED,
    WOBA_WEIGHT,
    stat_count_sql,
    select_without_prefix,
    with_rolling_block,
)


def _build_block_query(role: str, days: int, stats: list[str]) -> str:
    subquery = with_rolling_block("FROM plate_appearances", role, days, stats)
    return f"SELECT {APPEARANCE_KEY}, {role}, game_date, {select_without_prefix(f'{role}_{days}', stats)} FROM ({subquery})"


BATTER_LONG_TERM_BLOCK = _build_block_query("batter", 365, LONG_TERM_STATS)
PITCHER_LONG_TERM_BLOCK = _build_block_query("pitcher", 365, LONG_TERM_STATS)
BATTER_SHORT_TERM_BLOCK = _build_block_query("batter", 30, SHORT_TERM_STATS)
PITCHER_SHORT_TERM_BLOCK = _build_block_query("pitcher", 30, SHORT_TERM_STATS)

DAILY_TOTALS = f"""
    SELECT player_type, player, game_date, count(*) AS pa,
        {", ".join(f"{stat_count_sql(stat)} AS n_{stat}" for stat in LONG_TERM_STATS[1:12])},
        sum({WOBA_WEIGHT})::DOUBLE AS points,
        count({SPEED}) AS ev_count, coalesce(sum({SPEED}), 0) AS ev_sum, max({SPEED}) AS ev_max,
        count(*) FILTER (hand = 'L') AS pa_l, count(*) FILTER (hand = 'R') AS pa_r,
        coalesce(sum({WOBA_WEIGHT}) FILTER (hand = 'L'), 0)::DOUBLE AS points_l,
        coalesce(sum({WOBA_WEIGHT}) FILTER (hand = 'R'), 0)::DOUBLE AS points_r
    FROM (
        SELECT *, 'batter' AS player_type, batter AS player, p_throws AS hand FROM plate_appearances
        UNION ALL SELECT *, 'pitcher', pitcher, stand FROM plate_appearances
    )
    GROUP BY ALL
"""

_PITCHER_DATE_SPINE = """
    SELECT pitcher, DATE '2008-02-27' + unnest(range(5553))::INT AS game_date
    FROM (SELECT DISTINCT pitcher FROM plate_appearances)
"""

DENSE_PITCHER_DAYS = f"""
    SELECT pitcher, game_date, count(events) AS pa, {stat_count_sql("so")} AS n_so, sum({WOBA_WEIGHT})::DOUBLE AS points
    FROM ({_PITCHER_DATE_SPINE}) LEFT JOIN plate_appearances USING (pitcher, game_date)
    GROUP BY ALL
"""

PACKED_PITCHER_SERIES = f"""
    WITH days AS (
        SELECT pitcher, game_date, count(events) AS n, sum({WOBA_WEIGHT}) AS w,
            count(*) FILTER (stand = 'L') AS n_l, coalesce(sum({WOBA_WEIGHT}) FILTER (stand = 'L'), 0) AS w_l,
            count(*) FILTER (stand = 'R') AS n_r, coalesce(sum({WOBA_WEIGHT}) FILTER (stand = 'R'), 0) AS w_r
        FROM ({_PITCHER_DATE_SPINE}) LEFT JOIN plate_appearances USING (pitcher, game_date)
        GROUP BY ALL
    ),
    years AS (
        SELECT pitcher, game_date, (sum(COLUMNS('^[nw]')) OVER year_before)::DOUBLE FROM days
        WINDOW year_before AS (PARTITION BY pitcher ORDER BY game_date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)
    )
    SELECT pitcher, list(n ORDER BY game_date) AS pa, list(w / (n + 1e-7) ORDER BY game_date) AS woba,
        list(n_l ORDER BY game_date) AS ppa, list(w_l / (n_l + 1e-7) ORDER BY game_date) AS pwoba,
        list(n_r ORDER BY game_date) AS rppa, list(w_r / (n_r + 1e-7) ORDER BY game_date) AS rpwoba
    FROM years WHERE game_date >= DATE '2009-02-26' GROUP BY pitcher
"""

_PLANNED_WITH_BATTER = with_rolling_block(
    "FROM planned_matchups", "batter", 365, ["pa", "woba", "mev", "pwoba", "ppa"]
)

PLANNED_MATCHUP_FORM = f"""
    SELECT matchup_id, (game_date - DATE '2009-02-26')::INT AS day_index, batter_365_pa AS batter_pa,
        batter_365_woba AS batter_woba, batter_365_mev AS batter_mev, batter_365_pwoba AS batter_pwoba,
        batter_365_ppa AS batter_ppa, pitcher_30_pa AS pitcher_pa, pitcher_30_woba AS pitcher_woba
    FROM ({with_rolling_block(_PLANNED_WITH_BATTER, "pitcher", 30, ["pa", "woba"])})
"""

MEAN_OF_LAST_THREE_SPEEDS = f"""
    SELECT pitcher, ball_number, game_date,
        avg(launch_speed) OVER (PARTITION BY pitcher ORDER BY ball_number ROWS 2 PRECEDING) AS mean_speed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pitcher ORDER BY game_date, {APPEARANCE_KEY}) AS ball_number
        FROM plate_appearances WHERE NOT isnan(launch_speed)
    )
    QUALIFY ball_number >= 3
"""
