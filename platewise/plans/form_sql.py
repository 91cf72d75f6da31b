"""DuckDB SQL queries for the rolling player performance reports."""

from platewise.plans.shared_sql import (
    AFTER_WARM_UP,
    IN_TRAINING_RANGE,
    WOBA_WEIGHT,
    stat_count_sql,
)

_WEIGHT_SUM_THOUSANDTHS = f"(1000 * sum({WOBA_WEIGHT}))::BIGINT"


def _build_playing_day_query(role: str, days: int, aggregates: str) -> str:
    return f"""
        SELECT today.{role}, today.game_date, {aggregates}
        FROM (SELECT DISTINCT {role}, game_date FROM plate_appearances WHERE {AFTER_WARM_UP}) AS today
        LEFT JOIN (FROM plate_appearances WHERE game_date {IN_TRAINING_RANGE}) AS earlier
            ON earlier.{role} = today.{role}
            AND earlier.game_date BETWEEN today.game_date - {days} AND today.game_date - 1
        GROUP BY today.{role}, today.game_date
    """


def _build_totals_query(role: str, days: int) -> str:
    return _build_playing_day_query(
        role, days, f"count(events) AS n, {_WEIGHT_SUM_THOUSANDTHS} AS w"
    )


GUARDED_SINGLES_RATE = _build_playing_day_query(
    "batter",
    365,
    f"count(events) AS pa, {stat_count_sql('1b')} AS singles, if(pa < 10, 0.1, singles / (pa + 1)) AS guarded_rate",
)

PLATOON_SPLITS = _build_playing_day_query(
    "batter",
    365,
    f"""
    count(*) FILTER (p_throws = 'L') AS pa_l, count(*) FILTER (p_throws = 'R') AS pa_r,
    count(events) FILTER (coalesce(p_throws, '') NOT IN ('L', 'R')) AS pa_other,
    coalesce(sum({WOBA_WEIGHT}) FILTER (p_throws = 'L'), 0)::DOUBLE / (pa_l + 1e-7) AS woba_l,
    coalesce(sum({WOBA_WEIGHT}) FILTER (p_throws = 'R'), 0)::DOUBLE / (pa_r + 1e-7) AS woba_r
    """,
)

BATTER_FORM = f"""
    SELECT batter, game_date, recent.n AS pa_30, usual.n AS pa_365,
        recent.w / 1000 / recent.n AS woba_30, usual.w / 1000 / usual.n AS woba_365,
        CASE
            WHEN recent.w * usual.n >= (usual.w + 50 * usual.n) * recent.n THEN 'hot'
            WHEN recent.w * usual.n <= (usual.w - 50 * usual.n) * recent.n THEN 'cold'
            ELSE 'level'
        END AS form
    FROM ({_build_totals_query("batter", 30)}) AS recent JOIN ({_build_totals_query("batter", 365)}) AS usual USING (batter, game_date)
    WHERE recent.n >= 10
"""

OPENING_DAY_LEADERS = f"""
    SELECT season::INT AS season, player_type,
        row_number() OVER (PARTITION BY season, player_type ORDER BY direction * w / pa, pa DESC, player)::INT AS place,
        player, pa, w / 1000 / pa AS woba
    FROM (
        SELECT season, player_type, direction, player, count(*) AS pa, {_WEIGHT_SUM_THOUSANDTHS} AS w
        FROM (
            SELECT *, 'batter' AS player_type, batter AS player, -1 AS direction FROM plate_appearances
            UNION ALL SELECT *, 'pitcher', pitcher, 1 FROM plate_appearances
        )
        JOIN season_openers ON game_date BETWEEN opening_day - 365 AND opening_day - 1
        GROUP BY ALL HAVING pa >= 10
    )
    QUALIFY place <= 10
"""

WOBA_BY_BANDS = f"""
    SELECT (b.w // (50 * b.n))::INT AS batter_band, (p.w // (50 * p.n))::INT AS pitcher_band,
        count(*) AS row_count, avg({WOBA_WEIGHT}) AS actual_woba
    FROM plate_appearances
    JOIN ({_build_totals_query("batter", 365)}) AS b USING (batter, game_date)
    JOIN ({_build_totals_query("pitcher", 365)}) AS p USING (pitcher, game_date)
    WHERE b.n >= 10 AND p.n >= 10
    GROUP BY ALL
"""

COLD_STARTS = " UNION ALL ".join(f"""
    SELECT game_year, '{role}' AS player_type, {days} AS window_days, count(*) AS row_count,
        count(*) FILTER (n = 0) AS empty_rows, count(*) FILTER (n BETWEEN 1 AND 9) AS thin_rows, avg(n) AS mean_pa
    FROM plate_appearances JOIN ({_build_totals_query(role, days)}) USING ({role}, game_date)
    GROUP BY game_year
    """ for role in ("batter", "pitcher") for days in (30, 365))
