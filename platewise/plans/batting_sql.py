"""DuckDB reference queries for the batting jobs that have exact results."""

from platewise.plans.shared_sql import WOBA_WEIGHT, stat_count_sql

_DISTINCT_APPEARANCES = "(SELECT DISTINCT * FROM plate_appearances)"

BATTING_LINES = f"""
    SELECT batter, game_year, count(DISTINCT game_pk) AS games, count(*) AS pa,
        count(*) FILTER (events NOT IN ('w', 'hbp', 'sf', 'sh')) AS at_bats,
        count(*) FILTER (events IN ('s', 'd', 't', 'hr')) AS hits,
        {stat_count_sql("hr")} AS home_runs, {stat_count_sql("bb")} AS walks, {stat_count_sql("so")} AS strikeouts,
        hits / nullif(at_bats, 0) AS batting_average,
        sum(coalesce(list_position(['s', 'd', 't', 'hr'], events), 0)) / nullif(at_bats, 0) AS slugging,
        avg({WOBA_WEIGHT}) AS woba
    FROM {_DISTINCT_APPEARANCES} WHERE game_type = 'R' GROUP BY batter, game_year
"""

OUTCOME_RATES_BY_SITUATION = f"""
    WITH used AS (
        SELECT outs_when_up, (coalesce(COLUMNS('^on_'), 0) != 0)::INT, events
        FROM {_DISTINCT_APPEARANCES} WHERE outs_when_up IN (0, 1, 2)
    )
    SELECT DISTINCT outs_when_up, on_1b, on_2b, on_3b, events,
        count(*) OVER (PARTITION BY outs_when_up, on_1b, on_2b, on_3b, events) AS event_count,
        count(*) OVER (PARTITION BY outs_when_up, on_1b, on_2b, on_3b) AS pa,
        event_count / pa AS event_rate,
        event_rate * count(*) OVER () / count(*) OVER (PARTITION BY events) AS lift
    FROM used
"""

OUTCOMES_BY_HANDS = f"""
    SELECT game_year, stand, p_throws, count(*) AS pa,
        {stat_count_sql("hr")} / pa AS rate_hr, {stat_count_sql("bb")} / pa AS rate_bb,
        {stat_count_sql("so")} / pa AS rate_so, avg({WOBA_WEIGHT}) AS woba, 100 * woba / nullif(max(league_woba), 0) AS woba_index
    FROM (
        SELECT *, avg({WOBA_WEIGHT}) OVER (PARTITION BY game_year) AS league_woba
        FROM {_DISTINCT_APPEARANCES} WHERE stand IN ('L', 'R') AND p_throws IN ('L', 'R')
    )
    GROUP BY game_year, stand, p_throws
"""

LONGEST_ON_BASE_STREAKS = """
    WITH days AS (
        SELECT batter, game_date, bool_or(events IN ('s', 'd', 't', 'hr', 'w', 'hbp')) AS on_base
        FROM plate_appearances GROUP BY ALL
    ),
    streaks AS (
        SELECT batter, count(*) AS length, min(game_date) AS streak_start, max(game_date) AS streak_end
        FROM (SELECT *, count(*) FILTER (NOT on_base) OVER (PARTITION BY batter ORDER BY game_date) AS breaks FROM days)
        WHERE on_base GROUP BY batter, breaks
        QUALIFY row_number() OVER (PARTITION BY batter ORDER BY length DESC, streak_start) = 1
    )
    SELECT batter, count(*) AS playing_days, coalesce(length, 0) AS streak_days, streak_start, streak_end
    FROM days LEFT JOIN streaks USING (batter) GROUP BY ALL
"""
