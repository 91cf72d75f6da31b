"""DuckDB SQL queries for the in-game features and run values."""

from platewise.plans.shared_sql import (
    APPEARANCE_KEY,
    EVENT_TO_CODE,
    LATEST_PITCHES,
    WOBA_WEIGHT,
    build_appearances_query,
)

PITCH_COUNTS_AND_POSITIONS = f"""
    WITH thrown AS MATERIALIZED (
        SELECT {APPEARANCE_KEY}, pitcher,
            [pitcher, fielder_2, fielder_3, fielder_4, fielder_5, fielder_6, fielder_7, fielder_8, fielder_9] AS named
        FROM ({LATEST_PITCHES})
    )
    SELECT turn.game_pk, turn.at_bat_number, turn.pitch_number, batter, turn.pitcher,
        count(*) FILTER (thrown.pitcher = turn.pitcher AND thrown.at_bat_number < turn.at_bat_number) AS pitches_before,
        coalesce(any_value(list_position(named, batter) ORDER BY thrown.at_bat_number, thrown.pitch_number), 10)::INT
            AS fielding_position
    FROM ({build_appearances_query(LATEST_PITCHES)}) AS turn JOIN thrown ON thrown.game_pk = turn.game_pk
    GROUP BY ALL
"""

_SITUATION_KEY = "game_year, outs_when_up, on_1b, on_2b, on_3b"
_PLAYS = f"""
    SELECT {APPEARANCE_KEY}, inning, inning_topbot, events, post_bat_score - bat_score AS scored,
        game_year::INT AS game_year, outs_when_up::INT AS outs_when_up,
        (CASE WHEN isnan(COLUMNS('^on_.b')) THEN 0 WHEN COLUMNS('^on_.b') != 0 THEN 1 ELSE 0 END),
        max(post_bat_score) OVER (PARTITION BY game_pk, inning, inning_topbot) - bat_score AS to_come
    FROM ({LATEST_PITCHES})
    WHERE events IS NOT NULL AND scored IS NOT NULL AND inning BETWEEN 1 AND 8
        AND inning_topbot IN ('Top', 'Bot') AND outs_when_up IN (0, 1, 2)
"""

RUN_EXPECTANCY = f"""
    SELECT {_SITUATION_KEY}, count(*) AS play_count, avg(to_come) AS expected_runs,
        avg((to_come >= 1)::INT) AS scoring_share
    FROM ({_PLAYS}) GROUP BY ALL
"""

RUN_VALUES = f"""
    WITH expected AS (SELECT *, avg(to_come) OVER (PARTITION BY {_SITUATION_KEY}) AS expectancy FROM ({_PLAYS})),
    yields AS (
        SELECT game_year, {EVENT_TO_CODE} AS events, expectancy,
            scored + coalesce(lead(expectancy) OVER half, 0) AS yielded
        FROM expected WINDOW half AS (PARTITION BY game_pk, inning, inning_topbot ORDER BY at_bat_number, pitch_number)
    )
    SELECT game_year, events, count(*) AS play_count, avg(expectancy) AS runs_before, avg(yielded) AS runs_after,
        runs_after - runs_before AS run_value, ({WOBA_WEIGHT})::DOUBLE AS woba_weight
    FROM yields WHERE events IS NOT NULL GROUP BY game_year, events
"""
