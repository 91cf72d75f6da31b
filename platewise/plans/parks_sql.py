"""DuckDB reference queries for the jobs that read park factor files."""

from platewise.plans.shared_sql import (
    AFTER_WARM_UP,
    APPEARANCE_KEY,
    COMPLETE_PARKS,
    CURRENT_FACTORS,
    FLATTENED_FACTORS,
    IN_TRAINING_RANGE,
)

FACTORS_OF_ALL_EDITIONS = f"""
    SELECT *, edition = (SELECT max(edition) FROM park_factor_files) AS is_current FROM ({FLATTENED_FACTORS})
"""

APPEARANCES_WITH_PARK_FACTORS = f"""
    SELECT {APPEARANCE_KEY}, parks.*
    FROM plate_appearances JOIN ({COMPLETE_PARKS}) AS parks USING (home_team, game_year)
"""

OBSERVED_AND_PUBLISHED_FACTORS = f"""
    WITH flagged AS (
        SELECT *, unnest(['1B', '2B', '3B', 'HR', 'BB']) AS stat, events = unnest(['s', 'd', 't', 'hr', 'w']) AS hit
        FROM (SELECT DISTINCT * FROM plate_appearances)
    ),
    home AS (SELECT home_team AS team, game_year, stat, count(*) AS n, avg(hit::INT) AS rate FROM flagged GROUP BY ALL),
    away AS (SELECT away_team AS team, game_year, stat, count(*) AS n, avg(hit::INT) AS rate FROM flagged GROUP BY ALL)
    SELECT team, game_year, stat, home.n AS home_pa, coalesce(away.n, 0) AS away_pa,
        100 * home.rate / nullif(away.rate, 0) AS observed_factor, factor AS published_factor
    FROM home
    LEFT JOIN away USING (team, game_year, stat)
    LEFT JOIN (SELECT *, season AS game_year FROM ({CURRENT_FACTORS})) USING (team, game_year, stat)
    WHERE team IS NOT NULL
"""

NEUTRAL_HITS = f"""
    WITH history AS (
        SELECT batter, game_date, coalesce(park_1b > 0 AND park_2b > 0 AND park_3b > 0 AND park_hr > 0, false) AS rated,
            [park_1b, park_2b, park_3b, park_hr][list_position(['s', 'd', 't', 'hr'], events)] AS factor
        FROM plate_appearances LEFT JOIN ({COMPLETE_PARKS}) USING (home_team, game_year)
        WHERE game_date {IN_TRAINING_RANGE}
    )
    SELECT today.batter, today.game_date,
        count(*) FILTER (rated) AS rated_pa, count(*) FILTER (NOT rated) AS unrated_pa,
        count(factor) FILTER (rated) AS hits, coalesce(sum(100 / factor) FILTER (rated), 0) AS neutral_hits,
        neutral_hits / (rated_pa + 1e-7) AS neutral_rate
    FROM (SELECT DISTINCT batter, game_date FROM plate_appearances WHERE {AFTER_WARM_UP}) AS today
    LEFT JOIN history
        ON history.batter = today.batter AND history.game_date BETWEEN today.game_date - 365 AND today.game_date - 1
    GROUP BY today.batter, today.game_date
"""
