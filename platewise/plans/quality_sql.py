"""DuckDB reference queries for the data quality checks."""

from platewise.plans.shared_sql import (
    APPEARANCE_KEY,
    EVENT_TO_CODE,
    LABEL,
    PARSED_GAME_DATE,
    SPEED,
)

PITCH_FILE_COUNTS = f"""
    WITH expected AS (SELECT DISTINCT unnest(range(2008, 2024))::INT AS season, team FROM club_names),
    found AS (
        SELECT season, team, count(*) AS n_rows, count(DISTINCT ({APPEARANCE_KEY}, fetched_at)) AS n_versions,
            count(DISTINCT ({APPEARANCE_KEY})) AS n_pitches, count(DISTINCT game_pk) AS n_games
        FROM pitches GROUP BY ALL
    )
    SELECT season, team,
        CASE WHEN found.team IS NULL THEN 'missing'
            WHEN expected.team IS NULL THEN 'unexpected' ELSE 'present' END AS status,
        coalesce(n_rows, 0) AS row_count, coalesce(n_versions, 0) AS version_count,
        coalesce(n_pitches, 0) AS pitch_count, coalesce(n_games, 0) AS game_count
    FROM expected FULL JOIN found USING (season, team)
"""

EVENT_CLEANING_COUNTS = f"""
    SELECT season, raw_event, fate, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY season) AS season_share
    FROM (
        SELECT season, coalesce(events, '') AS raw_event,
            CASE
                WHEN events IS NULL THEN 'no_outcome'
                WHEN {EVENT_TO_CODE} IS NULL THEN 'unlisted'
                WHEN {PARSED_GAME_DATE} IS NULL THEN 'bad_date'
                ELSE 'kept'
            END AS fate
        FROM pitches
    )
    GROUP BY season, raw_event, fate
"""

TEAM_CODES_BY_SEASON = """
    SELECT season, team_code,
        count(DISTINCT game_pk) FILTER (at_home) AS home_games,
        count(DISTINCT game_pk) FILTER (NOT at_home) AS away_games,
        team_code IN (SELECT team FROM club_names) AS is_known,
        min(season) OVER (PARTITION BY team_code) AS first_season,
        max(season) OVER (PARTITION BY team_code) AS last_season
    FROM (
        SELECT season, game_pk, home_team AS team_code, true AS at_home FROM pitches
        UNION ALL SELECT season, game_pk, away_team, false FROM pitches
    )
    WHERE team_code IS NOT NULL
    GROUP BY season, team_code
"""

APPEARANCE_FAULTS = f"""
    SELECT * FROM (
        SELECT {APPEARANCE_KEY}, unnest([
            if(copies > 1, 'repeated', NULL),
            if({LABEL} IS NULL, 'outcome', NULL),
            if(stand IN ('L', 'R') AND p_throws IN ('L', 'R'), NULL, 'hand'),
            if(inning_topbot IN ('Top', 'Bot'), NULL, 'half'),
            if(outs_when_up IN (0, 1, 2), NULL, 'outs'),
            if(home_team IN (SELECT team FROM club_names), NULL, 'team'),
            if(inning IS NULL OR bat_score IS NULL OR fld_score IS NULL, 'state', NULL),
            if(year(game_date) IN (SELECT season FROM season_openers), NULL, 'season'),
            if({SPEED} <= 0 OR {SPEED} > 130, 'speed', NULL)
        ]) AS fault, copies
        FROM (SELECT *, count(*) AS copies FROM plate_appearances GROUP BY ALL)
    ) WHERE fault IS NOT NULL
"""
