"""DuckDB reference queries for the exploration jobs."""

from platewise.plans.shared_sql import APPEARANCE_KEY, SPEED

BUSIEST_BATTER_HISTORY = f"""
    SELECT row_number() OVER (ORDER BY game_date, {APPEARANCE_KEY}) AS turn_number, batter, game_date, events
    FROM plate_appearances
    WHERE batter = (SELECT batter FROM plate_appearances GROUP BY batter ORDER BY count(*) DESC, batter LIMIT 1)
"""

NULL_THIRD_BASE_ROWS = "SELECT * FROM plate_appearances WHERE on_3b IS NULL"

OLDEST_AND_NEWEST_ROWS = f"""
    SELECT 'oldest' AS table_end, row_number() OVER (ORDER BY game_date, {APPEARANCE_KEY})::INT AS place, *
    FROM plate_appearances QUALIFY place <= 5
    UNION ALL
    SELECT 'newest', row_number() OVER (ORDER BY (game_date, {APPEARANCE_KEY}) DESC)::INT AS place, *
    FROM plate_appearances QUALIFY place <= 5
"""

VALUE_FREQUENCIES = """
    SELECT source_column, found_value, count(*) AS row_count,
        rank() OVER (PARTITION BY source_column ORDER BY count(*) DESC)::INT AS place
    FROM (
        SELECT 'pitches.events' AS source_column, events AS found_value FROM pitches
        UNION ALL SELECT 'plate_appearances.events', events FROM plate_appearances
        UNION ALL SELECT 'plate_appearances.p_throws', p_throws FROM plate_appearances
    )
    WHERE found_value IS NOT NULL
    GROUP BY source_column, found_value
"""

DISTINCT_COUNTS = """
    SELECT coalesce(game_year::VARCHAR, 'all') AS span, count(DISTINCT events) AS outcomes,
        count(DISTINCT batter) AS batters, count(DISTINCT pitcher) AS pitchers, count(DISTINCT game_pk) AS games,
        count(DISTINCT (batter, pitcher)) AS matchups
    FROM plate_appearances GROUP BY ROLLUP (game_year)
"""

MISSING_VALUES_BY_SEASON = """
    WITH gaps AS (
        SELECT season AS file_season, count(*) AS row_count,
            count_if(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'))::BIGINT
        FROM pitches GROUP BY file_season
    ),
    types AS (
        SELECT column_name, replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type
        FROM (DESCRIBE pitches)
    )
    SELECT file_season AS season, column_name, data_type, row_count, null_count, null_count / row_count AS null_share
    FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (file_season, row_count)) INTO NAME column_name VALUE null_count)
    JOIN types USING (column_name)
"""

SPEED_SUMMARY_BY_PITCHER = f"""
    SELECT pitcher, count(*) AS row_count, count(speed) AS speed_count, avg(speed) AS speed_mean,
        median(speed) AS speed_median, sum(speed) AS speed_sum
    FROM (SELECT pitcher, {SPEED} AS speed FROM plate_appearances) GROUP BY pitcher
"""

SPEED_OVER_LEAGUE_MEAN = f"""
    SELECT {APPEARANCE_KEY}, {SPEED} / nullif(avg({SPEED}) OVER (), 0) AS speed_ratio FROM plate_appearances
"""
