"""DuckDB SQL queries for the results of the ingestion jobs."""

from platewise.plans.shared_sql import (
    SPEED,
    build_appearances_query,
    with_grouped_measurements,
)
from platewise.schemas import PITCH_FILE_SCHEMA

_CSV_ROUND_TRIP_TEMPLATES = {
    "string": "nullif({0}, '') AS {0}",
    "double": "if(isnan({0}), NULL, {0}) AS {0}",
    "bigint": "{0}",
}
_CSV_ROUND_TRIP_COLUMNS = [
    _CSV_ROUND_TRIP_TEMPLATES[field.dataType.simpleString()].format(f'"{field.name}"')
    for field in PITCH_FILE_SCHEMA
]

PITCHES_READ_BACK = with_grouped_measurements(
    f"SELECT {', '.join(_CSV_ROUND_TRIP_COLUMNS)}, season, team FROM pitches"
)

CLEANED_APPEARANCES = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({build_appearances_query('FROM pitches')})"
)

APPEARANCES_NEWEST_FIRST = f"""
    SELECT
        row_number() OVER (ORDER BY game_date DESC, game_pk DESC, at_bat_number DESC, pitch_number DESC) AS line_number,
        * REPLACE (
            nullif(events, '') AS events, nullif(description, '') AS description, nullif(game_type, '') AS game_type,
            nullif(stand, '') AS stand, nullif(p_throws, '') AS p_throws, nullif(home_team, '') AS home_team,
            nullif(away_team, '') AS away_team, nullif(inning_topbot, '') AS inning_topbot, {SPEED} AS launch_speed
        )
    FROM plate_appearances
"""
