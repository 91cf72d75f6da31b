"""DuckDB SQL queries that compute the final state of each incremental job in a single batch."""

from platewise.plans.features_sql import POINT_IN_TIME_MATRIX
from platewise.plans.shared_sql import (
    APPEARANCE_KEY,
    LATEST_PITCHES,
    WOBA_WEIGHT,
    build_appearances_query,
    with_grouped_measurements,
)

CURRENT_PITCHES = with_grouped_measurements(LATEST_PITCHES)

MERGED_ARCHIVE = f"""
    SELECT DISTINCT *, 'archive' AS origin FROM main.plate_appearances ANTI JOIN pitches USING ({APPEARANCE_KEY})
    UNION ALL
    SELECT * EXCLUDE (fetched_at), 'pitches' FROM ({build_appearances_query(LATEST_PITCHES)})
"""

PITCHER_FORM_BY_DAY = f"""
    WITH appearances AS ({build_appearances_query(LATEST_PITCHES)})
    SELECT today.pitcher, today.game_date, day_pa, count(events) AS pa, sum({WOBA_WEIGHT})::DOUBLE / (pa + 1e-7) AS woba
    FROM (SELECT pitcher, game_date, count(*) AS day_pa FROM appearances GROUP BY ALL) AS today
    LEFT JOIN appearances AS earlier
        ON earlier.pitcher = today.pitcher AND earlier.game_date BETWEEN today.game_date - 30 AND today.game_date - 1
    GROUP BY today.pitcher, today.game_date, day_pa
"""

FEATURES_OF_MERGED_ARCHIVE = (
    f"WITH plate_appearances AS MATERIALIZED ({MERGED_ARCHIVE}) {POINT_IN_TIME_MATRIX}"
)
