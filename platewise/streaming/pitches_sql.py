"""DuckDB batch queries that compute the final states of the pitch streams."""

from platewise.plans.shared_sql import (
    LATEST_PITCHES,
    PARSED_GAME_DATE,
    build_appearances_query,
)

APPEARANCE_VERSIONS = build_appearances_query("SELECT DISTINCT * FROM pitches")

CURRENT_EVENT_COUNTS = f"""
    SELECT season, team, events, count(*) AS pitch_count FROM ({LATEST_PITCHES}) WHERE events IS NOT NULL GROUP BY ALL
"""

MONTHLY_ARRIVAL_LAG = f"""
    SELECT team, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS row_count,
        count(*) FILTER (lag IS NULL) AS bad_dates, count(*) FILTER (lag > 1) AS late_rows, max(lag)::INT AS max_lag
    FROM (SELECT team, fetched_at, fetched_at::DATE - {PARSED_GAME_DATE} AS lag FROM pitches)
    GROUP BY ALL
"""
