"""DuckDB SQL queries for the feature tables."""

from platewise.plans.shared_sql import (
    AFTER_WARM_UP,
    APPEARANCE_KEY,
    COMPLETE_PARKS,
    FITTED_PAIRS,
    HEAD_TO_HEAD_STATS,
    LABEL,
    LONG_TERM_STATS,
    POINT_IN_TIME_PAIRS,
    SHORT_TERM_STATS,
    with_rolling_block,
)

_GAME_STATE = {
    "outs_when_up": "outs_when_up",
    "inning": "inning",
    "on_1b": "(coalesce(on_1b, 0) != 0)::INT",
    "on_2b": "(coalesce(on_2b, 0) != 0)::INT",
    "on_3b": "(coalesce(on_3b, 0) != 0)::INT",
    "net_score": "bat_score - fld_score",
    "days_since_start": "(game_date - (SELECT opening_day FROM season_openers WHERE season = year(game_date)))::INT",
    "batter_stand": "CASE stand WHEN 'R' THEN 1 WHEN 'L' THEN 0 END",
    "pitcher_throws": "CASE p_throws WHEN 'R' THEN 1 WHEN 'L' THEN 0 END",
    "topbot": "CASE inning_topbot WHEN 'Top' THEN 1 WHEN 'Bot' THEN 0 END",
}
_GAME_STATE_SELECT = ", ".join(f"{sql} AS {name}" for name, sql in _GAME_STATE.items())
_WINDOWS = [
    ("batter", 365, LONG_TERM_STATS),
    ("pitcher", 365, LONG_TERM_STATS),
    ("batter", 30, SHORT_TERM_STATS),
    ("pitcher", 30, SHORT_TERM_STATS),
]
_ROLLING_BLOCKS = {
    f"{role}_{days}": [f"{role}_{days}_{stat}" for stat in stats]
    for role, days, stats in _WINDOWS
}
_PAIR_FEATURES = [f"h2h_{stat}" for stat in HEAD_TO_HEAD_STATS]
_PARK_FEATURES = ["park_1b", "park_2b", "park_3b", "park_hr", "park_bb"]
_LABELLED_APPEARANCES = f"SELECT *, {LABEL} AS label FROM plate_appearances WHERE {AFTER_WARM_UP} AND label IS NOT NULL"

FEATURE_NAMES = [
    *_GAME_STATE,
    *(name for block in _ROLLING_BLOCKS.values() for name in block),
    *_PAIR_FEATURES,
    *_PARK_FEATURES,
]


def _with_rolling_blocks(query: str, num_windows: int) -> str:
    for window in _WINDOWS[:num_windows]:
        query = with_rolling_block(query, *window)
    return query


def _build_features_query(
    base_query: str,
    passthrough_columns: str,
    pairs_query: str = FITTED_PAIRS,
    join_key: str = "batter, pitcher",
) -> str:
    return f"""
        SELECT {passthrough_columns}, {_GAME_STATE_SELECT}, COLUMNS('^(batter|pitcher)_[0-9]'), coalesce(COLUMNS('^h2h_'), 0), COLUMNS('^park_')
        FROM ({_with_rolling_blocks(base_query, 4)})
        LEFT JOIN ({pairs_query}) USING ({join_key})
        JOIN ({COMPLETE_PARKS}) USING (home_team, game_year)
    """


_PASSTHROUGH_COLUMNS = f"{APPEARANCE_KEY}, game_year, label"
_COMPACT_FEATURES_SELECT = ", ".join(
    [
        *_GAME_STATE,
        *(
            f"[{', '.join(names)}]::DOUBLE[] AS {block}"
            for block, names in _ROLLING_BLOCKS.items()
        ),
        *_PAIR_FEATURES,
        *_PARK_FEATURES,
    ]
)

FEATURE_COLUMNS = _build_features_query(_LABELLED_APPEARANCES, _PASSTHROUGH_COLUMNS)
POINT_IN_TIME_COLUMNS = _build_features_query(
    _LABELLED_APPEARANCES,
    _PASSTHROUGH_COLUMNS,
    POINT_IN_TIME_PAIRS,
    "batter, pitcher, game_date",
)
PLANNED_FEATURE_COLUMNS = _build_features_query("FROM planned_matchups", "matchup_id")

FEATURE_MATRIX = f"SELECT {APPEARANCE_KEY}, {_COMPACT_FEATURES_SELECT}, label FROM ({FEATURE_COLUMNS})"
POINT_IN_TIME_MATRIX = f"SELECT {APPEARANCE_KEY}, {_COMPACT_FEATURES_SELECT}, label FROM ({POINT_IN_TIME_COLUMNS})"
PLANNED_MATCHUP_FEATURES = (
    f"SELECT matchup_id, {_COMPACT_FEATURES_SELECT} FROM ({PLANNED_FEATURE_COLUMNS})"
)

ROLLING_FEATURES = f"""
    SELECT {APPEARANCE_KEY}, label, {_GAME_STATE_SELECT}, COLUMNS('^(batter|pitcher)_[0-9]')
    FROM ({_with_rolling_blocks(_LABELLED_APPEARANCES, 3)})
"""

ENCODED_GAME_STATE = f"""
    SELECT {APPEARANCE_KEY}, strftime(game_date, '%Y-%m-%d 00:00:00') AS game_date_text, {_GAME_STATE_SELECT}, {LABEL} AS label
    FROM plate_appearances
"""

SCORE_FORM_AND_PAIR_FEATURES = f"""
    WITH pairs AS (
        SELECT batter, pitcher, avg((events = 'hr')::INT) AS hr, count(*) AS pa
        FROM plate_appearances GROUP BY ALL HAVING hr > 0
    )
    SELECT {APPEARANCE_KEY}, bat_score - fld_score AS score__net_score, pitcher_90_pa AS form__pa,
        pitcher_90_so AS form__so, coalesce(hr, 0) AS pair__hr, coalesce(pa, 0) AS pair__pa, {LABEL} AS label
    FROM ({with_rolling_block("FROM plate_appearances", "pitcher", 90, ["pa", "so"])})
    LEFT JOIN pairs USING (batter, pitcher)
    WHERE game_date >= DATE '2008-05-27'
"""
