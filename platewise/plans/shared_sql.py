"""DuckDB fragments that several of the SQL statements share.

They use nothing from the jobs, and take the plain way where the jobs take the scalable one: a window is a self-join
over appearances, and weights are summed as decimals.
"""

APPEARANCE_KEY = "game_pk, at_bat_number, pitch_number"
IN_TRAINING_RANGE = "BETWEEN DATE '2008-02-27' AND DATE '2023-05-11'"
AFTER_WARM_UP = "game_date >= DATE '2009-02-26'"

OUTCOME_CODES = (
    "['s', 'd', 't', 'hr', 'w', 'so', 'fo', 'dp', 'e', 'fc', 'hbp', 'sf', 'sh', 'tp']"
)
LABEL = f"(list_position({OUTCOME_CODES}, events) - 1)::INT"
SPEED = "CASE WHEN NOT isnan(launch_speed) THEN launch_speed END"
WOBA_WEIGHT = """
    CASE events WHEN 'w' THEN 0.702 WHEN 'hbp' THEN 0.733 WHEN 's' THEN 0.892 WHEN 'd' THEN 1.261
        WHEN 't' THEN 1.593 WHEN 'hr' THEN 2.039 ELSE 0 END
"""

EVENT_TO_CODE = """
    CASE
        WHEN events = 'single' THEN 's'
        WHEN events = 'double' THEN 'd'
        WHEN events = 'triple' THEN 't'
        WHEN events = 'home_run' THEN 'hr'
        WHEN events = 'walk' THEN 'w'
        WHEN events IN ('strikeout', 'strikeout_double_play') THEN 'so'
        WHEN events IN ('field_out', 'force_out', 'fielders_choice_out') THEN 'fo'
        WHEN events IN ('grounded_into_double_play', 'double_play') THEN 'dp'
        WHEN events IN ('field_error', 'catcher_interf') THEN 'e'
        WHEN events = 'fielders_choice' THEN 'fc'
        WHEN events = 'hit_by_pitch' THEN 'hbp'
        WHEN events = 'sac_fly' THEN 'sf'
        WHEN events = 'sac_bunt' THEN 'sh'
        WHEN events = 'triple_play' THEN 'tp'
    END
"""
PARSED_GAME_DATE = r"""
    CASE WHEN regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}') AND game_date >= '0001'
        THEN try_cast(game_date AS DATE) END
"""

LATEST_PITCHES = f"""
    SELECT * FROM pitches QUALIFY row_number() OVER (PARTITION BY {APPEARANCE_KEY} ORDER BY fetched_at DESC) = 1
"""

FLATTENED_FACTORS = """
    SELECT edition, teams.key AS team, stats.key AS stat, seasons.key::INT AS season,
        (seasons.value ->> '$')::INT AS factor
    FROM (SELECT edition, CASE WHEN json_valid(doc) THEN doc END AS doc FROM park_factor_files),
        json_each(doc) AS teams, json_each(teams.value) AS stats, json_each(stats.value) AS seasons
"""
CURRENT_FACTORS = f"SELECT * FROM ({FLATTENED_FACTORS}) WHERE edition = (SELECT max(edition) FROM park_factor_files)"
COMPLETE_PARKS = f"""
    SELECT * FROM (
        SELECT team AS home_team, season AS game_year,
            max(factor) FILTER (stat = '1B') AS park_1b, max(factor) FILTER (stat = '2B') AS park_2b,
            max(factor) FILTER (stat = '3B') AS park_3b, max(factor) FILTER (stat = 'HR') AS park_hr,
            max(factor) FILTER (stat = 'BB') AS park_bb
        FROM ({CURRENT_FACTORS}) GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
"""

LONG_TERM_STATS = "pa 1b 2b 3b hr bb so dp fo hbp sf sh woba mev aev pwoba ppa".split()
SHORT_TERM_STATS = "pa 1b 2b 3b hr bb so woba".split()
HEAD_TO_HEAD_STATS = "1b 2b hr bb so pa woba".split()

_OUTCOME_CODE_BY_STAT = {"1b": "s", "2b": "d", "3b": "t", "bb": "w"} | {
    code: code for code in "hr so dp fo hbp sf sh".split()
}


def stat_count_sql(stat: str) -> str:
    return f"count(*) FILTER (events = '{_OUTCOME_CODE_BY_STAT[stat]}')"


def select_without_prefix(prefix: str, stats: list[str]) -> str:
    """Select a block's columns under the names they have in a table of their own."""
    return ", ".join(
        f"{prefix}_{stat} AS {'rate_' if stat in _OUTCOME_CODE_BY_STAT else ''}{stat}"
        for stat in stats
    )


def build_appearances_query(pitches: str) -> str:
    """The appearances among some raw pitches, with the time they were fetched."""
    runners = (
        f"CASE WHEN NOT isnan({r}) THEN {r}::BIGINT ELSE 0 END AS {r}"
        for r in ("on_3b", "on_2b", "on_1b")
    )
    return f"""
        SELECT * FROM (
            SELECT {PARSED_GAME_DATE} AS game_date, batter, pitcher, {EVENT_TO_CODE} AS events, description, game_type,
                stand, p_throws, home_team, away_team, game_year::INT AS game_year, {", ".join(runners)},
                outs_when_up::INT AS outs_when_up, inning::INT AS inning, inning_topbot, launch_speed,
                at_bat_number::INT AS at_bat_number, pitch_number::INT AS pitch_number, game_pk,
                bat_score::INT AS bat_score, fld_score::INT AS fld_score, fetched_at
            FROM ({pitches})
        ) WHERE game_date IS NOT NULL AND events IS NOT NULL
    """


def with_rolling_block(rows: str, role: str, days: int, stats: list[str]) -> str:
    """Add ``<role>_<days>_<stat>`` to the rows of a query."""
    hand = "p_throws" if role == "batter" else "stand"
    side = f"CASE WHEN {hand} = 'R' THEN 'R' ELSE 'L' END"
    same_side = f"FILTER ({hand} = side)"
    formulas = {
        "pa": "count(events)",
        **{
            stat: f"{stat_count_sql(stat)} / (count(events) + 1e-7)"
            for stat in _OUTCOME_CODE_BY_STAT
        },
        "woba": f"sum({WOBA_WEIGHT})::DOUBLE / (count(events) + 1e-7)",
        "mev": f"greatest(max({SPEED}), 0)",
        "aev": f"coalesce(sum({SPEED}), 0) / (count({SPEED}) + 1e-7)",
        "pwoba": f"coalesce(sum({WOBA_WEIGHT}) {same_side}, 0)::DOUBLE / (count(*) {same_side} + 1e-7)",
        "ppa": f"count(*) {same_side}",
    }
    return f"""
        WITH asked AS MATERIALIZED ({rows}),
        block AS (
            SELECT player, on_day, side, {", ".join(f"{formulas[stat]} AS {role}_{days}_{stat}" for stat in stats)}
            FROM (SELECT DISTINCT {role} AS player, game_date AS on_day, {side} AS side FROM asked)
            LEFT JOIN plate_appearances
                ON {role} = player AND game_date BETWEEN on_day - {days} AND on_day - 1
                AND game_date {IN_TRAINING_RANGE} AND least(game_date, on_day - {days}) >= DATE '2008-02-27'
            GROUP BY player, on_day, side
        )
        SELECT * EXCLUDE (player, on_day, side)
        FROM asked JOIN block ON {role} = player AND game_date = on_day AND {side} = side
    """


PAIR_AGGREGATES = ", ".join(
    [
        *(
            f"{stat_count_sql(stat)} / greatest(count(events), 1) AS h2h_{stat}"
            for stat in HEAD_TO_HEAD_STATS[:5]
        ),
        "count(events) AS h2h_pa",
        f"sum({WOBA_WEIGHT})::DOUBLE / greatest(count(events), 1) AS h2h_woba",
    ]
)
PAIR_QUALIFIES = "(h2h_woba > 0 AND h2h_1b + h2h_2b + h2h_hr + h2h_bb + h2h_so > 0)"
FITTED_PAIRS = f"SELECT batter, pitcher, {PAIR_AGGREGATES} FROM plate_appearances GROUP BY ALL HAVING {PAIR_QUALIFIES}"
POINT_IN_TIME_PAIRS = f"""
    SELECT meeting.batter, meeting.pitcher, meeting.game_date, {PAIR_AGGREGATES}
    FROM (SELECT DISTINCT batter, pitcher, game_date FROM plate_appearances) AS meeting
    LEFT JOIN plate_appearances AS earlier
        ON earlier.batter = meeting.batter AND earlier.pitcher = meeting.pitcher
        AND earlier.game_date < meeting.game_date
    GROUP BY ALL
"""


def with_grouped_measurements(pitches: str) -> str:
    groups = {
        "flight": """
            release_speed, effective_speed, release_pos_x, release_pos_y, release_pos_z, release_extension,
            release_spin_rate, spin_axis, pfx_x, pfx_z, plate_x, plate_z, vx0, vy0, vz0, ax, ay, az,
            zone, sz_top, sz_bot
        """,
        "batted_ball": "hit_location, hc_x, hc_y, hit_distance_sc, launch_angle, launch_speed_angle",
        "ratings": """
            estimated_ba_using_speedangle, estimated_woba_using_speedangle, woba_value, woba_denom, babip_value,
            iso_value, delta_home_win_exp, delta_run_exp
        """,
        "retired": """
            spin_dir, spin_rate_deprecated, break_angle_deprecated, break_length_deprecated, tfs_deprecated,
            tfs_zulu_deprecated, umpire, sv_id
        """,
    }
    arrays = ", ".join(f"[{columns}] AS {group}" for group, columns in groups.items())
    return f"SELECT * EXCLUDE ({', '.join(groups.values())}), {arrays} FROM ({pitches})"
