"""Declared schemas of the input tables. Jobs never infer a schema that is declared here."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "binary": BinaryType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<double>": ArrayType(DoubleType()),
}


def _schema(columns: str) -> StructType:
    """Build a schema from "name type, ..." text. Unlike ``StructType.fromDDL`` this needs no running session."""
    pairs = (column.split() for column in columns.split(","))
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


# These columns name a pitch, and a plate appearance by its last pitch.
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
PLAYING_ORDER = ("game_date", *PITCH_KEY)

# A raw pitch file holds one season of one team's pitching.
PITCH_FILE_KEY = ("season", "team")

# The 92 columns of a raw pitch file, in file order.
PITCH_FILE = _schema("""
    pitch_type string, game_date string, release_speed double, release_pos_x double, release_pos_z double,
    player_name string, batter bigint, pitcher bigint, events string, description string, spin_dir double,
    spin_rate_deprecated double, break_angle_deprecated double, break_length_deprecated double, zone double,
    des string, game_type string, stand string, p_throws string, home_team string, away_team string, type string,
    hit_location double, bb_type string, balls bigint, strikes bigint, game_year bigint, pfx_x double, pfx_z double,
    plate_x double, plate_z double, on_3b double, on_2b double, on_1b double, outs_when_up bigint, inning bigint,
    inning_topbot string, hc_x double, hc_y double, tfs_deprecated double, tfs_zulu_deprecated double,
    fielder_2 bigint, umpire double, sv_id double, vx0 double, vy0 double, vz0 double, ax double, ay double,
    az double, sz_top double, sz_bot double, hit_distance_sc double, launch_speed double, launch_angle double,
    effective_speed double, release_spin_rate double, release_extension double, game_pk bigint, pitcher_1 bigint,
    fielder_2_1 bigint, fielder_3 bigint, fielder_4 bigint, fielder_5 bigint, fielder_6 bigint, fielder_7 bigint,
    fielder_8 bigint, fielder_9 bigint, release_pos_y double, estimated_ba_using_speedangle double,
    estimated_woba_using_speedangle double, woba_value double, woba_denom double, babip_value double,
    iso_value double, launch_speed_angle double, at_bat_number bigint, pitch_number bigint, pitch_name string,
    home_score bigint, away_score bigint, bat_score bigint, fld_score bigint, post_away_score bigint,
    post_home_score bigint, post_bat_score bigint, post_fld_score bigint, if_fielding_alignment string,
    of_fielding_alignment string, spin_axis double, delta_home_win_exp double, delta_run_exp double
    """)

# Two columns are spelt with a dot in CSV headers.
_HEADER_SPELLING = {"pitcher_1": "pitcher.1", "fielder_2_1": "fielder_2.1"}
PITCH_FILE_HEADER = tuple(_HEADER_SPELLING.get(name, name) for name in PITCH_FILE.names)

# The measurements of a pitch that no feature uses, by subject. Job results show each group as one array.
MEASUREMENT_GROUPS = {
    "flight": (
        "release_speed effective_speed release_pos_x release_pos_y release_pos_z release_extension release_spin_rate "
        "spin_axis pfx_x pfx_z plate_x plate_z vx0 vy0 vz0 ax ay az zone sz_top sz_bot"
    ).split(),
    "batted_ball": "hit_location hc_x hc_y hit_distance_sc launch_angle launch_speed_angle".split(),
    "ratings": (
        "estimated_ba_using_speedangle estimated_woba_using_speedangle woba_value woba_denom babip_value iso_value "
        "delta_home_win_exp delta_run_exp"
    ).split(),
    "retired": (
        "spin_dir spin_rate_deprecated break_angle_deprecated break_length_deprecated tfs_deprecated "
        "tfs_zulu_deprecated umpire sv_id"
    ).split(),
}

PITCHES = StructType(
    [*PITCH_FILE, *_schema("season int, team string, fetched_at timestamp_ntz")]
)

# The 23 columns kept for each finished turn at bat.
APPEARANCES = _schema("""
    game_date date, batter bigint, pitcher bigint, events string, description string, game_type string, stand string,
    p_throws string, home_team string, away_team string, game_year int, on_3b bigint, on_2b bigint, on_1b bigint,
    outs_when_up int, inning int, inning_topbot string, launch_speed double, at_bat_number int, pitch_number int,
    game_pk bigint, bat_score int, fld_score int
    """)

NETWORK_WEIGHTS = _schema("layer int, neuron int, bias double, weights array<double>")

TABLES = {
    "pitches": PITCHES,
    "plate_appearances": APPEARANCES,
    "pitch_downloads": _schema("""
        download_id bigint, request_id bigint, season int, team string, attempt int, fetched_at timestamp_ntz,
        body binary
        """),
    "planned_matchups": _schema("""
        matchup_id bigint, game_date date, batter bigint, pitcher bigint, stand string, p_throws string,
        home_team string, game_year int, on_3b bigint, on_2b bigint, on_1b bigint, outs_when_up int, inning int,
        inning_topbot string, bat_score int, fld_score int, requested_at timestamp_ntz
        """),
    "park_pages": _schema("season bigint, fetched_at timestamp_ntz, html string"),
    "park_factor_files": _schema("edition bigint, saved_at timestamp_ntz, doc string"),
    "club_names": _schema("club_name string, team string"),
    "season_openers": _schema("season bigint, opening_day date"),
    "network_weights": NETWORK_WEIGHTS,
}

# These tables have whatever features their maker chose. In a file without ids, the label may be called events.
FEATURE_TABLES = ("features", "split")
_NOT_FEATURES = _schema(
    "game_pk bigint, at_bat_number int, pitch_number int, label int, events int, split_name string"
)


def feature_table_schema(names: list[str]) -> StructType:
    known = {field.name: field for field in _NOT_FEATURES}
    return StructType(
        [known.get(name, StructField(name, DoubleType())) for name in names]
    )
