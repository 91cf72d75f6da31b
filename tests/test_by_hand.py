"""Test jobs on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from platewise.plans import (
    batting,
    exploration,
    features,
    form,
    innings,
    matchups,
    parks,
    rolling,
    screening,
)
from platewise.schemas import PITCH_KEY
from platewise.streaming import appearances as appearance_streams
from platewise.vocabulary import PARK_STATS
from tests import made_up

PITCH_DEFAULTS = {
    "batter": 1,
    "pitcher": 9,
    "game_pk": 100,
    "pitch_number": 1,
    "game_type": "R",
    "stand": "R",
    "p_throws": "R",
    "home_team": "KLN",
    "away_team": "FJD",
    "inning": 1,
    "inning_topbot": "Top",
    **dict.fromkeys(
        ("on_1b", "on_2b", "on_3b", "outs_when_up", "bat_score", "fld_score"), 0
    ),
}
SAMPLE_PARK_FACTORS = {
    "KLN": {
        stat: {"2020": factor}
        for stat, factor in zip(PARK_STATS, (125, 100, 100, 50, 90))
    }
}


def on(day: str) -> date:
    return date.fromisoformat(day if len(day) > 5 else f"2020-{day}")


def turns(day: str, events: str, **overrides) -> list[dict]:
    base_row = (
        PITCH_DEFAULTS | {"game_date": on(day), "game_year": on(day).year} | overrides
    )
    return [base_row | {"events": code} for code in events.split()]


def pitch(
    at_bat: int, pitch_num: int, events: str | None, fetched: str = "06-02", **overrides
) -> dict:
    row = PITCH_DEFAULTS | {
        "game_date": "2020-06-01",
        "game_year": 2020,
        "season": 2020,
        "team": "KLN",
        "post_bat_score": 0,
    }
    fetched_at = datetime.combine(on(fetched), datetime.min.time())
    return (
        row
        | {
            "at_bat_number": at_bat,
            "pitch_number": pitch_num,
            "events": events,
            "fetched_at": fetched_at,
        }
        | overrides
    )


PLANNED_MATCHUPS = [
    *turns("06-10", "?", matchup_id=1, p_throws="L"),
    *turns("06-10", "?", matchup_id=2, batter=2, pitcher=7),
]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a job on plate appearances or pitches. Appearances default to at_bat_number 1, 2, ..."""

    def run_job(
        job, appearances=(), pitches=(), where="true", without=(), shown=("*",)
    ):
        tables = {
            "plate_appearances": [
                {"at_bat_number": n} | row for n, row in enumerate(appearances, 1)
            ],
            "pitches": list(pitches),
            "planned_matchups": PLANNED_MATCHUPS,
            "season_openers": [{"season": 2020, "opening_day": on("07-23")}],
            "park_factor_files": [
                {"edition": 1, "doc": json.dumps(SAMPLE_PARK_FACTORS)}
            ],
            "club_names": [{"club_name": "Kiln Cats", "team": "KLN"}],
        }
        for name, rows in tables.items():
            made_up.write_table(tmp_path, name, rows)
        rows = (
            job(spark, tmp_path)
            .filter(where)
            .drop(*without)
            .selectExpr(*shown)
            .collect()
        )
        return sorted(
            (
                tuple(round(x, 4) if isinstance(x, float) else x for x in row)
                for row in rows
            ),
            key=str,
        )

    return run_job


def test_game_state(result_of):
    valid_fields = dict(
        on_1b=660271,
        on_3b=None,
        outs_when_up=2,
        inning=7,
        bat_score=1,
        fld_score=4,
        stand="L",
    )
    edge_case_fields = {
        "stand": "S",
        "p_throws": "r",
        "inning_topbot": "top",
        "fld_score": None,
        "on_2b": 5,
    }
    rows = (
        turns("07-25", "hr", **valid_fields)
        + turns("07-20", "tp", inning_topbot="Bot")
        + turns("2024-04-01", "HR", **edge_case_fields)
    )
    assert result_of(features.encode_game_state, rows) == [
        (100, 1, 1, "2020-07-25 00:00:00", 2, 7, 1, 0, 0, -3, 2, 0, 1, 1, 3),
        (100, 2, 1, "2020-07-20 00:00:00", 0, 1, 0, 0, 0, 0, -3, 1, 1, 0, 13),
        (
            100,
            3,
            1,
            "2024-04-01 00:00:00",
            0,
            1,
            0,
            1,
            0,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]


def test_hot_and_cold_thresholds_are_inclusive(result_of):
    def make_batter_rows(
        batter_id: int, earlier_events: str, recent_events: str
    ) -> list[dict]:
        daily_events = (
            ("03-01", earlier_events),
            ("05-20", recent_events),
            ("06-01", "fo"),
        )
        return [
            row
            for day, events in daily_events
            for row in turns(day, events, batter=batter_id)
        ]

    # The wOBA weights of a double and a home run sum to 3.3: 0.3 over 11 PA, 0.55 over 6, 0.275 over 12 and 0.15 over 22.
    rows = make_batter_rows(1, "fo " * 11, "d hr " + "fo " * 20) + make_batter_rows(
        2, "fo " * 10, "d hr " + "fo " * 20
    )
    rows += make_batter_rows(3, "d hr " + "fo " * 54, "fo " * 10) + make_batter_rows(
        4, "d hr " + "fo " * 55, "fo " * 10
    )
    rows += make_batter_rows(5, "fo", "hr " * 9)
    assert result_of(form.hot_and_cold_batters, rows, without=["game_date"]) == [
        (1, 22, 33, 0.15, 0.1, "hot"),
        (2, 22, 32, 0.15, 0.1031, "level"),
        (3, 10, 66, 0, 0.05, "cold"),
        (4, 10, 67, 0, 0.0493, "level"),
    ]


def test_head_to_head_audit(result_of):
    zero_woba_rows = turns("06-01", "so so", batter=1)
    label_leak_rows = turns("2019-06-01", "hr", batter=2)
    mixed_rows = (
        turns("2019-06-01", "s", batter=3)
        + turns("06-01", "fo", batter=3)
        + turns("06-02", "fo", batter=3)
    )
    assert result_of(
        matchups.audit_head_to_head, zero_woba_rows + label_leak_rows + mixed_rows
    ) == [
        (2019, 2, 0, 1, 1, 2),
        (2020, 4, 2, 0, 1, 2),
    ]


def test_cold_starts(result_of):
    rows = (
        turns("05-01", "fo " * 9)
        + turns("05-31", "fo")
        + turns("06-01", "fo")
        + turns("06-01", "fo", batter=2)
    )
    assert result_of(form.audit_cold_starts, rows) == [
        (2020, "batter", 30, 12, 10, 2, 0.8333),
        (2020, "batter", 365, 12, 10, 1, 1.5833),
        (2020, "pitcher", 30, 12, 9, 3, 0.9167),
        (2020, "pitcher", 365, 12, 9, 1, 2.4167),
    ]


def test_observed_park_factors(result_of):
    home_rows = turns("06-01", "s s w") + turns("06-01", "hr hr", at_bat_number=50)
    away_rows = turns("06-02", "s d hr hr fo", home_team="FJD", away_team="KLN")
    assert result_of(
        parks.park_factor_check,
        home_rows + away_rows,
        where="team = 'KLN' OR stat = '1B'",
    ) == [
        ("FJD", 2020, "1B", 5, 4, 40, None),
        ("KLN", 2020, "1B", 4, 5, 250, 125),
        ("KLN", 2020, "2B", 4, 5, 0, 100),
        ("KLN", 2020, "3B", 4, 5, None, 100),
        ("KLN", 2020, "BB", 4, 5, None, 90),
        ("KLN", 2020, "HR", 4, 5, 62.5, 50),
    ]


def test_park_adjusted_hits(result_of):
    rows = (
        turns("06-01", "s hr w fo")
        + turns("06-01", "hr", home_team="FJD")
        + turns("06-02", "s")
    )
    assert result_of(parks.park_adjusted_hits, rows) == [
        (1, on("06-01"), 0, 0, 0, 0, 0),
        (1, on("06-02"), 4, 1, 2, 2.8, 0.7),
    ]


def test_batting_lines(result_of):
    rows = turns("06-01", "s hr so w sf") + turns(
        "06-02", "d d", game_pk=101, at_bat_number=1
    )
    rows += turns("03-01", "hr", game_type="S") + turns("06-01", "hbp", batter=2)
    assert result_of(batting.season_batting_lines, rows) == [
        (1, 2020, 2, 6, 4, 3, 1, 1, 1, 0.75, 1.75, 0.8157),
        (2, 2020, 1, 1, 0, 0, 0, 0, 0, None, None, 0.733),
    ]


def test_outcomes_by_rolling_woba_bucket(result_of):
    # The batter's wOBA is exactly 0.3 over 11 PA, and the pitcher has allowed 0.275 over 12.
    rows = turns("05-01", "d hr " + "fo " * 9) + turns("05-01", "so", batter=2)
    rows += turns("06-01", "s fo") + turns("06-01", "hr", batter=2)
    assert result_of(form.rolling_woba_vs_outcome, rows) == [(6, 5, 2, 0.446)]


def test_correlations(result_of):
    rows = [
        row
        for n, code in enumerate(["so", "so", "s", "hr"], 1)
        for row in turns("06-01", code, inning=n)
    ]
    rows += turns("06-01", "w", inning=None)
    predicate = "feature IN ('inning', 'topbot') AND outcome IN ('so', 'hr', 'w')"
    assert result_of(screening.feature_outcome_correlation, rows, where=predicate) == [
        ("inning", "hr", 4, 0.7746),
        ("inning", "so", 4, -0.8944),
        ("inning", "w", 4, None),
        ("topbot", "hr", 5, None),
        ("topbot", "so", 5, None),
        ("topbot", "w", 5, None),
    ]


def test_rolling_rate_uses_default_below_min_sample(result_of):
    rows = (
        turns("06-01", "s s s " + "fo " * 6)
        + turns("06-02", "s")
        + turns("06-03", "fo")
    )
    expected = [(0, 0, 0.1), (10, 4, 0.3636), (9, 3, 0.1)]
    assert (
        result_of(form.rolling_rate_min_sample, rows, without=["batter", "game_date"])
        == expected
    )


def test_rolling_mean_of_last_three_launch_speeds(result_of):
    speeds = [90.0, None, 100.0, float("nan"), 110.0, 60.0]
    rows = [row for speed in speeds for row in turns("06-01", "fo", launch_speed=speed)]
    assert result_of(rolling.rolling_row_mean, rows) == [
        (9, 3, on("06-01"), 100),
        (9, 4, on("06-01"), 90),
    ]


HALF_INNING = [
    pitch(1, 1, None),
    pitch(1, 2, "walk"),
    pitch(2, 1, "double", fetched="06-01", on_1b=1.0),
    pitch(2, 1, "home_run", on_1b=1.0, post_bat_score=2),
    pitch(3, 1, "pickoff_1b", bat_score=2, post_bat_score=2, on_2b=float("nan")),
    pitch(4, 1, "strikeout", bat_score=2, post_bat_score=2, outs_when_up=1, on_3b=None),
    pitch(70, 1, "home_run", inning=9, bat_score=2, post_bat_score=3),
]


def test_run_expectancy(result_of):
    assert result_of(innings.run_expectancy, pitches=HALF_INNING) == [
        (2020, 0, 0, 0, 0, 2, 1, 0.5),
        (2020, 0, 1, 0, 0, 1, 2, 1),
        (2020, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_run_values(result_of):
    assert result_of(innings.outcome_run_values, pitches=HALF_INNING) == [
        (2020, "hr", 1, 2, 3, 1, 2.039),
        (2020, "so", 1, 0, 0, 0, 0),
        (2020, "w", 1, 1, 2, 1, 0.702),
    ]


def test_pitch_counts_and_positions(result_of):
    top = [
        pitch(1, 1, None),
        pitch(1, 2, "walk"),
        pitch(1, 2, "walk"),
        pitch(2, 1, "single", batter=2),
    ]
    top.append(pitch(3, 1, "double", batter=3, pitcher=8))
    bottom = [pitch(4, 1, None, batter=9, pitcher=2, fielder_6=1, fielder_7=1)]
    bottom.append(pitch(4, 2, "walk", batter=9, pitcher=1))
    assert result_of(innings.in_game_features, pitches=top + bottom) == [
        (100, 1, 2, 1, 9, 0, 6),
        (100, 2, 1, 2, 9, 2, 1),
        (100, 3, 1, 3, 8, 0, 10),
        (100, 4, 2, 9, 1, 0, 1),
    ]


# Batter 1 faces pitcher 9 on two dates and pitcher 8 in between. Batter 2 has only a strikeout.
SEASON_APPEARANCES = [
    *turns("04-01", "hr", launch_speed=110.0),
    *turns("04-01", "so"),
    *turns("05-20", "s", pitcher=8, p_throws="L", launch_speed=80.0, game_pk=101),
    *turns("05-20", "so", batter=2, stand="L", game_pk=101, on_1b=1),
    *turns("06-01", "w", game_pk=102, launch_speed=float("nan")),
]
LAST_APPEARANCE_FILTER = {"where": "at_bat_number = 5"}
FEATURE_BLOCK_OPTIONS = {
    **LAST_APPEARANCE_FILTER,
    "without": [*PITCH_KEY, "batter", "pitcher", "game_date"],
}
ONE_THIRD = 0.3333
ALL_TIME_STATS = (0, 0, ONE_THIRD, ONE_THIRD, ONE_THIRD, 3, 0.9137)
SPOT_CHECK_COLUMNS = [
    "batter_365[12]",
    "pitcher_365[16]",
    "batter_30[1]",
    "pitcher_30[6]",
    "h2h_pa",
    "h2h_woba",
    "park_hr",
]

# Each case is (job, filter and projection options, expected rows).
SEASON_TEST_CASES = [
    (
        rolling.batter_365_block,
        FEATURE_BLOCK_OPTIONS,
        [
            (
                3,
                ONE_THIRD,
                0,
                0,
                ONE_THIRD,
                0,
                ONE_THIRD,
                0,
                0,
                0,
                0,
                0,
                0.977,
                110,
                95,
                1.0195,
                2,
            )
        ],
    ),
    (
        rolling.pitcher_365_block,
        FEATURE_BLOCK_OPTIONS,
        [
            (
                3,
                0,
                0,
                0,
                ONE_THIRD,
                0,
                0.6667,
                0,
                0,
                0,
                0,
                0,
                0.6797,
                110,
                110,
                1.0195,
                2,
            )
        ],
    ),
    (rolling.batter_30_block, FEATURE_BLOCK_OPTIONS, [(1, 1, 0, 0, 0, 0, 0, 0.892)]),
    (rolling.pitcher_30_block, FEATURE_BLOCK_OPTIONS, [(1, 0, 0, 0, 0, 0, 1, 0)]),
    (
        rolling.lookup_rolling_stats,
        {},
        [(1, 4122, 4, 0.9082, 110, 0.892, 1, 2, 0.351), (2, 4122, 1, 0, 0, 0, 1, 0, 0)],
    ),
    (
        rolling.daily_player_totals,
        {
            "where": "month(game_date) = 5",
            "shown": ["player", "pa", "n_so", "ev_max", "pa_l", "pa_r", "points_l"],
        },
        [
            (1, 1, 0, 80, 1, 0, 0.892),
            (2, 1, 1, None, 0, 1, 0),
            (8, 1, 0, 80, 0, 1, 0),
            (9, 1, 1, None, 1, 0, 0),
        ],
    ),
    (
        rolling.densify_daily_series,
        {"where": "game_date = '2020-04-01'", "without": ["game_date"]},
        [(8, 0, 0, 0), (9, 2, 1, 2.039)],
    ),
    (
        form.rolling_platoon_splits,
        {"where": "month(game_date) = 6"},
        [(1, on("06-01"), 1, 2, 0, 0.892, 1.0195)],
    ),
    (
        matchups.head_to_head_table,
        {},
        [(1, 8, "18", 1, 0, 0, 0, 0, 1, 0.892), (1, 9, "19", *ALL_TIME_STATS)],
    ),
    (
        matchups.lookup_head_to_head,
        {},
        [(1, True, *ALL_TIME_STATS), (2, False, 0, 0, 0, 0, 0, 0, 0)],
    ),
    (
        matchups.head_to_head_point_in_time,
        {"where": "pa > 0"},
        [(1, 9, on("06-01"), 0, 0, 0.5, 0, 0.5, 2, 1.0195)],
    ),
    (
        matchups.matchup_event_counts,
        {"where": "events = 'so'"},
        [(1, 9, "so", 1, 3, ONE_THIRD), (2, 9, "so", 1, 1, 1)],
    ),
    (
        matchups.matchup_event_rates,
        {"where": "batter = 2", "shown": ["pa", "rate_so", "woba"]},
        [(1, 1, 0)],
    ),
    (
        features.build_feature_matrix,
        {**LAST_APPEARANCE_FILTER, "shown": SPOT_CHECK_COLUMNS},
        [(0.977, 2, 1, 1, 3, 0.9137, 50)],
    ),
    (
        features.build_point_in_time_features,
        {**LAST_APPEARANCE_FILTER, "shown": SPOT_CHECK_COLUMNS},
        [(0.977, 2, 1, 1, 2, 1.0195, 50)],
    ),
    (
        features.features_from_saved_stats,
        {"shown": SPOT_CHECK_COLUMNS},
        [(0, 0, 0, 0, 0, 0, 50), (0.9082, 3, 0.5, 0.5, 3, 0.9137, 50)],
    ),
    (
        features.build_rolling_features,
        {
            **LAST_APPEARANCE_FILTER,
            "shown": [
                "label",
                "days_since_start",
                "batter_365_aev",
                "pitcher_365_so",
                "batter_30_woba",
            ],
        },
        [(4, -52, 95, 0.6667, 0.892)],
    ),
    (
        batting.platoon_advantage,
        {},
        [
            (2020, "L", "R", 1, 0, 0, 1, 0, 0),
            (2020, "R", "L", 1, 0, 0, 0, 0.892, 122.7636),
            (2020, "R", "R", 3, ONE_THIRD, ONE_THIRD, ONE_THIRD, 0.9137, 125.7455),
        ],
    ),
    (
        batting.situational_outcome_rates,
        {"where": "events = 'so'"},
        [(0, 0, 0, 0, "so", 1, 4, 0.25, 0.625), (0, 1, 0, 0, "so", 1, 1, 1, 2.5)],
    ),
    (
        batting.player_custom_stat,
        {},
        [(1, 3, 3, on("04-01"), on("06-01")), (2, 1, 0, None, None)],
    ),
    (
        exploration.count_distinct_values,
        {},
        [("2020", 4, 2, 2, 3, 3), ("all", 4, 2, 2, 3, 3)],
    ),
    (
        exploration.grouped_summary,
        {},
        [(8, 1, 1, 80, 80, 80), (9, 4, 1, 110, 110, 110)],
    ),
    (
        exploration.normalize_by_mean,
        {"shown": ["speed_ratio"]},
        [(0.8421,), (1.1579,), (None,), (None,), (None,)],
    ),
    (
        exploration.player_history,
        {"shown": ["turn_number", "events"]},
        [(1, "hr"), (2, "so"), (3, "s"), (4, "w")],
    ),
    (
        appearance_streams.stream_daily_player_totals,
        {"where": "batter = 1", "without": ["batter", "game_date"]},
        [(1, 0, 0, 0.702, 0, None), (1, 1, 0, 0.892, 1, 80), (2, 1, 1, 2.039, 1, 110)],
    ),
    (
        appearance_streams.stream_head_to_head,
        {"where": "pitcher = 9"},
        [
            (1, 9, *ALL_TIME_STATS, on("06-01"), True),
            (2, 9, 0, 0, 0, 0, 1, 1, 0, on("05-20"), False),
        ],
    ),
    (
        appearance_streams.stream_rolling_form,
        {},
        [
            (8, on("05-21"), 1, 0, 0, 0, 0.892, 80),
            (9, on("06-02"), 2, 0, 0.5, 0.5, 0.351, 0),
        ],
    ),
]


@pytest.mark.parametrize(
    ("job", "part", "expected"),
    SEASON_TEST_CASES,
    ids=[job.__name__ for job, *_ in SEASON_TEST_CASES],
)
def test_job_output_on_sample_season(result_of, job, part, expected):
    assert result_of(job, SEASON_APPEARANCES, **part) == expected


# The archived home run is updated to a double, the next strikeout is retracted, and a new plate appearance is loaded twice.
REVISIONS = [
    pitch(1, 1, "home_run", "04-02", game_date="2020-04-01"),
    pitch(1, 1, "double", "04-09", game_date="2020-04-01", des='a "long",\nfly '),
    pitch(2, 1, "strikeout", "04-02", game_date="2020-04-01"),
    pitch(2, 1, None, "06-02", game_date="2020-04-01", des=""),
    *[pitch(1, 3, "walk", "06-04", game_date="2020-06-03", game_pk=103)] * 2,
    pitch(2, 1, "single", "06-04", game_date="2020-06-31", game_pk=103),
]
