"""Tests for rolling and head-to-head statistics on ten hand-checkable rows, and for their pipeline stages."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from platewise.config import DateRange
from platewise.operators.features import STATS_BY_WINDOW, GAME_STATE, FeatureSet
from platewise.operators.head_to_head import (
    PAIR_STATS,
    AllTimeHeadToHead,
    EarlierHeadToHead,
)
from platewise.operators.rolling import RollingHistory
from platewise.operators.stages import (
    Ballpark,
    FeatureUnion,
    GameState,
    HeadToHead,
    PassThrough,
    Rolling,
    get_feature_columns,
)
from platewise.plans import rolling
from platewise.plans.features import compose_feature_stages
from platewise.plans.features_sql import FEATURE_COLUMNS, POINT_IN_TIME_COLUMNS
from platewise.plans.training_rows import TrainingRows
from platewise.schemas import PITCH_KEY
from platewise.vocabulary import ROLES
from platewise.workspace import Workspace
from tests import made_up
from tests.comparison import assert_same_rows, run_sql

APRIL = DateRange(date(2023, 4, 1), date(2023, 4, 9))
STATS = ("pa", "1b", "hr", "so", "woba", "mev", "aev", "ppa", "pwoba")
THREE_DAY_HISTORY = RollingHistory("batter", {3: STATS}, APRIL)

# Day of April, batter, pitcher, pitcher's hand, outcome and exit velocity.
SAMPLE_APPEARANCES = [
    (1, 1, 10, "R", "s", 100.0),
    (1, 1, 10, "R", "so", None),
    (2, 1, 20, "L", "hr", 110.0),
    (3, 2, 10, "R", "so", None),
    (4, 1, 10, "R", "w", made_up.NAN),
    (4, 1, 20, "L", "fo", 80.0),
    (5, 1, 30, None, "t", 95.0),
    (6, 2, 20, "L", "hbp", None),
    (6, 2, 20, "L", "so", None),
    (9, 1, 10, "R", "d", 90.0),
]


def make_appearances_df(spark, appearances):
    rows = [
        (row_id, date(2023, 4, day), *rest)
        for row_id, (day, *rest) in enumerate(appearances)
    ]
    schema = "id int, game_date date, batter long, pitcher long, p_throws string, events string, launch_speed double"
    return spark.createDataFrame(rows, schema)


def assert_feature_block(df, prefix, stats, expected):
    actual = [
        tuple(row)
        for row in df.orderBy("id")
        .select(*(f"{prefix}_{stat}" for stat in stats))
        .collect()
    ]
    assert actual == [pytest.approx(values, abs=1e-6) for values in expected]


def test_rolling_statistics(spark):
    df = make_appearances_df(spark, SAMPLE_APPEARANCES)
    third = 1 / 3
    zeros = (0,) * len(STATS)
    expected = [
        *[zeros] * 4,
        (3, third, third, third, 0.977, 110, 104.999995, 2, 0.446),
        (3, third, third, third, 0.977, 110, 104.999995, 1, 2.039),
        (3, 0, third, 0, 0.913667, 110, 94.999995, 2, 1.0195),
        *[(1, 0, 0, 0.9999999, 0, 0, 0, 0, 0)] * 2,
        zeros,
    ]
    assert_feature_block(
        THREE_DAY_HISTORY.attach(df, THREE_DAY_HISTORY.fit(df)),
        "batter_3",
        STATS,
        expected,
    )


def test_requests_get_features_on_idle_days_and_are_excluded_from_history(spark):
    days_and_batters = [(6, 1), (7, 1), (7, 99), (12, 1)]
    requests_df = make_appearances_df(
        spark, [(day, batter, 10, "R", "hr", 120.0) for day, batter in days_and_batters]
    )
    feature_set = FeatureSet([THREE_DAY_HISTORY, EarlierHeadToHead()])
    features_df = feature_set.answer(
        requests_df, feature_set.fit(make_appearances_df(spark, SAMPLE_APPEARANCES))
    )
    expected = [(3, 0.765, 95), (3, 0.765, 95), (0, 0, 0), (1, 1.261, 90)]
    assert_feature_block(features_df, "batter_3", ["pa", "woba", "mev"], expected)
    assert_feature_block(features_df, "h2h", ["pa"], [(3,), (3,), (0,), (4,)])


@pytest.mark.parametrize("keep_all_pairs", [False, True])
def test_all_time_head_to_head_records(spark, keep_all_pairs):
    qualifying = {
        (1, 10): (0.25, 0.25, 0, 0.25, 0.25, 4, 0.71375),
        (1, 20): (0, 0, 0.5, 0, 0, 2, 1.0195),
        (2, 20): (0, 0, 0, 0, 0.5, 2, 0.3665),
    }
    triple_or_strikeout_only = {
        (1, 30): (0, 0, 0, 0, 0, 1, 1.593),
        (2, 10): (0, 0, 0, 0, 1, 1, 0),
    }
    records = qualifying | triple_or_strikeout_only if keep_all_pairs else qualifying
    df = make_appearances_df(spark, SAMPLE_APPEARANCES)
    history = AllTimeHeadToHead(keep_all_pairs=keep_all_pairs)
    expected = [
        records.get(appearance[1:3], (0,) * 7) for appearance in SAMPLE_APPEARANCES
    ]
    assert_feature_block(
        history.attach(df, history.fit(df)), "h2h", PAIR_STATS, expected
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: RollingHistory("umpire", {3: ["pa"]}, APRIL),
        lambda: RollingHistory("batter", {0: ["pa"]}, APRIL),
        lambda: RollingHistory("batter", {3: ["rbi"]}, APRIL),
        lambda: AllTimeHeadToHead(["mev"]),
        lambda: FeatureUnion([PassThrough(name="kept", columns=["inning"])] * 2),
    ],
    ids=["role", "window", "rolling statistic", "pair statistic", "repeated output"],
)
def test_rejects_invalid_feature_definitions(build):
    with pytest.raises(ValueError):
        build()


def test_point_in_time_features_do_not_leak_same_day_or_future_outcomes(
    spark, config, league, tmp_path
):
    day = date(2020, 6, 3)
    altered_rows = [
        {**row, "events": "hr"} if row["game_date"] >= day else row
        for row in league["plate_appearances"]
    ]
    path = made_up.write_table(tmp_path, "plate_appearances", altered_rows)
    altered_config = replace(config, inputs={"plate_appearances": path})

    def collect_day_features(job_config) -> set:
        table = TrainingRows.point_in_time(Workspace(spark, job_config))
        return set(
            table.with_features()
            .filter(f"game_date = '{day}'")
            .select(*PITCH_KEY, *table.features)
            .collect()
        )

    original = collect_day_features(config)
    assert original and original <= collect_day_features(altered_config)


def test_stages_work_in_mllib_pipeline_after_save_and_load(spark, config, tmp_path):
    workspace = Workspace(spark, config)
    days = config.training_range
    stages = [
        PassThrough(name="kept", columns=["inning"]),
        GameState(
            workspace.read("season_openers"),
            name="state",
            columns=["on_1b", "days_since_start"],
        ),
        Rolling(
            name="batter_365",
            columns=["pwoba", "aev"],
            role="batter",
            days=365,
            start=days.start,
            end=days.end,
        ),
        HeadToHead(name="h2h", columns=["pa", "woba"], point_in_time=True),
        Ballpark(workspace.park_factors(), name="park", columns=["hr"]),
    ]
    assembler = VectorAssembler(
        inputCols=get_feature_columns(stages), outputCol="vector", handleInvalid="keep"
    )
    Pipeline(stages=[*stages, assembler]).fit(workspace.appearances).save(
        str(tmp_path / "model")
    )
    features_df = PipelineModel.load(str(tmp_path / "model")).transform(
        workspace.appearances
    )

    columns = "inning on_1b days_since_start batter_365_pwoba batter_365_aev h2h_pa h2h_woba park_hr".split()
    vectors = {
        tuple(key): list(vector)
        for *key, vector in features_df.select(*PITCH_KEY, "vector").collect()
    }
    for row in run_sql(config.data_dir, POINT_IN_TIME_COLUMNS).drop_null().to_pylist():
        assert vectors[tuple(row[name] for name in PITCH_KEY)] == pytest.approx(
            [row[name] for name in columns]
        )


def test_composed_stages_reproduce_full_feature_table(spark, config):
    workspace = Workspace(spark, config)
    days = config.training_range
    blocks = [
        (role, window, stats)
        for window, stats in STATS_BY_WINDOW.items()
        for role in ROLES
    ]
    stages = [
        GameState(
            workspace.read("season_openers"), name="state", columns=list(GAME_STATE)
        ),
        *(
            Rolling(
                name=f"{role}_{window}",
                columns=stats,
                role=role,
                days=window,
                start=days.start,
                end=days.end,
            )
            for role, window, stats in blocks
        ),
        HeadToHead(name="h2h", columns=PAIR_STATS),
        Ballpark(
            workspace.park_factors(),
            name="park",
            columns=["1b", "2b", "3b", "hr", "bb"],
        ),
    ]
    features_df = compose_feature_stages(spark, config, stages)
    features_df = features_df.toDF(
        *(
            name.removeprefix("state__").replace("__", "_")
            for name in features_df.columns
        )
    )
    expected = run_sql(config.data_dir, FEATURE_COLUMNS).drop_columns("game_year")
    assert_same_rows(features_df.dropna(subset=["label", "park_hr"]), expected)


def test_fitted_statistics_and_packed_series_are_named_by_role_and_window(
    spark, config
):
    config = replace(
        config, training_range=DateRange(date(2022, 3, 18), date(2023, 5, 3))
    )
    rolling.batter_30_block(spark, config)
    assert list(Path(config.output_dir).glob("statistics/20*/batter-30/*.parquet"))

    packed_df = rolling.pack_rolling_series(spark, config)
    files = Path(config.output_dir).glob("series/pitcher-365/*.json")
    written_rows = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert {len(row["woba"]) for row in written_rows} == {47}
    assert_same_rows(packed_df, written_rows)


def test_packed_series_match_rolling_block_for_any_statistic(spark, config):
    config = replace(
        config, training_range=DateRange(date(2021, 5, 1), date(2022, 7, 1))
    )
    stats = ["hr", "mev", "aev", "ppa"]
    first_day = config.training_range.after_warm_up(30)
    packed_df = rolling.pack_rolling_series(spark, config, "batter", 30, stats)
    assert packed_df.columns == ["batter", *stats, "rppa"]
    series_by_batter = {row.batter: row for row in packed_df.collect()}
    block_df = rolling.rolling_block(spark, config, "batter", 30, stats)
    rows = block_df.filter(
        f"game_date BETWEEN '{first_day}' AND '2022-07-01'"
    ).collect()
    assert any(row.rate_hr and row.aev for row in rows)
    for row in rows:
        packed_values = [
            values[(row.game_date - first_day).days]
            for values in series_by_batter[row.batter][1:4]
        ]
        assert packed_values == pytest.approx([row.rate_hr, row.mev, row.aev])
