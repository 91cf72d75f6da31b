"""Feature joins run in tasks of bounded size and do not shuffle feature columns that are already joined."""

import pytest

from platewise import cluster
from platewise.operators import features, skew
from platewise.plans.features_sql import FEATURE_COLUMNS, POINT_IN_TIME_COLUMNS
from platewise.plans.training_rows import TrainingRows
from platewise.schemas import PITCH_KEY
from platewise.workspace import Workspace
from tests.comparison import assert_same_rows, run_sql
from tests.test_scaling import get_final_plan


@pytest.fixture(autouse=True)
def without_broadcasts(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    ("build", "dated_histories"),
    [(TrainingRows.computed, 2), (TrainingRows.point_in_time, 3)],
)
def test_no_shuffle_between_dated_history_joins(spark, config, build, dated_histories):
    last_stage = get_final_plan(
        build(Workspace(spark, config)).with_features()
    ).partition("Exchange")[0]
    assert last_stage.count("Join") == dated_histories


def test_feature_join_task_count_scales_with_row_count(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(cluster, "VALUES_PER_TASK", 72 * 1000)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    table = TrainingRows.computed(Workspace(spark, sample_dir))
    columns = [*PITCH_KEY, *table.features]
    actual = (
        table.with_features()
        .selectExpr(*columns, "spark_partition_id() AS task")
        .toArrow()
    )
    assert actual["task"].to_pandas().value_counts().max() < 2500
    assert_same_rows(
        actual.select(columns), run_sql(sample_dir, FEATURE_COLUMNS).select(columns)
    )


def test_oversized_days_fall_back_to_player_join_with_same_result(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(features, "MAX_ROWS_PER_DAY", 0)
    table = TrainingRows.point_in_time(Workspace(spark, sample_dir))
    features_df = table.with_features().select(*PITCH_KEY, *table.features)
    assert "_task" not in get_final_plan(features_df)
    assert_same_rows(
        features_df,
        run_sql(sample_dir, POINT_IN_TIME_COLUMNS).select(features_df.columns),
    )
