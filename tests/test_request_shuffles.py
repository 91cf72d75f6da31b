"""Feature lookups for requests avoid unnecessary shuffles and co-locate requests for the same batter."""

import pytest

from platewise.config import DateRange
from platewise.operators import skew
from platewise.operators.features import FeatureSet
from platewise.operators.head_to_head import AllTimeHeadToHead
from platewise.operators.rolling import RollingHistory
from tests.comparison import assert_same_rows
from tests.test_scaling import get_final_plan


@pytest.fixture
def turns(spark, set_conf):
    """Return skewed synthetic plate appearances: batter 0 has half the rows and 100 others share the rest."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(2000).selectExpr(
        "if(id < 1000, 0, id DIV 10) AS batter",
        "id % 97 AS pitcher",
        "DATE '2020-04-01' + int(id % 100) AS game_date",
        "if(id % 7 < 2, 'hr', 'so') AS events",
    )


def test_extend_selects_required_days_without_shuffle(turns):
    history = RollingHistory(
        "batter", {3: ["pa", "hr"]}, DateRange.parse("2020-04-01", "2020-12-31")
    )
    fitted_df = history.fit(turns)
    extended_df = history.extend(fitted_df, turns)
    assert (
        "BroadcastHashJoin" in get_final_plan(extended_df)
        and get_final_plan(extended_df).count("Join") == 1
    )
    assert_same_rows(
        history.attach(turns, extended_df), history.attach(turns, fitted_df)
    )


def test_requests_are_colocated_by_batter_except_for_hot_keys(turns, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    feature_set = FeatureSet([AllTimeHeadToHead()])
    fitted = feature_set.fit(turns)
    df = feature_set.answer(turns, fitted, by_batter=True)
    task_counts = (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .groupby("batter")["task"]
        .nunique()
    )
    assert task_counts[0] > 1 and set(task_counts.drop(0)) == {1}
    assert_same_rows(df, feature_set.answer(turns, fitted))
