"""Skew handling must distribute hot keys across tasks without changing results."""

import pytest

from platewise.operators import skew
from platewise.operators.grouping import aggregate
from platewise.operators.joins import join_lookup
from platewise.operators.ordering import sort_globally
from platewise.operators.stages import HeadToHead
from platewise.plans import features, features_sql, ingest, ingest_sql
from platewise.workspace import Workspace
from tests.comparison import assert_same_rows, run_sql
from tests.test_scaling import get_final_plan

NUM_ROWS = 150_000


@pytest.fixture(autouse=True)
def many_tasks_and_no_help_from_spark(set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates of one row, all in the same input partition."""
    ids_df = spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        f"if(id < {NUM_ROWS // 3}, 0, id) AS id"
    )
    return ids_df.selectExpr("*", "id % 4999 AS key")


def max_partition_rows(df) -> int:
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_only_skewed_key_is_detected_as_hot(spark, crowded):
    by_key, by_id_and_key = skew.find_hot_keys(crowded, ["key"], ["id", "key"])
    assert [*by_key, *by_id_and_key] == list(
        spark.sql("SELECT hash(0L), hash(0L, 0L)").first()
    )
    assert (
        skew.find_hot_keys(crowded.where("id > 0"), ["key"])
        == skew.find_hot_keys(crowded.limit(0), ["key"])
        == [{}]
    )


def test_salted_lookup_is_balanced_and_matches_plain_join(crowded):
    sizes_df = aggregate(crowded.where("key != 7"), ["key"], size="count(*)")
    (hot_keys,) = skew.find_hot_keys(crowded, ["key"])
    joined_df = join_lookup(crowded, sizes_df, ["key"], "size", hot_keys=hot_keys)
    assert max_partition_rows(joined_df) < NUM_ROWS / 8
    assert_same_rows(joined_df, crowded.join(sizes_df, "key", "left"))


def test_global_sort_splits_duplicates_across_partitions(crowded):
    sorted_df = sort_globally(crowded, "key")
    assert max_partition_rows(sorted_df) < NUM_ROWS / 8
    keys = sorted_df.toPandas()["key"]
    assert len(keys) == NUM_ROWS and keys.is_monotonic_increasing


def test_row_ids_are_independent_of_input_order(spark):
    asc_df, desc_df = (
        spark.range(*bounds, 1).selectExpr("id % 7 AS x")
        for bounds in [(0, 50, 1), (49, -1, -1)]
    )
    assert_same_rows(skew.with_row_id(asc_df), skew.with_row_id(desc_df))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.build_feature_matrix, features_sql.FEATURE_MATRIX),
        (features.compose_feature_stages, features_sql.SCORE_FORM_AND_PAIR_FEATURES),
        (ingest.scan_pitch_csv, ingest_sql.PITCHES_READ_BACK),
    ],
    ids=["features", "stages", "pitch files"],
)
def test_salted_jobs_match_reference_sql(
    spark, league_dir, monkeypatch, job, statement
):
    # The test league is too small for the default sample fraction to detect its hot key.
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    assert all(
        skew.find_hot_keys(
            Workspace(spark, league_dir).appearances, ["batter", "game_date"]
        )
    )
    assert_same_rows(job(spark, league_dir), run_sql(league_dir, statement))


def test_fitted_stage_salts_key_that_is_hot_only_at_transform_time(crowded):
    df = crowded.selectExpr("key AS batter", "key AS pitcher", "'s' AS events")
    model = HeadToHead(name="pair", columns=["pa"]).fit(df.distinct())
    assert max_partition_rows(model.transform(df)) < NUM_ROWS / 8


def test_global_sort_scales_task_count_with_rows_and_does_not_sort_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr("platewise.cluster.VALUES_PER_TASK", NUM_ROWS // 50)
    sorted_df = sort_globally(
        spark.range(NUM_ROWS, numPartitions=1).selectExpr("hash(id) AS key"), "key"
    )
    assert "Sort" not in get_final_plan(sorted_df).partition("Exchange")[2]
    assert max_partition_rows(sorted_df) < NUM_ROWS / 25
    assert sorted_df.toPandas()["key"].is_monotonic_increasing
