"""Tests for what jobs need to run on a cluster: scalable query plans and shared storage."""

import io
import pickle
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from platewise.cluster import checkpointed, checkpoint_reliably, shared_folder
from platewise.models.network import Network
from platewise.operators import ratings
from platewise.operators.cleaning import clean_pitches
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small, semi_join_on_ids, join_lookup
from platewise.plans import exploration, form, rolling
from platewise.plans.training_rows import TrainingRows
from platewise.workspace import Workspace
from tests.comparison import assert_same_rows


def get_final_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )


@pytest.mark.parametrize("build", [TrainingRows.computed, TrainingRows.point_in_time])
def test_features_run_in_jvm_and_broadcast_only_openers_and_parks(
    spark, config, as_if_large, build
):
    plan = get_final_plan(build(Workspace(spark, config)).with_features())
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|CartesianProduct|NestedLoop", plan
    )
    assert plan.count("BroadcastExchange") == 2
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\((batter|pitcher)#\d+L, \d+\)", plan)
        )
        == 2
    )


def test_cleaning_uses_predicate_pushdown_and_column_pruning(
    spark, config, as_if_large
):
    plan = get_final_plan(clean_pitches(Workspace(spark, config).pitches()))
    assert "Exchange" not in plan and re.search(r"PushedFilters: \[.*In\(events", plan)
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 23


def test_report_reads_only_required_columns(spark, config, as_if_large):
    plan = get_final_plan(form.rolling_rate_min_sample(spark, config))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "game_date:date,batter:bigint,events:string"
    ]


def test_rankings_apply_limit_before_shuffle(spark, config, as_if_large):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(form.rolling_woba_leaders(spark, config)),
    )
    assert (
        get_final_plan(exploration.latest_rows(spark, config)).count(
            "TakeOrderedAndProject"
        )
        == 2
    )


def test_densified_daily_series_is_not_shuffled(spark, config, as_if_large):
    plan = get_final_plan(rolling.densify_daily_series(spark, config))
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")


def test_lookup_join_splits_hot_key_across_tasks(spark, as_if_large, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS value"
    )
    joined_df = join_lookup(
        df, aggregate(df, ["key"], size="count(*)"), ["key"], "size"
    )
    partition_ids = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()["task"]
    assert len(partition_ids) == 90_000 and partition_ids.value_counts().max() < 9000


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_table_is_broadcast_only_up_to_row_limit(
    spark, as_if_large, rows, is_broadcast
):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(rows), max_rows=10), "id"
    )
    assert ("Broadcast" in get_final_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        rows,
    )


def test_semi_join_on_many_ids_pushes_down_range_filters(spark, as_if_large, tmp_path):
    spark.range(-5000, 100_000).write.parquet(str(tmp_path / "log"))
    ids_df = spark.range(-3000, -2990).union(spark.range(99_000, 99_900, 3))
    matched_df = semi_join_on_ids(
        spark.read.parquet(str(tmp_path / "log")), ids_df, "id", max_listed=5
    )
    assert (
        "And(GreaterThanOrEqual(id,-3000),LessThanOrEqual(id,-2991))"
        in get_final_plan(matched_df)
    )
    assert_same_rows(matched_df, ids_df)


def test_ratings_are_unchanged_when_players_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    outcome_expr = "if(pmod(hash(id), 3) = 0, 's', 'so') AS events"
    df = spark.range(500).selectExpr(
        "2020 AS game_year", "id % 7 AS batter", "id % 2 AS pitcher", outcome_expr
    )
    expected_df = ratings.adjusted_woba(df)
    monkeypatch.setattr(ratings, "MAX_BROADCAST_ROWS", 3)
    shuffled_df = ratings.adjusted_woba(df)
    assert "Broadcast" not in get_final_plan(shuffled_df)
    assert_same_rows(shuffled_df, expected_df)


def test_checkpoints_and_default_output_use_shared_folder(spark, league_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint_reliably(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert (
        Workspace(spark, league_dir).output_path("features").startswith(checkpoint_dir)
    )


def test_output_path_is_stable_when_shared_folder_changes(
    spark, league_dir, monkeypatch
):
    workspace = Workspace(spark, league_dir)
    path_before = workspace.output_path("features")
    monkeypatch.setattr("platewise.workspace.shared_folder", lambda spark: "/elsewhere")
    assert workspace.output_path("features") == path_before


def test_temporary_checkpoint_deletes_only_its_own_files(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    persistent_df = checkpoint_reliably(spark.range(3))
    checkpoints_before = list_checkpoints()
    with checkpointed(persistent_df) as temp_df:
        (temp_checkpoint,) = list_checkpoints() - checkpoints_before
        assert temp_df.count() == 3
    assert not temp_checkpoint.exists() and persistent_df.count() == 3


def test_task_code_unpickles_without_package_installed():
    class ExecutorUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("platewise")
            return super().find_class(module, name)

    payload = cloudpickle.dumps(Network.of([(np.eye(2), np.ones(2))]))
    assert ExecutorUnpickler(io.BytesIO(payload)).load().logits(
        np.array([[1.0, 2.0]])
    ).tolist() == [[2.0, 3.0]]


def test_rejects_cluster_without_shared_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_job_does_not_modify_session_conf(spark, config, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    conf_before = spark.conf.getAll
    checkpoint_reliably(Workspace(spark, config).appearances.distinct())
    assert spark.conf.getAll == conf_before
