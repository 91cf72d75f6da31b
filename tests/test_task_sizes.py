"""Tests that task count grows with row count while task size stays bounded, even for small input files."""

import pytest

from platewise import cluster
from platewise.models.lineups import starting_lineups
from platewise.operators import skew
from platewise.operators.cleaning import with_validation_errors
from platewise.operators.grouping import count_duplicates
from platewise.workspace import Workspace
from tests.comparison import assert_same_rows
from tests.test_skew import max_partition_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(cluster, "VALUES_PER_TASK", 23 * 1000)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)


def test_appearance_validation_has_bounded_partition_size(spark, sample_dir):
    tables = map(
        Workspace(spark, sample_dir).read,
        ("plate_appearances", "club_names", "season_openers"),
    )
    assert max_partition_rows(with_validation_errors(*tables)) < 2500


def test_starting_lineups_have_bounded_partition_size(spark, sample_dir):
    assert (
        max_partition_rows(starting_lineups(Workspace(spark, sample_dir).appearances))
        < 600
    )


def test_hot_key_duplicates_are_counted_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id < 20000, 0, id) AS key")
    repartitioned_df = skew.repartition_for_aggregation(df, ["key"])
    assert max_partition_rows(repartitioned_df) < 20_000
    assert_same_rows(count_duplicates(repartitioned_df), count_duplicates(df))
