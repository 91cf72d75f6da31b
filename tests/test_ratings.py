from contextlib import ExitStack

from platewise.operators import ratings
from tests.test_scaling import get_final_plan


def test_pair_join_keeps_each_season_in_few_partitions_without_shuffling_pairs(
    spark, set_conf, monkeypatch
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(ratings, "MAX_BROADCAST_ROWS", 3)
    columns = (
        "int(2000 + id % 16) AS game_year",
        "id % 31 AS batter",
        "id % 17 AS pitcher",
        "'s' AS events",
    )
    df = spark.range(20_000).selectExpr(*columns)
    join_key = ["game_year", "pitcher"]
    with ExitStack() as stack:
        pairs_df = ratings._RatingEquations(df, 50, stack)._pairs_with(
            df.select(*join_key).distinct(), join_key
        )
        plan_above_scan, cache_scan, _ = get_final_plan(pairs_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_scan
        season_partitions = pairs_df.selectExpr(
            "game_year", "spark_partition_id()"
        ).toPandas()
    assert len(season_partitions) == 16 * 31 * 17
    assert (
        len(season_partitions.drop_duplicates())
        < 16 + spark.sparkContext.defaultParallelism
    )
