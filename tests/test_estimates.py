"""Test that sketches, ratings and clusters stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from platewise.operators.ratings import adjusted_woba
from platewise.operators.sketches import find_frequent_keys
from platewise.plans import batting, exploration, matchups, screening
from platewise.plans.features_sql import FEATURE_COLUMNS, FEATURE_NAMES
from platewise.vocabulary import WOBA_WEIGHTS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def appearances(data_dir):
    return run_sql(data_dir, "FROM plate_appearances").to_pandas()


def assert_quantiles(estimates, values, quantiles):
    values, n = np.sort(values), len(values)
    for name, quantile in quantiles.items():
        lower_rank, upper_rank = np.searchsorted(
            values, [estimates[name] - 1e-9, estimates[name] + 1e-9]
        )
        assert lower_rank < upper_rank
        assert (
            lower_rank + 1 <= (quantile + 0.01) * n + 1
            and upper_rank >= (quantile - 0.01) * n - 1
        )
    assert [estimates[name] for name in quantiles] == sorted(
        estimates[name] for name in quantiles
    )


def test_exit_velocity_quantiles(spark, data_dir, appearances):
    rows = {
        row[:2]: row
        for row in exploration.approx_exit_velocity_quantiles(spark, data_dir).collect()
    }
    groups = appearances.dropna(subset="launch_speed").groupby(["game_year", "events"])[
        "launch_speed"
    ]
    assert {
        key: row.speed_count for key, row in rows.items()
    } == groups.size().to_dict()
    for key, speeds in groups:
        assert_quantiles(rows[key], speeds, exploration.SPEED_PERCENTILES)


def test_feature_quantiles(spark, data_dir):
    rows = {
        row[:2]: row
        for row in screening.approx_feature_quantiles(spark, data_dir).collect()
    }
    values = (
        run_sql(data_dir, FEATURE_COLUMNS)
        .to_pandas()
        .melt("game_year", FEATURE_NAMES)
        .dropna()
    )
    groups = values.groupby(["game_year", "variable"])["value"]
    assert {
        key: row.value_count for key, row in rows.items()
    } == groups.size().to_dict()
    for key, group in groups:
        assert_quantiles(rows[key], group, screening.PERCENTILES)


def test_distinct_counts(spark, data_dir, appearances):
    rows = matchups.approx_distinct_matchups(spark, data_dir).collect()
    assert {row.game_year: row.row_count for row in rows} == appearances.groupby(
        "game_year"
    ).size().to_dict()
    for row in rows:
        season_pdf = appearances[appearances["game_year"] == row.game_year]
        cumulative_pdf = appearances[appearances["game_year"] <= row.game_year]
        pair_counts = [
            len(pdf[["batter", "pitcher"]].drop_duplicates())
            for pdf in (season_pdf, cumulative_pdf)
        ]
        exact_counts = (
            season_pdf["batter"].nunique(),
            season_pdf["pitcher"].nunique(),
            *pair_counts,
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    rows = [
        {"game_year": 2020 + n % 2, "batter": n, "pitcher": n % 5000}
        for n in range(30_000)
    ]
    made_up.write_table(tmp_path / "plain", "plate_appearances", rows)
    for file_index, file_rows in enumerate((rows[::-1], rows[::3])):
        made_up.write_table(
            tmp_path / "plate_appearances.parquet",
            "plate_appearances",
            file_rows,
            f"{file_index}.parquet",
        )
    baseline_df, duplicated_df = (
        matchups.approx_distinct_matchups(spark, directory)
        for directory in (tmp_path / "plain", tmp_path)
    )
    assert_same_rows(baseline_df.drop("row_count"), duplicated_df.drop("row_count"))


def test_frequent_pairs(spark, data_dir, appearances):
    rows = {
        row[:2]: row
        for row in matchups.approx_frequent_matchups(spark, data_dir).collect()
    }
    exact_counts = appearances.groupby(["batter", "pitcher"]).size()
    total = len(appearances)
    assert (
        set(exact_counts[exact_counts > total / 2000].index)
        <= set(rows)
        <= set(exact_counts[exact_counts >= total / 4000].index)
    )
    assert all(
        abs(row.estimated_pa - exact_counts[pair]) <= total / 4000
        for pair, row in rows.items()
    )
    assert {row.total_pa for row in rows.values()} == {total}


def test_sketch_is_bounded_and_retains_evenly_distributed_frequent_key(spark):
    df = spark.range(120_000, numPartitions=3).selectExpr(
        "if(id % 40 = 0, -1, id) AS key"
    )
    estimates = dict(find_frequent_keys(df, ["key"], slots=50).collect())
    assert len(estimates) <= 3 * 50
    assert 3000 - 120_000 / 50 < estimates[-1] <= 3000


def solve_ratings_dense(appearances):
    """Compute reference ratings by solving a dense ridge regression for each season."""
    expected = []
    for year, season_pdf in appearances.groupby("game_year"):
        weights = season_pdf["events"].map(WOBA_WEIGHTS).fillna(0).to_numpy()
        player_dummies = pd.get_dummies(
            season_pdf[["batter", "pitcher"]].astype(str), dtype=float
        )
        design = player_dummies.to_numpy()
        regularized_gram = design.T @ design + 50 * np.eye(design.shape[1])
        effects = np.linalg.solve(
            regularized_gram, design.T @ (weights - weights.mean())
        )
        for name, indicator, effect in zip(player_dummies, design.T, effects):
            role, player = name.split("_")
            woba = {
                "raw_woba": weights @ indicator / indicator.sum(),
                "adjusted_woba": weights.mean() + effect,
            }
            expected.append(
                {
                    "game_year": year,
                    "player_type": role,
                    "player": int(player),
                    "pa": indicator.sum(),
                    **woba,
                }
            )
    return expected


def test_adjusted_woba(spark, data_dir, appearances):
    assert_same_rows(
        batting.opponent_adjusted_woba(spark, data_dir),
        solve_ratings_dense(appearances),
    )


def test_adjusted_woba_converges_for_large_samples_in_separate_leagues(spark):
    df = spark.range(120_000).selectExpr(
        "2020 AS game_year",
        "id % 6 AS batter",
        "id % 2 + 2 * (id % 5 DIV 3) AS pitcher",
        "if(pmod(hash(id), 20) < 2 + id % 6 + 6 * (id % 2), 'hr', 'so') AS events",
    )
    assert_same_rows(
        adjusted_woba(df, max_steps=10), solve_ratings_dense(df.toPandas())
    )


def test_hitter_clusters(spark, data_dir, appearances):
    clustered_df = batting.hitter_clusters(spark, data_dir)
    codes = {"rate_1b": "s", "rate_hr": "hr", "rate_bb": "w", "rate_so": "so"}
    expected = [
        {
            "batter": batter,
            "game_year": year,
            "pa": len(events),
            **{n: (events == c).mean() for n, c in codes.items()},
        }
        for (batter, year), events in appearances.groupby(["batter", "game_year"])[
            "events"
        ]
        if len(events) >= 10
    ]
    assert_same_rows(clustered_df.drop("cluster_id"), expected)
    assert_same_rows(clustered_df, batting.hitter_clusters(spark, data_dir))

    clustered_pdf = clustered_df.toPandas()
    rates = clustered_pdf[list(codes)].to_numpy()
    cluster_ids = clustered_pdf["cluster_id"].to_numpy()
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.square(points - points[cluster_ids == i].mean(axis=0)).sum(axis=1)
            for i in range(4)
        ]
    ).T
    assigned_distances = distances[range(len(cluster_ids)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.75 * np.square(points).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_one_cluster_per_distinct_point_up_to_k(spark, tmp_path, kinds):
    outcomes = ["s", "hr", "w", "so"][:kinds] + ["s"] * 60
    rows = [
        {"batter": batter, "game_year": 2020, "events": code}
        for batter, code in enumerate(outcomes)
    ] * 10
    made_up.write_table(tmp_path, "plate_appearances", rows)
    assert {
        row.cluster_id for row in batting.hitter_clusters(spark, tmp_path).collect()
    } == set(range(kinds))
