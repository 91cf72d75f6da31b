"""A job that fails between two writes must not lose or duplicate rows when it is rerun."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from platewise.config import TrainingSettings
from platewise.operators.cleaning import group_measurements
from platewise.plans import features, features_sql, incremental_sql
from platewise.plans.end_to_end import SAMPLE_FEATURES, run_all_stages
from platewise.schemas import PITCH_FILE_KEY, PITCH_KEY, PITCHES_SCHEMA
from platewise.sources.merging import upsert_versions
from platewise.streaming import appearances, appearances_sql, pitches, pitches_sql
from platewise.streaming.matchups import stream_score_matchups
from platewise.workspace import Workspace
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    read_output_rows,
    read_output_table,
    run_sql,
)


def test_features_are_unchanged_after_shuffle_output_loss(
    spark, config, losing_shuffles
):
    with losing_shuffles():
        actual = features.build_feature_matrix(spark, config).toArrow()
    assert_same_rows(actual, run_sql(config.data_dir, features_sql.FEATURE_MATRIX))


def test_landing_resumes_without_duplicating_records(
    spark, config, stop_before, tmp_path
):
    baseline_config = replace(config, output_dir=str(tmp_path / "unbroken"))
    pitches.stream_land_downloads(spark, baseline_config)
    with stop_before("/landed_attempts/_commits/0*2.json"):
        pitches.stream_land_downloads(spark, config)
    pitches.stream_land_downloads(spark, config)
    for table in (
        "landed_pitches",
        "quarantine/landed_pitches",
        "quarantine/unusable_bodies",
    ):
        assert_same_rows(
            read_output_table(spark, config, table),
            read_output_table(spark, baseline_config, table),
        )

    downstream = Workspace(
        spark,
        replace(config, inputs={"pitches": f"{config.output_dir}/landed_pitches"}),
    )
    assert downstream.pitches().columns == PITCHES_SCHEMA.names


def test_scoring_resumes_without_duplicating_predictions(
    spark, config, stop_before, league
):
    with stop_before("/quarantine/matchup_predictions/_commits/0*2.json"):
        stream_score_matchups(spark, config)
    predictions = stream_score_matchups(spark, config).collect()
    rejected = read_output_rows(spark, config, "quarantine/matchup_predictions")
    assert sorted(row.matchup_id for row in predictions + rejected) == [
        *range(len(league["planned_matchups"]))
    ]
    assert len(list(Path(config.output_dir, "statistics").iterdir())) == 1


def test_stream_ingests_files_that_arrive_between_runs(spark, config, league, tmp_path):
    inbox = tmp_path / "inbox"
    rows = league["plate_appearances"]
    inbox.mkdir()
    config = replace(
        config, inboxes={"plate_appearances": str(inbox)}, files_per_batch=1
    )
    assert appearances.stream_daily_player_totals(spark, config).isEmpty()
    for index, batch in enumerate((rows[:500], rows[500:])):
        made_up.write_table(inbox, "plate_appearances", batch, f"{index}.parquet")
        totals_df = appearances.stream_daily_player_totals(spark, config)
    assert_same_rows(
        totals_df, run_sql(config.data_dir, appearances_sql.DAILY_BATTER_TOTALS)
    )


@pytest.mark.parametrize(
    "files",
    [["a"], ["a", "b", "c", "d"], ["lot=1/a", "lot=2/a"]],
    ids=["one", "many", "folders"],
)
def test_stream_without_inbox_ingests_files_added_to_source_table(
    spark, config, league, tmp_path, files
):
    def add_file(name: str, rows: list[dict]) -> None:
        path = tmp_path / "plate_appearances.parquet" / f"{name}.parquet"
        made_up.write_table(path.parent, "plate_appearances", rows, path.name)

    rows = league["plate_appearances"]
    stream_config = replace(config, data_dir=str(tmp_path))
    for index, name in enumerate(files):
        add_file(name, rows[index : 700 : len(files)])
    appearances.stream_head_to_head(spark, stream_config)
    add_file(files[0].replace("1", "3") + "2", rows[700:])
    expected = run_sql(config.data_dir, appearances_sql.HEAD_TO_HEAD_RECORDS)
    assert_same_rows(appearances.stream_head_to_head(spark, stream_config), expected)


def test_single_file_stream_ingests_appended_rows_and_fails_on_deleted_rows(
    spark, config, league, tmp_path
):
    def write_and_stream(rows: list[dict]):
        made_up.write_table(tmp_path, "plate_appearances", rows)
        return appearances.stream_head_to_head(
            spark, replace(config, data_dir=str(tmp_path))
        )

    write_and_stream(league["plate_appearances"][:700])
    for _ in range(2):
        assert_same_rows(
            write_and_stream(league["plate_appearances"]),
            run_sql(tmp_path, appearances_sql.HEAD_TO_HEAD_RECORDS),
        )
    with pytest.raises(ValueError, match="has lost rows"):
        write_and_stream(league["plate_appearances"][1:])


def test_partition_is_compacted_after_repeated_upserts(spark, config):
    table = Workspace(spark, replace(config, writes_per_compaction=2)).table(
        "current", ["season"]
    )
    for batch_id in range(3):
        key_exprs = (f"{batch_id} AS {name}" for name in (*PITCH_KEY, "fetched_at"))
        upsert_versions(table, spark.range(1).selectExpr(*key_exprs, "2020 AS season"))
    assert (len(table.folders()), table.read().count()) == (1, 3)


def test_quarantined_records_are_removed_when_superseded_by_lower_attempt(
    spark, config, tmp_path
):
    config = replace(config, inboxes={"pitch_downloads": str(tmp_path / "inbox")})
    # The truncated record is synthetic test data.
    for attempt, records, malformed_count in [
        (2, "cut,off", 1),
        (1, made_up.format_csv([{"game_pk": 1}]), 0),
    ]:
        row = {
            "download_id": attempt,
            "request_id": 1,
            "attempt": attempt,
            "season": 2020,
            "team": "KLN",
        }
        row["body"] = f"{made_up.HEADER}\n{records}".encode()
        made_up.write_table(
            tmp_path / "inbox", "pitch_downloads", [row], f"{attempt}.parquet"
        )
        pitches.stream_land_downloads(spark, config)
        assert (
            read_output_table(spark, config, "quarantine/landed_pitches").count()
            == malformed_count
        )


def test_late_arriving_older_versions_do_not_change_counts(
    spark, config, league, tmp_path
):
    newest_first = sorted(
        league["pitches"], key=lambda row: row["fetched_at"], reverse=True
    )
    for index, batch in enumerate((newest_first[:400], newest_first[300:])):
        os.utime(
            made_up.write_table(
                tmp_path / "inbox", "pitches", batch, f"{index}.parquet"
            ),
            (index, index),
        )
    config = replace(
        config, inboxes={"pitches": str(tmp_path / "inbox")}, files_per_batch=1
    )
    expected = run_sql(config.data_dir, pitches_sql.CURRENT_EVENT_COUNTS)
    assert_same_rows(pitches.stream_outcome_counts(spark, config), expected)


def test_upserts_are_order_independent_and_rewrite_only_affected_partitions(
    spark, config, league, tmp_path
):
    workspace = Workspace(spark, config)
    table = workspace.table("current", partition_by=PITCH_FILE_KEY)
    versions_df = workspace.read("pitches")
    early_df = versions_df.where("year(fetched_at) < 2020")
    late_df = versions_df.where("year(fetched_at) >= 2020")
    for batch_df in (late_df, early_df, late_df):
        upsert_versions(table, batch_df)
    assert_same_rows(
        group_measurements(table.read()),
        run_sql(config.data_dir, incremental_sql.CURRENT_PITCHES),
    )

    folders_before = set(table.folders())
    pitch = max(league["pitches"], key=lambda row: row["fetched_at"])
    correction_path = made_up.write_table(
        tmp_path, "pitches", [{**pitch, "fetched_at": datetime(2030, 1, 1)}]
    )
    upsert_versions(table, spark.read.parquet(correction_path))
    assert (
        len(folders_before - set(table.folders()))
        == len(set(table.folders()) - folders_before)
        == 1
    )


def test_features_from_saved_stats_need_no_appearances_and_ignore_incomplete_snapshot(
    spark, config, league, stop_before, tmp_path
):
    features.build_feature_matrix(spark, config)
    subset_path = made_up.write_table(
        tmp_path, "plate_appearances", league["plate_appearances"][:50]
    )
    with stop_before("/statistics/.*/_contents.json"):
        features.build_feature_matrix(
            spark, replace(config, inputs={"plate_appearances": subset_path})
        )
    assert len(list(Path(config.output_dir, "statistics").iterdir())) == 2

    no_appearances_config = replace(
        config, inputs={"plate_appearances": str(tmp_path / "nowhere")}
    )
    expected = run_sql(config.data_dir, features_sql.PLANNED_MATCHUP_FEATURES)
    assert_same_rows(
        features.features_from_saved_stats(spark, no_appearances_config), expected
    )
    rejected = read_output_rows(spark, config, "quarantine/planned_matchups")
    assert len(rejected) + expected.num_rows == len(league["planned_matchups"])

    other_range = replace(config.training_range, end=datetime(2020, 1, 1).date())
    with pytest.raises(ValueError, match="was fitted with"):
        features.features_from_saved_stats(
            spark, replace(config, training_range=other_range)
        )


def test_pipeline_resumes_after_failure_and_reruns_only_affected_stages(
    spark, config, league, stop_before, tmp_path
):
    def count_writes(table: str) -> int:
        return 1 + len(list(Path(config.output_dir).glob(f"_{table}.superseded/*")))

    config = replace(config, training=TrainingSettings(epochs=2, hidden_layers=(8,)))
    with stop_before("/_split.drafts/"):
        run_all_stages(spark, config)
    predictions = run_all_stages(spark, config).toPandas()
    assert [
        count_writes(table)
        for table in ("plate_appearances", "features", "split", "predictions")
    ] == [1, 1, 1, 1]
    assert -np.log(
        predictions["p_label"][predictions["split_name"] == "train"]
    ).mean() < np.log(14)

    staging_dir = tmp_path / "staged"
    (document,) = read_output_rows(spark, config, "park_factors")
    made_up.write_table(
        staging_dir, "park_factor_files", [{"edition": 1, "doc": document.value}]
    )
    made_up.write_table(staging_dir, "season_openers", league["season_openers"])
    cleaned_rows = (
        read_output_table(spark, config, "plate_appearances").toArrow().to_pylist()
    )
    made_up.write_table(staging_dir, "plate_appearances", cleaned_rows)
    expected = run_sql(staging_dir, features_sql.FEATURE_COLUMNS)
    cols = [*PITCH_KEY, "label", *SAMPLE_FEATURES]
    assert_same_rows(
        read_output_table(spark, config, "predictions").select(*cols),
        expected.drop_null().select(cols),
    )
    assert (
        len(read_output_rows(spark, config, "quarantine/null_features"))
        == expected.num_rows - len(predictions)
        > 0
    )

    run_all_stages(spark, replace(config, seed=7))
    assert [
        count_writes(table)
        for table in ("plate_appearances", "features", "split", "predictions")
    ] == [1, 1, 2, 2]

    inputs = {"pitches": str(tmp_path / "growing")}
    for index, rows in enumerate((league["pitches"][:400], league["pitches"][400:])):
        made_up.write_table(tmp_path / "growing", "pitches", rows, f"{index}.parquet")
        run_all_stages(spark, replace(config, inputs=inputs))
    assert run_all_stages(spark, replace(config, inputs=inputs)).count() == len(
        predictions
    )
    assert [
        count_writes(table)
        for table in ("plate_appearances", "features", "split", "predictions")
    ] == [3, 3, 4, 4]
