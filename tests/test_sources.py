"""Tests for reading and writing pitch files, exports, CSV and JSON inputs, and stored tables."""

import csv
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from platewise.plans import features, features_sql, ingest, ingest_sql, quality
from platewise.schemas import (
    APPEARANCES_SCHEMA,
    PITCH_FILE_SCHEMA,
    PITCH_FILE_HEADER,
    PITCH_KEY,
)
from platewise.sources import filesystem
from platewise.sources.exports import Export
from platewise.sources.formats import read_csv_inferred
from platewise.sources.pitch_files import read_pitch_files
from platewise.sources.stored_table import StoredTable
from platewise.workspace import Workspace
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    read_output_rows,
    read_output_table,
    run_sql,
)


def write_pitch_file(
    path: Path, rows: list[dict], step: int = 1, encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        lines = [
            PITCH_FILE_HEADER,
            *([row[name] for name in PITCH_FILE_SCHEMA.names] for row in rows),
        ]
        csv.writer(file, lineterminator="\n").writerows(line[::step] for line in lines)


def read_output_csv_files(config, name: str) -> list[list[dict]]:
    """Return the records of each CSV file in an output table, ordered by file name."""
    contents = (
        path.read_text(encoding="utf-8")
        for path in sorted(Path(config.output_dir, name).glob("*.csv"))
    )
    return [list(csv.DictReader(text.splitlines(keepends=True))) for text in contents]


@pytest.fixture
def raw_files(league, tmp_path) -> tuple[str, list[dict]]:
    """Write four pitch CSVs (one with reversed columns, one with a BOM) and return their directory and rows."""
    overrides = {
        "description": "ball",
        "launch_speed": 88.5,
        "on_1b": 660271.0,
        "on_2b": None,
        "on_3b": None,
    }
    rows = [
        {name: None if val == "" else val for name, val in row.items()} | overrides
        for row in league["pitches"]
    ]
    file_options = {
        (2019, "007"): {},
        (2019, "FJD"): {"step": -1},
        (2020, "007"): {"encoding": "utf-8-sig"},
        (2020, "FJD"): {},
    }
    for (season, team), options in file_options.items():
        partition_rows = [
            row for row in rows if (row["season"], row["team"]) == (season, team)
        ]
        write_pitch_file(
            tmp_path / "raw" / str(season) / f"{team}.csv", partition_rows, **options
        )
    return str(tmp_path / "raw"), [
        row for row in rows if (row["season"], row["team"]) in file_options
    ]


@pytest.mark.parametrize(("seasons", "teams"), [(None, None), ([2019], ["FJD"])])
def test_raw_pitch_files_are_unioned_by_name(
    spark, config, raw_files, tmp_path, seasons, teams
):
    raw_dir, rows = raw_files
    requested_rows = [
        row
        for row in rows
        if seasons is None or (row["season"] in seasons and row["team"] in teams)
    ]
    made_up.write_table(tmp_path, "pitches", requested_rows)
    config = replace(config, inputs={"pitches": raw_dir}, seasons=seasons, teams=teams)
    expected = run_sql(tmp_path, ingest_sql.CLEANED_APPEARANCES)
    assert_same_rows(ingest.prepare_plate_appearances(spark, config), expected)
    assert_same_rows(read_output_table(spark, config, "plate_appearances"), expected)


def test_missing_requested_file_raises(spark, config, raw_files):
    with pytest.raises(FileNotFoundError, match="2021/FJD"):
        read_pitch_files(spark, raw_files[0], [2020, 2021], ["FJD"])
    with pytest.raises(FileNotFoundError, match="2020/KLN"):
        ingest.prepare_plate_appearances(
            spark, replace(config, seasons=[2020], teams=["FJD", "KLN"])
        )


def test_empty_file_selection_writes_empty_table(spark, config, raw_files):
    ingest.prepare_plate_appearances(
        spark, replace(config, inputs={"pitches": raw_files[0]}, seasons=[])
    )
    df = read_output_table(spark, config, "plate_appearances")
    assert df.isEmpty() and df.columns == APPEARANCES_SCHEMA.names


def test_header_mismatch_raises(spark, raw_files):
    path = Path(raw_files[0], "2020", "FJD.csv")
    path.write_text(
        path.read_text(encoding="utf-8").replace("launch_speed,", "exit_speed,", 1),
        encoding="utf-8",
    )
    with pytest.raises(ValueError, match="exit_speed"):
        read_pitch_files(spark, raw_files[0])


def test_rerun_overwrites_appearances_and_quarantine(spark, config):
    for _ in range(2):
        ingest.prepare_plate_appearances(spark, config)
    audit_counts = (
        quality.audit_dropped_events(spark, config)
        .toPandas()
        .groupby("fate")["row_count"]
        .sum()
    )
    assert (
        read_output_table(spark, config, "plate_appearances").count()
        == audit_counts["kept"]
    )
    assert (
        read_output_table(spark, config, "quarantine/undated_pitches").count()
        == audit_counts["bad_date"]
        > 0
    )


def test_multi_file_export_is_globally_sorted(spark, config, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "70",
        }
    )
    numbered_df = ingest.export_newest_first(spark, config)
    # Executor loss changes how files are packed into tasks, which must not affect line numbers.
    set_conf({"spark.sql.files.minPartitionNum": "3"})
    assert_same_rows(
        numbered_df, run_sql(config.data_dir, ingest_sql.APPEARANCES_NEWEST_FIRST)
    )

    files = read_output_csv_files(config, "export")
    sort_keys = [
        (row["game_date"], *(int(row[name]) for name in PITCH_KEY))
        for rows in files
        for row in rows
    ]
    assert len(files) > 20 and sort_keys == sorted(sort_keys, reverse=True)
    assert all(list(rows[0]) == APPEARANCES_SCHEMA.names for rows in files)


def test_builds_features_from_csv_and_json_inputs(spark, config, league, tmp_path):
    ingest.export_newest_first(spark, config)
    export_dir = f"{config.output_dir}/export"
    factors_path = tmp_path / "factors.json"
    factors_path.write_text(
        max(league["park_factor_files"], key=lambda row: row["edition"])["doc"]
    )
    config = replace(
        config,
        inputs={
            "plate_appearances": export_dir,
            "park_factor_files": str(factors_path),
        },
    )
    features.build_feature_matrix(spark, config)

    expected = run_sql(config.data_dir, features_sql.FEATURE_COLUMNS).drop_columns(
        "game_year"
    )
    assert_same_rows(read_output_table(spark, config, "features"), expected)
    assert list(read_output_csv_files(config, "features")[0][0]) == [
        *PITCH_KEY,
        *features_sql.FEATURE_NAMES,
        "label",
    ]
    rejected = read_output_rows(spark, config, "quarantine/features")
    after_warm_up = [
        row
        for row in league["plate_appearances"]
        if str(row["game_date"]) >= "2009-02-26"
    ]
    assert len(rejected) + expected.num_rows == len(after_warm_up)
    assert {row.reason for row in rejected} == {"unknown_outcome", "no_park_factors"}


def test_validation_writes_each_appearance_to_exactly_one_output(spark, config, league):
    errors = quality.validate_appearances(spark, config).collect()
    valid_rows = read_output_rows(spark, config, "sound_appearances")
    invalid_rows = read_output_rows(spark, config, "quarantine/faulty_appearances")
    keys = [tuple(row[name] for name in PITCH_KEY) for row in valid_rows + invalid_rows]
    assert sorted(keys) == sorted(
        {tuple(row[name] for name in PITCH_KEY) for row in league["plate_appearances"]}
    )
    assert valid_rows and sum(len(row.faults) for row in invalid_rows) == len(errors)


def test_types_are_inferred_unless_overridden(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(
        'team,runner,pitcher.1,speed,note\n007,660271.0,5000000000,,"two\nlines"\n012,,1,99.5,x\n'
    )
    df = read_csv_inferred(spark, str(path), {"team": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "double",
        "bigint",
        "double",
        "string",
    ]
    assert tuple(df.first()) == ("007", 660271.0, 5_000_000_000, None, "two\nlines")
    with pytest.raises(ValueError, match="batter"):
        read_csv_inferred(spark, str(path), {"batter": "bigint"})


@pytest.mark.parametrize("kind", [Export, StoredTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table")).replace(spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9, numPartitions=1).selectExpr(
                "if(id = 8, raise_error('on purpose'), id) AS id"
            )
        )
    assert kind.find(spark, table.path).read().count() == 3


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingest.land_pitch_downloads, "pitch_files"),
        (ingest.prepare_plate_appearances, "plate_appearances"),
        (features.build_feature_matrix, "features"),
    ],
    ids=["pitch files", "appearances", "features"],
)
def test_plain_csv_read_of_configured_path_is_unchanged_after_rerun(
    spark, config, tmp_path, job, name
):
    config = replace(config, outputs={name: str(tmp_path / "elsewhere" / "table")})
    snapshots = []
    for _ in range(2):
        job(spark, config)
        snapshots.append(
            spark.read.csv(
                config.outputs[name], header=True, multiLine=True, escape='"'
            ).toArrow()
        )
    assert snapshots[0].num_rows > 0 and not Path(config.output_dir, name).exists()
    assert_same_rows(*snapshots)


@pytest.mark.parametrize("keep_other_partitions", [False, True])
def test_interrupted_swap_leaves_one_complete_version(
    spark, tmp_path, monkeypatch, keep_other_partitions
):
    def make_version_df(version: int):
        return spark.range(2).selectExpr(f"{version} AS version", "id AS team")

    def move_or_interrupt(*args):
        if not next(remaining_moves):
            raise InterruptedError
        move(*args)

    table = Export(spark, str(tmp_path / "table"), "csv", ["team"]).replace(
        make_version_df(0)
    )
    move = filesystem.move
    for max_moves in range(7 if keep_other_partitions else 3):
        remaining_moves = iter(range(max_moves, -1, -1))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "move", move_or_interrupt)
            table.replace(make_version_df(max_moves or -1), keep_other_partitions)
        assert_same_rows(
            Export.find(spark, table.path).read(), make_version_df(max_moves)
        )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not replaced"):
        Export(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_pandas_pitch_files_are_read_without_data_loss(
    spark, config, raw_files, tmp_path
):
    rows = [{**row, "batter": 2**62 + 1} for row in raw_files[1]]
    made_up.write_table(tmp_path, "pitches", rows)
    path = tmp_path / "by_pandas" / "2019" / "FJD.csv"
    path.parent.mkdir(parents=True)
    pdf = pd.DataFrame(rows)[PITCH_FILE_SCHEMA.names].set_axis(
        PITCH_FILE_HEADER, axis=1
    )
    assert pdf["inning"].dtype == float
    config = replace(config, inputs={"pitches": str(tmp_path / "by_pandas")})
    expected = run_sql(tmp_path, ingest_sql.CLEANED_APPEARANCES)

    pdf.to_csv(path, index=False)
    assert_same_rows(ingest.prepare_plate_appearances(spark, config), expected)
    pdf.drop(columns="spin_axis").assign(bat_speed=71.5).to_csv(path)
    assert_same_rows(
        ingest.prepare_plate_appearances(spark, config, any_header=True), expected
    )


@pytest.mark.parametrize(
    ("description", "is_split"), [('say "hi", twice', True), ("two\nlines", False)]
)
def test_pandas_appearances_csv_is_fully_read_and_split_unless_multiline(
    spark, config, league, tmp_path, set_conf, description, is_split
):
    overrides = {"description": description, "launch_speed": 99.5}
    rows = [
        row | overrides for row in league["plate_appearances"] if "" not in row.values()
    ]
    pd.DataFrame(rows)[APPEARANCES_SCHEMA.names].to_csv(
        tmp_path / "appearances.csv", index=False
    )
    set_conf({"spark.sql.files.maxPartitionBytes": "20k"})
    config = replace(
        config, inputs={"plate_appearances": str(tmp_path / "appearances.csv")}
    )
    appearances_df = Workspace(spark, config).appearances
    assert (appearances_df.rdd.getNumPartitions() > 4) == is_split
    assert_same_rows(appearances_df, rows)


@pytest.mark.parametrize(
    "misfit",
    [{"inning": "3.5"}, {"inning": "3rd"}, {"launch_speed": "fast"}, {"batter": 2**63}],
)
def test_type_mismatch_raises_or_is_quarantined(
    spark, config, raw_files, tmp_path, misfit
):
    valid_row = {**raw_files[1][0], "events": "single"}
    write_pitch_file(
        tmp_path / "odd" / "2019" / "KLN.csv", [valid_row, valid_row | misfit]
    )
    config = replace(config, inputs={"pitches": str(tmp_path / "odd")})
    with pytest.raises(Exception, match=f"{[*misfit][0]} must be of type"):
        ingest.prepare_plate_appearances(spark, config)
    assert ingest.import_pitch_files(spark, config).count() == 1
    (rejected,) = read_output_rows(spark, config, "quarantine/imported_pitches")
    ((name, value),) = misfit.items()
    assert (rejected.reason, rejected[name]) == (f"misfit in {name}", str(value))


@pytest.mark.parametrize("fields", [40, 93])
def test_record_with_wrong_field_count_raises_or_is_quarantined(
    spark, config, raw_files, fields
):
    raw_dir, rows = raw_files
    # Append a synthetic malformed record with an event that cleaning does not filter out.
    with Path(raw_dir, "2020", "FJD.csv").open("a") as file:
        file.write(",".join(["single"] * fields) + "\n")
    config = replace(config, inputs={"pitches": raw_dir})
    assert ingest.import_pitch_files(spark, config).count() == len(rows)
    assert [
        row.reason
        for row in read_output_rows(spark, config, "quarantine/imported_pitches")
    ] == ["malformed"]
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.prepare_plate_appearances(spark, config)


def test_import_reports_schema_drift_and_rejects_missing_required_columns(
    spark, config, tmp_path
):
    required_fields = dict.fromkeys(APPEARANCES_SCHEMA.names, "1.0")
    for season, row in {
        2019: required_fields,
        2020: {"feed": " b ", **required_fields, "pitcher.1": "7"},
    }.items():
        (tmp_path / "mixed" / str(season)).mkdir(parents=True)
        pd.DataFrame([row]).to_csv(
            tmp_path / "mixed" / str(season) / "A+ %.csv", index=False
        )
    config = replace(config, inputs={"pitches": str(tmp_path / "mixed")})
    imported_df = ingest.import_pitch_files(spark, config)
    assert imported_df.columns == [*PITCH_FILE_SCHEMA.names, "season", "team", "feed"]
    selected_df = imported_df.select(
        "season", "team", "inning", "events", "pitcher_1", "feed"
    )
    assert sorted(selected_df.collect()) == [
        (2019, "A+ %", 1, "1.0", None, None),
        (2020, "A+ %", 1, "1.0", 7, " b "),
    ]
    report = sorted(read_output_rows(spark, config, "reports/headers"))
    assert [(row.further, len(row.missing.split())) for row in report] == [
        (None, 69),
        ("feed", 68),
    ]

    pd.DataFrame([required_fields]).drop(columns="stand").to_csv(
        tmp_path / "mixed" / "2020" / "KLN.csv", index=False
    )
    with pytest.raises(ValueError, match="stand"):
        ingest.import_pitch_files(spark, config)


def test_partition_overwrite_is_dynamic_and_batch_append_is_idempotent(spark, tmp_path):
    def make_df(value: int, *teams):
        return spark.createDataFrame(
            [(value, team) for team in teams], "value int, team string"
        )

    table = StoredTable(spark, str(tmp_path / "table"), partition_by=["team"]).write(
        make_df(1, "007", "a/b%", None)
    )
    initial_folders = set(table.folders())
    table.write(make_df(2, "a/b%"))
    for _ in range(2):
        table.append(make_df(3, None), batch=5)
    assert sorted(table.read().collect(), key=str) == [
        (1, "007"),
        (1, None),
        (2, "a/b%"),
        (3, None),
    ]
    assert (
        set(table.superseded_folders())
        == initial_folders - set(table.folders())
        != set()
    )
    assert table.has_batch(5)
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, table.path)


def test_concurrent_write_conflict_raises(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path / "table")) for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    for folder in ("a[1]", "a1"):
        filesystem.write_json(spark, f"{tmp_path}/{folder}/{len(folder)}.json", {})
    assert filesystem.find(spark, f"{tmp_path}/a[1]", "*.json") == ["4.json"]
