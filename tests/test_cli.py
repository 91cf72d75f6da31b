"""Test the CLI and configuration loading."""

from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from platewise import cli
from platewise.config import JobConfig
from platewise.workspace import Workspace
from tests.comparison import read_output_rows

ROOT = Path(__file__).parent.parent


def test_lists_jobs_with_descriptions(capsys):
    cli.main([])
    assert (
        "build_feature_matrix\n    Build the training table" in capsys.readouterr().out
    )


def test_readme_lists_all_jobs():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def test_job_accepts_config_and_parameters_and_saves_result(
    spark, config, league, tmp_path, capsys
):
    path = tmp_path / "config.yaml"
    path.write_text(
        yaml.safe_dump(
            {"data_dir": config.data_dir, "output_dir": str(tmp_path / "overridden")}
        )
    )
    options = [
        f"--config={path}",
        f"--output-dir={config.output_dir}",
        "--set=column=inning",
        "--save",
    ]
    cli.main(["rows_with_null", *options])
    saved_rows = read_output_rows(spark, config, "results/rows_with_null")
    assert (
        len(saved_rows)
        == sum(row["inning"] is None for row in league["plate_appearances"])
        > 0
    )
    assert "launch_speed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job",
        "latest_rows --set rows=3",
        "latest_rows --set 3",
        "latest_rows --save",
    ],
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())


def test_example_config_matches_defaults():
    example = JobConfig.from_mapping(
        yaml.safe_load((ROOT / "examples" / "config.yaml").read_text(encoding="utf-8"))
    )
    training = replace(
        example.training, hidden_layers=tuple(example.training.hidden_layers)
    )
    assert (
        replace(example, data_dir=None, output_dir=None, training=training)
        == JobConfig()
    )


def test_major_league_config_matches_lookup_tables(spark):
    text = (ROOT / "examples" / "major_league.yaml").read_text(encoding="utf-8")
    config = JobConfig.from_mapping(
        yaml.safe_load(text.replace("/data/baseball", str(ROOT / "examples")))
    )
    teams, openers = (
        dict(Workspace(spark, config).read(name).collect())
        for name in ("club_names", "season_openers")
    )
    assert len(set(teams.values())) == 30 and all(
        teams[correction.club_name] == correction.team
        for correction in config.park_corrections
    )
    assert (
        [day.year for day in openers.values()] == list(openers) == [*range(1999, 2024)]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"validation_shares": 0.1},
        {"validation_share": 1.0},
        {"training": {"epochs": 0}},
        {"training_range": {"start": "2020-01-02", "end": "2020-01-01"}},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises((TypeError, ValueError)):
        JobConfig.from_mapping(settings)
