"""Imports parse source files directly into the target table, without an intermediate copy."""

from dataclasses import replace

import pandas as pd

from platewise.plans import ingest
from platewise.schemas import APPEARANCES_SCHEMA
from platewise.workspace import Workspace


def test_import_quarantines_all_type_mismatches_without_checkpointing(
    spark, config, tmp_path, monkeypatch
):
    # The malformed numbers are synthetic test data.
    innings_by_file = {
        "2019/A": ["1", "2.0"],
        "2019/B' %": ["3", "3.5"],
        "2020/A": ["x", None],
    }
    for name, values in innings_by_file.items():
        path = tmp_path / "files" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame(
            {**dict.fromkeys(APPEARANCES_SCHEMA.names, "1"), "inning": values}
        ).to_csv(path, index=False)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    imported_df = ingest.import_pitch_files(
        spark, replace(config, inputs={"pitches": str(tmp_path / "files")})
    )
    assert sorted((row.inning for row in imported_df.collect()), key=str) == [
        1,
        2,
        3,
        None,
    ]
    quarantined_df = (
        Workspace(spark, config)
        .quarantine("imported_pitches")
        .read()
        .select("team", "inning", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        ("A", "x", "misfit in inning"),
        ("B' %", "3.5", "misfit in inning"),
    ]
