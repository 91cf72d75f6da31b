"""Save fitted statistics as snapshots and load them to apply to new data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.features import History
from platewise.sources.filesystem import to_json
from platewise.sources.snapshots import Snapshot


def _serialize_settings(histories: Sequence[History]) -> dict[str, dict]:
    return json.loads(to_json({history.name: asdict(history) for history in histories}))


def save_statistics(
    appearances_df: DataFrame, histories: Sequence[History], root: str
) -> dict[str, DataFrame]:
    """Fit each history, save the results as a new snapshot and return its tables."""
    fitted_tables = {history.name: history.fit(appearances_df) for history in histories}
    return Snapshot.save(
        appearances_df.sparkSession,
        root,
        fitted_tables,
        {"settings": _serialize_settings(histories)},
    ).tables()


def load_statistics(
    spark: SparkSession, histories: Sequence[History], root: str
) -> dict[str, DataFrame] | None:
    """Load the tables for ``histories`` from the latest committed snapshot that contains them all, or return None.

    Raises ValueError if the snapshot was fitted with different settings, such as a different training range.
    """
    expected_settings = _serialize_settings(histories)
    snapshot = Snapshot.newest(spark, root, *expected_settings)
    if snapshot is None:
        return None
    saved_settings = snapshot.document("settings")
    for name, settings in expected_settings.items():
        if saved_settings[name] != settings:
            raise ValueError(
                f"{snapshot.path}/{name} was fitted with {saved_settings[name]}, not {settings}"
            )
    return {name: snapshot.table(name) for name in expected_settings}
