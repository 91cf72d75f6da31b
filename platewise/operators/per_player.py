"""User-defined statistics over each player's full history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.cluster import repartition_by_keys
from platewise.functions.literals import is_in
from platewise.operators.grouping import aggregate
from platewise.vocabulary import WOBA_WEIGHTS


@dataclass(frozen=True)
class PlayerStatistic:
    """A statistic computed in two stages, so that a player's appearances need not fit in one task.

    ``daily`` maps names to SQL aggregates that Spark computes per player and day. ``compute`` receives one player's
    daily rows as a date-sorted pandas DataFrame and returns a value for each column in the DDL schema ``columns``.
    """

    daily: Mapping[str, str]
    compute: Callable[[pd.DataFrame], Mapping[str, Any]]
    columns: str


def apply_per_player(
    appearances_df: DataFrame, role: str, statistic: PlayerStatistic
) -> DataFrame:
    """Return one row per player, with the player id and the statistic's declared columns."""
    schema = StructType(
        [appearances_df.schema[role], *StructType.fromDDL(statistic.columns)]
    )
    arrow_schema = to_arrow_schema(schema)
    compute = statistic.compute

    def compute_for_player(days):
        values = compute(days.sort_by("game_date").to_pandas(use_threads=False))
        row = {**values, role: days[role][0].as_py()}
        return pa.table(
            {name: [row[name]] for name in arrow_schema.names}, arrow_schema
        )

    daily_df = aggregate(appearances_df, [role, "game_date"], **statistic.daily)
    return (
        repartition_by_keys(daily_df, role)
        .groupBy(role)
        .applyInArrow(compute_for_player, schema)
    )


def _compute_longest_on_base_streak(days: pd.DataFrame) -> dict[str, Any]:
    boundaries = np.flatnonzero(
        np.diff(days["on_base"].to_numpy(bool), prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    if not len(starts):
        return {
            "playing_days": len(days),
            "streak_days": 0,
            "streak_start": None,
            "streak_end": None,
        }
    longest_idx = np.argmax(ends - starts)
    return {
        "playing_days": len(days),
        "streak_days": ends[longest_idx] - starts[longest_idx],
        "streak_start": days["game_date"].iloc[starts[longest_idx]],
        "streak_end": days["game_date"].iloc[ends[longest_idx] - 1],
    }


ON_BASE_STREAK = PlayerStatistic(
    daily={"on_base": f"count_if({is_in('events', WOBA_WEIGHTS)}) > 0"},
    compute=_compute_longest_on_base_streak,
    columns="playing_days bigint, streak_days bigint, streak_start date, streak_end date",
)
