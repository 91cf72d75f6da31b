"""Mergeable counters and the statistics derived from them.

Every statistic is a counter or a ratio of two. Appearances are therefore pre-aggregated into counters before any
shuffle, and counters from different days or batches are merged without rereading the appearances.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewise.functions.numbers import nan_to_null
from platewise.functions.outcomes import points_to_weight, woba_points
from platewise.operators.grouping import aggregate
from platewise.vocabulary import OPPONENT_HAND_COLUMNS, OUTCOME_OF_STAT

# Added to the denominator of rolling rates, so that an empty window gives 0.
EPSILON = 1e-7

# Each ratio's numerator and denominator. The suffixes _l and _r mean "against left-handers" and "against right-handers".
RATIOS = {
    **{stat: (f"n_{stat}", "pa") for stat in OUTCOME_OF_STAT},
    "woba": ("points", "pa"),
    "woba_l": ("points_l", "pa_l"),
    "woba_r": ("points_r", "pa_r"),
    "aev": ("ev_sum", "ev_count"),
}

# These counters are merged with max; all others are summed.
MAX_AGGREGATED_COUNTERS = ("ev_max", "last_date")


class Rate(NamedTuple):
    """Describes a rate column: an integer divided by ``unit`` and by the ``divisor`` column plus ``epsilon``."""

    divisor: str
    unit: int = 1
    epsilon: float = 0.0


def counter_definitions(role: str = "batter") -> dict[str, str]:
    """Return the SQL aggregate expression for each counter."""
    opponent_hand = OPPONENT_HAND_COLUMNS[role]
    points = woba_points("events")
    launch_speed = nan_to_null("launch_speed")
    return {
        "pa": "count(*)",
        **{
            f"n_{stat}": f"count_if(events = '{code}')"
            for stat, code in OUTCOME_OF_STAT.items()
        },
        "points": f"sum({points})",
        "ev_count": f"count({launch_speed})",
        "ev_sum": f"coalesce(sum({launch_speed}), 0)",
        "ev_max": f"max({launch_speed})",
        "pa_l": f"count_if({opponent_hand} = 'L')",
        "pa_r": f"count_if({opponent_hand} = 'R')",
        "points_l": f"sum(if({opponent_hand} = 'L', {points}, 0))",
        "points_r": f"sum(if({opponent_hand} = 'R', {points}, 0))",
        "last_date": "max(game_date)",
    }


DAILY_COUNTERS = tuple(name for name in counter_definitions() if name != "last_date")


def aggregate_counters(
    appearances: DataFrame,
    keys: Sequence[str],
    counters: Iterable[str],
    role: str = "batter",
) -> DataFrame:
    """Aggregate to one row of counters per key. ``role`` selects the opponent handedness column for the _l and _r splits."""
    definitions = counter_definitions(role)
    return aggregate(
        appearances, keys, **{name: definitions[name] for name in counters}
    )


def combine(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows of counters that share a key. Every non-key column is treated as a counter."""
    counters = [name for name in tallies.columns if name not in keys]
    return aggregate(
        tallies,
        keys,
        **{
            name: f"{'max' if name in MAX_AGGREGATED_COUNTERS else 'sum'}({name})"
            for name in counters
        },
    )


def get_required_counters(stats: Iterable[str]) -> list[str]:
    """Return the distinct counters required to compute ``stats``."""
    dependencies = {**RATIOS, "mev": ("ev_max",)}
    return list(
        dict.fromkeys(
            counter for stat in stats for counter in dependencies.get(stat, (stat,))
        )
    )


def statistic_expr(stat: str, suffix: str = "", epsilon: float = 0.0) -> str:
    """Build SQL for a statistic from the counter columns ending in ``suffix``. It is 0 when there are no appearances."""
    if stat == "mev":
        return f"greatest(ev_max{suffix}, 0)"
    if stat not in RATIOS:
        return f"{stat}{suffix}"
    numerator, denominator = (counter + suffix for counter in RATIOS[stat])
    if numerator.startswith("points"):
        numerator = points_to_weight(numerator)
    return f"coalesce(try_divide({numerator}, {denominator} + {epsilon}D), 0)"


def report_name(stat: str) -> str:
    """Return a statistic's column name for use without a block prefix, e.g. "rate_1b" for "1b"."""
    return f"rate_{stat}" if stat in OUTCOME_OF_STAT else stat


def report_columns(
    stats: Iterable[str], suffix: str = "", epsilon: float = 0.0
) -> list[str]:
    return [
        f"{statistic_expr(stat, suffix, epsilon)} AS {report_name(stat)}"
        for stat in stats
    ]
