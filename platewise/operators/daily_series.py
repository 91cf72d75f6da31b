"""Dense daily time series for export. Each is expanded from sparse rows after the last shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from platewise.cluster import repartition_by_keys
from platewise.config import DateRange
from platewise.functions.literals import literal
from platewise.operators.counters import (
    EPSILON,
    combine,
    get_required_counters,
    statistic_expr,
    aggregate_counters,
)
from platewise.operators.grouping import aggregate
from platewise.operators.rolling import date_range_predicate, with_trailing_totals


def _with_boundary_days(
    daily_counters: DataFrame, role: str, date_range: DateRange, *boundary_exprs: str
) -> DataFrame:
    """Return the daily counters within ``date_range``, adding a row of null counters for each missing boundary date.

    ``boundary_exprs`` are SQL date expressions. They are evaluated before the date filter, so a player whose games
    all fall outside the range still appears.
    """
    counters = [
        name for name in daily_counters.columns if name not in (role, "game_date")
    ]
    exploded = daily_counters.selectExpr(
        "*",
        f"posexplode(array(game_date, {', '.join(boundary_exprs)})) AS (position, day)",
    )
    masked_counters = (f"if(position = 0, {name}, NULL) AS {name}" for name in counters)
    rows_in_range = exploded.selectExpr(
        role, "day AS game_date", *masked_counters
    ).filter(date_range_predicate(date_range))
    return combine(repartition_by_keys(rows_in_range, role), [role, "game_date"])


def _days_until_next_row_sql(role: str, date_range: DateRange) -> str:
    next_date = f"lead(game_date) OVER (PARTITION BY {role} ORDER BY game_date)"
    return f"datediff(coalesce({next_date}, {literal(date_range.end)} + 1), game_date)"


def densify_daily_counters(
    appearances: DataFrame, role: str, counters: Sequence[str], date_range: DateRange
) -> DataFrame:
    """Return one row of counters per player and calendar day in the range, zero-filling days without appearances."""
    daily_counters = aggregate_counters(
        appearances, [role, "game_date"], counters, role
    )
    counter_exprs = (
        f"coalesce(if(elapsed = 0, {name}, NULL), 0) AS {name}" for name in counters
    )
    return (
        _with_boundary_days(daily_counters, role, date_range, literal(date_range.start))
        .selectExpr("*", f"{_days_until_next_row_sql(role, date_range)} AS run_days")
        .selectExpr("*", "explode(sequence(0, run_days - 1)) AS elapsed")
        .selectExpr(role, "game_date + elapsed AS game_date", *counter_exprs)
    )


def compute_rolling_runs(
    appearances: DataFrame,
    role: str,
    window_days: int,
    stats: Sequence[str],
    date_range: DateRange,
) -> DataFrame:
    """Per player, ``runs``: the rolling statistics from the end of the warm-up on, as runs of equal days.

    A window only changes when a playing day enters or leaves it, so it is computed on those days alone.
    """
    if date_range.after_warm_up(window_days) > date_range.end:
        raise ValueError(
            f"the range from {date_range.start} to {date_range.end} holds no whole window of {window_days} days"
        )
    first_day = literal(date_range.after_warm_up(window_days))
    counters = get_required_counters(stats)
    daily_counters = aggregate_counters(
        appearances, [role, "game_date"], counters, role
    )
    change_points = _with_boundary_days(
        daily_counters,
        role,
        date_range,
        first_day,
        "game_date + 1",
        f"game_date + {window_days + 1}",
    )
    stat_fields = ", ".join(
        f"cast({statistic_expr(stat, f'_{window_days}', EPSILON)} AS double) AS `{stat}`"
        for stat in stats
    )
    runs = (
        with_trailing_totals(change_points, [role], {window_days: counters})
        .filter(f"game_date >= {first_day}")
        .selectExpr("*", f"{_days_until_next_row_sql(role, date_range)} AS run_days")
    )
    return aggregate(
        runs,
        [role],
        runs=f"sort_array(collect_list(struct(game_date, run_days, {stat_fields})))",
    )


def expand_runs_to_arrays(
    runs: DataFrame, role: str, stat_by_column: Mapping[str, str]
) -> DataFrame:
    """Decode ``compute_rolling_runs`` output into arrays of daily values, one column per entry in ``stat_by_column``."""
    array_exprs = (
        f"flatten(transform(runs, run -> array_repeat(run.`{stat}`, run.run_days))) AS `{name}`"
        for name, stat in stat_by_column.items()
    )
    return runs.selectExpr(role, *array_exprs)
