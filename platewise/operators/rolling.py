"""Rolling player statistics over the N calendar days before a date, excluding the date itself.

Windows run over daily counters rather than individual appearances. A window sees at most one row per player and
calendar day, so a hot player key cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.config import DateRange
from platewise.functions.literals import literal
from platewise.operators.counters import (
    EPSILON,
    get_required_counters,
    statistic_expr,
    aggregate_counters,
)
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small, join_lookup
from platewise.operators.skew import HotKeys
from platewise.vocabulary import OPPONENT_HAND_COLUMNS, OUTCOME_OF_STAT

LONG_TERM_STATS = ("pa", *OUTCOME_OF_STAT, "woba", "mev", "aev", "pwoba", "ppa")
SHORT_TERM_STATS = ("pa", "1b", "2b", "3b", "hr", "bb", "so", "woba")

# Platoon statistics are split by opponent handedness; each row uses the split that matches its opponent.
PLATOON_SERIES = {"pwoba": ("woba_l", "woba_r"), "ppa": ("pa_l", "pa_r")}


def date_range_predicate(date_range: DateRange) -> str:
    return (
        f"game_date BETWEEN {literal(date_range.start)} AND {literal(date_range.end)}"
    )


def _trailing_total_sql(
    counter: str, keys: Sequence[str], days: int | None, history_range: DateRange | None
) -> str:
    value_expr = (
        f"if({date_range_predicate(history_range)}, {counter}, NULL)"
        if history_range
        else counter
    )

    def window_sql(function: str, start_offset: int | None, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset or 'UNBOUNDED'} PRECEDING AND {end_offset} PRECEDING"
        return f"coalesce({function}({value_expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY game_date {frame}), 0)"

    if counter == "ev_max":
        return window_sql("max", days, 1)
    if counter.endswith("_sum") or days is None:
        return window_sql("sum", days, 1)
    # Spark recomputes a sliding frame for every row, but updates a running total incrementally. For integers,
    # the difference of two running totals equals the sliding sum exactly.
    return f"{window_sql('sum', None, 1)} - {window_sql('sum', None, days + 1)}"


def with_trailing_totals(
    daily_df: DataFrame,
    keys: Sequence[str],
    windows: Mapping[int | None, Sequence[str]],
    history_range: DateRange | None = None,
) -> DataFrame:
    """Add ``<counter>_<days>`` to daily counters: the total over the ``days`` before the row's ``game_date``.

    ``windows`` maps each window length to its counters. A length of None covers all earlier days and produces
    ``<counter>_before``. Only days within ``history_range`` count. All windows share one shuffle and one sort.
    """
    total_exprs = (
        f"{_trailing_total_sql(counter, keys, days, history_range)} AS {counter}_{days or 'before'}"
        for days, counters in windows.items()
        for counter in counters
    )
    return daily_df.selectExpr("*", *total_exprs)


def with_requested_days(
    daily_df: DataFrame,
    requests_df: DataFrame,
    keys: Sequence[str],
    reach: int | None = None,
) -> DataFrame:
    """Return the daily counters the requests need, plus a placeholder row flagged ``requested`` per requested day.

    The placeholders let a window cover inactive days and unknown players without counting requests as history.
    ``reach`` is the maximum lookback in days, or None if unbounded. If the request keys are few enough to broadcast,
    the counters are filtered without a shuffle, so only the window shuffles them.
    """
    requested_days_df = requests_df.select(*keys, "game_date").distinct()
    date_bounds_df = broadcast_if_small(
        aggregate(
            requests_df, keys, first_day="min(game_date)", last_day="max(game_date)"
        )
    )
    conditions = [
        *(f"daily.{key} = spans.{key}" for key in keys),
        "game_date < last_day",
    ]
    if reach is not None:
        conditions.append(f"game_date >= first_day - {reach}")
    history_df = daily_df.alias("daily").join(
        date_bounds_df.alias("spans"), expr(" AND ".join(conditions)), "left_semi"
    )
    return history_df.unionByName(
        requested_days_df.selectExpr("*", "true AS requested"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class RollingHistory:
    """Rolling features for one role, defined by the statistics to compute for each window length in days.

    Only appearances within the training range count as history. During the warm-up period, before the range covers
    a full window, all of that window's features are 0.
    """

    role: str
    windows: Mapping[int, Sequence[str]]
    training_range: DateRange

    def __post_init__(self) -> None:
        if self.role not in OPPONENT_HAND_COLUMNS:
            raise ValueError(f"the role must be batter or pitcher, not {self.role!r}")
        for days, stats in self.windows.items():
            if days < 1 or not stats or not set(stats) <= set(LONG_TERM_STATS):
                raise ValueError(
                    f"a window needs at least one day, and statistics among {LONG_TERM_STATS}"
                )

    @property
    def name(self) -> str:
        """The name under which the fitted table is saved, such as "batter-365"."""
        return "-".join([self.role, *map(str, self.windows)])

    @property
    def key(self) -> list[str]:
        return [self.role, "game_date"]

    @property
    def blocks(self) -> dict[str, Sequence[str]]:
        return {f"{self.role}_{days}": stats for days, stats in self.windows.items()}

    @property
    def totals(self) -> list[str]:
        """The fitted columns that the features are derived from. Counts need far less storage than rates."""
        return [
            f"{counter}_{days}"
            for days, names in self._series.items()
            for counter in get_required_counters(names)
        ]

    def fit(self, appearances_df: DataFrame) -> DataFrame:
        """Return one row per player and playing day, with the day's counters and the ``totals`` before that day."""
        return self._with_totals(
            aggregate_counters(appearances_df, self.key, self._counters, self.role)
        )

    def extend(self, fitted_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        """Build the lookup table to ``attach`` to unseen rows, with statistics for each requested player and date."""
        counters_df = fitted_df.selectExpr(*self.key, *self._counters)
        daily_df = with_requested_days(
            counters_df, requests_df, [self.role], reach=max(self.windows)
        )
        return self._with_totals(daily_df).filter("requested").drop("requested")

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add ``<role>_<days>_<stat>`` to each row, from a lookup table fitted on or extended to these rows."""
        feature_exprs = (
            self._feature(block, stat)
            for block, stats in self.blocks.items()
            for stat in stats
        )
        return join_lookup(
            df, self._as_series(lookup_df), self.key, *feature_exprs, hot_keys=hot_keys
        )

    @property
    def _series(self) -> dict[int, list[str]]:
        return {
            days: [name for stat in stats for name in PLATOON_SERIES.get(stat, (stat,))]
            for days, stats in self.windows.items()
        }

    @property
    def _counters(self) -> list[str]:
        return get_required_counters(
            name for names in self._series.values() for name in names
        )

    def _with_totals(self, daily_df: DataFrame) -> DataFrame:
        windows = {
            days: get_required_counters(names) for days, names in self._series.items()
        }
        return with_trailing_totals(daily_df, [self.role], windows, self.training_range)

    def _as_series(self, totals_df: DataFrame) -> DataFrame:
        series_exprs = []
        for days, names in self._series.items():
            is_after_warm_up = (
                f"game_date >= {literal(self.training_range.after_warm_up(days))}"
            )
            series_exprs += [
                f"if({is_after_warm_up}, {statistic_expr(n, f'_{days}', EPSILON)}, 0) AS {self.role}_{days}_{n}"
                for n in names
            ]
        return totals_df.selectExpr("*", *series_exprs).drop(
            *self._counters, *self.totals
        )

    def _feature(self, block: str, stat: str) -> str:
        value_expr = f"{block}_{stat}"
        if stat in PLATOON_SERIES:
            left, right = PLATOON_SERIES[stat]
            value_expr = f"if({OPPONENT_HAND_COLUMNS[self.role]} = 'R', {block}_{right}, {block}_{left})"
        return f"coalesce({value_expr}, 0) AS {block}_{stat}"


def guarded_rate(count: str, pa: str, min_pa: int = 10, fallback: float = 0.1) -> str:
    """Return SQL for count / (pa + 1), using ``fallback`` below ``min_pa`` appearances to avoid small-sample inflation."""
    return f"if({pa} < {min_pa}, {fallback}D, {count} / ({pa} + 1))"
