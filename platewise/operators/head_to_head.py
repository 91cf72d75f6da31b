"""Head-to-head statistics for batter-pitcher pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from platewise.cluster import estimate_num_partitions
from platewise.functions.literals import is_in
from platewise.operators.counters import (
    get_required_counters,
    statistic_expr,
    aggregate_counters,
)
from platewise.operators.joins import PARTITION_ID_COLUMN, join_lookup
from platewise.operators.rolling import with_requested_days, with_trailing_totals
from platewise.operators.skew import HotKeys, estimate_skew, key_hash
from platewise.vocabulary import OUTCOME_OF_STAT

PAIR_KEY = ("batter", "pitcher")
PAIR_DAY_KEY = (*PAIR_KEY, "game_date")
PAIR_STATS = ("1b", "2b", "hr", "bb", "so", "pa", "woba")


def qualifying_pair_predicate(
    stats: Sequence[str] = PAIR_STATS, suffix: str = ""
) -> str:
    """Build a predicate for pairs with any of the requested outcomes and, if wOBA is requested, at least one time on base."""
    outcome_count = " + ".join(
        f"n_{stat}{suffix}" for stat in stats if stat in OUTCOME_OF_STAT
    )
    has_outcome = f"{outcome_count} > 0" if outcome_count else "true"
    return (
        f"({has_outcome} AND points{suffix} > 0)"
        if "woba" in stats
        else f"({has_outcome})"
    )


@dataclass(frozen=True)
class _PairHistory:
    key: ClassVar[Sequence[str]]
    _suffix: ClassVar[str]
    stats: Sequence[str] = PAIR_STATS

    def __post_init__(self) -> None:
        supported_stats = (*OUTCOME_OF_STAT, "pa", "woba")
        if not self.stats or not set(self.stats) <= set(supported_stats):
            raise ValueError(f"head-to-head statistics must be among {supported_stats}")

    @property
    def blocks(self) -> dict[str, Sequence[str]]:
        return {"h2h": self.stats}

    @property
    def totals(self) -> list[str]:
        """The fitted counter columns that the features are derived from. Counts are much more compact than rates."""
        return [counter + self._suffix for counter in get_required_counters(self.stats)]

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        hot_keys: HotKeys | None = None,
        move: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add ``h2h_<stat>`` to each row, from a lookup table that was fitted on or extended to these rows.

        ``move`` can repartition the joined rows before totals are converted to rates. Tables saved with only rates also work.
        """
        has_totals = set(self.totals) <= set(lookup.columns)
        value_columns = (
            self.totals if has_totals else [f"h2h_{stat}" for stat in self.stats]
        )
        lookup = lookup.select(
            *(
                name
                for name in lookup.columns
                if name in (PARTITION_ID_COLUMN, *self.key, *value_columns)
            )
        )
        zero_fill_exprs = (f"coalesce({name}, 0) AS {name}" for name in value_columns)
        joined = move(
            join_lookup(df, lookup, self.key, *zero_fill_exprs, hot_keys=hot_keys)
        )
        return self.with_rates(joined).drop(*self.totals) if has_totals else joined

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add the ``h2h_<stat>`` columns, computed from the ``totals`` columns."""
        return df.selectExpr(
            "*",
            *(
                f"{statistic_expr(stat, self._suffix)} AS h2h_{stat}"
                for stat in self.stats
            ),
        )


@dataclass(frozen=True)
class AllTimeHeadToHead(_PairHistory):
    """Head-to-head statistics over all of a pair's matchups, regardless of date.

    On the rows it was fitted on, it includes each row's own outcome and so leaks the label: report accuracy with
    ``EarlierHeadToHead``. Unless ``keep_all_pairs`` is set, non-qualifying pairs get 0 for every statistic.
    """

    name: ClassVar[str] = "head-to-head"
    key: ClassVar[Sequence[str]] = PAIR_KEY
    _suffix: ClassVar[str] = "_ever"
    keep_all_pairs: bool = False

    def fit(self, appearances: DataFrame) -> DataFrame:
        pair_counters = aggregate_counters(
            appearances, PAIR_KEY, get_required_counters(self.stats)
        )
        selected_pairs = (
            pair_counters
            if self.keep_all_pairs
            else pair_counters.filter(qualifying_pair_predicate(self.stats))
        )
        return self.with_rates(selected_pairs.toDF(*PAIR_KEY, *self.totals))

    def extend(self, fitted_table: DataFrame, requests: DataFrame) -> DataFrame:
        """Return the fitted table unchanged, since all-time statistics do not depend on the request date."""
        return fitted_table


@dataclass(frozen=True)
class EarlierHeadToHead(_PairHistory):
    """Point-in-time head-to-head statistics, using only matchups before the game date."""

    name: ClassVar[str] = "head-to-head-by-day"
    key: ClassVar[Sequence[str]] = PAIR_DAY_KEY
    _suffix: ClassVar[str] = "_before"

    def fit(self, appearances: DataFrame) -> DataFrame:
        """Return one row per pair and matchup date, with that day's counters and the ``totals`` of all earlier days.

        The daily aggregation and the cumulative window share one shuffle. Hot pairs are handled separately:
        they are pre-aggregated map-side, which leaves only a few rows per day to shuffle.
        """
        matchups = appearances.select(*PAIR_DAY_KEY, "events")
        counters = get_required_counters(self.stats)
        skew_estimate = estimate_skew(matchups, PAIR_KEY)
        (hot_pairs,) = skew_estimate.hot_keys
        is_hot = is_in(key_hash(PAIR_KEY), list(hot_pairs))
        # A task holds each day's counters three times: in the partial aggregate, the final aggregate and the window sort.
        num_partitions = estimate_num_partitions(
            matchups.sparkSession,
            skew_estimate.rows * 3 * (len(PAIR_DAY_KEY) + len(counters)),
        )
        unskewed_matchups = matchups.filter(f"NOT ({is_hot})").repartition(
            num_partitions, *PAIR_KEY
        )
        unskewed_totals = self._with_record(
            aggregate_counters(unskewed_matchups, PAIR_DAY_KEY, counters)
        )
        if not hot_pairs:
            return unskewed_totals
        return unskewed_totals.unionByName(
            self._with_record(
                aggregate_counters(matchups.filter(is_hot), PAIR_DAY_KEY, counters)
            )
        )

    def extend(self, fitted_table: DataFrame, requests: DataFrame) -> DataFrame:
        """Build the lookup table to ``attach`` to unseen rows, with the prior totals for each requested pair and date."""
        daily_counters = with_requested_days(
            fitted_table.select(*PAIR_DAY_KEY, *get_required_counters(self.stats)),
            requests,
            PAIR_KEY,
        )
        return self._with_record(daily_counters).filter("requested").drop("requested")

    def _with_record(self, daily_counters: DataFrame) -> DataFrame:
        return with_trailing_totals(
            daily_counters, PAIR_KEY, {None: get_required_counters(self.stats)}
        )
