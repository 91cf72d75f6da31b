"""Build feature tables from game state, park factors and player histories."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.cluster import run_concurrently, estimate_num_partitions
from platewise.config import DateRange
from platewise.functions.game_state import (
    is_base_occupied,
    net_score,
    right_handed,
    is_top_of_inning,
)
from platewise.functions.literals import is_in, literal
from platewise.functions.numbers import all_not_null
from platewise.functions.outcomes import POINTS_PER_UNIT, outcome_label
from platewise.operators.cleaning import RUNNER_COLUMNS
from platewise.operators.counters import EPSILON, Rate
from platewise.operators.head_to_head import AllTimeHeadToHead, EarlierHeadToHead
from platewise.operators.joins import (
    PARTITION_ID_COLUMN,
    broadcast_if_small,
    pack_for_shuffle,
    repartition_by_partition_id,
)
from platewise.operators.parks import (
    PARK_FEATURES,
    build_park_lookup,
    with_park_factors,
)
from platewise.operators.rolling import (
    LONG_TERM_STATS,
    SHORT_TERM_STATS,
    RollingHistory,
)
from platewise.operators.skew import (
    HotKeys,
    SkewEstimate,
    estimate_skew,
    find_hot_keys,
    key_hash,
    replicate_for_salts,
    with_salt_from_column,
)
from platewise.vocabulary import OUTCOME_OF_STAT, ROLES

History = RollingHistory | AllTimeHeadToHead | EarlierHeadToHead

# The ten game-state features in model input order. days_since_start requires ``with_opening_day``.
GAME_STATE = {
    "outs_when_up": "outs_when_up",
    "inning": "inning",
    **{runner: is_base_occupied(runner) for runner in RUNNER_COLUMNS},
    "net_score": net_score("bat_score", "fld_score"),
    "days_since_start": "datediff(game_date, opening_day)",
    "batter_stand": right_handed("stand"),
    "pitcher_throws": right_handed("p_throws"),
    "topbot": is_top_of_inning("inning_topbot"),
}
LONG_WINDOW = 365
SHORT_WINDOW = 30
STATS_BY_WINDOW = {LONG_WINDOW: LONG_TERM_STATS, SHORT_WINDOW: SHORT_TERM_STATS}

# Above this row count, a single day's player data might not fit in one task's memory.
MAX_ROWS_PER_DAY = 500_000

# The IDs come last so they are packed into a separate column, which is not shuffled if a job needs neither.
_SMALL_INT_COLUMNS = (
    "label",
    *GAME_STATE,
    *PARK_FEATURES,
    "at_bat_number",
    "pitch_number",
)


def with_label(appearances: DataFrame) -> DataFrame:
    return appearances.withColumn("label", expr(outcome_label("events")))


def after_warm_up(
    rows: DataFrame, training_range: DateRange, days: int = LONG_WINDOW
) -> DataFrame:
    """Keep rows with a full lookback window. Apply to the rows being featurized, never to their history."""
    return rows.filter(f"game_date >= {literal(training_range.after_warm_up(days))}")


def with_opening_day(rows: DataFrame, opening_days: DataFrame) -> DataFrame:
    """Add the ``opening_day`` for each row's calendar year, or null if the year is missing from the lookup."""
    season_lookup = opening_days.selectExpr("season AS _season", "opening_day")
    return rows.join(season_lookup, expr("year(game_date) = _season"), "left").drop(
        "_season"
    )


def sort_for_compression(rows: DataFrame) -> DataFrame:
    """Sort within partitions by game and player so that repeated feature values compress well."""
    sort_columns = [
        name for name in ("game_pk", "topbot", *ROLES) if name in rows.columns
    ]
    return (
        rows.sortWithinPartitions(*sort_columns)
        if set(ROLES) <= set(sort_columns)
        else rows
    )


def _make_partitioner(
    number: str, num_partitions: int, small_int_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: repartition_by_partition_id(
        rows.drop(PARTITION_ID_COLUMN),
        f"pmod({number}, {num_partitions})",
        num_partitions,
        small_int_columns,
    )


def _skew_aware_partition_key(
    role: str, key: Sequence[str], hot_players: HotKeys | None
) -> str:
    """Return a SQL expression that hashes the full key for hot players and only the player ID for the rest.

    Colocating a player's similar rows improves shuffle compression. If hot players are unknown, always use the full key.
    """
    if hot_players is None:
        return key_hash(key)
    player_hash = key_hash([role])
    return (
        f"if({is_in(player_hash, list(hot_players))}, {key_hash(key)}, {player_hash})"
    )


def _copartition_for_join(
    rows: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    number: str,
    num_partitions: int,
    small_int_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both join sides by the ``number`` expression, salting hot keys by date across consecutive partitions."""
    if hot:
        # Cap the salt count: more salts than partitions would put duplicate history rows in the same partition.
        salt_counts = {
            hash_value: min(count, num_partitions) for hash_value, count in hot.items()
        }
        rows = with_salt_from_column(rows, key, salt_counts, "game_date")
        history_df = replicate_for_salts(history_df, key, salt_counts)
        number = f"pmod({number}, {num_partitions}) + _salt"
    repartition = _make_partitioner(number, num_partitions, small_int_columns)
    return repartition(rows).drop("_salt"), repartition(history_df).drop("_salt")


class EligibilitySplit(NamedTuple):
    """Rows eligible for featurization, and rejected rows with their original columns plus a ``reason``."""

    usable: DataFrame
    rejected: DataFrame


class ContextFeatures:
    """Features that require no history: game state and, if provided, park factors.

    These use broadcast lookups, so ineligible rows are identified before any shuffle.
    """

    def __init__(self, opening_days: DataFrame, park_factors: DataFrame | None = None):
        self._openers, self._parks = run_concurrently(
            opening_days.sparkSession,
            lambda: broadcast_if_small(opening_days),
            lambda: None if park_factors is None else build_park_lookup(park_factors),
        )

    def sift(self, rows: DataFrame, allow_nulls: bool = True) -> EligibilitySplit:
        """Split rows into usable and rejected, adding context features to the usable rows.

        A row is rejected if it has a null ``label``, missing park factors or, unless ``allow_nulls`` is set, a null
        feature. In usable rows, the three runner ID columns are replaced by base occupancy flags with the same names.
        """
        enriched_df = with_opening_day(rows, self._openers)
        checks = {
            "unknown_outcome": (
                "label IS NOT NULL" if "label" in rows.columns else "true"
            )
        }
        if self._parks is not None:
            enriched_df = with_park_factors(enriched_df, self._parks)
            checks["no_park_factors"] = all_not_null(PARK_FEATURES)
        if not allow_nulls:
            checks["null_feature"] = all_not_null(GAME_STATE.values())

        is_usable = " AND ".join(checks.values())
        when_clauses = " ".join(
            f"WHEN NOT ({condition}) THEN '{reason}'"
            for reason, condition in checks.items()
        )
        usable_df = enriched_df.filter(is_usable).withColumns(
            {name: expr(sql) for name, sql in GAME_STATE.items()}
        )
        rejected_df = enriched_df.filter(f"NOT ({is_usable})").selectExpr(
            *rows.columns, f"CASE {when_clauses} END AS reason"
        )
        return EligibilitySplit(usable_df.drop("opening_day"), rejected_df)


@dataclass(frozen=True)
class FeatureSet:
    """Definition of a feature table. Fitting produces one table per history, keyed by its output table name."""

    histories: Sequence[History]
    parks: bool = True

    @classmethod
    def full(cls, training_range: DateRange, point_in_time: bool = False) -> FeatureSet:
        """Return the outcome network's 72 input features. With ``point_in_time``, none of them leaks the row's outcome."""
        rolling_histories = [
            RollingHistory(role, STATS_BY_WINDOW, training_range) for role in ROLES
        ]
        return cls(
            [
                *rolling_histories,
                EarlierHeadToHead() if point_in_time else AllTimeHeadToHead(),
            ]
        )

    @classmethod
    def light(cls, training_range: DateRange) -> FeatureSet:
        """Return a 52-feature subset: game state, both long-term blocks and the batter's short-term block."""
        batter_history = RollingHistory("batter", STATS_BY_WINDOW, training_range)
        pitcher_history = RollingHistory(
            "pitcher", {LONG_WINDOW: LONG_TERM_STATS}, training_range
        )
        return cls([batter_history, pitcher_history], parks=False)

    @property
    def rolling_blocks(self) -> list[str]:
        """The names of the rolling blocks, longest window first."""
        rolling_histories = [
            history for history in self.histories if isinstance(history, RollingHistory)
        ]
        window_days = {
            block: length
            for history in rolling_histories
            for block, length in zip(history.blocks, history.windows)
        }
        return sorted(window_days, key=window_days.get, reverse=True)

    @property
    def blocks(self) -> dict[str, list[str]]:
        """Feature columns grouped by block, in model input order."""
        stats_by_block = {
            block: names
            for history in self.histories
            for block, names in history.blocks.items()
        }
        block_order = dict.fromkeys([*self.rolling_blocks, *stats_by_block])
        return {
            "game_state": list(GAME_STATE),
            **{
                block: [f"{block}_{stat}" for stat in stats_by_block[block]]
                for block in block_order
            },
            **({"park": list(PARK_FEATURES)} if self.parks else {}),
        }

    @property
    def columns(self) -> list[str]:
        return [name for names in self.blocks.values() for name in names]

    @property
    def rates(self) -> dict[str, Rate]:
        """Per-appearance rate features, each mapped to a ``Rate`` that names its denominator column."""
        rate_specs = dict.fromkeys(OUTCOME_OF_STAT, ("pa", 1))
        rate_specs |= {
            "woba": ("pa", POINTS_PER_UNIT),
            "pwoba": ("ppa", POINTS_PER_UNIT),
        }
        return {
            f"{block}_{stat}": Rate(
                f"{block}_{denominator}",
                unit,
                EPSILON if block in self.rolling_blocks else 0.0,
            )
            for block, names in self.blocks.items()
            for stat, (denominator, unit) in rate_specs.items()
            if {f"{block}_{stat}", f"{block}_{denominator}"} <= set(names)
        }

    @property
    def compact_columns(self) -> list[str]:
        """SQL expressions for all features, with each rolling block combined into one array column."""
        expressions = []
        for block, names in self.blocks.items():
            if block in self.rolling_blocks:
                expressions.append(
                    f"cast(array({', '.join(names)}) AS array<double>) AS {block}"
                )
            else:
                expressions.extend(names)
        return expressions

    def fit(self, appearances: DataFrame) -> dict[str, DataFrame]:
        return {history.name: history.fit(appearances) for history in self.histories}

    def load(self, rows: DataFrame) -> SkewEstimate:
        """Estimate the row count and the hot keys for each history's join key, followed by those for ``game_date``."""
        return estimate_skew(
            rows, *(history.key for history in self.histories), ["game_date"]
        )

    def hot_pitchers(self, appearances: DataFrame) -> HotKeys:
        """Find pitchers with too many rows for one task. Only relevant to histories that are not keyed by date."""
        if all("game_date" in history.key for history in self.histories):
            return {}
        return find_hot_keys(appearances, ["pitcher"])[0]

    def attach(
        self,
        rows: DataFrame,
        fitted_tables: Mapping[str, DataFrame],
        skew: SkewEstimate,
        hot_pitchers: HotKeys | None = None,
        hot_batters: HotKeys | None = None,
    ) -> DataFrame:
        """Join every history's features onto rows that the tables were fitted on.

        Date-keyed histories are co-partitioned with the rows by date, so their features are never shuffled with the
        rows. If a date is too large for one task, each history is joined on its own key instead. The narrowest is
        joined first, since each of these joins reshuffles all previously added columns.

        Given ``hot_pitchers`` for all fitted rows, a history without a date key is partitioned by pitcher and uses a
        shuffle hash join to avoid sorting. Given ``hot_batters`` for the input rows instead, it is partitioned by batter.
        """
        spark, (*hot_keys_by_history, hot_dates) = rows.sparkSession, skew.hot_keys
        has_oversized_date = (
            bool(hot_dates) or skew.rows_of_largest_key[-1] > MAX_ROWS_PER_DAY
        )
        date_joins = [
            history
            for history in self.histories
            if "game_date" in history.key and not has_oversized_date
        ]
        key_joins = [
            (history, hot_keys)
            for history, hot_keys in zip(self.histories, hot_keys_by_history)
            if history not in date_joins
        ]
        key_joins.sort(key=lambda join: sum(map(len, join[0].blocks.values())))
        rows, unpack = pack_for_shuffle(rows, _SMALL_INT_COLUMNS)
        count_columns = [name for history in self.histories for name in history.totals]
        repartition_by_date = _make_partitioner(
            key_hash(["game_date"]),
            estimate_num_partitions(spark, skew.rows * len(self.columns)),
            count_columns,
        )
        role, hot_players = (
            ("batter", hot_batters)
            if hot_pitchers is None
            else ("pitcher", hot_pitchers)
        )
        for join_number, (history, hot_keys) in enumerate(key_joins, start=1):
            history_df = fitted_tables[history.name]
            if not has_oversized_date:
                num_partitions = estimate_num_partitions(
                    spark, skew.rows * len(rows.columns)
                )
                partition_key = _skew_aware_partition_key(
                    role, history.key, hot_players
                )
                rows, history_df = _copartition_for_join(
                    rows,
                    history_df,
                    history.key,
                    hot_keys,
                    partition_key,
                    num_partitions,
                    count_columns,
                )
                if hot_pitchers is not None:
                    history_df = history_df.hint("shuffle_hash")
            if date_joins and join_number == len(key_joins):
                rows = history.attach(
                    rows, history_df, hot_keys, move=repartition_by_date
                )
            else:
                rows = history.attach(rows, history_df, hot_keys).drop(
                    PARTITION_ID_COLUMN
                )
        if date_joins and not key_joins:
            rows = repartition_by_date(rows)
        for history in date_joins:
            rows = history.attach(
                rows,
                repartition_by_date(fitted_tables[history.name]).hint("shuffle_hash"),
            )
        return unpack(rows.drop(PARTITION_ID_COLUMN))

    def answer(
        self,
        requests: DataFrame,
        fitted_tables: Mapping[str, DataFrame],
        by_batter: bool = False,
    ) -> DataFrame:
        """Join every history's features onto requests for arbitrary players and dates.

        ``by_batter`` colocates each batter's requests, which improves compression if many differ only by pitcher.
        """
        skew, hot_batters, *history_dfs = run_concurrently(
            requests.sparkSession,
            lambda: self.load(requests),
            lambda: find_hot_keys(requests, ["batter"])[0] if by_batter else None,
            *(
                partial(history.extend, fitted_tables[history.name], requests)
                for history in self.histories
            ),
        )
        extended_tables = {
            history.name: history_df
            for history, history_df in zip(self.histories, history_dfs)
        }
        return self.attach(requests, extended_tables, skew, hot_batters=hot_batters)
