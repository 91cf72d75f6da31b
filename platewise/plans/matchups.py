"""Head-to-head records of batters against pitchers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.counters import (
    counter_definitions,
    get_required_counters,
    report_name,
    aggregate_counters,
)
from platewise.operators.features import FeatureSet
from platewise.operators.grouping import aggregate
from platewise.operators.head_to_head import (
    PAIR_KEY,
    PAIR_DAY_KEY,
    PAIR_STATS,
    AllTimeHeadToHead,
    EarlierHeadToHead,
    qualifying_pair_predicate,
)
from platewise.operators.sketches import (
    hll_estimate_sql,
    hll_sketch_sql,
    find_frequent_keys,
)
from platewise.sources.statistics import save_statistics
from platewise.vocabulary import OUTCOME_OF_STAT
from platewise.workspace import Source, Workspace

_PAIR_STAT_COLUMNS = [f"h2h_{stat} AS {report_name(stat)}" for stat in PAIR_STATS]


def head_to_head_table(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save the all-time record of each qualifying pair. ``matchup_key`` is for export and may collide.

    A pair qualifies with at least one of the five reported outcomes and at least one time on base.
    """
    workspace = Workspace(spark, source)
    head_to_head = AllTimeHeadToHead()
    fitted = save_statistics(
        workspace.appearances, [head_to_head], workspace.output_path("statistics")
    )
    return fitted[head_to_head.name].selectExpr(
        *PAIR_KEY,
        "concat(string(batter), string(pitcher)) AS matchup_key",
        *_PAIR_STAT_COLUMNS,
    )


def matchup_event_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time record of every observed pair, including those excluded from the fitted table."""
    records = AllTimeHeadToHead(keep_all_pairs=True).fit(
        Workspace(spark, source).appearances
    )
    return records.selectExpr(*PAIR_KEY, *_PAIR_STAT_COLUMNS)


def lookup_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Join planned matchups to their pair's all-time record, defaulting to 0 for pairs not in the fitted table.

    ``is_fitted`` indicates whether the pair was found. A pair may have met and still not qualify for the table.
    """
    workspace = Workspace(spark, source)
    feature_set = FeatureSet([AllTimeHeadToHead()])
    features_df = feature_set.answer(
        workspace.read("planned_matchups"), feature_set.fit(workspace.appearances)
    )
    return features_df.selectExpr(
        "matchup_id", "h2h_pa > 0 AS is_fitted", *_PAIR_STAT_COLUMNS
    )


def head_to_head_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's point-in-time record for every day on which they met.

    All pairs are kept regardless of outcomes, with 0 on their first day. Only earlier days count, to avoid leakage.
    """
    head_to_head = EarlierHeadToHead()
    return head_to_head.with_rates(
        head_to_head.fit(Workspace(spark, source).appearances)
    ).selectExpr(*PAIR_DAY_KEY, *_PAIR_STAT_COLUMNS)


def matchup_event_counts(
    spark: SparkSession,
    source: Source,
    stats: Sequence[str] = ("1b", "2b", "hr", "bb", "so"),
) -> DataFrame:
    """Return the count and rate of each selected outcome per pair, omitting zero counts.

    ``pa`` counts all the pair's plate appearances, including those with other outcomes.
    """
    pairs = aggregate_counters(
        Workspace(spark, source).appearances, PAIR_KEY, get_required_counters(stats)
    )
    stack_args = ", ".join(f"'{OUTCOME_OF_STAT[stat]}', n_{stat}" for stat in stats)
    return (
        pairs.selectExpr(
            *PAIR_KEY,
            f"stack({len(stats)}, {stack_args}) AS (events, event_count)",
            "pa",
        )
        .filter("event_count > 0")
        .selectExpr("*", "event_count / pa AS event_rate")
    )


def audit_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per season whose all-time record is zeroed, leaks the label, or includes future games.

    A record leaks the label if all the pair's appearances had the same outcome. A row can count in several columns.
    """
    counters = {
        name: counter_definitions()[name] for name in get_required_counters(PAIR_STATS)
    }
    appearances = Workspace(spark, source).appearances
    pair_window = "OVER (PARTITION BY batter, pitcher)"
    daily_counts = aggregate(
        appearances, [*PAIR_DAY_KEY, "game_year", "events"], **counters
    ).selectExpr(
        "game_year",
        "pa",
        *(f"sum({name}) {pair_window} AS {name}_ever" for name in counters),
        f"min(events) {pair_window} = max(events) {pair_window} AS one_outcome",
        f"game_date < max(game_date) {pair_window} AS met_later",
        f"game_date = min(game_date) {pair_window} AS first_day",
    )
    is_fitted = qualifying_pair_predicate(suffix="_ever")
    conditions = {
        "row_count": "true",
        "zeroed_rows": f"NOT {is_fitted}",
        "revealing_rows": f"{is_fitted} AND one_outcome",
        "future_rows": "met_later",
        "first_day_rows": "first_day",
    }
    return aggregate(
        daily_counts,
        ["game_year"],
        **{
            name: f"sum(if({condition}, pa, 0))"
            for name, condition in conditions.items()
        },
    )


def approx_distinct_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players and pairs per season, and the all-time head-to-head table's growth, with HyperLogLog.

    ``matchups_so_far`` counts distinct pairs over this and all earlier seasons. Estimates are typically within 1%.
    """
    seasons = aggregate(
        Workspace(spark, source).appearances,
        ["game_year"],
        row_count="count(*)",
        batters=hll_sketch_sql("batter"),
        pitchers=hll_sketch_sql("pitcher"),
        matchups=hll_sketch_sql(*PAIR_KEY),
    ).selectExpr(
        "*", "hll_union_agg(matchups) OVER (ORDER BY game_year) AS matchups_so_far"
    )
    sketch_columns = ("batters", "pitchers", "matchups", "matchups_so_far")
    return seasons.selectExpr(
        "game_year",
        "row_count",
        *(f"{hll_estimate_sql(name)} AS {name}" for name in sketch_columns),
    )


def approx_frequent_matchups(
    spark: SparkSession, source: Source, inverse_support: int = 2000
) -> DataFrame:
    """Return all pairs with more than ``1 / inverse_support`` of the appearances, and none below half that threshold.

    ``estimated_pa`` never overcounts, and undercounts by less than half the threshold. Only small sketches are shuffled.
    """
    appearances = Workspace(spark, source).appearances
    sketch_capacity = 2 * inverse_support
    total_pa = appearances.count()
    frequent_pairs = find_frequent_keys(appearances, PAIR_KEY, sketch_capacity).filter(
        f"estimate * {sketch_capacity} >= {total_pa}"
    )
    return frequent_pairs.selectExpr(
        *PAIR_KEY, "estimate AS estimated_pa", f"{total_pa}L AS total_pa"
    )
