"""Column statistics for feature tables, each computed in a single pass with a few aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from platewise.functions.literals import literal
from platewise.operators.grouping import aggregate
from platewise.operators.sketches import alias_quantile_estimates
from platewise.vocabulary import OUTCOMES

# A KLL sketch of this size has a normalised rank error of about 0.1%.
SKETCH_SIZE = 1024


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    feature_array = f"cast(array({', '.join(features)}) AS array<double>)"
    return df.selectExpr(
        *extra_columns, f"posexplode({feature_array}) AS (feature_index, x)"
    )


def _string_array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _build_feature_name_lookup(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT posexplode({_string_array_sql(features)}) AS (feature_index, feature)"
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's non-null, null and zero counts, min, max, mean and population standard deviation."""
    count_aggs = {
        "value_count": "count(x)",
        "null_count": "count(*) - count(x)",
        "zero_count": "count_if(x = 0)",
    }
    summary_aggs = {
        "min_value": "min(x)",
        "max_value": "max(x)",
        "mean_value": "avg(x)",
        "std_value": "stddev_pop(x)",
    }
    profile = aggregate(
        _unpivot_features(df, features), ["feature_index"], **count_aggs, **summary_aggs
    )
    named_profile = (
        _build_feature_name_lookup(df, features)
        .join(profile, "feature_index", "left")
        .fillna(0, list(count_aggs))
    )
    return named_profile.select("feature", "feature_index", *count_aggs, *summary_aggs)


def compute_feature_quantiles(
    df: DataFrame,
    group_column: str,
    features: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles of each feature, grouped by ``group_column``.

    A task holds all its sketches in memory at once, so KLL is used: ``percentile_approx`` would buffer 50,000 values each.
    """
    sketch_structs = ", ".join(
        f"struct({literal(name)} AS feature, count({name}) AS value_count, "
        f"kll_sketch_agg_double(double({name}), {SKETCH_SIZE}) AS sketch)"
        for name in features
    )
    ranks = ", ".join(f"{rank}D" for rank in quantiles.values())
    return (
        aggregate(df, [group_column], sketches=f"array({sketch_structs})")
        .selectExpr(group_column, "inline(sketches)")
        .filter("value_count > 0")
        .selectExpr(
            "*", f"kll_sketch_get_quantile_double(sketch, array({ranks})) AS estimates"
        )
        .selectExpr(
            group_column, "feature", "value_count", *alias_quantile_estimates(quantiles)
        )
    )


def compute_outcome_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature with each outcome's 0/1 indicator.

    It is derived from the feature's count, mean and variance per label, avoiding a separate aggregate for each pair.
    """
    label_stats = aggregate(
        _unpivot_features(df, features, "label").filter("x IS NOT NULL"),
        ["feature_index", "label"],
        n="count(*)",
        mean="avg(x)",
        variance="var_pop(x)",
        low="min(x)",
        high="max(x)",
    )
    pairs = _build_feature_name_lookup(df, features).selectExpr(
        "*", f"posexplode({_string_array_sql(OUTCOMES)}) AS (label, outcome)"
    )
    feature_window = "OVER (PARTITION BY feature_index)"
    # ``gap`` is the feature's mean for one label minus its overall mean.
    pair_stats = pairs.join(label_stats, ["feature_index", "label"], "left").selectExpr(
        "*",
        f"coalesce(sum(n) {feature_window}, 0) AS row_count",
        f"mean - sum(n * mean) {feature_window} / sum(n) {feature_window} AS gap",
        f"min(low) {feature_window} < max(high) {feature_window} AS varies",
    )
    stddev = f"sqrt(sum(n * (variance + gap * gap)) {feature_window} / row_count)"
    correlation = f"if(varies AND n < row_count, gap / {stddev} * sqrt(n / (row_count - n)), NULL)"
    return pair_stats.selectExpr(
        "feature", "outcome", "row_count", f"{correlation} AS correlation"
    )
