"""Jobs that profile the 72 features before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.feature_statistics import (
    compute_feature_quantiles,
    compute_outcome_correlations,
    profile_features,
)
from platewise.plans.training_rows import TrainingRows
from platewise.workspace import Source, Workspace

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's null count, zero count, range, mean and standard deviation.

    Returns one row per feature. ``feature_index`` is its position in the network's input vector.
    """
    training_rows = TrainingRows.stored_or_computed(Workspace(spark, source))
    return profile_features(training_rows.with_features(), training_rows.features)


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles per feature and season to reveal drift and outliers.

    Each estimate is a value present in the data. ``value_count`` is exact.
    """
    training_rows = TrainingRows.stored_or_computed(
        Workspace(spark, source), with_seasons=True
    )
    return compute_feature_quantiles(
        training_rows.with_features(), "game_year", training_rows.features, PERCENTILES
    )


def feature_outcome_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation between each point-in-time (leakage-free) feature and each outcome.

    Returns one row per feature and outcome. The correlation is null if either has zero variance.
    """
    training_rows = TrainingRows.point_in_time(Workspace(spark, source))
    return compute_outcome_correlations(
        training_rows.with_features(), training_rows.features
    )
