"""Jobs that build feature tables for training and for planned matchups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import run_concurrently, spread, checkpoint_to_parquet
from platewise.operators.cleaning import RUNNER_COLUMNS
from platewise.operators.features import (
    GAME_STATE,
    FeatureSet,
    after_warm_up,
    sort_for_compression,
    with_label,
    with_opening_day,
)
from platewise.operators.joins import broadcast_if_small
from platewise.operators.stages import (
    FeatureUnion,
    GameState,
    HeadToHead,
    NamedStage,
    Rolling,
    get_feature_columns,
)
from platewise.plans.training_rows import (
    split_eligible_appearances,
    load_context_features,
)
from platewise.schemas import PITCH_KEY
from platewise.sources.filesystem import generate_run_name
from platewise.sources.statistics import load_statistics, save_statistics
from platewise.workspace import Source, Workspace


def load_or_fit_statistics(
    workspace: Workspace, feature_set: FeatureSet
) -> dict[str, DataFrame]:
    """Load the latest saved statistics. Read the plate appearances to fit and save new ones only if none exist."""
    if "statistics" in workspace.config.inputs:
        fitted_stats = load_statistics(
            workspace.spark, feature_set.histories, workspace.input_path("statistics")
        )
        if fitted_stats is None:
            raise FileNotFoundError(
                f"{workspace.input_path('statistics')} holds no complete snapshot"
            )
        return fitted_stats
    stats_dir = workspace.output_path("statistics")
    fitted_stats = load_statistics(workspace.spark, feature_set.histories, stats_dir)
    return fitted_stats or save_statistics(
        workspace.appearances, feature_set.histories, stats_dir
    )


def _write_training_table(
    workspace: Workspace,
    feature_set: FeatureSet,
    table_name: str,
    file_format: str,
    columns: Sequence[str],
) -> DataFrame:
    """Save the fitted statistics, quarantine rows whose features cannot be computed, and write the rest as a table."""

    def validate_and_quarantine() -> DataFrame:
        valid_df, rejected_df = split_eligible_appearances(workspace, feature_set)
        workspace.quarantine(table_name).replace(rejected_df)
        return valid_df

    appearances_df = workspace.appearances
    stats_dir = workspace.output_path("statistics")
    valid_df, fitted_stats, load_estimate, hot_pitchers = run_concurrently(
        workspace.spark,
        validate_and_quarantine,
        lambda: save_statistics(appearances_df, feature_set.histories, stats_dir),
        lambda: feature_set.load(appearances_df),
        lambda: feature_set.hot_pitchers(appearances_df),
    )
    features_df = feature_set.attach(
        spread(valid_df, appearances_df), fitted_stats, load_estimate, hot_pitchers
    )
    training_df = sort_for_compression(features_df).selectExpr(*PITCH_KEY, *columns)
    if file_format != "csv":
        return workspace.export(table_name, file_format).replace(training_df).read()
    # Reading a Parquet checkpoint is cheaper than parsing the CSV output or recomputing the joins.
    training_df = checkpoint_to_parquet(training_df)
    workspace.export(table_name, file_format).replace(
        training_df, gzip=workspace.config.compresses_csv(valid_df.count())
    )
    return training_df


def build_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training table: 72 features and the outcome label for each appearance after the warm-up year.

    The CSV table has one column per feature; the returned rows show each rolling block as an array.
    """
    workspace = Workspace(spark, source)
    feature_set = FeatureSet.full(workspace.config.training_range)
    training_df = _write_training_table(
        workspace, feature_set, "features", "csv", [*feature_set.columns, "label"]
    )
    return training_df.selectExpr(*PITCH_KEY, *feature_set.compact_columns, "label")


def build_point_in_time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training table with head-to-head records from earlier days only, so that no label leaks.

    Its rows and columns are those of ``build_feature_matrix``. It is written as Parquet.
    """
    workspace = Workspace(spark, source)
    feature_set = FeatureSet.full(workspace.config.training_range, point_in_time=True)
    columns = [*feature_set.columns, "label"]
    training_df = _write_training_table(
        workspace, feature_set, "point_in_time_features", "parquet", columns
    )
    return training_df.selectExpr(*PITCH_KEY, *feature_set.compact_columns, "label")


def build_rolling_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the 52-feature table without head-to-head or park features. Runner columns go from third base to first."""
    workspace = Workspace(spark, source)
    feature_set = FeatureSet.light(workspace.config.training_range)
    reversed_runner_columns = dict(zip(RUNNER_COLUMNS, reversed(RUNNER_COLUMNS)))
    columns = [
        "label",
        *(reversed_runner_columns.get(name, name) for name in feature_set.columns),
    ]
    return _write_training_table(
        workspace, feature_set, "rolling_features", "csv", columns
    )


def features_from_saved_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 72 features for planned matchups from the latest saved statistics, without refitting.

    A player need not have played on the planned date, and unknown players or pairs default to 0. Rows without park
    factors are quarantined. If no snapshot exists yet, one is fitted and saved first.
    """
    workspace = Workspace(spark, source)
    feature_set = FeatureSet.full(workspace.config.training_range)
    valid_df, rejected_df = load_context_features(workspace, feature_set).sift(
        workspace.read("planned_matchups")
    )
    fitted_stats, _ = run_concurrently(
        spark,
        lambda: load_or_fit_statistics(workspace, feature_set),
        lambda: workspace.quarantine("planned_matchups").replace(rejected_df),
    )
    return feature_set.answer(valid_df, fitted_stats).selectExpr(
        "matchup_id", *feature_set.compact_columns
    )


def encode_game_state(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each plate appearance's game state as ten numeric features, and its outcome as a label.

    No rows are dropped: an unknown handedness, inning half, season or outcome is encoded as null.
    """
    workspace = Workspace(spark, source)
    labeled_df = with_opening_day(
        with_label(workspace.appearances),
        broadcast_if_small(workspace.read("season_openers")),
    )
    state_exprs = (f"{sql} AS {name}" for name, sql in GAME_STATE.items())
    return labeled_df.selectExpr(
        *PITCH_KEY,
        "concat(string(game_date), ' 00:00:00') AS game_date_text",
        *state_exprs,
        "label",
    )


def compose_feature_stages(
    spark: SparkSession, source: Source, stages: Sequence[NamedStage] | None = None
) -> DataFrame:
    """Fit, save and reload the given stages, then apply them to the plate appearances after the longest warm-up.

    The default stages output the net score, the pitcher's 90-day strikeouts and the batter-pitcher pair's home runs.
    """
    workspace = Workspace(spark, source)
    training_range = workspace.config.training_range
    stages = stages or [
        GameState(name="score", columns=["net_score"]),
        Rolling(
            name="form",
            columns=["pa", "so"],
            role="pitcher",
            days=90,
            start=training_range.start,
            end=training_range.end,
        ),
        HeadToHead(name="pair", columns=["hr", "pa"]),
    ]
    model_path = workspace.output_path(f"feature_stages/{generate_run_name()}")
    FeatureUnion(stages).fit(workspace.appearances).save(model_path)
    warm_up_days = max(
        (stage.getOrDefault("days") for stage in stages if stage.hasParam("days")),
        default=0,
    )
    features_df = PipelineModel.load(model_path).transform(
        after_warm_up(workspace.appearances, training_range, warm_up_days)
    )
    return with_label(features_df).select(
        *PITCH_KEY, *get_feature_columns(stages), "label"
    )
