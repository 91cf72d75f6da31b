"""Read-only access to the training table, either loaded from storage or computed without writing any output."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from platewise.cluster import run_concurrently, spread
from platewise.functions.numbers import all_not_null
from platewise.models.training import Shards, in_shards
from platewise.operators.features import (
    GAME_STATE,
    FeatureSet,
    EligibilitySplit,
    ContextFeatures,
    after_warm_up,
    sort_for_compression,
    with_label,
)
from platewise.operators.grouping import aggregate
from platewise.operators.joins import join_lookup
from platewise.schemas import PITCH_KEY
from platewise.workspace import Workspace

# Only game state features can be null: history features default to 0 and rows without park factors are rejected.
_HAS_ALL_FEATURES = all_not_null(GAME_STATE)


def load_context_features(
    workspace: Workspace, feature_set: FeatureSet
) -> ContextFeatures:
    return ContextFeatures(
        workspace.read("season_openers"),
        workspace.park_factors() if feature_set.parks else None,
    )


def split_eligible_appearances(
    workspace: Workspace, feature_set: FeatureSet
) -> EligibilitySplit:
    """Label the appearances after the warm-up and split them into rows eligible for training and rejected rows."""
    labelled = with_label(
        after_warm_up(workspace.appearances, workspace.config.training_range)
    )
    return load_context_features(workspace, feature_set).sift(labelled)


@dataclass(frozen=True)
class TrainingRows:
    """A training table that defers the expensive player history features until ``with_features`` is called.

    ``rows`` already contains the keys, the label and the other features, so it is cheap to count, filter and split.
    """

    feature_set: FeatureSet
    rows: DataFrame
    add_histories: Callable[[DataFrame], DataFrame]
    has_all_features: str = _HAS_ALL_FEATURES

    @classmethod
    def computed(
        cls, workspace: Workspace, feature_set: FeatureSet | None = None
    ) -> TrainingRows:
        """Compute the table from the appearances, using the outcome network's 72 input features by default."""
        feature_set = feature_set or FeatureSet.full(workspace.config.training_range)
        appearances = workspace.appearances
        eligibility_split, fitted, load, hot_pitchers = run_concurrently(
            workspace.spark,
            lambda: split_eligible_appearances(workspace, feature_set),
            lambda: feature_set.fit(appearances),
            lambda: feature_set.load(appearances),
            lambda: feature_set.hot_pitchers(appearances),
        )

        def add_histories(df: DataFrame) -> DataFrame:
            return feature_set.attach(
                spread(df, appearances), fitted, load, hot_pitchers
            )

        return cls(feature_set, eligibility_split.usable, add_histories)

    @classmethod
    def point_in_time(cls, workspace: Workspace) -> TrainingRows:
        return cls.computed(
            workspace,
            FeatureSet.full(workspace.config.training_range, point_in_time=True),
        )

    @classmethod
    def stored(cls, workspace: Workspace, input_name: str) -> TrainingRows:
        """Load an upstream job's output, or a copy of its files, which already contains all 72 features."""
        feature_set = FeatureSet.full(workspace.config.training_range)
        rows = workspace.read_for_many_passes(input_name)
        return cls(feature_set, rows, lambda df: df, all_not_null(feature_set.columns))

    @classmethod
    def stored_or_computed(
        cls, workspace: Workspace, with_seasons: bool = False
    ) -> TrainingRows:
        """Load the ``features`` input if one is configured; otherwise compute the table.

        Set ``with_seasons`` to join ``game_year`` to a stored table.
        """
        if "features" not in workspace.config.inputs:
            return cls.computed(workspace)
        training_rows = cls.stored(workspace, "features")
        if not with_seasons:
            return training_rows
        season_lookup = aggregate(
            workspace.appearances, PITCH_KEY, game_year="min(game_year)"
        )
        return training_rows.transform(
            lambda df: join_lookup(df, season_lookup, PITCH_KEY, "game_year")
        )

    @property
    def features(self) -> list[str]:
        return self.feature_set.columns

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> TrainingRows:
        return replace(self, rows=func(self.rows))

    def without_null_features(self) -> TrainingRows:
        """Drop rows with null features, which models cannot accept."""
        return self.transform(lambda df: df.filter(self.has_all_features))

    def report_null_features(self, workspace: Workspace) -> None:
        workspace.note(
            "null_features",
            rows_left_out=self.rows.filter(f"NOT {self.has_all_features}").count(),
        )

    def with_features(self) -> DataFrame:
        return self.add_histories(self.rows)

    def in_shards(
        self, workspace: Workspace, *extra_columns: str, only_fitted: bool = False
    ) -> AbstractContextManager[Shards]:
        """Shard the features, label and ``extra_columns`` for training. Shards are valid until the context exits."""
        config = workspace.config
        columns = [*extra_columns, "label", *self.features]
        rates = self.feature_set.rates

        def add_features(df: DataFrame) -> DataFrame:
            return sort_for_compression(self.add_histories(df))

        return in_shards(
            self.rows,
            config.training,
            config.seed,
            add_features,
            columns,
            only_fitted=only_fitted,
            rates=rates,
        )
