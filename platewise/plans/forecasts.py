"""Predictions for matchups that have not been played yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import checkpoint_reliably, run_concurrently
from platewise.models import lineups
from platewise.models.scoring import PROBABILITIES, validate_network_shape, score
from platewise.models.storage import network_from_table
from platewise.operators.features import FeatureSet, EligibilitySplit
from platewise.operators.grouping import aggregate
from platewise.operators.staffs import find_recent_teammates
from platewise.plans.features import load_or_fit_statistics
from platewise.plans.training_rows import TrainingRows, load_context_features
from platewise.vocabulary import WOBA_WEIGHTS
from platewise.workspace import Source, Workspace

_EXPECTED_WOBA = " + ".join(
    f"{weight}D * p_{code}" for code, weight in WOBA_WEIGHTS.items()
)


class Forecaster:
    """Scores matchups, loading the saved statistics, lookup tables and network once for reuse across requests."""

    def __init__(self, workspace: Workspace):
        self._feature_set = feature_set = FeatureSet.full(
            workspace.config.training_range
        )
        self._statistics, self._situation, self._network = run_concurrently(
            workspace.spark,
            lambda: load_or_fit_statistics(workspace, feature_set),
            lambda: load_context_features(workspace, feature_set),
            lambda: validate_network_shape(
                network_from_table(workspace.read("network_weights")),
                feature_set.columns,
            ),
        )

    def unscorable(self, matchups: DataFrame) -> DataFrame:
        return self._situation.sift(matchups, allow_nulls=False).rejected

    def predict(
        self,
        matchups: DataFrame,
        passthrough_columns: Sequence[str] = ("matchup_id",),
        by_batter: bool = False,
    ) -> EligibilitySplit:
        """Return the predictions (``passthrough_columns``, ``predicted``, ``p_<outcome>``) and the unscorable rows.

        Set ``by_batter`` when many matchups differ only in their pitcher.
        """
        eligible, rejected = self._situation.sift(matchups, allow_nulls=False)
        features_df = self._feature_set.answer(eligible, self._statistics, by_batter)
        scored = score(
            features_df, self._feature_set.columns, self._network, passthrough_columns
        )
        return EligibilitySplit(
            scored.selectExpr(*passthrough_columns, "predicted", *PROBABILITIES),
            rejected,
        )


def _predict_planned(workspace: Workspace, *passthrough_columns: str) -> DataFrame:
    predictions, unscored = Forecaster(workspace).predict(
        workspace.read("planned_matchups"), passthrough_columns
    )
    workspace.quarantine("unscored_matchups").replace(unscored)
    return predictions


def score_planned_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Predict outcome probabilities for all planned matchups in one batch, quarantining unscorable rows."""
    return _predict_planned(Workspace(spark, source), "matchup_id")


def project_batter_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate planned matchups into an expected batting line per batter and day, for lineup selection.

    ``pa`` counts the matchups that could be scored; the other columns are expected values over them.
    """
    return aggregate(
        _predict_planned(Workspace(spark, source), "batter", "game_date"),
        ["batter", "game_date"],
        pa="count(*)",
        hits="sum(p_s + p_d + p_t + p_hr)",
        total_bases="sum(p_s + 2 * p_d + 3 * p_t + 4 * p_hr)",
        home_runs="sum(p_hr)",
        walks="sum(p_w)",
        strikeouts="sum(p_so)",
        woba=f"avg({_EXPECTED_WOBA})",
    )


def rank_relievers(
    spark: SparkSession, source: Source, lookback_games: int = 5
) -> DataFrame:
    """Rank the candidate pitchers for each planned matchup by expected wOBA allowed.

    The candidates are the planned pitcher and all teammates who pitched in that pitcher's last ``lookback_games``
    games before that day. ``place`` 1 is the best choice. Matchups that cannot be scored as planned are excluded.
    """
    workspace = Workspace(spark, source)
    forecaster = Forecaster(workspace)
    planned = workspace.read("planned_matchups").drop("requested_at")
    planned = planned.join(
        forecaster.unscorable(planned).select("matchup_id"), "matchup_id", "left_anti"
    )
    relief_matchups = planned.join(
        find_recent_teammates(workspace.appearances, planned, lookback_games),
        ["pitcher", "game_date"],
    )
    relief_matchups = relief_matchups.drop("pitcher", "p_throws").withColumnsRenamed(
        {"candidate": "pitcher", "candidate_throws": "p_throws"}
    )
    candidates = planned.selectExpr("*", "true AS is_planned").unionByName(
        relief_matchups.selectExpr("*", "false AS is_planned")
    )
    passthrough_columns = ["matchup_id", "pitcher", "is_planned", "p_throws"]
    scored, _ = forecaster.predict(
        checkpoint_reliably(candidates), passthrough_columns, by_batter=True
    )
    woba_expr = f"{_EXPECTED_WOBA} AS woba"
    candidate_woba = scored.selectExpr(
        "matchup_id", "pitcher AS candidate", "is_planned", "p_throws", woba_expr
    )
    return candidate_woba.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY matchup_id ORDER BY woba, candidate) AS place",
    )


def simulate_games(
    spark: SparkSession, source: Source, num_games: int = 300, seed: int | None = None
) -> DataFrame:
    """Run a Monte Carlo simulation of each game's two lineups with the stored network and average each batter's line.

    A lineup is a team's first nine scorable batters, each using the probabilities of their first plate appearance.
    It bats for nine innings in each of ``num_games`` games. Returns each batter's lineup count and per-game means.
    ``seed`` defaults to the configured seed.
    """
    workspace = Workspace(spark, source)
    lineup_rows = (
        TrainingRows.computed(workspace)
        .without_null_features()
        .transform(lineups.starting_lineups)
    )
    network = network_from_table(workspace.read("network_weights"))
    scored = score(
        lineup_rows.with_features(),
        lineup_rows.features,
        network,
        [*lineups.LINEUP_KEY, "slot", "batter"],
    )
    batting_lines = lineups.simulate_lineups(
        scored, num_games, workspace.config.seed if seed is None else seed
    )
    # Sum as decimals so that the result does not depend on row order.
    mean_exprs = {
        name: f"double(sum(cast({name} AS decimal(28, 15)))) / count(*)"
        for name in lineups.STATISTICS
    }
    return aggregate(batting_lines, ["batter"], games="count(*)", **mean_exprs)
