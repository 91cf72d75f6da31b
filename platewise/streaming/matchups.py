"""Streaming inference for planned matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import run_concurrently
from platewise.plans.forecasts import Forecaster
from platewise.streaming.arrivals import read_table_stream, process_available_batches
from platewise.workspace import Source, Workspace


def stream_score_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Append outcome probabilities for each planned matchup, using saved statistics and a saved neural network.

    The statistics are fitted once, before the stream starts. Rows that cannot be scored are quarantined.
    """
    workspace = Workspace(spark, source)
    predictions_log = workspace.journal("matchup_predictions", "matchup_id")
    quarantine_log = workspace.journal("quarantine/matchup_predictions", "matchup_id")
    forecaster, stream_df = run_concurrently(
        spark,
        lambda: Forecaster(workspace),
        lambda: read_table_stream(workspace, "planned_matchups"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df, unscored_df = forecaster.predict(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: predictions_log.add(predictions_df, batch_id),
            lambda: quarantine_log.add(unscored_df, batch_id),
        )

    process_available_batches(stream_df, process_batch, predictions_log.table)
    return predictions_log.read()
