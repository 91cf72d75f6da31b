"""Resumable end-to-end pipeline, from raw pitches and stored park pages to a saved model."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import run_concurrently
from platewise.config import JobConfig
from platewise.functions.numbers import all_not_null
from platewise.models.scoring import score
from platewise.models.storage import network_from_table
from platewise.operators.features import FeatureSet
from platewise.plans.features import build_feature_matrix
from platewise.plans.ingest import prepare_plate_appearances
from platewise.plans.parks import build_park_factors
from platewise.plans.training import OUTCOME_MODEL, learning_curve, train_val_split
from platewise.schemas import PITCH_KEY
from platewise.sources.filesystem import to_json, compute_fingerprint
from platewise.sources.snapshots import Snapshot
from platewise.workspace import Source, Workspace

log = logging.getLogger(__name__)

# One feature from each type of feature block, included in the predictions output.
SAMPLE_FEATURES = ("batter_365_woba", "pitcher_30_pa", "h2h_pa", "park_hr")


def _predict(spark: SparkSession, source: Source) -> None:
    workspace = Workspace(spark, source)
    feature_columns = FeatureSet.full(workspace.config.training_range).columns
    split_df = workspace.read("split")
    passthrough_columns = [*PITCH_KEY, "label", *SAMPLE_FEATURES, "split_name"]
    has_all_features = all_not_null(feature_columns)
    scored_df = score(
        split_df.filter(has_all_features),
        feature_columns,
        network_from_table(workspace.read("network_weights")),
        passthrough_columns,
    )
    predictions_df = scored_df.selectExpr(
        *passthrough_columns, "predicted", "exp(logp[label]) AS p_label"
    )
    rejected_df = split_df.filter(f"NOT {has_all_features}").selectExpr(
        "*", "'null_feature' AS reason"
    )
    run_concurrently(
        spark,
        lambda: workspace.export("predictions").replace(predictions_df),
        lambda: workspace.quarantine("null_features").replace(rejected_df),
    )


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its job, the dataset name downstream stages read, its output path and its dependencies."""

    job: Callable[[SparkSession, JobConfig], object]
    name: str
    output: str
    settings: tuple[str, ...] = ()
    inputs: tuple[str, ...] = ()


_PARK_SETTINGS = ("park_seasons", "park_corrections")
STAGES = (
    Stage(
        prepare_plate_appearances,
        "plate_appearances",
        "plate_appearances",
        ("seasons", "teams"),
        ("pitches",),
    ),
    Stage(
        build_park_factors,
        "park_factor_files",
        "park_factors",
        _PARK_SETTINGS,
        ("park_pages", "club_names"),
    ),
    Stage(
        build_feature_matrix,
        "features",
        "features",
        ("training_range",),
        ("season_openers",),
    ),
    Stage(train_val_split, "split", "split", ("validation_share", "seed")),
    Stage(learning_curve, "network_weights", OUTCOME_MODEL, ("training",)),
    Stage(_predict, "predictions", "predictions"),
)


def run_all_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Clean, build park factors and features, split, train and predict. Each stage reads the saved upstream output.

    A rerun with the same ``output_dir`` skips completed stages. A stage runs again if its settings or input files
    have changed, or if an upstream stage was rerun.
    """
    workspace = Workspace(spark, source)
    settings = json.loads(to_json(asdict(workspace.config)))
    config = replace(workspace.config, output_dir=workspace.output_dir)
    upstream_run_id = None
    for stage in STAGES:
        marker_dir = workspace.output_path(f"stages/{stage.name}")
        stage_signature = {
            "after": upstream_run_id,
            "output": workspace.output_path(stage.output),
            "settings": {name: settings[name] for name in stage.settings},
            "inputs": {
                name: compute_fingerprint(spark, workspace.input_path(name))
                for name in stage.inputs
            },
        }
        completion_marker = Snapshot.newest(spark, marker_dir)
        if completion_marker and completion_marker.document("basis") == stage_signature:
            log.info("stage %s is finished already", stage.name)
        else:
            log.info("running stage %s", stage.name)
            # Write an empty marker first, so an interrupted run cannot leave a stale marker that validates new output.
            Snapshot.save(spark, marker_dir, {}, {"basis": None})
            stage.job(spark, config)
            completion_marker = Snapshot.save(
                spark, marker_dir, {}, {"basis": stage_signature}
            )
        upstream_run_id = completion_marker.path.rpartition("/")[2]
        config = replace(
            config,
            inputs={**config.inputs, stage.name: workspace.output_path(stage.output)},
        )
    return Workspace(spark, config).read("predictions")
