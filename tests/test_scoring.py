"""Test the jobs that score with a stored network against a NumPy reference on SQL-computed features."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from platewise.models.storage import network_from_table
from platewise.plans import forecasts
from platewise.plans.features_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    PLANNED_FEATURE_COLUMNS,
)
from platewise.streaming.matchups import stream_score_matchups
from platewise.vocabulary import OUTCOMES
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    read_input_rows,
    read_output_rows,
    run_sql,
)


def load_layers(data_dir):
    neurons = sorted(
        read_input_rows(data_dir, "network_weights"), key=lambda row: row["neuron"]
    )
    layers = (
        [row for row in neurons if row["layer"] == layer_number]
        for layer_number in (1, 2, 3)
    )
    return [
        (np.array([n["weights"] for n in layer]), np.array([n["bias"] for n in layer]))
        for layer in layers
    ]


def compute_last_hidden_layer(layers, activations):
    for weights, bias in layers[:2]:
        activations = np.maximum(activations @ weights.T + bias, 0)
    return activations


def compute_log_probabilities(layers, inputs):
    logits = compute_last_hidden_layer(layers, inputs) @ layers[2][0].T + layers[2][1]
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def compute_metrics(logp, labels):
    return {
        "loss": -logp[range(len(labels)), labels].mean(),
        "accuracy": (logp.argmax(axis=1) == labels).mean(),
    }


@pytest.fixture(scope="module")
def scored(data_dir):
    features_pdf = run_sql(data_dir, FEATURE_COLUMNS).drop_null().to_pandas()
    layers = load_layers(data_dir)
    inputs = features_pdf[FEATURE_NAMES].to_numpy(float)
    labels = features_pdf["label"].to_numpy()
    logp = compute_log_probabilities(layers, inputs)
    return SimpleNamespace(
        rows=features_pdf, layers=layers, inputs=inputs, labels=labels, logp=logp
    )


@pytest.fixture(scope="module")
def planned(data_dir):
    """Return the expected predictions for planned matchups with no null features."""
    features_pdf = run_sql(data_dir, PLANNED_FEATURE_COLUMNS).drop_null().to_pandas()
    logp = compute_log_probabilities(
        load_layers(data_dir), features_pdf[FEATURE_NAMES].to_numpy(float)
    )
    probabilities = {
        f"p_{code}": np.exp(logp[:, label]) for label, code in enumerate(OUTCOMES)
    }
    return features_pdf[["matchup_id"]].assign(
        predicted=logp.argmax(axis=1), **probabilities
    )


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (stream_score_matchups, "matchup_predictions"),
        (forecasts.score_planned_matchups, "unscored_matchups"),
    ],
)
def test_matchup_predictions(spark, data_dir, config, planned, job, quarantine):
    assert_same_rows(
        job(spark, replace(config, data_dir=data_dir)), planned.to_dict("records")
    )
    rejected = read_output_rows(spark, config, f"quarantine/{quarantine}")
    assert len(rejected) + len(planned) == len(
        read_input_rows(data_dir, "planned_matchups")
    )
    assert (
        "null_feature"
        in {row.reason for row in rejected}
        <= {"null_feature", "no_park_factors"}
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda rows: [],
        lambda rows: [row for row in rows if row["layer"] != 2],
        lambda rows: [row for row in rows if (row["layer"], row["neuron"]) != (1, 3)],
        lambda rows: [row for row in rows if (row["layer"], row["neuron"]) != (1, 11)],
        lambda rows: [{**rows[0], "weights": [1.0]}, *rows[1:]],
    ],
    ids=["empty", "missing layer", "gap in neurons", "missing last neuron", "ragged"],
)
def test_rejects_corrupt_network_weights(spark, tmp_path, damage):
    path = made_up.write_table(
        tmp_path, "network_weights", damage(made_up.network_weights())
    )
    with pytest.raises(ValueError):
        network_from_table(spark.read.parquet(path))
