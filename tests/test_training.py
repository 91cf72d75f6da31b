"""Tests for splitting and training: models must learn, exclude held-out rows, and round-trip through save and load."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from platewise.config import TrainingSettings
from platewise.models import blocks, linear
from platewise.models.network import Network, log_softmax, compute_metric_sums
from platewise.models.training import ModelSpec, fit_models
from platewise.operators.splitting import with_split
from platewise.plans import features
from platewise.plans.features_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    POINT_IN_TIME_COLUMNS,
)
from platewise.schemas import PITCH_KEY
from platewise.vocabulary import OUTCOMES
from tests.comparison import assert_same_rows, run_sql

PROBABILITY_COLUMNS = [f"p_{code}" for code in OUTCOMES]
KEY_AND_LABEL_COLUMNS = [*PITCH_KEY, "label"]


def entropy(labels):
    frequencies = labels.value_counts(normalize=True)
    return -(frequencies * np.log(frequencies)).sum()


def loss(predictions):
    return -np.log(
        predictions[PROBABILITY_COLUMNS].to_numpy()[
            range(len(predictions)), predictions["label"]
        ]
    ).mean()


def assert_probabilities(predictions):
    probabilities = predictions[PROBABILITY_COLUMNS].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities >= 0).all() and (
        probabilities.argmax(axis=1) == predictions["predicted"]
    ).all()


def read_model_json(config, model, name):
    return json.loads(
        max(Path(config.output_dir, "models", model).glob(f"*/{name}.json")).read_text()
    )


@pytest.fixture(scope="module")
def complete_rows(sample_dir):
    return run_sql(sample_dir, POINT_IN_TIME_COLUMNS).drop_null().to_pandas()


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id DIV 2) AS key", "key % 7 AS label"
    )
    baseline_df, shuffled_df, reseeded_df = (
        with_split(input_df, 0.3, seed, ["key"])
        for input_df, seed in [
            (df, 1),
            (df.repartition(5).sortWithinPartitions("label"), 1),
            (df, 2),
        ]
    )
    assert_same_rows(baseline_df, shuffled_df)
    assert not baseline_df.exceptAll(reseeded_df).isEmpty()
    assert baseline_df.where("split_name = 'validation'").count() == pytest.approx(
        2700, abs=2 * 9000**0.5
    )
    assert baseline_df.where("key > 0").distinct().count() == 3000


def test_small_duplicate_groups_stay_in_same_split(spark):
    df = spark.range(9000).selectExpr("if(id < 120, id DIV 4, id) AS key")
    assert with_split(df, 0.5, 1, ["key"]).distinct().count() == df.distinct().count()


def test_unrelated_rows_do_not_change_split_assignment(spark):
    from_small_df, from_large_df = (
        with_split(
            spark.range(count).selectExpr("if(id < 50, 0, id) AS key"), 0.2, 42, ["key"]
        ).where("key < 200")
        for count in (200, 40_000)
    )
    assert_same_rows(from_small_df, from_large_df)


@pytest.mark.parametrize("sizes", [(3, 14), (3, 5, 14), (3, 6, 5, 14)])
def test_gradient_matches_finite_differences(sizes):
    rng = np.random.default_rng(0)
    network = Network.of(
        [
            (rng.normal(size=shape), rng.normal(size=shape[1]))
            for shape in zip(sizes, sizes[1:])
        ]
    )
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(14, size=9)
    mask = 2.0 * rng.integers(2, size=(9, sizes[-2]))

    def total_loss(parameters):
        perturbed = Network(sizes, parameters)
        weights, bias = perturbed.layers[-1]
        return compute_metric_sums(
            (perturbed.activations(inputs)[-1] * mask) @ weights + bias, labels
        )["loss"]

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_grad = [
        (total_loss(network.parameters + h) - total_loss(network.parameters - h)) / 2e-6
        for h in steps
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, labels, mask), numerical_grad, atol=1e-5
    )


def test_partial_sums_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_SUMS_AT_ONCE", 3)
    df = (
        spark.range(30_000, numPartitions=11)
        .where("id < 25000")
        .selectExpr("id AS x", "1 AS y", "0 AS label")
    )
    with blocks.packed(df, ["x", "y"]) as matrices:
        sums = matrices.sum_over_blocks(
            lambda block: {"inputs": block.inputs.sum(axis=0)}
        )
    assert sums["inputs"].tolist() == [sum(range(25_000)), 25_000]


def make_nonlinear_dataset(spark, held_out_label):
    """Build a dataset that is not linearly separable, with very different feature scales and a constant column."""
    return spark.range(6000).selectExpr(
        *(f"id AS {name}" for name in PITCH_KEY),
        "5000 + pmod(hash(id), 1000) AS x",
        "pmod(hash(id, 1), 1000) / 1e5 AS y",
        "7 AS constant",
        f"if(id % 5 = 0, {held_out_label}, int((x < 5500) = (y < 0.005))) AS label",
    )


def test_network_learns_nonlinear_boundary_and_ignores_held_out_rows(spark):
    specs = [ModelSpec(["x", "y", "constant"], (16, 8)), ModelSpec(["y", "x"], ())]
    settings = TrainingSettings(epochs=4, batch_size=16, learning_rate=0.01)
    df = make_nonlinear_dataset(spark, "int((x < 5500) = (y < 0.005))")
    mlp_model, linear_model = fit_models(df, "game_pk % 5 = 0", specs, settings, 1)
    assert (mlp_model.census.training_rows, mlp_model.census.validation_rows) == (
        4800,
        1200,
    )
    assert (
        mlp_model.history["val_acc"][-1]
        > 0.93
        > 0.7
        > linear_model.history["val_acc"][-1]
    )
    assert mlp_model.network.logits(
        np.array([[5100, 0.001, 7], [5900, 0.001, 7]])
    ).argmax(axis=1).tolist() == [1, 0]

    (mislabelled_model,) = fit_models(
        make_nonlinear_dataset(spark, 13), "game_pk % 5 = 0", specs[:1], settings, 1
    )
    np.testing.assert_array_equal(
        mislabelled_model.network.parameters, mlp_model.network.parameters
    )


def test_linear_fit_minimises_regularised_loss_or_raises(spark):
    rng = np.random.default_rng(1)
    feature_names = ["a", "b", "c"]
    inputs = rng.normal(size=(4000, 3)) @ [[1, 9, 0], [0, 4, 0], [0, 0, 0.01]] + [
        0,
        100,
        0,
    ]
    standardised = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    logits = standardised @ rng.normal(0, 0.5, (3, 14)) - 99 * (np.arange(14) == 5)
    pdf = pd.DataFrame(inputs, columns=feature_names).assign(
        label=(logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    )
    df = spark.createDataFrame(pdf.assign(**dict.fromkeys(PITCH_KEY, pdf.index)))

    (model,) = fit_models(
        df, "0", [ModelSpec(feature_names)], TrainingSettings(), seed=0
    )
    errors = (
        np.exp(log_softmax(model.network.logits(inputs))) - np.eye(14)[pdf["label"]]
    )
    penalty_grad = (
        model.network.layers[0][0]
        * inputs.std(axis=0)[:, None]
        / linear.COEFFICIENT_SPREAD**2
    )
    assert np.abs(penalty_grad).max() > 50 and 0 < errors[:, 5].mean() < 1e-3
    np.testing.assert_allclose(
        (standardised.T @ errors + penalty_grad) / len(pdf), 0, atol=1e-3
    )
    np.testing.assert_allclose(errors.mean(axis=0), 0, atol=1e-3)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_models(
            df,
            "0",
            [ModelSpec(feature_names)],
            TrainingSettings(max_linear_passes=2),
            seed=0,
        )


def test_multi_round_training_learns_and_scores_all_rows_each_epoch(spark):
    settings = TrainingSettings(
        epochs=3, batch_size=16, learning_rate=0.01, workers=4, steps_per_round=25
    )
    df = make_nonlinear_dataset(spark, "int((x < 5500) = (y < 0.005))")
    three_epoch_model, two_epoch_model = (
        fit_models(
            input_df,
            "game_pk % 5 = 0",
            [ModelSpec(["x", "y"], (16, 8))],
            replace(settings, epochs=n),
            1,
        )[0]
        for input_df, n in [(df, 3), (df.repartition(5), 2)]
    )
    assert three_epoch_model.val_acc > 0.93
    assert three_epoch_model.history["val_loss"][:2] == pytest.approx(
        two_epoch_model.history["val_loss"], rel=1e-9
    )


def test_each_model_spec_uses_only_its_own_folds(spark):
    df = spark.range(900).selectExpr(
        *(f"id AS {name}" for name in PITCH_KEY), "id AS x", "int(id DIV 300) AS label"
    )
    first, second = fit_models(
        df,
        "label",
        [ModelSpec(["x"], (), 0, 1), ModelSpec(["x"], (4,), 1)],
        TrainingSettings(2),
        0,
    )
    assert [model.census.training_labels[:3].tolist() for model in (first, second)] == [
        [300, 0, 0],
        [300, 300, 0],
    ]
    assert [
        model.census.validation_labels[:3].tolist() for model in (first, second)
    ] == [[0, 300, 0], [0, 0, 300]]
    assert (first.census.mean, second.census.mean) == (149.5, 299.5)


@pytest.mark.parametrize("sizes", [(3, 14), (3, 6, 5, 14)])
def test_masking_after_first_layer_matches_masking_inputs(sizes):
    rng = np.random.default_rng(0)
    network = Network.of(
        [
            (rng.normal(size=shape), rng.normal(size=shape[1]))
            for shape in zip(sizes, sizes[1:])
        ]
    )
    inputs = rng.normal(size=(9, 3))
    values = rng.normal(size=3)
    masks = np.tri(4, 3, -1, dtype=bool)
    expected = [network.logits(np.where(mask, values, inputs)) for mask in masks]
    np.testing.assert_allclose(
        list(network.logits_with_each_replaced(inputs, masks, values)),
        expected,
        atol=1e-12,
    )
