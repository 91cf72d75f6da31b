"""Linear models whose training data is too large to copy share one compressed table and reach the same optimum."""

import numpy as np
import pandas as pd
import pytest

from platewise.config import TrainingSettings
from platewise.models import training
from platewise.models.network import log_softmax
from platewise.models.training import ModelSpec, fit_models
from platewise.schemas import PITCH_KEY

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def table():
    """Return four seasons of correlated features on very different scales. One outcome class never occurs."""
    rng = np.random.default_rng(1)
    latent_factors = rng.normal(size=(4000, 3))
    logits = latent_factors @ rng.normal(0, 0.5, (3, 14)) - 99 * (np.arange(14) == 5)
    inputs = latent_factors @ [[1, 9, 0, 0], [0, 4, 0, 0], [0, 0, 0.01, 0]] + [
        0,
        100,
        0,
        7,
    ]
    pdf = pd.DataFrame(inputs, columns=FEATURES).assign(
        label=(logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    )
    return pdf.assign(season=pdf.index // 1000, **dict.fromkeys(PITCH_KEY, pdf.index))


def test_large_models_match_mllib_predictions_without_using_mllib(
    spark, table, monkeypatch
):
    df = spark.createDataFrame(table)
    specs = [ModelSpec(FEATURES, (), 2), ModelSpec(["c", "a"], (), 2)]
    mllib_models = fit_models(df, "season", specs, TrainingSettings(), 0)
    monkeypatch.setattr(training, "LINEAR_VALUES_AT_ONCE", 100)
    monkeypatch.setattr(training, "fit_linear", None)
    for model, mllib_model in zip(
        fit_models(df, "season", specs, TrainingSettings(), 0), mllib_models
    ):
        inputs = table[model.design.features].to_numpy()
        actual, expected = (
            np.exp(log_softmax(fitted.network.logits(inputs)))
            for fitted in (model, mllib_model)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-3)
        assert model.val_loss == pytest.approx(mllib_model.val_loss, rel=1e-4)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_models(df, "season", specs, TrainingSettings(max_linear_passes=2), 0)


def test_successive_season_models_share_one_copy_without_future_leakage(
    spark, table, monkeypatch
):
    calls = []
    original_compact = training.compact_blocks
    monkeypatch.setattr(training, "LINEAR_VALUES_AT_ONCE", 100)
    monkeypatch.setattr(
        training,
        "compact_blocks",
        lambda df, *args: calls.append(df) or original_compact(df, *args),
    )
    specs = [ModelSpec(["a"], (), year, year + 1) for year in range(3)]
    altered_pdf = table.copy()
    altered_pdf.loc[altered_pdf["season"] > 0, ["a", "label"]] = 9, 2
    baseline = fit_models(
        spark.createDataFrame(table).coalesce(1), "season", specs, TrainingSettings(), 0
    )
    assert len(calls) == 1 and [model.census.training_rows for model in baseline] == [
        1000,
        2000,
        3000,
    ]
    refitted = fit_models(
        spark.createDataFrame(altered_pdf).coalesce(1),
        "season",
        specs,
        TrainingSettings(),
        0,
    )
    np.testing.assert_allclose(
        refitted[0].network.parameters, baseline[0].network.parameters, rtol=1e-12
    )
