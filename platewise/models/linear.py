"""Linear model fitting using MLlib's multinomial logistic regression with L2 regularisation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from platewise.functions.literals import recode
from platewise.models.blocks import input_vector_expr
from platewise.models.census import DatasetStats
from platewise.models.network import Layer, Network

# Prior standard deviation of a standardised coefficient. A single plate appearance is mostly noise, so effects are
# small. The resulting L2 penalty weakens as the row count grows.
COEFFICIENT_SPREAD = 0.015


def add_missing_outcomes(fitted_layer: Layer | None, stats: DatasetStats) -> Network:
    """Extend a layer fitted on the observed outcomes to cover all outcomes.

    Outcomes absent from the training data get zero weights and their small smoothed prior.
    """
    seen_labels = np.flatnonzero(stats.training_labels)
    priors = stats.label_shares
    weights = np.zeros((len(stats.mean), len(priors)))
    biases = np.log(priors)
    if fitted_layer is not None:
        # Only differences between intercepts matter, so shift them to align with the log priors.
        weights[:, seen_labels], intercepts = fitted_layer
        biases[seen_labels] = intercepts + np.mean(
            biases[seen_labels] - intercepts - stats.mean @ weights[:, seen_labels]
        )
    return Network.of([(weights, biases)])


def fit_linear(
    df: DataFrame, features: Sequence[str], stats: DatasetStats, max_passes: int
) -> Network:
    """A network without hidden layers for unscaled features. A fit that has not converged in time is an error."""
    seen_labels = np.flatnonzero(stats.training_labels)
    if len(seen_labels) < 2:
        return add_missing_outcomes(None, stats)
    label_expr = recode(
        "label", {label: index for index, label in enumerate(seen_labels.tolist())}
    )
    training_df = df.selectExpr(f"{label_expr} AS label", input_vector_expr(features))
    reg_param = 1 / (COEFFICIENT_SPREAD**2 * stats.training_rows)
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, maxIter=max_passes + 1
    )
    model = estimator.fit(
        training_df.select(
            "label", array_to_vector(training_df["inputs"]).alias("features")
        )
    )
    if model.summary.totalIterations > max_passes:
        raise ArithmeticError(
            f"a linear model has not converged after {max_passes} passes"
        )
    return add_missing_outcomes(
        (model.coefficientMatrix.toArray().T, model.interceptVector.toArray()), stats
    )
