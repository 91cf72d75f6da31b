"""Dataset statistics computed in one pass before fitting: class priors, feature means and standard deviations."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from platewise.models.blocks import Sums
from platewise.vocabulary import OUTCOMES

# A variance below this fraction of the mean square is rounding error, so the feature is treated as constant.
_ROUNDING_TOLERANCE = 1e-10


class Examples(NamedTuple):
    """The training or validation split of one block."""

    inputs: np.ndarray
    labels: np.ndarray


def entropy(label_counts: np.ndarray) -> float | None:
    """Return the label entropy, which is the baseline loss of a model that predicts only the class priors."""
    priors = label_counts[label_counts > 0] / label_counts.sum()
    return float(-priors @ np.log(priors)) if len(priors) else None


@dataclass(frozen=True)
class DatasetStats:
    """Label counts for both splits, plus the sums and sums of squares of the training inputs."""

    training_labels: np.ndarray
    validation_labels: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    def __post_init__(self) -> None:
        if not np.isfinite(self.squares).all():
            raise ArithmeticError(
                "a model cannot be fitted to features that are not finite"
            )

    @staticmethod
    def of_block(training: Examples, validation: Examples) -> Sums:
        """Compute one block's partial aggregate for each field."""
        inputs = training.inputs.astype(np.float64)
        return {
            "training_labels": np.bincount(training.labels, minlength=len(OUTCOMES)),
            "validation_labels": np.bincount(
                validation.labels, minlength=len(OUTCOMES)
            ),
            "sums": inputs.sum(axis=0),
            "squares": np.square(inputs).sum(axis=0),
        }

    @property
    def training_rows(self) -> int:
        return int(self.training_labels.sum())

    @property
    def validation_rows(self) -> int:
        return int(self.validation_labels.sum())

    @property
    def label_shares(self) -> np.ndarray:
        """Class priors with add-one smoothing, so that unseen outcomes have nonzero probability."""
        return (self.training_labels + 1) / (self.training_rows + len(OUTCOMES))

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.training_rows, 1)

    @property
    def scale(self) -> np.ndarray:
        """Each feature's standard deviation; 1 for a constant feature."""
        variances = self.squares / max(self.training_rows, 1) - self.mean**2
        return np.sqrt(
            np.where(
                variances > _ROUNDING_TOLERANCE * (variances + self.mean**2),
                variances,
                1,
            )
        )
