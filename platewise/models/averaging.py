"""Train a network with hidden layers by averaging model replicas across tasks.

In each round a fixed number of tasks start from the same weights and optimiser state, and each runs mini-batch Adam
over one shard of the rows. Weights and state are then averaged by row count (Stich, "Local SGD Converges Fast and
Communicates Little", 2019). A round is an ordinary Spark job, so a failed task is simply retried. MLlib's perceptron
supports neither ReLU nor dropout, and updates its weights only once per pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from platewise.config import TrainingSettings
from platewise.models.blocks import Sums
from platewise.models.census import DatasetStats, Examples
from platewise.models.network import Network

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# Added to every gradient so the moments of inactive weights do not decay into subnormal floats, which are slow.
_MIN_GRADIENT = 1e-15


@dataclass
class TrainingState:
    """A network for standardised inputs, with the moments of its Adam optimiser (Kingma and Ba, 2015)."""

    sizes: tuple[int, ...]
    # Three rows: the parameters, the decayed sum of gradients and the decayed sum of squared gradients.
    state: np.ndarray
    steps: float = 0.0

    @classmethod
    def untrained(
        cls, stats: DatasetStats, hidden_layers: Sequence[int], seed: int
    ) -> TrainingState:
        """Initialise a network that predicts the class priors for every input."""
        rng = np.random.default_rng(seed)
        sizes = (len(stats.mean), *hidden_layers)
        priors = stats.label_shares
        hidden = [
            (rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out)), np.zeros(fan_out))
            for fan_in, fan_out in pairwise(sizes)
        ]
        network = Network.of(
            [*hidden, (np.zeros((sizes[-1], len(priors))), np.log(priors))]
        )
        return cls(
            network.sizes, np.outer([1, 0, 0], network.parameters).astype(np.float32)
        )

    @property
    def network(self) -> Network:
        return Network(self.sizes, self.state[0])

    def copy(self) -> TrainingState:
        return TrainingState(self.sizes, self.state.copy(), self.steps)

    def train(
        self, examples: Examples, settings: TrainingSettings, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled examples, updating the state in place."""
        num_rows = len(examples.labels)
        keep_prob = np.float32(1 - settings.dropout)
        network = self.network
        batches = np.array_split(
            rng.permutation(num_rows), max(round(num_rows / settings.batch_size), 1)
        )
        for batch in filter(len, batches):
            keep_mask = rng.random((len(batch), self.sizes[-2]), np.float32) < keep_prob
            gradient = network.gradient(
                examples.inputs[batch], examples.labels[batch], keep_mask / keep_prob
            )
            self._step(gradient, settings.learning_rate)

    def _step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update, overwriting ``gradient`` as a scratch buffer."""
        parameters, first_moment, second_moment = self.state
        gradient += _MIN_GRADIENT
        first_moment *= _MEAN_DECAY
        first_moment += gradient
        second_moment *= _SQUARE_DECAY
        second_moment += np.square(gradient, out=gradient)
        self.steps += 1
        first_scale, second_scale = (
            (1 - decay**self.steps) / (1 - decay)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )

        denominator = np.sqrt(second_moment, out=gradient)
        denominator += _EPSILON * second_scale**0.5
        update = np.divide(first_moment, denominator, out=gradient)
        update *= learning_rate * second_scale**0.5 / first_scale
        parameters -= update

    def weighted(self, num_rows: int) -> Sums:
        """Return this replica's contribution to the average, weighted by the number of rows it was trained on."""
        return {
            "rows": num_rows,
            "state": num_rows * self.state,
            "steps": num_rows * self.steps,
        }

    def average_of(self, replica_sums: Sums) -> TrainingState:
        if not replica_sums["rows"]:
            return self
        state = replica_sums["state"] / replica_sums["rows"]
        steps = replica_sums["steps"] / replica_sums["rows"]
        return TrainingState(self.sizes, state.astype(np.float32), float(steps))
