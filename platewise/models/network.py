"""Forward pass, backpropagation and metrics for a feed-forward network on one block of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# A layer's weights, shaped (inputs, neurons), and its biases.
Layer = tuple[np.ndarray, np.ndarray]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    # Use column-major order: NumPy reduces a few long columns several times faster than many short rows.
    shifted = np.array(logits, order="F")
    shifted -= shifted.max(axis=1, keepdims=True)
    shifted -= np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    return shifted


def compute_metric_sums(
    logits: np.ndarray, labels: np.ndarray, max_loss: float = np.inf
) -> dict[str, float]:
    """Return the row count (``rows``), summed negative log-likelihood (``loss``) and number correct (``right``)."""
    losses = np.minimum(-log_softmax(logits)[np.arange(len(labels)), labels], max_loss)
    return {
        "rows": len(labels),
        "loss": losses.sum(dtype=np.float64),
        "right": (logits.argmax(axis=1) == labels).sum(),
    }


def compute_metric_sums_and_gradient(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> dict[str, float | np.ndarray]:
    """Compute the metric sums and loss ``gradient`` of a network with no hidden layers in one forward pass."""
    logits = network.logits(inputs)
    target_indices = (np.arange(len(labels)), labels)
    log_probabilities = log_softmax(logits)
    error = np.exp(log_probabilities)
    error[target_indices] -= 1
    return {
        "rows": len(labels),
        "loss": -log_probabilities[target_indices].sum(),
        "right": (logits.argmax(axis=1) == labels).sum(),
        "gradient": np.append(inputs.T @ error, error.sum(axis=0)),
    }


def mean_loss_and_accuracy(
    metric_sums: Mapping[str, float],
) -> tuple[float | None, float | None]:
    """Return mean loss and accuracy from ``compute_metric_sums`` output. Both are None if there are no rows."""
    row_count = metric_sums["rows"]
    return (
        (
            float(metric_sums["loss"] / row_count),
            float(metric_sums["right"] / row_count),
        )
        if row_count
        else (None, None)
    )


@dataclass(frozen=True, eq=False)
class Network:
    """ReLU hidden layers and a softmax output. Without hidden layers it is a multinomial logistic model.

    All weights and biases are stored in one flat vector, so that tasks can sum and average whole networks.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def of(cls, layers: Sequence[Layer]) -> Network:
        sizes = (len(layers[0][0]), *(len(bias) for _, bias in layers))
        return cls(
            sizes,
            np.concatenate([param.ravel() for layer in layers for param in layer]),
        )

    @property
    def layers(self) -> list[Layer]:
        """Views into the parameter vector, where each layer's weights are followed by its biases."""
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            layer_params = self.parameters[
                offset : offset + (fan_in + 1) * fan_out
            ].reshape(fan_in + 1, fan_out)
            layers.append((layer_params[:-1], layer_params[-1]))
            offset += layer_params.size
        return layers

    def with_parameters(self, parameters: np.ndarray) -> Network:
        return Network(self.sizes, parameters)

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Return the input to each layer: the network inputs, then every hidden layer's output."""
        layer_inputs = [inputs]
        for weights, bias in self.layers[:-1]:
            hidden = layer_inputs[-1] @ weights
            hidden += bias
            layer_inputs.append(np.maximum(hidden, np.zeros_like(bias), out=hidden))
        return layer_inputs

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        weights, bias = self.layers[-1]
        return self.activations(inputs)[-1] @ weights + bias

    def logits_with_each_replaced(
        self, inputs: np.ndarray, masks: Iterable[np.ndarray], fill_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield logits for each mask, with the masked inputs replaced by ``fill_values``.

        The first layer recomputes only the contribution of the masked inputs.
        """
        (weights, bias), *later_layers = self.layers
        baseline = inputs @ weights + bias
        subnetwork = Network.of(later_layers) if later_layers else None
        for mask in masks:
            ablated = (fill_values[mask] - inputs[:, mask]) @ weights[mask]
            ablated += baseline
            yield (
                subnetwork.logits(np.maximum(ablated, np.zeros_like(bias), out=ablated))
                if subnetwork
                else ablated
            )

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood. Dropout applies to the output layer's input."""
        layers = self.layers
        layer_inputs = self.activations(inputs)
        if dropout_mask is not None:
            layer_inputs[-1] = layer_inputs[-1] * dropout_mask
        error = np.exp(log_softmax(layer_inputs[-1] @ layers[-1][0] + layers[-1][1]))
        error[np.arange(len(labels)), labels] -= 1

        grads = self.with_parameters(np.empty_like(self.parameters))
        for depth, (weight_grad, bias_grad) in reversed(list(enumerate(grads.layers))):
            np.matmul(layer_inputs[depth].T, error, out=weight_grad)
            error.sum(axis=0, out=bias_grad)
            if depth:
                error = error @ layers[depth][0].T
                error *= layer_inputs[depth] > 0
                if dropout_mask is not None and depth == len(layers) - 1:
                    error *= dropout_mask
        return grads.parameters

    def for_unscaled_inputs(self, mean: np.ndarray, scale: np.ndarray) -> Network:
        """Fold the standardisation (x - mean) / scale into the first layer, in double precision."""
        (weights, bias), *later_layers = self.layers
        return Network.of(
            [(weights / scale[:, None], bias - (mean / scale) @ weights), *later_layers]
        )
