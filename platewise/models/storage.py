"""Model persistence: networks are stored as tables with one row per neuron, and trained models as snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from platewise.models.network import Network
from platewise.schemas import NETWORK_WEIGHTS_SCHEMA
from platewise.sources.snapshots import Snapshot

WEIGHTS_TABLE = "network_weights"

# Every task holds a copy of the network, at eight bytes per parameter.
MAX_PARAMETERS = 10_000_000


def network_from_table(weights_df: DataFrame) -> Network:
    """Load a network, raising ``ValueError`` if it is too large to send to every task or has inconsistent layers."""
    num_params = weights_df.selectExpr("sum(size(weights) + 1)").first()[0] or 0
    if not 0 < num_params <= MAX_PARAMETERS:
        raise ValueError(
            f"a network must have 1 to {MAX_PARAMETERS} parameters, not {num_params}"
        )
    table = weights_df.toArrow().sort_by("neuron")
    layers = []
    for layer_id in sorted(table["layer"].unique().to_pylist()):
        layer = table.filter(pc.field("layer") == layer_id)
        widths = pc.list_value_length(layer["weights"]).unique().to_pylist()
        if layer_id != len(layers) + 1 or layer["neuron"].to_pylist() != list(
            range(layer.num_rows)
        ):
            raise ValueError(
                f"layer {layer_id}: layers must count from 1 and neurons from 0, without gaps or repeats"
            )
        if len(widths) > 1 or (layers and widths[0] != len(layers[-1][1])):
            raise ValueError(
                f"layer {layer_id}: each neuron needs one weight per value of the layer before"
            )
        weights = (
            pc.list_flatten(layer["weights"])
            .to_numpy()
            .reshape(layer.num_rows, widths[0])
        )
        layers.append((weights.T, layer["bias"].to_numpy()))
    return Network.of(layers)


def network_to_table(spark: SparkSession, network: Network) -> DataFrame:
    neurons = [
        {
            "layer": layer_id,
            "neuron": neuron,
            "bias": bias,
            "weights": weights[:, neuron],
        }
        for layer_id, (weights, biases) in enumerate(network.layers, start=1)
        for neuron, bias in enumerate(biases)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(neurons), NETWORK_WEIGHTS_SCHEMA
    ).coalesce(1)


def save_model(
    spark: SparkSession, root: str, network: Network, metadata: Mapping[str, Any]
) -> Snapshot:
    """Save the weights with metadata such as settings and history. Any job can use ``root`` as its weights path."""
    return Snapshot.save(
        spark, root, {WEIGHTS_TABLE: network_to_table(spark, network)}, metadata
    )


def load_model(snapshot: Snapshot) -> Network:
    return network_from_table(snapshot.table(WEIGHTS_TABLE))
