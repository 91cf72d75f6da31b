"""Batch inference over a feature table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from platewise.models.blocks import input_vector_expr, iter_matrices
from platewise.models.network import Network, log_softmax
from platewise.vocabulary import OUTCOMES

# SQL expressions over the output of ``score``, one per outcome.
LOG_PROBABILITIES = tuple(
    f"logp[{label}] AS logp_{code}" for label, code in enumerate(OUTCOMES)
)
PROBABILITIES = tuple(
    f"exp(logp[{label}]) AS p_{code}" for label, code in enumerate(OUTCOMES)
)

_SCORE_FIELDS = [
    StructField("predicted", IntegerType()),
    StructField("logp", ArrayType(DoubleType())),
]


def validate_network_shape(network: Network, features: Sequence[str]) -> Network:
    """Return the network, raising ``ValueError`` if its shape does not match the number of features and outcomes."""
    num_inputs = network.sizes[0]
    num_outputs = network.sizes[-1]
    if (num_inputs, num_outputs) != (len(features), len(OUTCOMES)):
        expected = f"{len(features)} features and {len(OUTCOMES)} outcomes"
        raise ValueError(
            f"a network with {num_inputs} inputs and {num_outputs} outputs does not fit {expected}"
        )
    return network


def score(
    df: DataFrame,
    features: Sequence[str],
    network: Network,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_cols``, the ``predicted`` label (lowest on ties) and all log-probabilities as ``logp``.

    Feature columns must not contain nulls.
    """
    validate_network_shape(network, features)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, inputs in iter_matrices(batches):
            logits = network.logits(inputs)
            offsets = np.arange(0, logits.size + 1, logits.shape[1], dtype=np.int32)
            yield (
                block.drop_columns("inputs")
                .append_column("predicted", pa.array(logits.argmax(axis=1), pa.int32()))
                .append_column(
                    "logp",
                    pa.ListArray.from_arrays(offsets, log_softmax(logits).ravel()),
                )
            )

    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *_SCORE_FIELDS]
    )
    return df.selectExpr(*passthrough_cols, input_vector_expr(features)).mapInArrow(
        score_blocks, schema
    )
