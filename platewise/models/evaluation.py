"""Model evaluation. Unless noted, each function takes the output of ``score`` with a ``label`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from platewise.models.blocks import Block, Sums, packed
from platewise.models.network import (
    Network,
    mean_loss_and_accuracy,
    compute_metric_sums,
)
from platewise.models.scoring import validate_network_shape
from platewise.operators.grouping import aggregate
from platewise.vocabulary import OUTCOMES


def evaluate_by_span(scored_df: DataFrame, span_col: str) -> DataFrame:
    """Compute loss and accuracy per value of ``span_col``, plus an overall row whose span is "all"."""
    return (
        scored_df.selectExpr(
            span_col, "-logp[label] AS loss", "if(predicted = label, 1, 0) AS is_right"
        )
        .rollup(span_col)
        .agg(
            expr(
                f"if(grouping({span_col}) = 1, 'all', cast({span_col} AS string)) AS span"
            ),
            count("*").alias("row_count"),
            avg("loss").alias("loss"),
            avg("is_right").alias("accuracy"),
        )
        .drop(span_col)
    )


def compute_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count every (label, prediction) pair, with its share of the label total and of the prediction total."""
    labels_expr = f"explode(sequence(0, {len(OUTCOMES) - 1}))"
    pairs_df = scored_df.sparkSession.sql(f"SELECT {labels_expr} AS label").selectExpr(
        "label", f"{labels_expr} AS predicted"
    )
    counts_df = aggregate(scored_df, pairs_df.columns, row_count="count(*)")
    share_exprs = (
        f"try_divide(row_count, sum(row_count) OVER (PARTITION BY {c})) AS {c}_share"
        for c in pairs_df.columns
    )
    return (
        pairs_df.join(counts_df, pairs_df.columns, "left")
        .fillna(0, ["row_count"])
        .selectExpr("*", *share_exprs)
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute the mean predicted probability and the observed rate per outcome and probability bin."""
    binned_df = (
        scored_df.selectExpr(
            "label", "posexplode(logp) AS (outcome_label, log_probability)"
        )
        .selectExpr("*", "exp(log_probability) AS probability")
        .selectExpr(
            "*",
            f"cast(least(floor({num_bins} * probability), {num_bins - 1}) AS int) AS band",
        )
    )
    return aggregate(
        binned_df,
        ["outcome_label", "band"],
        row_count="count(*)",
        mean_probability="avg(probability)",
        observed_rate="count_if(label = outcome_label) / count(*)",
    )


def evaluate_feature_ablation(
    df: DataFrame,
    features: Sequence[str],
    network: Network,
    groups: Mapping[str, Sequence[str]],
) -> dict[str, tuple[float | None, float | None]]:
    """Compute loss and accuracy on unscored feature rows, replacing each feature group in turn with its means."""
    validate_network_shape(network, features)
    masks = {group: np.isin(features, list(names)) for group, names in groups.items()}

    def compute_ablation_metrics(means: np.ndarray, block: Block) -> Sums:
        ablated_logits = network.logits_with_each_replaced(
            block.inputs, masks.values(), means
        )
        return {
            group: compute_metric_sums(logits, block.labels)
            for group, logits in zip(masks, ablated_logits)
        }

    with packed(df, features) as blocks:
        totals = blocks.sum_over_blocks(
            lambda block: {
                "rows": len(block.labels),
                "inputs": block.inputs.sum(axis=0),
            }
        )
        sums_by_group = blocks.sum_over_blocks(
            partial(compute_ablation_metrics, totals["inputs"] / max(totals["rows"], 1))
        )
    return {
        group: mean_loss_and_accuracy(metric_sums)
        for group, metric_sums in sums_by_group.items()
    }
