"""Approximate aggregations using mergeable sketches. Each takes one pass and shuffles only the sketches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from platewise.functions.numbers import nan_to_null
from platewise.operators.grouping import aggregate

# A quantile's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 500

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
REGISTER_BITS = 14


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``value_count`` and one column per named quantile for each key with a non-missing value."""
    probabilities = ", ".join(map(str, quantiles.values()))
    estimates_df = aggregate(
        df.filter(f"{nan_to_null(column)} IS NOT NULL"),
        keys,
        value_count="count(*)",
        estimates=f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    return estimates_df.selectExpr(
        *keys, "value_count", *alias_quantile_estimates(quantiles)
    )


def alias_quantile_estimates(quantiles: Mapping[str, float]) -> list[str]:
    return [f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)]


def hll_sketch_sql(*columns: str) -> str:
    """Return a SQL aggregate for an HLL sketch of the columns' distinct combinations. Merge with ``hll_union_agg``."""
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {REGISTER_BITS})"


def hll_estimate_sql(sketch: str) -> str:
    """Return SQL for an HLL sketch's distinct count estimate.

    An unmerged sketch's estimate depends on update order, so the sketch is first merged with itself.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def find_frequent_keys(df: DataFrame, keys: Sequence[str], slots: int) -> DataFrame:
    """Find all keys in more than 1 / ``slots`` of the rows, with a count ``estimate``. May include false positives.

    Estimates never overcount, and undercount by less than 1 / ``slots`` of the rows. Each task keeps a Misra-Gries
    summary of at most ``slots`` keys (Agarwal et al., "Mergeable Summaries", 2012).
    """
    keys = list(keys)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            weighted_batch = batch.append_column(
                "estimate", pa.array(np.ones(batch.num_rows, np.int64))
            )
            grouped = pa.Table.from_batches([*summary, weighted_batch]).group_by(
                keys, use_threads=False
            )
            totals = grouped.aggregate([("estimate", "sum")])
            counts = totals["estimate_sum"].to_numpy()
            if len(counts) > slots:
                counts = counts - np.partition(counts, -slots - 1)[-slots - 1]
            candidates = (
                totals.select(keys)
                .append_column("estimate", pa.array(counts))
                .filter(counts > 0)
            )
            summary = candidates.cast(weighted_batch.schema).to_batches()
        yield from summary

    keys_df = df.select(*keys)
    summaries_df = keys_df.mapInArrow(
        summarise_partition,
        StructType([*keys_df.schema, StructField("estimate", LongType())]),
    )
    return aggregate(summaries_df, keys, estimate="sum(estimate)")
