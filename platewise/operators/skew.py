"""Detect skewed (hot) keys and salt them to distribute their rows across tasks.

Adaptive query execution (AQE) detects skew by compressed partition size. Duplicate rows compress to almost nothing,
so AQE misses the worst hot keys. These functions use row counts instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, monotonically_increasing_id

from platewise.cluster import get_shuffle_partitions, estimate_num_partitions
from platewise.functions.literals import quoted, recode

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]

# A key is hot if it exceeds one partition's share of the sample and has enough sampled rows to rule out noise.
SAMPLE_SHARE = 0.001
MIN_SAMPLED_ROWS = 10

# Use several salt buckets per task, since some buckets will hash to the same partition.
SLICES_PER_TASK = 8


class SkewEstimate(NamedTuple):
    """Sample-based estimates of the total row count and, per key set, the largest key's row count and the hot keys."""

    rows: int
    rows_of_largest_key: list[int]
    hot_keys: list[HotKeys]


def key_hash(keys: Sequence[str]) -> str:
    return f"hash({', '.join(keys)})"


def estimate_skew(rows: DataFrame, *key_sets: Sequence[str]) -> SkewEstimate:
    """Estimate skew in one pass over the key columns. Sampling affects only partitioning, never query results."""
    hashes_sql = f"posexplode(array({', '.join(map(key_hash, key_sets))})) AS (key_set, key_hash)"
    sample_df = rows.selectExpr(
        *dict.fromkeys(key for keys in key_sets for key in keys)
    ).sample(SAMPLE_SHARE, seed=0)
    counts_df = (
        sample_df.selectExpr(hashes_sql)
        .rollup("key_set", "key_hash")
        .count()
        .filter("key_set IS NOT NULL")
    )
    hot_keys = [{} for _ in key_sets]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Each key set has fewer hot keys than there are partitions, so this limit covers all of them.
    top_counts = counts_df.orderBy(desc("count"), "key_hash").take(
        len(key_sets) * num_partitions
    )
    for key_set, hash_value, count in top_counts:
        # The rollup subtotals sort first, and each equals the sample size.
        partitions_needed = num_partitions * count / top_counts[0]["count"]
        if (
            hash_value is not None
            and partitions_needed > 1
            and count >= MIN_SAMPLED_ROWS
        ):
            hot_keys[key_set][hash_value] = ceil(SLICES_PER_TASK * partitions_needed)
    sample_size = max((count for _, _, count in top_counts), default=0)
    # If a key set has no key in the top counts, the smallest collected count is an upper bound for it.
    max_key_counts = dict.fromkeys(
        range(len(key_sets)), top_counts[-1]["count"] if top_counts else 0
    )
    max_key_counts |= {
        key_set: count
        for key_set, hash_value, count in reversed(top_counts)
        if hash_value is not None
    }
    return SkewEstimate(
        round(sample_size / SAMPLE_SHARE),
        [round(count / SAMPLE_SHARE) for count in max_key_counts.values()],
        hot_keys,
    )


def find_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    return estimate_skew(rows, *key_sets).hot_keys


def with_row_id(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``_ticket``, a row ID that is unique even for duplicate rows and follows ``order`` within each partition.

    IDs depend on row position, so partitions are sorted first to make them deterministic. Otherwise a retried task
    could assign different IDs, and a shuffle on the ID would drop or duplicate rows.
    """
    row_hash = expr(f"xxhash64({', '.join(map(quoted, rows.columns))})")
    return rows.sortWithinPartitions(*order, row_hash).withColumn(
        "_ticket", monotonically_increasing_id()
    )


def _salt_count_sql(keys: Sequence[str], hot_keys: HotKeys) -> str:
    return recode(key_hash(keys), hot_keys, otherwise="1")


def with_salt(rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Add ``_salt``, assigning each hot key's rows to its salt buckets round-robin. All other rows get 0."""
    if not hot_keys:
        return rows.withColumn("_salt", lit(0))
    return with_row_id(rows).selectExpr(
        "* EXCEPT (_ticket)",
        f"int(_ticket % {_salt_count_sql(keys, hot_keys)}) AS _salt",
    )


def with_salt_from_column(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys, column: str
) -> DataFrame:
    """Add ``_salt`` by hashing ``column``, which must not be skewed. This avoids the sort in ``with_salt``."""
    return rows.selectExpr(
        "*", f"pmod({key_hash([column])}, {_salt_count_sql(keys, hot_keys)}) AS _salt"
    )


def replicate_for_salts(
    lookup_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Prepare the lookup side of a salted join by replicating each hot key's rows once per salt bucket."""
    return lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_salt_count_sql(keys, hot_keys)} - 1)) AS _salt"
    )


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], values_per_row: int | None = None
) -> DataFrame:
    """Repartition to bound task size before a high-cardinality aggregation whose grouping columns include ``keys``.

    Spark would otherwise partially aggregate each whole input split, however many rows it decompresses to. Here the
    aggregation runs after the shuffle, and needs a second shuffle only if there are hot keys, which are partially
    aggregated per salt bucket first.
    ``values_per_row`` is the number of values a task holds for each row, and defaults to the column count.
    """
    skew = estimate_skew(rows, keys)
    (hot_keys,), num_partitions = skew.hot_keys, estimate_num_partitions(
        rows.sparkSession, skew.rows * (values_per_row or len(rows.columns))
    )
    if hot_keys:
        return (
            with_salt(rows, keys, hot_keys)
            .repartition(num_partitions, *keys, "_salt")
            .drop("_salt")
        )
    return rows.repartition(num_partitions, *keys)
