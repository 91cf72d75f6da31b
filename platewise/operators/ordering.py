"""Distributed sorting and row numbering for groups of any size.

A plain window sorts a whole group in one task. Here the sorted rows are split into partitions that are numbered
independently, and each partition is then offset by the total size of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from platewise.cluster import (
    checkpoint_reliably,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from platewise.operators.grouping import ROWS_PER_SLICE, aggregate
from platewise.operators.joins import broadcast_if_small
from platewise.operators.skew import estimate_skew, with_salt

# Spark numbers output files with five digits. With more partitions, file names would no longer sort in order.
MAX_SORTED_PARTITIONS = 100_000


def sort_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally into evenly sized partitions, even if most rows are duplicates of a single row.

    The partition count scales with the input to keep partition size stable. A row hash breaks ties. Only heavily
    duplicated rows are salted, since salting requires sorting each input split.
    """
    spark = df.sparkSession
    hashed_df = df.selectExpr("*", "xxhash64(*) AS _hash")
    skew = estimate_skew(hashed_df, ["_hash"])
    num_partitions = min(
        max(
            get_shuffle_partitions(spark),
            estimate_num_partitions(spark, skew.rows * len(df.columns)),
        ),
        MAX_SORTED_PARTITIONS,
    )
    partitioned_df = with_salt(hashed_df, ["_hash"], *skew.hot_keys).repartitionByRange(
        num_partitions, *order_by, "_hash", "_salt"
    )
    return partitioned_df.sortWithinPartitions(*order_by, "_hash").drop(
        "_hash", "_salt"
    )


def _null_safe_join_key(group_by: Sequence[str]) -> Column:
    """Build a null-safe struct join key from the grouping columns, which may be empty."""
    return struct(lit(True).alias("_any"), *group_by)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _with_partition_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add an offset per ``_group`` and ``_piece``: the total ``_size`` of the group's preceding partitions."""
    offset = _exclusive_running_sum(
        "_size", Window.partitionBy("_group").orderBy("_piece")
    )
    return broadcast_if_small(sizes_df.withColumn("_shift", offset))


def with_presorted_row_numbers(
    df: DataFrame, group_by: Sequence[str], partition_key: Column, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group to an already sorted DataFrame.

    ``partition_key`` identifies the sorted partition that a row belongs to, such as its file. Partition keys must
    sort in the same order as their rows, and each partition must be read by a single task.
    """
    # The generated ids depend on how Spark splits the input, so checkpoint them before two branches read them.
    indexed_df = checkpoint_reliably(
        df.withColumns(
            {"_piece": partition_key, "_position": monotonically_increasing_id()}
        )
    )
    indexed_df = indexed_df.withColumn("_group", _null_safe_join_key(group_by))
    offsets_df = _with_partition_offsets(
        aggregate(
            indexed_df, ["_group", "_piece"], _size="count(*)", _first="min(_position)"
        )
    )
    row_number = expr("_shift + _position - _first + 1").alias(output_column)
    return indexed_df.join(offsets_df, ["_group", "_piece"]).select(
        *df.columns, row_number
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. Duplicate rows get consecutive numbers."""
    return with_presorted_row_numbers(
        sort_globally(df, *group_by, *order_by),
        group_by,
        spark_partition_id(),
        output_column,
    )


def with_row_offsets(
    counts_df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rows_before``, the number of preceding rows in the group, to the result of ``count_duplicates``."""
    partitioned_df = checkpoint_reliably(
        counts_df.repartitionByRange(*group_by, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", _null_safe_join_key(group_by))
    offsets_df = _with_partition_offsets(
        aggregate(partitioned_df, ["_group", "_piece"], _size="sum(copies)")
    )
    local_offset = _exclusive_running_sum(
        "copies", Window.partitionBy("_group", "_piece").orderBy(*order_by)
    )
    rows_before = (col("_shift") + local_offset).alias("rows_before")
    return partitioned_df.join(offsets_df, ["_group", "_piece"]).select(
        *counts_df.columns, rows_before
    )


def with_moving_average(
    df: DataFrame,
    group_by: Sequence[str],
    row_number_column: str,
    value_column: str,
    window_size: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``mean``, the average over the current row and the ``window_size - 1`` preceding rows.

    Expects the output of ``with_row_numbers`` and returns only rows with a full window. Each group is processed in
    overlapping slices: the last rows of each slice are replicated to the next.
    """
    slice_size = max(rows_per_slice, window_size)
    slice_id = f"{row_number_column} DIV {slice_size}"
    sliced_df = df.selectExpr(
        "*",
        f"explode(sequence({slice_id}, ({row_number_column} + {window_size - 1}) DIV {slice_size})) AS _slice",
    )
    window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(row_number_column)
        .rowsBetween(1 - window_size, 0)
    )
    means_df = sliced_df.withColumn("mean", avg(value_column).over(window))
    return means_df.filter(
        f"_slice = {slice_id} AND {row_number_column} >= {window_size}"
    ).drop("_slice")


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, descending: bool = False
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Each task keeps only ``n`` candidates."""
    sort_keys = [desc(name) if descending else asc(name) for name in order_by]
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
    )
