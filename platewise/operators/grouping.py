"""Aggregation helpers, including collapsing duplicates into counts so that each distinct row is shuffled only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.cluster import repartition_by_keys
from platewise.functions.literals import quoted

# Maximum number of rows from one group that an operator assigns to a single task.
ROWS_PER_SLICE = 100_000


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by the key columns and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*map(quoted, keys)).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in aggregations.items())
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``copies``."""
    return aggregate(rows, rows.columns, copies="count(*)")


def expand_duplicates(
    row_counts: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Invert ``count_duplicates``, adding a zero-based ``copy`` index. Large groups are split into slices across tasks."""
    slices = row_counts.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {rows_per_slice}L)) AS _first"
    )
    copy_index_expr = f"explode(sequence(_first, least(_first + {rows_per_slice}, copies) - 1)) AS copy"
    return (
        repartition_by_keys(slices, *map(quoted, slices.columns))
        .selectExpr("*", copy_index_expr)
        .drop("copies", "_first")
    )
