"""General-purpose data profiling helpers for exploring a table before modelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from platewise.functions.literals import literal, quoted
from platewise.functions.numbers import nan_to_null
from platewise.operators.grouping import aggregate, count_duplicates
from platewise.operators.joins import join_lookup
from platewise.operators.ordering import with_row_offsets


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _nan_to_null_sql(df: DataFrame, column: str) -> str:
    """Return a SQL expression for the column, with NaN replaced by null."""
    is_float = df.schema[column].dataType.simpleString() in ("float", "double")
    return nan_to_null(quoted(column)) if is_float else quoted(column)


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    return df.filter(f"{_nan_to_null_sql(df, column)} IS NULL")


def compute_column_mean(df: DataFrame, column: str) -> float | None:
    return df.selectExpr(f"avg({_nan_to_null_sql(df, column)})").first()[0]


def divide_by_mean(
    df: DataFrame, column: str, mean: float | None, output_column: str
) -> DataFrame:
    """Add the column divided by a supplied mean; null where the value is missing or the mean is 0."""
    return df.withColumn(
        output_column,
        try_divide(expr(_nan_to_null_sql(df, column)), lit(mean).cast("double")),
    )


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``found_value`` with its ``row_count`` and frequency rank (``place``). Ties share a rank.

    Only the distinct counts are ranked. For n rows there are fewer than sqrt(2n), regardless of column cardinality.
    """
    values_df = df.selectExpr(f"{_nan_to_null_sql(df, column)} AS found_value").filter(
        "found_value IS NOT NULL"
    )
    counts_df = aggregate(values_df, ["found_value"], row_count="count(*)")
    rank_expr = (
        "cast(sum(tied) OVER (ORDER BY row_count DESC) - tied + 1 AS int) AS place"
    )
    ranks_df = aggregate(counts_df, ["row_count"], tied="count(*)").selectExpr(
        "row_count", rank_expr
    )
    return join_lookup(counts_df, ranks_df, ["row_count"], "place")


def count_distinct(
    df: DataFrame, group_column: str, metrics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return exact distinct counts per value of ``group_column``, plus an overall row whose ``span`` is "all".

    ``metrics`` maps each output column to the columns whose distinct combinations it counts.
    """
    count_dfs = []
    for name, columns in metrics.items():
        distinct_df = (
            df.select(group_column, *columns).dropna(subset=list(columns)).distinct()
        )
        per_group_df = aggregate(
            distinct_df, [group_column], **{name: "count(*)"}
        ).selectExpr(f"cast({group_column} AS string) AS span", name)
        overall_df = distinct_df.selectExpr(
            "'all' AS span", f"count(DISTINCT {', '.join(columns)}) AS {name}"
        )
        count_dfs += [per_group_df, overall_df]
    return aggregate(
        union_by_name(*count_dfs),
        ["span"],
        **{name: f"coalesce(max({name}), 0)" for name in metrics},
    )


def count_missing(df: DataFrame, group_column: str) -> DataFrame:
    """Return each column's data type, row count and null or NaN count per value of ``group_column``."""
    missing_exprs = {
        f"_missing_{i}": f"count(*) - count({_nan_to_null_sql(df, name)})"
        for i, name in enumerate(df.columns)
    }
    stack_args = ", ".join(
        f"{literal(name)}, {literal(data_type.removesuffix('_ntz'))}, {count_column}"
        for (name, data_type), count_column in zip(df.dtypes, missing_exprs)
    )
    return (
        aggregate(df, [group_column], row_count="count(*)", **missing_exprs)
        .selectExpr(
            group_column,
            "row_count",
            f"stack({len(missing_exprs)}, {stack_args}) AS (column_name, data_type, null_count)",
        )
        .selectExpr(
            group_column,
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            "null_count / row_count AS null_share",
        )
    )


def summarise_groups(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute ``row_count`` and a column's ``count``, ``mean``, exact ``median`` and ``sum`` per key.

    The median is found from row offsets, because Spark's built-in collects all of a group's distinct values in one task.
    """
    counts_df = count_duplicates(
        df.selectExpr(
            f"struct({key}) AS _key",
            f"cast({_nan_to_null_sql(df, column)} AS double) AS x",
        )
    )
    totals_df = aggregate(
        counts_df,
        ["_key"],
        row_count="sum(copies)",
        count="sum(if(x IS NULL, 0, copies))",
        sum="sum(x * copies)",
    )
    offsets_df = with_row_offsets(counts_df.filter("x IS NOT NULL"), ["_key"], ["x"])
    median_condition = (
        "rows_before <= count DIV 2 AND rows_before + copies > (count - 1) DIV 2"
    )
    middle_df = join_lookup(offsets_df, totals_df, ["_key"], "count").filter(
        median_condition
    )
    summary_df = totals_df.join(
        aggregate(middle_df, ["_key"], median="avg(x)"), "_key", "left"
    )
    return summary_df.selectExpr(
        "_key.*",
        "row_count",
        "count",
        "try_divide(sum, count) AS mean",
        "median",
        "sum",
    )
