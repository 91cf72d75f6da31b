"""Test helpers for reading tables and comparing them as multisets of rows."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from platewise.config import JobConfig
from platewise.sources.tables import find_output


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def read_input_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_output_table(spark: SparkSession, config: JobConfig, name: str) -> DataFrame:
    return find_output(spark, f"{config.output_dir}/{name}").read()


def read_output_rows(spark: SparkSession, config: JobConfig, name: str) -> list[Row]:
    return read_output_table(spark, config, name).collect()


def read_run_metrics(config: JobConfig, name: str) -> dict:
    """Return the metrics that the latest run recorded under ``name``."""
    return json.loads(
        max(Path(config.output_dir, "reports", name).glob("[0-9]*.json")).read_text()
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exactly comparable columns, then by rounded floats and array sums."""
    exact_keys, approx_keys = [], []
    for name in sorted(table.column_names):
        column = table[name].combine_chunks()
        if pa.types.is_list(column.type):
            values = np.nan_to_num(column.flatten().to_numpy(zero_copy_only=False))
            column = pa.array(
                np.bincount(pc.list_parent_indices(column), values, len(column)),
                pa.float64(),
            )
        if pa.types.is_floating(column.type):
            approx_keys.append(pc.round(column, 5))
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + approx_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order. Null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(
            expected, pa.schema(field.with_nullable(True) for field in actual.schema)
        )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )
