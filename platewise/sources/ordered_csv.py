"""CSV exports that are globally sorted when their files are read in name order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from platewise.operators.ordering import with_presorted_row_numbers, sort_globally
from platewise.schemas import CHRONOLOGICAL_ORDER
from platewise.sources.exports import Export


def write_newest_first(appearances_df: DataFrame, path: str) -> Export:
    sorted_df = sort_globally(appearances_df, *map(desc, CHRONOLOGICAL_ORDER))
    return Export(appearances_df.sparkSession, path, "csv").replace(sorted_df)


def read_with_line_numbers(export: Export) -> DataFrame:
    """Read an export and add ``line_number``, each row's 1-based position across all files, excluding headers.

    Line numbers are derived from the file order, so the rows are not re-sorted or shuffled.
    """
    df = export.read()
    numbered_df = with_presorted_row_numbers(
        df, [], col("_metadata.file_name"), "line_number"
    )
    return numbered_df.select("line_number", *df.columns)
