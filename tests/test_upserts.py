"""Tests for upserting a batch of record versions into a large stored table."""

from pathlib import Path

import pyarrow.parquet as pq

from platewise import cluster
from platewise.schemas import PITCH_KEY
from platewise.sources.merging import upsert_versions
from platewise.sources.stored_table import StoredTable


def test_upsert_rewrites_large_partition_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cluster, "VALUES_PER_TASK", 5 * 1000)
    table = StoredTable(spark, str(tmp_path / "current"), ["season"])
    key_exprs = [f"id AS {col}" for col in PITCH_KEY]
    for fetched_at, n in enumerate((20_000, 10)):
        upsert_versions(
            table,
            spark.range(n).selectExpr(
                *key_exprs, f"{fetched_at} AS fetched_at", "2020 AS season"
            ),
        )
    (folder,) = table.folders()
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in Path(folder).glob("*.parquet")
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 2000
    assert table.read().filter("fetched_at = 1").count() == 10
