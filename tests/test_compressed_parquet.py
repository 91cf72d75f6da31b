"""Test that Parquet output uses zstd, which compresses long runs of similar rates well."""

from pathlib import Path

import pyarrow.parquet as pq

from platewise.plans import features


def test_features_and_statistics_are_written_with_zstd(spark, config):
    features.build_point_in_time_features(spark, config)
    for name in ("point_in_time_features", "statistics"):
        footers = map(
            pq.read_metadata, Path(config.output_dir, name).rglob("*.parquet")
        )
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
