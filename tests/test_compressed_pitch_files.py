from dataclasses import replace
from pathlib import Path

from platewise.plans import ingest, ingest_sql
from platewise.sources.pitch_files import read_pitch_files
from tests.comparison import assert_same_rows, run_sql


def test_large_csv_output_is_gzipped_and_can_be_read_and_imported(spark, config):
    stored_df = ingest.scan_pitch_csv(spark, replace(config, max_plain_csv_rows=10))
    assert_same_rows(stored_df, run_sql(config.data_dir, ingest_sql.PITCHES_READ_BACK))
    pitch_dir = Path(config.output_dir, "pitch_files")
    assert list(pitch_dir.glob("season=*/team=*/*.csv.gz")) and not list(
        pitch_dir.rglob("*.csv")
    )
    imported_df = ingest.import_pitch_files(
        spark, replace(config, inputs={"pitches": str(pitch_dir)})
    )
    assert_same_rows(imported_df, read_pitch_files(spark, str(pitch_dir)))
