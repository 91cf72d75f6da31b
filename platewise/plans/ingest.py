"""Ingestion jobs that convert downloaded responses to pitch files, and pitch files to the plate appearances table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from platewise.cluster import (
    cached,
    limit_codegen_method_size,
    checkpoint_reliably,
    run_concurrently,
)
from platewise.functions.literals import is_in, quoted
from platewise.operators import downloads
from platewise.operators.cleaning import (
    clean_pitches,
    group_measurements,
    select_last_pitches,
    find_undated_appearances,
)
from platewise.operators.grouping import aggregate
from platewise.schemas import PITCH_FILE_SCHEMA
from platewise.sources import formats
from platewise.sources.ordered_csv import read_with_line_numbers, write_newest_first
from platewise.sources.pitch_files import (
    list_pitch_files,
    read_as_text,
    read_pitch_files,
    write_pitch_files,
)
from platewise.workspace import Source, Workspace

# The feature jobs depend on these column types, regardless of what is inferred for a given season.
KNOWN_TYPES = {"batter": "bigint", "events": "string", "launch_speed": "double"}


def land_pitch_downloads(spark: SparkSession, source: Source) -> DataFrame:
    """Write each request's first valid response to typed pitch files, partitioned by season and pitching team.

    Malformed records are quarantined, and requests without a valid response are reported for retry.
    """
    workspace = Workspace(spark, source)
    responses = workspace.read("pitch_downloads")
    path = workspace.output_path("pitch_files")
    with cached(
        downloads.split_records(downloads.get_first_valid_attempts(responses))
    ) as records:
        successful_ids = records.select("request_id").distinct()
        failed_requests = downloads.summarise_requests(responses).join(
            successful_ids, "request_id", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: write_pitch_files(downloads.cast_pitch_records(records), path),
            lambda: workspace.quarantine("malformed_records").replace(
                downloads.malformed_records(records)
            ),
            lambda: workspace.report("failed_requests", failed_requests),
        )
    return group_measurements(read_pitch_files(spark, path))


def audit_downloads(spark: SparkSession, source: Source) -> DataFrame:
    """Report each request's attempts, the attempt used, its valid and malformed record counts, and a status.

    The status is failed (no valid attempt), damaged (at least one malformed record), empty or ok. Failed and damaged
    requests should be retried.
    """
    responses = Workspace(spark, source).read("pitch_downloads")
    record_counts = aggregate(
        downloads.split_records(downloads.get_first_valid_attempts(responses)),
        ["request_id"],
        used_attempt="min(attempt)",
        good_records="count(fields)",
        bad_records="count(malformed)",
    )
    status_expr = """
        CASE
            WHEN used_attempt IS NULL THEN 'failed'
            WHEN bad_records > 0 THEN 'damaged'
            WHEN good_records = 0 THEN 'empty'
            ELSE 'ok'
        END
    """
    requests = downloads.summarise_requests(responses).join(
        record_counts, "request_id", "left"
    )
    return requests.fillna(0, ["good_records", "bad_records"]).selectExpr(
        "*", f"{status_expr} AS status"
    )


def infer_pitch_column_types(
    spark: SparkSession, source: Source, overrides: Mapping[str, str] = KNOWN_TYPES
) -> DataFrame:
    """Infer each raw column's type per season from the downloaded text to detect schema drift.

    Returns one row per season and column, over the records that would be landed. ``final_type`` applies ``overrides``.
    """
    attempts = downloads.get_first_valid_attempts(
        Workspace(spark, source).read("pitch_downloads")
    )
    return downloads.infer_column_types(downloads.split_records(attempts), overrides)


def scan_pitch_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Write a pitch table as CSV partitioned by season and team, and read it back with the declared schema.

    All rows and values are preserved, except that empty strings and NaN become null and ``fetched_at`` is not stored.
    Each group of measurements is returned as one array.
    """
    workspace = Workspace(spark, source)
    pitches = workspace.pitches()
    path = workspace.output_path("pitch_files")
    files = write_pitch_files(
        pitches, path, workspace.config.compresses_csv(pitches.count())
    )
    return group_measurements(read_pitch_files(spark, files.path))


def import_pitch_files(spark: SparkSession, source: Source) -> DataFrame:
    """Union pitch files with differing headers into one typed table, matching columns by name.

    Extra columns are kept as strings and missing columns are null; both are reported per file. A file missing a
    column required for cleaning is rejected. A record with the wrong number of fields, or with a value that
    cannot be cast to its column's type, is quarantined.
    """
    workspace = Workspace(spark, source)
    config = workspace.config
    files = list_pitch_files(
        spark,
        workspace.input_path("pitches"),
        config.seasons,
        config.teams,
        any_header=True,
    )
    header_diffs = (
        (file.path, " ".join(file.further), " ".join(file.missing)) for file in files
    )
    header_report = workspace.summary(
        header_diffs, "file string, further string, missing string"
    )
    raw_df = read_as_text(spark, files, keep_malformed=True)
    numeric_fields = [
        field
        for field in PITCH_FILE_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    typed_aliases = {
        field.name: quoted(f"_typed_{field.name}") for field in numeric_fields
    }
    parsed_df = raw_df.selectExpr(
        "*",
        *(
            f"{formats.try_cast_sql(field)} AS {typed_aliases[field.name]}"
            for field in numeric_fields
        ),
    )
    cast_checks = (
        f"isnull({quoted(name)}) = isnull({alias})"
        for name, alias in typed_aliases.items()
    )
    checked_df = parsed_df.selectExpr(
        "*", f"least(isnull({formats.MALFORMED}), {', '.join(cast_checks)}) AS _sound"
    )
    # Collect the partitions with invalid records during the write, so that only their files are read again.
    observation = Observation()
    partition_expr = "concat_ws('/', season, team)"
    observed_df = checked_df.observe(
        observation, expr(f"collect_set(if(_sound, NULL, {partition_expr})) AS places")
    )
    columns = [
        f"{typed_aliases.get(c, quoted(c))} AS {quoted(c)}"
        for c in raw_df.columns
        if c != formats.MALFORMED
    ]
    reason_expr = f"if({formats.MALFORMED} IS NULL, 'misfit in ' || {formats.first_invalid_column_sql(PITCH_FILE_SCHEMA)}, 'malformed')"
    with limit_codegen_method_size(spark):
        table, _ = run_concurrently(
            spark,
            lambda: workspace.export("imported_pitches").replace(
                observed_df.filter("_sound").selectExpr(*columns)
            ),
            lambda: workspace.report("headers", header_report),
        )
        affected_partitions_df = raw_df.filter(
            is_in(partition_expr, observation.get["places"] if files else ())
        )
        invalid_df = affected_partitions_df.withColumn(
            "reason", expr(reason_expr)
        ).filter("reason IS NOT NULL")
        workspace.quarantine("imported_pitches").replace(invalid_df)
    return table.read()


def prepare_plate_appearances(
    spark: SparkSession, source: Source, any_header: bool = False
) -> DataFrame:
    """Clean raw pitches into the 23-column plate appearances table and write it as CSV, newest first.

    A pitch is kept if its event has an outcome code, and quarantined if its date cannot be parsed. An empty base
    becomes 0. Duplicates and all fetched versions are retained; ``merge_new_appearances`` deduplicates them.
    With ``any_header``, pitch files may have extra columns and omit those not required for cleaning.
    """
    workspace = Workspace(spark, source)
    pitches = checkpoint_reliably(select_last_pitches(workspace.pitches(any_header)))
    appearances = clean_pitches(pitches)
    run_concurrently(
        spark,
        lambda: write_newest_first(
            appearances, workspace.output_path("plate_appearances")
        ),
        lambda: workspace.quarantine("undated_pitches").replace(
            find_undated_appearances(pitches)
        ),
    )
    return appearances


def export_newest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Export the appearances as globally sorted CSV, newest first, and read them back with line numbers.

    The export may span multiple files, ordered by file name. Duplicate rows get consecutive line numbers.
    """
    workspace = Workspace(spark, source)
    return read_with_line_numbers(
        write_newest_first(workspace.appearances, workspace.output_path("export"))
    )
