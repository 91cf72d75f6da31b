"""Streaming jobs that process download responses and raw pitches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewise.cluster import cached, run_concurrently
from platewise.functions.parsing import calendar_day
from platewise.operators import downloads
from platewise.operators.cleaning import (
    RAW_COLUMNS,
    clean_pitches,
    find_undated_appearances,
)
from platewise.operators.counters import combine
from platewise.operators.grouping import aggregate
from platewise.operators.revisions import newest_versions
from platewise.schemas import PITCH_FILE_KEY, PITCH_KEY
from platewise.sources.merging import read_existing_for_batch, track_revisions
from platewise.sources.stored_table import StoredTable
from platewise.streaming.arrivals import read_table_stream, process_available_batches
from platewise.workspace import Source, Workspace


def stream_land_downloads(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest each request's first valid attempt exactly once, and summarise the records by season and team.

    A late-arriving attempt with a lower number replaces the ingested one, including its quarantined records.
    """
    workspace = Workspace(spark, source)
    landing_table = workspace.table("landed_pitches", PITCH_FILE_KEY)
    quarantine_table = workspace.table("quarantine/landed_pitches", PITCH_FILE_KEY)
    accepted_attempts_log = workspace.journal("landed_attempts", "request_id")
    invalid_attempts_log = workspace.journal("quarantine/unusable_bodies", "request_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_attempts_df = accepted_attempts_log.read_for(
            batch_df.select(*downloads.PROVENANCE_COLUMNS)
        )
        new_attempts_df = downloads.filter_superseding_attempts(
            downloads.get_first_valid_attempts(batch_df), existing_attempts_df
        )
        with cached(downloads.split_records(new_attempts_df)) as records_df:
            accepted_df = records_df.select(*downloads.PROVENANCE_COLUMNS).distinct()

            def upsert_by_request(table: StoredTable, df: DataFrame) -> None:
                overwrite_partitions = table.partitions_in(
                    existing_attempts_df.join(accepted_df, "request_id", "left_semi")
                )
                overwrite_partitions |= table.overgrown_partitions_in(accepted_df)
                unchanged_df = table.read(overwrite_partitions, df.schema).join(
                    accepted_df, "request_id", "left_anti"
                )
                table.write(
                    table.clustered(df.unionByName(unchanged_df)),
                    overwrite_partitions,
                    batch_id,
                )

            run_concurrently(
                batch_df.sparkSession,
                partial(
                    upsert_by_request,
                    landing_table,
                    downloads.cast_pitch_records(records_df),
                ),
                partial(
                    upsert_by_request,
                    quarantine_table,
                    downloads.malformed_records(records_df),
                ),
                partial(
                    invalid_attempts_log.add,
                    downloads.get_invalid_attempts(batch_df),
                    batch_id,
                ),
            )
            # Commit the accepted attempts last, so that a replayed batch accepts the same ones.
            accepted_attempts_log.add(accepted_df, batch_id)

    process_available_batches(
        read_table_stream(workspace, "pitch_downloads"), process_batch, landing_table
    )
    return aggregate(
        landing_table.read(),
        PITCH_FILE_KEY,
        request_count="count(DISTINCT request_id)",
        record_count="count(*)",
        outcome_count="count(events)",
        speed_count="count(launch_speed)",
        game_count="count(DISTINCT game_pk)",
    )


def stream_prepare_appearances(spark: SparkSession, source: Source) -> DataFrame:
    """Clean incoming pitch files and append plate appearances, deduplicated by pitch key and fetch time.

    Duplicates are detected no matter how late they arrive. Rows with an unparseable date are quarantined.
    """
    workspace = Workspace(spark, source)
    versions_log = workspace.journal("appearance_versions")
    quarantine_log = workspace.journal("quarantine/appearance_versions")
    version_keys = [*PITCH_KEY, "fetched_at"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_pitches(batch_df, "fetched_at").distinct()
        existing_df = read_existing_for_batch(
            versions_log.table, batch_df.select(*version_keys)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: versions_log.add(
                cleaned_df.join(existing_df, version_keys, "left_anti").select(
                    *cleaned_df.columns
                ),
                batch_id,
            ),
            lambda: quarantine_log.add(find_undated_appearances(batch_df), batch_id),
        )

    process_available_batches(
        read_table_stream(workspace, "pitches", RAW_COLUMNS),
        process_batch,
        versions_log.table,
    )
    return versions_log.read()


def stream_outcome_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain running counts of raw events per season and team, retracting the old event when a pitch is corrected.

    Only the latest version of each pitch is counted, regardless of arrival order.
    """
    workspace = Workspace(spark, source)
    counts_table = workspace.table("outcome_counts")
    versions_log = workspace.journal("outcome_versions", fold=newest_versions)
    group_keys = [*PITCH_FILE_KEY, "events"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = track_revisions(versions_log, batch_df, batch_id)
        deltas_df = revisions_df.filter("events IS NOT NULL").selectExpr(
            *group_keys, "sign AS pitch_count"
        )
        totals_df = combine(
            counts_table.read(schema=deltas_df.schema).unionByName(deltas_df),
            group_keys,
        )
        counts_table.replace(totals_df.filter("pitch_count > 0"), batch_id)

    process_available_batches(
        read_table_stream(
            workspace, "pitches", [*PITCH_KEY, *group_keys, "fetched_at"]
        ),
        process_batch,
        counts_table,
    )
    return counts_table.read()


def stream_arrival_lag(
    spark: SparkSession, source: Source, allowed_lag_days: int = 1
) -> DataFrame:
    """Monitor pitch arrival lag per team and month, to detect stale rolling features.

    The state is one small row per team and month, so this uses Spark's built-in streaming aggregation.
    """
    workspace = Workspace(spark, source)
    lag_df = read_table_stream(
        workspace, "pitches", ["team", "game_date", "fetched_at"]
    ).selectExpr(
        "team",
        "trunc(date(fetched_at), 'MONTH') AS fetch_month",
        f"datediff(date(fetched_at), {calendar_day('game_date')}) AS lag",
    )
    monthly_lag_df = aggregate(
        lag_df,
        ["team", "fetch_month"],
        row_count="count(*)",
        bad_dates="count_if(lag IS NULL)",
        late_rows=f"count_if(lag > {allowed_lag_days})",
        max_lag="max(lag)",
    )
    lag_table = workspace.table("arrival_lag")

    def process_batch(totals_df: DataFrame, batch_id: int) -> None:
        lag_table.replace(totals_df.hint("rebalance"), batch_id)

    process_available_batches(
        monthly_lag_df, process_batch, lag_table, output_mode="complete"
    )
    return lag_table.read()
