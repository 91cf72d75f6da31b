"""Test parsing of downloaded responses, using Python's CSV reader as the reference."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from platewise.plans.ingest import (
    KNOWN_TYPES,
    audit_downloads,
    infer_pitch_column_types,
    land_pitch_downloads,
)
from platewise.schemas import MEASUREMENT_GROUPS, PITCH_FILE_SCHEMA, PITCH_FILE_HEADER
from platewise.streaming.pitches import stream_land_downloads
from tests import made_up
from tests.comparison import assert_same_rows, read_input_rows, read_output_rows


def whole(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def decimal(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        else None
    )


def parse(body):
    """Return the valid records and malformed record count, or None if the response body is unusable."""
    try:
        text = (body or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    if re.split("\r?\n", text)[0] != made_up.HEADER:
        return None
    # Append a sentinel line to detect an unclosed quote, which would pull it into the quoted field.
    _, *records, last_record = filter(
        None, csv.reader(io.StringIO(f"{text}\nEND", newline=""))
    )
    valid_records = [record for record in records if len(record) == 92]
    return valid_records, len(records) - len(valid_records) + (last_record != ["END"])


@pytest.fixture(scope="module")
def requests(data_dir):
    """Return (ordered attempts, first usable attempt, valid records, malformed count) for each request."""
    attempts = defaultdict(list)
    for row in sorted(
        read_input_rows(data_dir, "pitch_downloads"), key=lambda row: row["attempt"]
    ):
        attempts[row["request_id"]].append(row)
    return [
        (
            rows,
            *next(
                ((row, *parsed) for row in rows if (parsed := parse(row["body"]))),
                (None, [], 0),
            ),
        )
        for rows in attempts.values()
    ]


def typed(record):
    converters = {
        "string": lambda text: text or None,
        "bigint": whole,
        "double": decimal,
    }
    return {
        field.name: converters[field.dataType.simpleString()](text)
        for field, text in zip(PITCH_FILE_SCHEMA, record)
    }


def test_landed_records(spark, data_dir, requests):
    expected = []
    for _, used_attempt, records, _ in requests:
        for row in map(typed, records):
            groups = {
                group: [row.pop(name) for name in names]
                for group, names in MEASUREMENT_GROUPS.items()
            }
            expected.append(
                {
                    **row,
                    **groups,
                    "season": used_attempt["season"],
                    "team": used_attempt["team"],
                }
            )
    assert_same_rows(land_pitch_downloads(spark, data_dir), expected)


def test_request_audit(spark, data_dir, requests):
    expected = [
        {
            **{name: attempts[0][name] for name in ("request_id", "season", "team")},
            "attempts": len(attempts),
            "used_attempt": used_attempt and used_attempt["attempt"],
            "good_records": len(valid_records),
            "bad_records": malformed_count,
            "status": (
                "failed"
                if not used_attempt
                else (
                    "damaged" if malformed_count else "ok" if valid_records else "empty"
                )
            ),
        }
        for attempts, used_attempt, valid_records, malformed_count in requests
    ]
    assert_same_rows(audit_downloads(spark, data_dir), expected)


def test_inferred_types(spark, data_dir, requests):
    records_by_season = defaultdict(list)
    for _, used_attempt, records, _ in requests:
        for record in records:
            records_by_season[used_attempt["season"]].append(record)
    expected = []
    for season, records in records_by_season.items():
        for name, values in zip(PITCH_FILE_HEADER, zip(*records)):
            non_null_values = [value for value in values if value not in ("", "null")]
            numeric_type = "double" if None in map(whole, values) else "bigint"
            inferred_type = (
                "string" if None in map(decimal, non_null_values) else numeric_type
            )
            counts = {
                "row_count": len(values),
                "missing_count": len(values) - len(non_null_values),
            }
            types = {
                "inferred_type": inferred_type,
                "final_type": KNOWN_TYPES.get(name, inferred_type),
            }
            expected.append({"season": season, "column_name": name, **counts, **types})
    assert_same_rows(infer_pitch_column_types(spark, data_dir), expected)


def test_streaming_ingest_matches_reference_counts(spark, data_dir, requests):
    rows_by_partition = defaultdict(list)
    for _, used_attempt, records, _ in requests:
        for record in records:
            rows_by_partition[used_attempt["season"], used_attempt["team"]].append(
                {**typed(record), "request_id": used_attempt["request_id"]}
            )
    expected = [
        {
            "season": season,
            "team": team,
            "request_count": len({row["request_id"] for row in rows}),
            "record_count": len(rows),
            "outcome_count": sum(row["events"] is not None for row in rows),
            "speed_count": sum(row["launch_speed"] is not None for row in rows),
            "game_count": len({row["game_pk"] for row in rows} - {None}),
        }
        for (season, team), rows in rows_by_partition.items()
    ]
    assert_same_rows(stream_land_downloads(spark, data_dir), expected)


def test_quarantines_malformed_records_and_reports_failed_requests(spark, config):
    land_pitch_downloads(spark, config)
    malformed = [
        row.record
        for row in read_output_rows(spark, config, "quarantine/malformed_records")
    ]
    assert len(malformed) == 5
    assert {" ", "," * 90, "," * 92 + '"never closed'} < set(malformed)
    failed = read_output_rows(spark, config, "reports/failed_requests")
    assert sorted((row.request_id, row.attempts) for row in failed) == [(9, 5), (10, 3)]


def test_files_have_header_and_are_sorted_newest_first(spark, config):
    land_pitch_downloads(spark, config)
    files = list(Path(config.output_dir, "pitch_files").glob("season=*/team=*/*.csv"))
    assert files
    for path in files:
        records, malformed_count = parse(path.read_bytes())
        sort_keys = [
            (r["game_date"] or "", r["game_pk"] or -1, r["at_bat_number"] or -1)
            for r in map(typed, records)
        ]
        assert not malformed_count and sort_keys == sorted(sort_keys, reverse=True)


def test_rerun_overwrites_only_affected_partitions(spark, config, tmp_path):
    initial_counts = (
        land_pitch_downloads(spark, config).groupBy("season", "team").count().collect()
    )
    body = f"{made_up.HEADER}\n{made_up.format_csv([{'game_pk': 1}])}".encode()
    new_download = {
        "download_id": 1,
        "request_id": 1,
        "attempt": 1,
        "season": initial_counts[0].season,
        "team": initial_counts[0].team,
    }
    path = made_up.write_table(
        tmp_path, "pitch_downloads", [{**new_download, "body": body}]
    )
    rerun_df = land_pitch_downloads(
        spark, replace(config, inputs={"pitch_downloads": path})
    )
    assert set(rerun_df.groupBy("season", "team").count().collect()) == {
        (*initial_counts[0][:2], 1),
        *initial_counts[1:],
    }
