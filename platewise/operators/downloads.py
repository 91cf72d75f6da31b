"""Parse stored responses from the pitch data source, entirely inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from platewise.functions import csv_text
from platewise.functions.literals import literal, quoted, recode
from platewise.functions.parsing import decimal_number, whole_number
from platewise.operators.grouping import aggregate
from platewise.schemas import PITCH_FILE_SCHEMA, PITCH_FILE_HEADER, PITCH_FILE_KEY

PROVENANCE_COLUMNS = (
    "download_id",
    "request_id",
    "attempt",
    *PITCH_FILE_KEY,
    "fetched_at",
)

_ATTEMPT_ORDER = "struct(attempt, download_id)"
_HAS_VALID_HEADER = csv_text.starts_with_header("body", PITCH_FILE_HEADER)
_TYPE_CONVERTERS = {
    "string": lambda expr: f"nullif({expr}, '')",
    "bigint": whole_number,
    "double": decimal_number,
}


def get_first_valid_attempts(downloads: DataFrame) -> DataFrame:
    """Return each request's first attempt with a UTF-8 body and a valid header. Failures are dropped before the shuffle."""
    first_attempt = (
        f"min_by(struct({', '.join(PROVENANCE_COLUMNS)}, body), {_ATTEMPT_ORDER})"
    )
    return aggregate(
        downloads.filter(_HAS_VALID_HEADER), ["request_id"], chosen=first_attempt
    ).select("chosen.*")


def filter_superseding_attempts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the incoming attempts that precede every existing attempt for the same request."""
    earliest_existing = aggregate(
        existing, ["request_id"], lowest=f"min({_ATTEMPT_ORDER})"
    )
    return incoming.join(earliest_existing, "request_id", "left").filter(
        f"lowest IS NULL OR {_ATTEMPT_ORDER} < lowest"
    )


def get_invalid_attempts(downloads: DataFrame) -> DataFrame:
    """Return the attempts that cannot be parsed, with a ``reason`` column."""
    reason = """
        CASE
            WHEN coalesce(length(body), 0) = 0 THEN 'no_body'
            WHEN NOT is_valid_utf8(cast(body AS string)) THEN 'not_utf8'
            ELSE 'wrong_header'
        END
    """
    return downloads.filter(f"NOT {_HAS_VALID_HEADER}").selectExpr(
        "*", f"{reason} AS reason"
    )


def summarise_requests(downloads: DataFrame) -> DataFrame:
    """Return each request's attempt count and the season and team of its first attempt, without reading ``body``."""
    first_attempt_aggs = {
        name: f"min_by({name}, {_ATTEMPT_ORDER})" for name in PITCH_FILE_KEY
    }
    return aggregate(
        downloads, ["request_id"], **first_attempt_aggs, attempts="count(*)"
    )


def split_records(attempts: DataFrame) -> DataFrame:
    """Split each body into one row per CSV data record, with its 92 ``fields`` or its raw text in ``malformed``.

    A body without records produces one row in which both are null, so that every attempt is accounted for.
    """
    # Exploding a one-element array blocks predicate pushdown, which would make later filters split each record again.
    fields_expr = (
        f"explode(array({csv_text.fields('record', len(PITCH_FILE_SCHEMA))})) AS fields"
    )
    return (
        attempts.selectExpr(
            *PROVENANCE_COLUMNS,
            f"{csv_text.records('cast(body AS string)')} AS records",
        )
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "explode_outer(slice(records, 2, size(records))) AS record",
        )
        .selectExpr(*PROVENANCE_COLUMNS, "record", fields_expr)
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "fields",
            "if(fields IS NULL, record, NULL) AS malformed",
        )
    )


def malformed_records(records: DataFrame) -> DataFrame:
    return records.filter("malformed IS NOT NULL").selectExpr(
        *PROVENANCE_COLUMNS, "malformed AS record", "'malformed' AS reason"
    )


def cast_pitch_records(records: DataFrame) -> DataFrame:
    """Cast well-formed records to ``PITCH_FILE_SCHEMA``. Empty fields and unparseable numbers become null."""
    columns = (
        f"{_TYPE_CONVERTERS[field.dataType.simpleString()](f'fields[{position}]')} AS {quoted(field.name)}"
        for position, field in enumerate(PITCH_FILE_SCHEMA)
    )
    return records.filter("fields IS NOT NULL").selectExpr(
        *columns, *PROVENANCE_COLUMNS
    )


def infer_column_types(records: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits every value, per season and column.

    An integer column with missing values is inferred as double. ``overrides`` sets ``final_type`` by column name.
    """
    kind_expr = f"""
        CASE
            WHEN field IN ('', 'null') THEN 'missing'
            WHEN {whole_number("field")} IS NOT NULL THEN 'whole'
            WHEN {decimal_number("field")} IS NOT NULL THEN 'decimal'
            ELSE 'text'
        END
    """
    fields = records.selectExpr(
        "season", "posexplode(fields) AS (position, field)"
    ).selectExpr("*", f"{kind_expr} AS kind")
    column_stats = aggregate(
        fields,
        ["season", "position"],
        column_name=f"array({', '.join(map(literal, PITCH_FILE_HEADER))})[position]",
        row_count="count(*)",
        missing_count="count_if(kind = 'missing')",
        inferred_type="if(every(kind = 'whole'), 'bigint', if(every(kind != 'text'), 'double', 'string'))",
    )
    final_type = (
        recode("column_name", overrides, otherwise="inferred_type")
        if overrides
        else "inferred_type"
    )
    return column_stats.drop("position").selectExpr("*", f"{final_type} AS final_type")
