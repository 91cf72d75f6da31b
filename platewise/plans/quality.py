"""Data quality checks on the pitch files and the appearance table, to run before building features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from platewise.cluster import cached, run_concurrently
from platewise.operators.cleaning import CLEANING_STATUS, with_validation_errors
from platewise.operators.grouping import aggregate
from platewise.schemas import PITCH_FILE_KEY, PITCH_KEY
from platewise.workspace import Source, Workspace


def audit_pitch_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing, unexpected and duplicate files, expecting one per club and season in the training range.

    Returns one row per season and team. More rows than versions indicates a duplicate load; more versions than
    pitches indicates corrections.
    """
    workspace = Workspace(spark, source)
    training_range = workspace.config.training_range
    key_sql = ", ".join(PITCH_KEY)
    count_exprs = {
        "row_count": "count(*)",
        "version_count": f"count(DISTINCT {key_sql}, fetched_at)",
        "pitch_count": f"count(DISTINCT {key_sql})",
        "game_count": "count(DISTINCT game_pk)",
    }
    pitches = workspace.pitches()
    if "fetched_at" not in pitches.columns:
        count_exprs["version_count"] = count_exprs["pitch_count"]
    season_expr = f"explode(sequence({training_range.start.year}, {training_range.end.year})) AS season"
    expected = (
        workspace.read("club_names")
        .select("team")
        .distinct()
        .selectExpr("*", "true AS expected", season_expr)
    )
    status_expr = "CASE WHEN row_count = 0 THEN 'missing' WHEN expected THEN 'present' ELSE 'unexpected' END AS status"
    files = aggregate(pitches, PITCH_FILE_KEY, **count_exprs).join(
        expected, list(PITCH_FILE_KEY), "full"
    )
    return files.fillna(0, list(count_exprs)).selectExpr(
        *PITCH_FILE_KEY, status_expr, *count_exprs
    )


def audit_dropped_events(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw pitches kept or dropped during cleaning, by season, event name and cleaning status.

    ``fate`` is no_outcome, unlisted, bad_date or kept. A frequent unlisted event indicates a gap in the vocabulary.
    """
    statuses = (
        Workspace(spark, source)
        .pitches()
        .selectExpr(
            "season", "nvl(events, '') AS raw_event", f"{CLEANING_STATUS} AS fate"
        )
    )
    counts = aggregate(statuses, statuses.columns, row_count="count(*)")
    season_totals = aggregate(counts, ["season"], season_rows="sum(row_count)")
    return counts.join(season_totals, "season").selectExpr(
        *counts.columns, "row_count / season_rows AS season_share"
    )


def audit_team_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each season's team codes against the club list. Unknown codes have no matching park factors.

    Returns one row per season and code, with game counts. A code's first and last season show when a club was renamed.
    """
    workspace = Workspace(spark, source)
    unpivot_expr = "stack(2, true, home_team, false, away_team) AS (at_home, team_code)"
    games = (
        workspace.pitches()
        .selectExpr("season", "game_pk", unpivot_expr)
        .filter("team_code IS NOT NULL")
        .distinct()
    )
    game_counts = aggregate(
        games,
        ["season", "team_code"],
        home_games="count_if(at_home)",
        away_games="count_if(NOT at_home)",
    )
    known_codes = (
        workspace.read("club_names")
        .selectExpr("team AS team_code", "true AS listed")
        .distinct()
    )
    return game_counts.join(known_codes, "team_code", "left").selectExpr(
        *game_counts.columns,
        "listed IS NOT NULL AS is_known",
        "min(season) OVER (PARTITION BY team_code) AS first_season",
        "max(season) OVER (PARTITION BY team_code) AS last_season",
    )


def validate_appearances(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine appearances that would break or distort the features, export the valid ones and return the errors.

    Returns one row per distinct appearance and validation error, with the occurrence count in ``copies``. See
    ``with_validation_errors`` for the validation rules.
    """
    workspace = Workspace(spark, source)
    validated = with_validation_errors(
        workspace.appearances,
        workspace.read("club_names"),
        workspace.read("season_openers"),
    )
    with cached(validated):
        valid_rows = validated.filter("size(faults) = 0").drop("copies", "faults")
        quarantine_table, _ = run_concurrently(
            spark,
            lambda: workspace.quarantine("faulty_appearances").replace(
                validated.filter("size(faults) > 0")
            ),
            lambda: workspace.export("sound_appearances").replace(valid_rows),
        )
    return quarantine_table.read().select(
        *PITCH_KEY, explode("faults").alias("fault"), "copies"
    )
