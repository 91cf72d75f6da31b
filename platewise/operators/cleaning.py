"""Clean raw pitches into plate appearances and validate both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.functions.game_state import HANDS, INNING_HALVES
from platewise.functions.literals import is_in, quoted
from platewise.functions.numbers import nan_to_null
from platewise.functions.outcomes import is_listed_event, outcome_code
from platewise.functions.parsing import calendar_day
from platewise.operators.grouping import count_duplicates
from platewise.operators.joins import broadcast_if_small
from platewise.operators.skew import repartition_for_aggregation
from platewise.schemas import APPEARANCES_SCHEMA, MEASUREMENT_GROUPS, PITCH_FILE_KEY
from platewise.vocabulary import OUTCOMES

RUNNER_COLUMNS = ("on_1b", "on_2b", "on_3b")
MAX_PLAUSIBLE_SPEED = 130

# The raw pitch columns that cleaning reads, plus the provenance columns.
RAW_COLUMNS = (*APPEARANCES_SCHEMA.names, *PITCH_FILE_KEY, "fetched_at")

_ENDS_PLATE_APPEARANCE = is_listed_event("events")
_PARSED_GAME_DATE = calendar_day("game_date")

# SQL expression that marks a raw pitch as kept or gives the reason it is dropped.
CLEANING_STATUS = f"""
    CASE
        WHEN events IS NULL THEN 'no_outcome'
        WHEN NOT {_ENDS_PLATE_APPEARANCE} THEN 'unlisted'
        WHEN {_PARSED_GAME_DATE} IS NULL THEN 'bad_date'
        ELSE 'kept'
    END
"""

# Predicate that matches plate appearances in the output of ``select_appearance_columns``.
IS_APPEARANCE = "events IS NOT NULL AND game_date IS NOT NULL"


def select_appearance_columns(pitches: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and cast the 23 appearance columns for every pitch. Unlisted events and unparseable dates become null."""
    cleaning_exprs = {
        "events": outcome_code("events"),
        "game_date": _PARSED_GAME_DATE,
        **{runner: f"coalesce({nan_to_null(runner)}, 0)" for runner in RUNNER_COLUMNS},
    }
    columns = (
        f"try_cast({cleaning_exprs.get(field.name, field.name)} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in APPEARANCES_SCHEMA
    )
    return pitches.selectExpr(*columns, *extra_columns)


def clean_pitches(pitches: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the pitches that end a plate appearance to appearance rows, passing ``extra_columns`` through."""
    return select_appearance_columns(
        pitches.filter(_ENDS_PLATE_APPEARANCE), *extra_columns
    ).filter("game_date IS NOT NULL")


def select_last_pitches(pitches: DataFrame) -> DataFrame:
    """Select the input that cleaning needs: the ``RAW_COLUMNS`` of the pitches that end a plate appearance."""
    return pitches.filter(_ENDS_PLATE_APPEARANCE).select(
        *(name for name in RAW_COLUMNS if name in pitches.columns)
    )


def find_undated_appearances(pitches: DataFrame) -> DataFrame:
    """Return the ``select_last_pitches`` rows that ``clean_pitches`` rejects only for their date, with a ``reason``."""
    return (
        select_last_pitches(pitches)
        .filter(f"{_PARSED_GAME_DATE} IS NULL")
        .selectExpr("*", "'bad_date' AS reason")
    )


def group_measurements(pitches: DataFrame) -> DataFrame:
    """Replace each group of measurement columns with one array column, at the position of the group's first column."""
    group_by_column = {
        name: group for group, names in MEASUREMENT_GROUPS.items() for name in names
    }
    array_exprs = {
        group: f"array({', '.join(names)}) AS {group}"
        for group, names in MEASUREMENT_GROUPS.items()
    }
    columns = (
        array_exprs[group_by_column[name]] if name in group_by_column else quoted(name)
        for name in pitches.columns
    )
    return pitches.selectExpr(*dict.fromkeys(columns))


def with_validation_errors(
    appearances: DataFrame, teams: DataFrame, opening_days: DataFrame
) -> DataFrame:
    """Deduplicate and validate appearances, adding ``copies`` (row count) and ``faults`` (failed rules, empty if valid)."""
    rules = {
        "repeated": "copies = 1",
        "outcome": is_in("events", OUTCOMES),
        "hand": f"{is_in('stand', HANDS)} AND {is_in('p_throws', HANDS)}",
        "half": is_in("inning_topbot", INNING_HALVES),
        "outs": "outs_when_up BETWEEN 0 AND 2",
        "team": "team IS NOT NULL",
        "state": "inning IS NOT NULL AND bat_score IS NOT NULL AND fld_score IS NOT NULL",
        "season": "season IS NOT NULL",
        "speed": f"{nan_to_null('launch_speed')} IS NULL OR (launch_speed > 0 AND launch_speed <= {MAX_PLAUSIBLE_SPEED})",
    }
    rule_checks = ", ".join(
        f"if({predicate}, NULL, '{error_code}')"
        for error_code, predicate in rules.items()
    )
    # array_compact would be simpler, but it disables code generation for the whole row.
    errors_expr = "if(failed = '', array(), split(failed, ','))"
    return (
        count_duplicates(repartition_for_aggregation(appearances, ["game_pk"]))
        .join(
            broadcast_if_small(teams.select("team").distinct()),
            expr("home_team = team"),
            "left",
        )
        .join(
            broadcast_if_small(opening_days.select("season")),
            expr("year(game_date) = season"),
            "left",
        )
        .selectExpr("*", f"concat_ws(',', {rule_checks}) AS failed")
        .selectExpr(*appearances.columns, "copies", f"{errors_expr} AS faults")
    )
