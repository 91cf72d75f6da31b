"""Find a pitcher's recent teammates. A staff is the set of pitchers used by one team in one game."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.functions.game_state import HANDS, INNING_HALVES
from platewise.functions.literals import is_in
from platewise.operators.grouping import aggregate


def find_recent_teammates(
    appearances_df: DataFrame, requests_df: DataFrame, num_games: int
) -> DataFrame:
    """Return each requested pitcher's teammates (``candidate``) from their last ``num_games`` before ``game_date``.

    ``candidate_throws`` is R if any of the candidate's rows in those staffs is right-handed, and L otherwise. Only the
    last ``num_games`` staffs of each day can affect the result, so the per-pitcher window processes a bounded number
    of rows per day, however many games the pitcher has.
    """
    valid_df = appearances_df.filter(
        f"{is_in('inning_topbot', INNING_HALVES)} AND {is_in('p_throws', HANDS)}"
    )
    keyed_df = valid_df.selectExpr(
        "*", "struct(game_date, game_pk, inning_topbot) AS staff"
    )
    members_df = aggregate(
        keyed_df, ["staff", "pitcher"], right_handed="bool_or(p_throws = 'R')"
    )

    pitcher_staffs_df = members_df.selectExpr("pitcher", "staff.game_date", "staff")
    recency_sql = (
        "row_number() OVER (PARTITION BY pitcher, game_date ORDER BY staff DESC)"
    )
    ranked_df = pitcher_staffs_df.selectExpr("*", f"{recency_sql} AS recency")
    # Request rows have a null staff, so they sort before the staffs on the same date.
    request_dates_df = requests_df.select("pitcher", "game_date").distinct()
    timeline_df = ranked_df.filter(f"recency <= {num_games}").unionByName(
        request_dates_df, allowMissingColumns=True
    )
    timeline_df = timeline_df.selectExpr(
        "*",
        "count(staff) OVER (PARTITION BY pitcher ORDER BY game_date, staff) AS number",
    )

    lookback_sql = f"explode(sequence(number - {num_games - 1}, number)) AS number"
    lookback_df = timeline_df.filter("staff IS NULL").selectExpr(
        "pitcher", "game_date", lookback_sql
    )
    recent_staffs_df = lookback_df.join(
        timeline_df.filter("staff IS NOT NULL").select("pitcher", "number", "staff"),
        ["pitcher", "number"],
    )
    teammates_df = recent_staffs_df.join(
        members_df.withColumnRenamed("pitcher", "candidate"), "staff"
    ).filter("candidate != pitcher")
    handedness_sql = "if(bool_or(right_handed), 'R', 'L')"
    return aggregate(
        teammates_df,
        ["pitcher", "game_date", "candidate"],
        candidate_throws=handedness_sql,
    )
