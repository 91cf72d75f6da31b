"""Test reliever rankings against a brute-force search and game simulations against exact expected values."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest

from platewise.models import lineups
from platewise.plans import forecasts
from platewise.vocabulary import OUTCOMES, WOBA_WEIGHTS
from tests import made_up
from tests.comparison import assert_same_rows

FIRST, SECOND, THIRD = 1, 2, 4


def test_rank_relievers_scores_recent_teammates_as_substitutes(
    spark, config, league, tmp_path
):
    staffs = defaultdict(list)
    for row in league["plate_appearances"]:
        if row["inning_topbot"] in ("Top", "Bot") and row["p_throws"] in ("L", "R"):
            staffs[row["game_date"], row["game_pk"], row["inning_topbot"]].append(
                (row["pitcher"], row["p_throws"])
            )
    scorable_ids = {
        row.matchup_id
        for row in forecasts.score_planned_matchups(spark, config).collect()
    }
    candidates = []
    for matchup in (
        row for row in league["planned_matchups"] if row["matchup_id"] in scorable_ids
    ):
        prior_staffs = [
            rows
            for key, rows in sorted(staffs.items())
            if key[0] < matchup["game_date"]
        ]
        prior_staffs = [
            rows for rows in prior_staffs if matchup["pitcher"] in dict(rows)
        ]
        hand_by_pitcher = dict(sorted(sum(prior_staffs[-5:], []))) | {
            matchup["pitcher"]: matchup["p_throws"]
        }
        candidates += [(matchup, *candidate) for candidate in hand_by_pitcher.items()]

    candidate_matchups = [
        m | {"matchup_id": n, "pitcher": pitcher, "p_throws": hand}
        for n, (m, pitcher, hand) in enumerate(candidates)
    ]
    inputs = {
        "planned_matchups": made_up.write_table(
            tmp_path, "planned_matchups", candidate_matchups
        )
    }
    expected = []
    for row in forecasts.score_planned_matchups(
        spark, replace(config, inputs=inputs)
    ).collect():
        matchup, pitcher, hand = candidates[row.matchup_id]
        woba = sum(weight * row[f"p_{code}"] for code, weight in WOBA_WEIGHTS.items())
        candidate_fields = {
            "candidate": pitcher,
            "is_planned": pitcher == matchup["pitcher"],
            "p_throws": hand,
        }
        expected.append(
            {"matchup_id": matchup["matchup_id"], **candidate_fields, "woba": woba}
        )

    ranked = forecasts.rank_relievers(spark, config).toArrow()
    assert len(expected) == len(candidates) > 3 * len(scorable_ids)
    assert_same_rows(ranked.drop_columns("place"), expected)
    for _, group in ranked.to_pandas().sort_values("place").groupby("matchup_id"):
        assert (
            group["place"].tolist() == list(range(1, len(group) + 1))
            and group["woba"].is_monotonic_increasing
        )


@pytest.mark.parametrize(
    ("before", "outcome", "after"),
    [
        ((0, FIRST | THIRD), "s", (0, FIRST | SECOND, 1)),
        ((4, FIRST | SECOND), "d", (4, SECOND | THIRD, 1)),
        ((0, FIRST), "t", (0, THIRD, 1)),
        ((2, 7), "hr", (2, 0, 4)),
        ((0, SECOND), "w", (0, FIRST | SECOND, 0)),
        ((0, FIRST | THIRD), "hbp", (0, 7, 0)),
        ((0, 7), "w", (0, 7, 1)),
        ((1, FIRST | THIRD), "sf", (2, SECOND, 1)),
        ((2, THIRD), "sf", (3, 0, 0)),
        ((0, FIRST), "dp", (2, FIRST, 0)),
        ((5, 7), "tp", (6, 0, 0)),
    ],
)
def test_apply_outcome_advances_runners(before, outcome, after):
    assert lineups.apply_outcome(*before, outcome) == after


def compute_exact_means(probabilities):
    """Compute expected stats per batter by propagating state probabilities until the remaining mass is below 1e-4."""
    states = {(0, 0): 1.0}
    means = np.zeros((9, len(lineups.STATISTICS)))
    for batter in cycle(range(9)):
        next_states, remaining_mass = Counter(), sum(states.values())
        if remaining_mass < 1e-4:
            return means
        means[batter, :-1] += [
            remaining_mass * probabilities[batter] @ np.isin(OUTCOMES, c)
            for c in lineups.COUNTING_STATS.values()
        ]
        for state, state_prob in states.items():
            for outcome, outcome_prob in zip(OUTCOMES, probabilities[batter].tolist()):
                outs, bases, runs = lineups.apply_outcome(*state, outcome)
                next_states["runs"] += state_prob * outcome_prob * runs
                next_states[outs, bases] += state_prob * outcome_prob * (outs < 27)
        means[batter, -1] += next_states.pop("runs")
        states = {
            state: state_prob
            for state, state_prob in next_states.items()
            if state_prob > 1e-8
        }
