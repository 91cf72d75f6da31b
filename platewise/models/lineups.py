"""Monte Carlo simulation of a lineup's games from its batters' outcome probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.cluster import repartition_by_keys
from platewise.operators.grouping import aggregate
from platewise.operators.skew import repartition_for_aggregation
from platewise.vocabulary import OUTCOMES

LINEUP_KEY = ("game_pk", "inning_topbot")
BATTERS, INNINGS = 9, 9

# Outs recorded per outcome, bases gained by the batter and runners, and outcomes that force or advance runners.
OUTS_BY_OUTCOME = {"so": 1, "fo": 1, "fc": 1, "sf": 1, "sh": 1, "dp": 2, "tp": 3}
BASES_BY_OUTCOME = {"s": 1, "e": 1, "d": 2, "t": 3, "hr": 4}
FORCES_RUNNERS = ("w", "hbp")
ADVANCES_RUNNERS = ("sf", "sh")

# The outcomes that each statistic counts.
COUNTING_STATS = {
    "pa": OUTCOMES,
    "hits": ("s", "d", "t", "hr"),
    "home_runs": ("hr",),
    "strikeouts": ("so",),
}
STATISTICS = (*COUNTING_STATS, "runs_driven")

# With fewer expected outs than this per pass through the batting order, a game would almost never end.
_MIN_OUTS_PER_ROUND = 1e-3


def apply_outcome(outs: int, bases: int, outcome: str) -> tuple[int, int, int]:
    """Return the game's total outs, the occupied bases as a 3-bit mask, and the runs scored after an outcome."""
    if outs % 3 + OUTS_BY_OUTCOME.get(outcome, 0) >= 3:
        return outs - outs % 3 + 3, 0, 0
    if outcome in BASES_BY_OUTCOME:
        bases = (2 * bases + 1) << BASES_BY_OUTCOME[outcome] - 1
    elif outcome in FORCES_RUNNERS:
        bases |= bases + 1
    elif outcome in ADVANCES_RUNNERS:
        bases <<= 1
    return outs + OUTS_BY_OUTCOME.get(outcome, 0), bases & 7, (bases >> 3).bit_count()


_TRANSITIONS = np.array(
    [apply_outcome(*args) for args in product(range(3 * INNINGS), range(8), OUTCOMES)]
)
_NEXT_STATE, _RUNS = (
    table.reshape(-1, len(OUTCOMES))
    for table in (8 * _TRANSITIONS[:, 0] + _TRANSITIONS[:, 1], _TRANSITIONS[:, 2])
)


def simulate_games(
    probabilities: np.ndarray, num_games: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each batter's mean ``STATISTICS`` over ``num_games`` simulations, vectorised across games."""
    if (
        probabilities[:, np.isin(OUTCOMES, list(OUTS_BY_OUTCOME))].sum()
        < _MIN_OUTS_PER_ROUND
    ):
        raise ValueError("the network gives a lineup almost no chance of making an out")
    cdf = np.cumsum(probabilities, axis=1)[:, :-1]
    states = np.zeros(num_games, int)
    counts = np.zeros(probabilities.shape)
    runs = np.zeros(len(probabilities))
    batting_order = cycle(range(len(probabilities)))
    while len(states):
        batter = next(batting_order)
        outcomes = cdf[batter].searchsorted(rng.random(len(states)), "right")
        counts[batter] += np.bincount(outcomes, minlength=len(OUTCOMES))
        runs[batter] += _RUNS[states, outcomes].sum()
        states = _NEXT_STATE[states, outcomes]
        states = states[states < len(_NEXT_STATE)]
    return (
        np.column_stack(
            [
                *(
                    counts @ np.isin(OUTCOMES, codes)
                    for codes in COUNTING_STATS.values()
                ),
                runs,
            ]
        )
        / num_games
    )


def starting_lineups(appearances: DataFrame) -> DataFrame:
    """Return the first appearance of each team's first nine batters per game, with their batting order ``slot``."""
    partitioned_df = repartition_for_aggregation(appearances, LINEUP_KEY)
    first_pa_df = aggregate(
        partitioned_df,
        [*LINEUP_KEY, "batter"],
        row="min_by(struct(*), struct(at_bat_number, pitch_number))",
    )
    slot_expr = f"row_number() OVER (PARTITION BY {', '.join(LINEUP_KEY)} ORDER BY row.at_bat_number, row.pitch_number) AS slot"
    return (
        first_pa_df.selectExpr("row", slot_expr)
        .filter(f"slot <= {BATTERS}")
        .select("row.*", "slot")
    )


def simulate_lineups(scored_df: DataFrame, num_games: int, seed: int) -> DataFrame:
    """Simulate each complete lineup in scored ``starting_lineups`` and return mean ``STATISTICS`` per ``batter``.

    Each lineup's RNG is seeded from ``seed`` and its game and team, so results do not depend on partitioning.
    """

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batters = batch["batters"].flatten()
            probabilities = np.exp(batters.field("logp").flatten().to_numpy()).reshape(
                len(batch), BATTERS, -1
            )
            rngs = map(np.random.default_rng, batch["seed"].to_numpy().view(np.uint64))
            means = np.concatenate(
                [
                    simulate_games(probs, num_games, rng)
                    for probs, rng in zip(probabilities, rngs)
                ]
            )
            yield pa.record_batch(
                [batters.field("batter"), *means.T], ["batter", *STATISTICS]
            )

    batters_expr = "sort_array(collect_list(struct(slot, batter, logp)))"
    seed_expr = f"xxhash64({seed}, {', '.join(LINEUP_KEY)})"
    lineups_df = aggregate(
        repartition_by_keys(scored_df, *LINEUP_KEY),
        LINEUP_KEY,
        batters=batters_expr,
        seed=seed_expr,
    )
    schema = ", ".join(["batter bigint", *(f"{name} double" for name in STATISTICS)])
    return lineups_df.filter(f"size(batters) = {BATTERS}").mapInArrow(
        simulate_batches, schema
    )
