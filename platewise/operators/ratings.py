"""Player ratings adjusted for opponent strength.

Per season, an appearance's wOBA weight is modelled as the league mean plus a batter effect plus a pitcher effect,
with each effect shrunk as if the player had ``prior_pa`` additional appearances at the mean. This ridge regression
is a sparse linear system with one term per batter-pitcher pair.

Alternating batter and pitcher updates would need more iterations as the samples grow. The batter effects are
therefore eliminated, and the pitcher effects solved by conjugate gradients, with vectors stored as DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from platewise.cluster import cached, checkpointed, checkpoint_reliably
from platewise.functions.outcomes import points_to_weight
from platewise.operators.counters import aggregate_counters
from platewise.operators.grouping import aggregate
from platewise.operators.head_to_head import PAIR_KEY
from platewise.operators.joins import (
    MAX_BROADCAST_ROWS,
    PARTITION_ID_COLUMN,
    repartition_by_partition_id,
)

_OPPONENT_ROLE = {"batter": "pitcher", "pitcher": "batter"}
_PITCHER_SEASON_KEY = ["game_year", "pitcher"]
_MEAN_WEIGHT = f"{points_to_weight('sum(points)')} / sum(pa)"

# A player's effect, given the sum of opponent effects from ``_RatingEquations.totals``.
_OWN_EFFECT = "(excess - faced) / divisor"


def _season_lookup_sql(values: Mapping[int, float]) -> str:
    entries = ", ".join(
        f"{season}, double('{value!r}')" for season, value in values.items()
    )
    return f"cast(map({entries}) AS map<int, double>)[game_year]"


def _season_partition_bounds_sql(
    season_sizes: Mapping[int, int], num_partitions: int
) -> tuple[str, str]:
    """Return SQL for each season's first and last partition id, assigning contiguous ranges proportional to size."""
    first_ids = {}
    last_ids = {}
    offset = 0
    total = sum(season_sizes.values())
    for season, size in sorted(season_sizes.items()):
        first_ids[season], last_ids[season] = (
            offset * num_partitions // total,
            (offset + size - 1) * num_partitions // total,
        )
        offset += size
    return (
        f"int({_season_lookup_sql(first_ids)})",
        f"int({_season_lookup_sql(last_ids)})",
    )


def _compute_step_and_momentum(season: Row) -> tuple[float, float]:
    """Return the conjugate gradient step size (alpha) and momentum (beta) for a season."""
    if season.norm <= 0 or season.curvature <= 0:
        return 0.0, 0.0
    step = season.norm / season.curvature
    next_norm = season.norm - 2 * step * season.overlap + step**2 * season.change_norm
    return step, max(next_norm, 0.0) / season.norm


class _RatingEquations:
    """The linear systems for all seasons in a table of appearances. ``exit_stack`` releases caches and checkpoints.

    Each season's pairs are co-located in as few partitions as their share of all pairs allows. An iteration then
    shuffles only a few partial sums per player, rather than one from every partition.
    """

    def __init__(self, appearances: DataFrame, prior_pa: float, exit_stack: ExitStack):
        self.prior_pa = prior_pa
        pairs_df = exit_stack.enter_context(
            checkpointed(
                aggregate_counters(
                    appearances, ["game_year", *PAIR_KEY], ["pa", "points"]
                )
            )
        )
        season_stats = aggregate(
            pairs_df,
            ["game_year"],
            pairs="count(*)",
            mean=_MEAN_WEIGHT,
            players="greatest(count(DISTINCT batter), count(DISTINCT pitcher))",
        ).collect()
        self.league_mean = _season_lookup_sql(
            {season.game_year: season.mean for season in season_stats}
        )
        self._players_are_few = (
            sum(season.players for season in season_stats) <= MAX_BROADCAST_ROWS
        )
        self._tasks = appearances.sparkSession.sparkContext.defaultParallelism
        first_id, last_id = self._span = _season_partition_bounds_sql(
            {season.game_year: season.pairs for season in season_stats}, self._tasks
        )
        partition_expr = f"{first_id} + pmod(hash(batter), {last_id} - {first_id} + 1)"
        self._pairs = exit_stack.enter_context(
            cached(repartition_by_partition_id(pairs_df, partition_expr, self._tasks))
        )
        # Materialise the cache, since Spark does not know its partitioning until then.
        self._pairs.count()

    def _for_lookup(self, players: DataFrame) -> DataFrame:
        return broadcast(players) if self._players_are_few else players

    def _pairs_with(self, players: DataFrame, key: list[str]) -> DataFrame:
        """Join without shuffling the pairs: broadcast ``players`` if small, else replicate to each season's partitions."""
        if self._players_are_few:
            return self._pairs.join(broadcast(players), key)
        replicated_df = repartition_by_partition_id(
            players, f"explode(sequence({', '.join(self._span)}))", self._tasks
        )
        return self._pairs.join(
            replicated_df.hint("shuffle_hash"), [PARTITION_ID_COLUMN, *key]
        )

    def totals(
        self,
        role: str,
        opponents_df: DataFrame | None = None,
        value_expr: str = _OWN_EFFECT,
    ) -> DataFrame:
        """Aggregate each player's equation terms. ``faced`` sums the opponents' ``value_expr`` over all appearances."""
        if opponents_df is None:
            matchups_df = self._pairs.selectExpr("*", "0D AS value")
        else:
            key = ["game_year", _OPPONENT_ROLE[role]]
            matchups_df = self._pairs_with(
                opponents_df.selectExpr(*key, f"{value_expr} AS value"), key
            )
        return aggregate(
            matchups_df,
            ["game_year", role],
            appearances="sum(pa)",
            raw_woba=_MEAN_WEIGHT,
            excess=f"{points_to_weight('sum(points)')} - sum(pa) * {self.league_mean}",
            faced="sum(pa * value)",
            divisor=f"sum(pa) + {self.prior_pa}D",
        )

    def first_state(self) -> DataFrame:
        """Return the initial solver state, with all pitcher effects set to zero."""
        pitchers_df = self.totals("pitcher", self.totals("batter"))
        vector_exprs = (
            "0D AS effect",
            "excess - faced AS residual",
            f"{_OWN_EFFECT} AS direction",
        )
        return checkpoint_reliably(
            pitchers_df.selectExpr(*_PITCHER_SEASON_KEY, *vector_exprs)
        )

    def next_state(self, state: DataFrame) -> tuple[DataFrame, float]:
        """Run one conjugate gradient step per season. Return the new state and the largest residual before the step."""
        cross_terms_df = self.totals(
            "pitcher", self.totals("batter", state, "direction"), "faced / divisor"
        )
        matvec_expr = "divisor * direction - faced AS change"
        matvec_df = checkpoint_reliably(
            cross_terms_df.join(
                self._for_lookup(state), _PITCHER_SEASON_KEY
            ).selectExpr(*state.columns, "divisor", matvec_expr)
        )
        season_stats = aggregate(
            matvec_df,
            ["game_year"],
            largest="max(abs(residual))",
            curvature="sum(direction * change)",
            norm="sum(residual * residual / divisor)",
            overlap="sum(residual * change / divisor)",
            change_norm="sum(change * change / divisor)",
        ).collect()
        coefficients = {
            season.game_year: _compute_step_and_momentum(season)
            for season in season_stats
        }
        step_expr = _season_lookup_sql(
            {year: step for year, (step, _) in coefficients.items()}
        )
        momentum_expr = _season_lookup_sql(
            {year: momentum for year, (_, momentum) in coefficients.items()}
        )
        residual_expr = f"(residual - {step_expr} * change)"
        next_state_df = matvec_df.selectExpr(
            *_PITCHER_SEASON_KEY,
            f"effect + {step_expr} * direction AS effect",
            f"{residual_expr} AS residual",
            f"{residual_expr} / divisor + {momentum_expr} * direction AS direction",
        )
        return next_state_df, max(
            (season.largest for season in season_stats), default=0.0
        )


def _solve_pitcher_effects(
    equations: _RatingEquations, tolerance: float, max_steps: int
) -> DataFrame:
    state = equations.first_state()
    for _ in range(max_steps):
        state, max_residual = equations.next_state(state)
        # The system is diagonally dominant by a margin of prior_pa, which bounds the error of any effect.
        if max_residual / equations.prior_pa <= tolerance:
            return state
    raise ArithmeticError(f"the ratings did not converge in {max_steps} steps")


def adjusted_woba(
    appearances: DataFrame,
    prior_pa: float = 50,
    tolerance: float = 1e-9,
    max_steps: int = 500,
) -> DataFrame:
    """Compute ``pa``, ``raw_woba`` and ``adjusted_woba`` (accurate to ``tolerance``) per season, role and player."""

    def select_ratings(players: DataFrame, role: str) -> DataFrame:
        return players.selectExpr(
            "game_year",
            f"'{role}' AS player_type",
            f"{role} AS player",
            "appearances AS pa",
            "raw_woba",
            f"{equations.league_mean} + {_OWN_EFFECT} AS adjusted_woba",
        )

    with ExitStack() as exit_stack:
        equations = _RatingEquations(appearances, prior_pa, exit_stack)
        batters_df = equations.totals(
            "batter", _solve_pitcher_effects(equations, tolerance, max_steps), "effect"
        )
        return checkpoint_reliably(
            select_ratings(batters_df, "batter").unionByName(
                select_ratings(equations.totals("pitcher", batters_df), "pitcher")
            )
        )
