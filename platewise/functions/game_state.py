"""SQL expressions that encode the game state of a plate appearance as numeric features."""

from platewise.functions.literals import recode

HANDS = {"R": 1, "L": 0}
INNING_HALVES = {"Top": 1, "Bot": 0}


def is_base_occupied(runner_id: str) -> str:
    """Return 1 if a runner is on the base, otherwise 0. A runner ID of 0 or null means the base is empty."""
    return f"if({runner_id} != 0, 1, 0)"


def net_score(batting_score: str, fielding_score: str) -> str:
    return f"try_subtract({batting_score}, {fielding_score})"


def right_handed(hand: str) -> str:
    """Encode handedness as 1 for R, 0 for L and null otherwise."""
    return recode(hand, HANDS)


def is_top_of_inning(inning_half: str) -> str:
    """Encode the inning half as 1 for Top, 0 for Bot and null otherwise."""
    return recode(inning_half, INNING_HALVES)
