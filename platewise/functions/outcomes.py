"""SQL expressions for outcome codes, labels and weights."""

from platewise.functions.literals import is_in, recode
from platewise.vocabulary import OUTCOME_OF_EVENT, OUTCOMES, WOBA_WEIGHTS

POINTS_PER_UNIT = 1000


def is_listed_event(raw_event: str) -> str:
    """Check whether a raw event ends a plate appearance. The predicate is pushed down to Parquet scans."""
    return is_in(raw_event, OUTCOME_OF_EVENT)


def outcome_code(raw_event: str) -> str:
    return recode(raw_event, OUTCOME_OF_EVENT)


def outcome_label(code: str) -> str:
    """Map an outcome code to its class label (0 to 13), or null if the code is unknown."""
    return recode(code, {outcome: label for label, outcome in enumerate(OUTCOMES)})


def woba_points(code: str) -> str:
    """Return an outcome's wOBA weight in integer thousandths, so sums and differences are exact in any order."""
    points = {
        outcome: round(weight * POINTS_PER_UNIT)
        for outcome, weight in WOBA_WEIGHTS.items()
    }
    return recode(code, points, otherwise="0")


def points_to_weight(points: str) -> str:
    """Convert summed ``woba_points`` back to the wOBA weight scale."""
    return f"({points} / {POINTS_PER_UNIT})"
