"""Outcome codes, statistics and weights shared by all jobs."""

# Outcome codes. Each code's index is its class label.
OUTCOMES = (
    "s",
    "d",
    "t",
    "hr",
    "w",
    "so",
    "fo",
    "dp",
    "e",
    "fc",
    "hbp",
    "sf",
    "sh",
    "tp",
)

# Maps each raw event that ends a plate appearance to its outcome code.
OUTCOME_OF_EVENT = {
    "single": "s",
    "double": "d",
    "triple": "t",
    "home_run": "hr",
    "walk": "w",
    "strikeout": "so",
    "strikeout_double_play": "so",
    "field_out": "fo",
    "force_out": "fo",
    "fielders_choice_out": "fo",
    "grounded_into_double_play": "dp",
    "double_play": "dp",
    "field_error": "e",
    "catcher_interf": "e",
    "fielders_choice": "fc",
    "hit_by_pitch": "hbp",
    "sac_fly": "sf",
    "sac_bunt": "sh",
    "triple_play": "tp",
}

# Maps each single-outcome rate statistic to the outcome code it counts.
OUTCOME_OF_STAT = {
    "1b": "s",
    "2b": "d",
    "3b": "t",
    "hr": "hr",
    "bb": "w",
    "so": "so",
    "dp": "dp",
    "fo": "fo",
    "hbp": "hbp",
    "sf": "sf",
    "sh": "sh",
}

# Linear weights for weighted on-base average (wOBA). Unlisted outcomes have zero weight.
WOBA_WEIGHTS = {
    "w": 0.702,
    "hbp": 0.733,
    "s": 0.892,
    "d": 1.261,
    "t": 1.593,
    "hr": 2.039,
}

# Maps each role in a plate appearance to the opponent's handedness column.
OPPONENT_HAND_COLUMNS = {"batter": "p_throws", "pitcher": "stand"}
ROLES = tuple(OPPONENT_HAND_COLUMNS)

# The statistics that have a park factor, the factor for a neutral park, and the placeholder code
# for teams missing from the team lookup.
PARK_STATS = ("1B", "2B", "3B", "HR", "BB")
NEUTRAL_PARK_FACTOR = 100
UNKNOWN_TEAM = "INVESTIGATE"
