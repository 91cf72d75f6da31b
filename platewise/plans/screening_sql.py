"""DuckDB reference queries for the exact feature statistics."""

from platewise.plans.features_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    POINT_IN_TIME_COLUMNS,
)
from platewise.plans.shared_sql import OUTCOME_CODES

_FEATURE_NAMES_SUBQUERY = f"(SELECT unnest({FEATURE_NAMES}) AS feature)"
_UNPIVOTED_FEATURES = f"unnest({FEATURE_NAMES}) AS feature, unnest([{', '.join(FEATURE_NAMES)}]::DOUBLE[]) AS x"

FEATURE_PROFILE = f"""
    SELECT feature, (list_position({FEATURE_NAMES}, feature) - 1)::INT AS feature_index, count(x) AS value_count,
        count(label) - count(x) AS null_count, count(*) FILTER (x = 0) AS zero_count,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
    FROM {_FEATURE_NAMES_SUBQUERY} LEFT JOIN (SELECT label, {_UNPIVOTED_FEATURES} FROM ({FEATURE_COLUMNS})) USING (feature)
    GROUP BY feature
"""

FEATURE_OUTCOME_CORRELATIONS = f"""
    SELECT feature, unnest({OUTCOME_CODES}) AS outcome, row_count, nullif(unnest(correlations), 'NaN'::DOUBLE) AS correlation
    FROM (
        SELECT feature, count(x) AS row_count,
            [{", ".join(f"corr(x, (label = {label})::INT)" for label in range(14))}] AS correlations
        FROM {_FEATURE_NAMES_SUBQUERY} LEFT JOIN (SELECT label, {_UNPIVOTED_FEATURES} FROM ({POINT_IN_TIME_COLUMNS})) USING (feature)
        GROUP BY feature
    )
"""
