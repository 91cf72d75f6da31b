"""Helpers for rendering Python values as Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | int | date


def literal(value: Value) -> str:
    if isinstance(value, str):
        # Escape ${name} because Spark applies variable substitution even inside string literals.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else str(value)


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[Value]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def recode(column: str, mapping: Mapping[Value, Value], otherwise: str = "NULL") -> str:
    """Build a CASE expression from a small mapping. Null and unmapped values fall back to ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {column} {branches} ELSE {otherwise} END"
