"""SQL expressions for null handling and exact arithmetic."""

from collections.abc import Iterable


def nan_to_null(column: str) -> str:
    """Convert NaN to null. Spark aggregates skip nulls but treat NaN as greater than any other number."""
    return f"nanvl({column}, NULL)"


def all_not_null(values: Iterable[str]) -> str:
    return "(" + " AND ".join(f"({value}) IS NOT NULL" for value in values) + ")"


def exact_product(left: str, right: str) -> str:
    """Multiply two 64-bit counts without overflow or loss of precision."""
    return f"(cast({left} AS decimal(19, 0)) * cast({right} AS decimal(19, 0)))"


def fraction_sort_keys(numerator: str, denominator: str) -> list[str]:
    """Return integer sort keys that order fractions of non-negative counts exactly, even where doubles would tie.

    The keys hold the integer part and the first 36 decimal places, enough to distinguish any two fractions with
    denominators below 10^18.
    """
    keys = [f"{numerator} DIV {denominator}"]
    for _ in range(2):
        numerator = exact_product(f"{numerator} % {denominator}", str(10**18))
        keys.append(f"{numerator} DIV {denominator}")
    return keys
