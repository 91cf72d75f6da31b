"""Strict string parsers. Unlike Spark casts, they reject surrounding spaces and values like "1d", "NaN" or "2019-2"."""

from platewise.functions.literals import literal

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _cast_if_matching(text: str, pattern: str, data_type: str) -> str:
    return f"if({text} RLIKE {literal(pattern)}, try_cast({text} AS {data_type}), NULL)"


def whole_number(text: str, data_type: str = "bigint") -> str:
    """Parse an optionally signed integer. Return null if it is malformed or overflows ``data_type``."""
    return _cast_if_matching(text, _INTEGER_PATTERN, data_type)


def decimal_number(text: str) -> str:
    """Parse a double with optional sign, fractional part and exponent. Return null if it is malformed."""
    return _cast_if_matching(text, _DECIMAL_PATTERN, "double")


def calendar_day(text: str) -> str:
    """Parse a yyyy-MM-dd date. Return null if it is malformed or not a valid calendar date."""
    return _cast_if_matching(text, _ISO_DATE_PATTERN, "date")


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``. Return null unless the entire string is valid JSON matching that schema.

    On its own, ``from_json`` returns partial results and ignores content after the first value. The input is therefore
    wrapped in an envelope whose final sentinel field is parsed only if there is no trailing content.
    """
    envelope = f"""concat('{{"value":', {text}, ',"complete":true}}')"""
    schema = literal(f"value {data_type}, complete boolean, damage string")
    options = "map('columnNameOfCorruptRecord', 'damage', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed = f"array(from_json({envelope}, {schema}, {options}))"
    return f"get(filter({parsed}, parsed -> parsed.complete AND parsed.damage IS NULL), 0).value"
