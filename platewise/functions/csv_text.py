"""SQL expressions for parsing CSV content stored in a column.

``from_csv`` parses one record at a time and does not report the field count, so records and fields are split with
regular expressions. All repetition is possessive, so matching takes linear time and constant stack space.
"""

from collections.abc import Sequence

from platewise.functions.literals import literal

# A field is quoted only if its first character is a quote. Quotes inside it are escaped by doubling.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!"))[^,]*+'
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_BYTE_ORDER_MARK = r"\x{FEFF}"


def starts_with_header(body: str, header: Sequence[str]) -> str:
    """Check that ``body`` is valid UTF-8 and its first line exactly matches ``header``, ignoring a leading BOM."""
    text = f"cast({body} AS string)"
    pattern = rf"\A{_BYTE_ORDER_MARK}?\Q{','.join(header)}\E(?:\r?\n|\z)"
    return f"coalesce(is_valid_utf8({text}) AND {text} RLIKE {literal(pattern)}, false)"


def records(text: str) -> str:
    """Split CSV into records, keeping the header and skipping blank lines. An unclosed quote consumes the rest."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 1)"


def fields(record: str, num_fields: int) -> str:
    """Split a record into unquoted fields. Return null if the count is not ``num_fields`` or a quote is unclosed."""
    pattern = literal(rf"\G{_CLOSED_FIELD},")
    raw_fields = f"regexp_extract_all(concat({record}, ','), {pattern}, 0)"
    # Matching stops at an unclosed quote, so check that the matched fields cover the entire record.
    is_valid = f"size(cut) = {num_fields} AND octet_length(concat_ws('', cut)) > octet_length({record})"
    valid_fields = f"get(filter(array({raw_fields}), cut -> {is_valid}), 0)"
    quoted_pattern = literal(r'\A"((?:[^"]++|"")*+)"([^,]*+)')
    unquoted = f"""replace(regexp_extract(piece, {quoted_pattern}, 1), '""', '"') || regexp_extract(piece, {quoted_pattern}, 2)"""
    return f"""transform({valid_fields}, piece -> if(startswith(piece, '"'), {unquoted}, substring_index(piece, ',', 1)))"""
