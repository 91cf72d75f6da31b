"""Fuzz tests for text parsing and storage, using random strings of the characters most likely to break them."""

import csv
import io
import random
from datetime import date

import pytest

from platewise.functions import csv_text, parsing
from platewise.functions.literals import literal
from platewise.sources.exports import Export


def generate_random_strings(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = random.Random(8)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def evaluate(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expression).collect())


def parse_csv_with_python(text: str, num_fields: int) -> list[list[str] | None]:
    """Parse with csv.reader, mapping malformed records to None. An appended sentinel line detects unclosed quotes."""
    *records, last = (
        fields
        for fields in csv.reader(io.StringIO(f"{text}\nEND", newline=""))
        if fields
    )
    return [fields if len(fields) == num_fields else None for fields in records] + (
        [] if last == ["END"] else [None]
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    texts = [
        text.replace("\r", "\r\n")
        for text in generate_random_strings('aé ,,""\n\r', 20_000, 14)
    ]
    parse_expr = f"transform({csv_text.records('text')}, record -> {csv_text.fields('record', 2)})"
    assert evaluate(spark, parse_expr, texts) == {
        text: parse_csv_with_python(text, 2) for text in texts
    }


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    texts = generate_random_strings(
        "a ,\"\\\n\r\t#'\0é\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}\N{BASEBALL}",
        20_000,
        6,
    )
    rows = sorted(zip(texts, reversed(texts), texts[1:] + [None]))
    table = Export(spark, f"{tmp_path}/text", "csv").replace(
        spark.createDataFrame(rows, ["first", "middle", "last"])
    )
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)


def test_arbitrary_text_round_trips_as_sql_literal(spark):
    texts = generate_random_strings("a'\"\\\n%_n0u${}", 300, 5) + ["${spark.app.name}"]
    assert (
        spark.range(1).selectExpr(f"array({', '.join(map(literal, texts))})").first()[0]
        == texts
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.whole_number,
            {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            ["1.0", " 1", "1\n", str(2**63)],
        ),
        (
            parsing.decimal_number,
            {"5.": 5, ".5e1": 5, "-1E-2": -0.01},
            ["1d", "NaN", "Infinity", ".", "1e", "0x1"],
        ),
        (
            parsing.calendar_day,
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2019-2-1", "2019-02-01T00:00"],
        ),
    ],
)
def test_conversions_are_strict(spark, parse, accepted, refused):
    assert evaluate(
        spark, parse("text"), [*accepted, *refused, ""]
    ) == accepted | dict.fromkeys([*refused, ""])
