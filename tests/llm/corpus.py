"""Small test corpora. All words, chat turns and junk text are synthetic."""

from __future__ import annotations

import random
from contextlib import redirect_stdout
from io import StringIO
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi ren tus va pel dor ni shu ga bey".split(),
    "bb": "zü ßen ach öt pf ung ver ich äu kei sch el".split(),
    "cc": "ко ла ми сто ве ря ду жи но ть пре ый".split(),
}
_WORDS = {
    language: [
        "".join(word)
        for length in (1, 2, 3, 4)
        for word in product(syllables, repeat=length)
    ]
    for language, syllables in SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(3, len(_WORDS["aa"]) + 3))
)

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    band block copies component_id digest family identity key kept log_weight matches part place prediction query rank
    root row sample_key score shard size target weight word
""".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return rng.choices(_WORDS[language], cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by different ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(
            [word for word in words(rng, 5) if word != tokens[index]]
        )
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str, partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_columns = {
        name: lit("in the way") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(
        {**clashing_columns, "odd.name": create_map(lit("a"), lit(1))}
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = "", partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any ``extra_ddl`` columns, plus columns to test name collisions."""
    return with_clashing_columns(
        table(
            spark,
            rows,
            f"doc_id long, text string{extra_ddl and ', ' + extra_ddl}",
            partitions,
        )
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
