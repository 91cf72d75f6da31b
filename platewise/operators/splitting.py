"""Deterministic train/validation split. A row's assignment depends only on the seed and the rows sharing its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

from platewise.functions.literals import quoted
from platewise.operators.grouping import count_duplicates, expand_duplicates
from platewise.operators.joins import broadcast_if_small, join_lookup
from platewise.operators.skew import find_hot_keys
from platewise.schemas import PITCH_KEY

TRAIN = "train"
VALIDATION = "validation"

# Without this cap, a large group of duplicates sharing one sampling key could distort the split ratio.
MAX_ROWS_PER_SAMPLING_KEY = 4

_HASH_RANGE = 2**32


def with_sampling_key(df: DataFrame, keys: Sequence[str] = PITCH_KEY) -> DataFrame:
    """Add ``_lot``, a sampling key that is independent of row order and partitioning, unless it already exists.

    Rows with the same ``keys`` share a sampling key. In groups larger than ``MAX_ROWS_PER_SAMPLING_KEY``, duplicates
    are numbered and split into batches of at most that size, each with its own sampling key.
    """
    if "_lot" in df.columns:
        return df
    columns = list(map(quoted, df.columns))
    key_hash = xxhash64(*keys).alias("_lot")
    large_groups_df = broadcast_if_small(
        count_duplicates(df.select(*keys)).filter(
            f"copies > {MAX_ROWS_PER_SAMPLING_KEY}"
        )
    )
    if large_groups_df.isEmpty():
        return df.select("*", key_hash)
    (hot_keys,) = find_hot_keys(df, keys)
    joined_df = join_lookup(df, large_groups_df, keys, "copies", hot_keys=hot_keys)
    numbered_df = expand_duplicates(
        count_duplicates(joined_df.filter("copies IS NOT NULL").select(*columns))
    )
    batch_hash = xxhash64(
        *sorted(columns), expr(f"copy DIV {MAX_ROWS_PER_SAMPLING_KEY}")
    )
    return (
        joined_df.filter("copies IS NULL")
        .select(*columns, key_hash)
        .union(numbered_df.select(*columns, batch_hash))
    )


def with_split(
    df: DataFrame, validation_share: float, seed: int, keys: Sequence[str] = PITCH_KEY
) -> DataFrame:
    """Add ``split_name``: "train" or "validation".

    Rows are assigned by hashing their sampling key, so a plate appearance loaded twice does not leak across splits.
    """
    hash_bucket = pmod(xxhash64(lit(seed), "_lot"), _HASH_RANGE)
    split_name = when(
        hash_bucket < round(validation_share * _HASH_RANGE), VALIDATION
    ).otherwise(TRAIN)
    return with_sampling_key(df, keys).select(
        *map(quoted, df.columns), split_name.alias("split_name")
    )
