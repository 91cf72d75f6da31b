"""Scalable joins: each small-table optimisation checks the table size and has a fallback for larger tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from platewise.functions.literals import is_in, quoted
from platewise.operators.skew import HotKeys, key_hash, replicate_for_salts, with_salt

MAX_BROADCAST_ROWS = 100_000
MAX_LISTED_IDS = 5000
MAX_ID_RANGES = 64

# The column in which ``repartition_by_partition_id`` stores each row's target partition.
PARTITION_ID_COLUMN = "_task"


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a narrow lookup table and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned unchanged and falls back to a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def _id_range_predicate(ids_df: DataFrame, column: str) -> str:
    """Build a SQL range predicate that matches all given ids and excludes large gaps between them."""
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    buckets = ids_df.groupBy(
        expr(f"{column} DIV {(max_id - min_id) // MAX_ID_RANGES + 1}")
    )
    ranges = buckets.agg(F.min(column), F.max(column)).collect()
    return " OR ".join(
        f"({column} >= {low} AND {column} <= {high})" for _, low, high in ranges
    )


def semi_join_on_ids(
    df: DataFrame, other_df: DataFrame, column: str, max_listed: int = MAX_LISTED_IDS
) -> DataFrame:
    """Return the rows whose id in ``column`` also occurs in ``other_df``.

    Up to ``max_listed`` ids are applied as an IN filter, which lets the scan skip files. Larger sets use a range
    filter followed by a semi join.
    """
    ids_df = other_df.select(column).dropna().distinct()
    ids = [row[column] for row in ids_df.take(max_listed + 1)]
    if len(ids) > max_listed:
        pruned_df = df.filter(_id_range_predicate(ids_df, column))
        return pruned_df.join(
            broadcast_if_small(ids_df), column, "left_semi"
        ).selectExpr(*map(quoted, df.columns))
    return df.filter(is_in(column, ids))


def pack_for_shuffle(
    df: DataFrame, pack_columns: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Bit-pack columns to reduce shuffle size. Return the packed DataFrame and a lossless unpack function.

    The low bytes of the integer columns in ``pack_columns`` are packed eight to a column. The remaining high bits
    are mostly 0 and compress well.
    """
    dtypes = dict(df.dtypes)
    high_bit_exprs = {}
    unpack_exprs = {}
    words = {}
    int_columns = [
        name
        for name in dict.fromkeys(pack_columns)
        if dtypes.get(name) in ("int", "bigint")
    ]
    for i, name in enumerate(int_columns):
        word, shift = f"_bytes_from_{int_columns[i - i % 8]}", 8 * (i % 8)
        words.setdefault(word, []).append(
            f"shiftleft(coalesce({name}, 0) & 255L, {shift})"
        )
        high_bit_exprs[name] = f"shiftright({name}, 8) AS {name}"
        unpack_exprs[name] = (
            f"shiftleft({name}, 8) | {dtypes[name]}(shiftright({word}, {shift}) & 255) AS {name}"
        )

    def unpack(packed_df: DataFrame) -> DataFrame:
        return packed_df.selectExpr(
            *(
                unpack_exprs.get(name, quoted(name))
                for name in packed_df.columns
                if name not in words
            )
        )

    word_exprs = (
        f"{' | '.join(low_bytes)} AS {word}" for word, low_bytes in words.items()
    )
    return (
        df.selectExpr(
            *(high_bit_exprs.get(name, quoted(name)) for name in df.columns),
            *word_exprs,
        ),
        unpack,
    )


def repartition_by_partition_id(
    df: DataFrame,
    partition_expr: str,
    num_partitions: int,
    pack_columns: Sequence[str] = (),
) -> DataFrame:
    """Send each row to the partition given by the SQL expression ``partition_expr``.

    Subsequent joins that include ``PARTITION_ID_COLUMN`` need no shuffle. ``pack_columns`` are packed with
    ``pack_for_shuffle`` during the repartition.
    """
    packed_df, unpack = pack_for_shuffle(
        df.selectExpr("*", f"{partition_expr} AS {PARTITION_ID_COLUMN}"), pack_columns
    )
    return unpack(packed_df.repartitionById(num_partitions, PARTITION_ID_COLUMN))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *exprs: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per key and append ``exprs``, which are SQL expressions over both tables.

    The ``hot_keys`` of ``df`` are salted. Adaptive query execution can split other skewed partitions, but only if both
    sides come directly from a shuffle, and a lookup table just aggregated by these keys would reuse its existing
    partitioning. Adding the key hash to the join condition forces a separate shuffle.

    Inputs co-partitioned by ``repartition_by_partition_id`` are joined without a shuffle.
    """
    columns = [*map(quoted, df.columns), *exprs]
    if PARTITION_ID_COLUMN in lookup_df.columns:
        return df.join(lookup_df, [PARTITION_ID_COLUMN, *keys], "left").selectExpr(
            *columns
        )
    if hot_keys:
        df, lookup_df, keys = (
            with_salt(df, keys, hot_keys),
            replicate_for_salts(lookup_df, keys, hot_keys),
            [*keys, "_salt"],
        )
    lookup_keys = [f"_table_{key}" for key in keys]
    key_pairs = [(key_hash(keys), key_hash(lookup_keys)), *zip(keys, lookup_keys)]
    condition = expr(" AND ".join(f"{left} = {right}" for left, right in key_pairs))
    return df.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys))), condition, "left"
    ).selectExpr(*columns)
