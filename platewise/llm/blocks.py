"""Corpus-wide aggregation by shingle or chunk without shuffling one row per key.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates to one value per key and sends the
packed results to shards partitioned by key range. Each shard merges the values and returns totals only for keys it
received more than once. As a result, even a hot key costs at most one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from platewise.llm.arrays import to_binary_array, get_bytes_and_offsets, run_start_mask
from platewise.operators.splitting import with_sampling_key

# A task needs about 20x the block size in memory. Larger blocks produce fewer, larger shuffle rows.
BLOCK_BYTES = 4 << 20

_BLOCK_AGGREGATES_SCHEMA = (
    "shard long, block long, first_place long, keys binary, values binary"
)
_CORPUS_TOTALS_SCHEMA = "block long, places binary, totals binary, foremost binary"


class BlockAggregate(Protocol):
    """A block's partial aggregate: distinct 64-bit ``keys`` in ascending order, each with a 64-bit integer value."""

    keys: np.ndarray
    values: np.ndarray


SomeTally = TypeVar("SomeTally", bound=BlockAggregate)


class CorpusTotals(NamedTuple):
    """The corpus-wide aggregate value and two cross-block flags for each key in a block."""

    values: np.ndarray
    # True if the shard received the key more than once.
    elsewhere: np.ndarray
    # True if no earlier block's partial value equals the total. Used to break ties for min and max aggregations.
    foremost: np.ndarray


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``block`` column, and the block count. Duplicate IDs are spread across blocks."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 1
    )
    num_blocks = ceil(total_bytes / block_bytes)
    keyed_df = with_sampling_key(
        docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) AS key"), ["key"]
    )
    return (
        keyed_df.select("doc_id", "text", pmod("_lot", lit(num_blocks)).alias("block")),
        num_blocks,
    )


def _find_runs(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements and the offsets of the run boundaries."""
    run_starts = np.flatnonzero(run_start_mask(group_ids))
    return group_ids[run_starts], np.append(run_starts, len(group_ids))


def _unpack_numbers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return get_bytes_and_offsets(packed)[0].view(dtype)


def with_corpus_totals(
    docs: DataFrame,
    aggregate_block: Callable[[pa.Table], SomeTally],
    combine: np.ufunc,
    finalize: Callable[[SomeTally, CorpusTotals], pa.Table],
    schema: str,
    key_type: type = np.uint64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Aggregate each block, ``combine`` values by key across blocks, and build the output rows with ``finalize``.

    ``aggregate_block`` runs twice per block, so its result must not depend on row order. A narrower ``key_type``
    shuffles only the low bits of each key, so keys that collide on those bits within a shard are also combined.
    """
    blocks_df, num_shards = assign_blocks(docs, block_bytes)

    def emit_partials(block: pa.Table) -> pa.Table:
        """Emit one row per shard with its range of the block's keys. A key's high bits determine its shard."""
        partial = aggregate_block(block)
        shard_ids, offsets = _find_runs(
            (partial.keys >> np.uint64(33)).view(np.int64) * num_shards >> 31
        )
        return pa.table(
            {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "first_place": offsets[:-1],
                "keys": to_binary_array(partial.keys.astype(key_type), offsets),
                "values": to_binary_array(partial.values, offsets),
            }
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        """Emit one row of totals per block with duplicate keys, identifying keys by index in its partial aggregate."""
        key_bytes, offsets = get_bytes_and_offsets(partials["keys"])
        keys = key_bytes.view(key_type)
        offsets = offsets // np.dtype(key_type).itemsize
        key_order = np.argsort(keys)
        is_run_start = run_start_mask(keys[key_order])
        is_duplicate = ~(is_run_start & np.append(is_run_start[1:], True))
        input_order = np.argsort(key_order[is_duplicate])
        entry_indices = key_order[is_duplicate][input_order]
        group_ids = (np.cumsum(is_run_start[is_duplicate]) - 1)[input_order]
        values = _unpack_numbers(partials["values"], np.int64)
        totals = combine.reduceat(
            values[key_order[is_duplicate]], np.flatnonzero(is_run_start[is_duplicate])
        )[group_ids]

        row_indices = np.searchsorted(offsets, entry_indices, "right") - 1
        block_ids = partials["block"].to_numpy()[row_indices]
        min_block_ids = np.full(len(entry_indices), num_shards)
        np.minimum.at(
            min_block_ids,
            group_ids,
            np.where(values[entry_indices] == totals, block_ids, num_shards),
        )
        key_indices = (
            entry_indices
            - offsets[row_indices]
            + partials["first_place"].to_numpy()[row_indices]
        )
        output_rows, output_offsets = _find_runs(row_indices)
        return pa.table(
            {
                "block": partials["block"].take(output_rows),
                "places": to_binary_array(key_indices.astype(np.int32), output_offsets),
                "totals": to_binary_array(totals, output_offsets),
                "foremost": to_binary_array(
                    block_ids <= min_block_ids[group_ids], output_offsets
                ),
            }
        )

    def apply_totals(block: pa.Table, merged: pa.Table) -> pa.Table:
        partial = aggregate_block(block)
        key_indices = _unpack_numbers(merged["places"], np.int32)
        totals = CorpusTotals(
            partial.values.copy(),
            np.zeros(len(partial.keys), bool),
            np.ones(len(partial.keys), bool),
        )
        totals.values[key_indices] = _unpack_numbers(merged["totals"], np.int64)
        totals.elsewhere[key_indices] = True
        totals.foremost[key_indices] = _unpack_numbers(merged["foremost"], bool)
        return finalize(partial, totals)

    by_block = blocks_df.groupBy("block")
    partials_df = by_block.applyInArrow(emit_partials, _BLOCK_AGGREGATES_SCHEMA)
    totals_df = partials_df.groupBy("shard").applyInArrow(
        merge_partials, _CORPUS_TOTALS_SCHEMA
    )
    return by_block.cogroup(totals_df.groupBy("block")).applyInArrow(
        apply_totals, schema
    )
