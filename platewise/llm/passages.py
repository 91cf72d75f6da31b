"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk starts wherever the hash is the minimum of some
window of ``max_chunk`` bytes. Chunk boundaries therefore depend only on nearby bytes: an insertion shifts just the few
boundaries around it, and a passage is chunked the same way wherever it appears.

Chunks are deduplicated by digest. A single small chunk can recur by chance in a large corpus, so its digest is chained
with those of the following chunks until they cover ``min_bytes``. The first occurrence of each chained digest is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    hash_spans,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    to_struct_list_array,
)
from platewise.llm.blocks import BLOCK_BYTES, CorpusTotals, with_corpus_totals
from platewise.llm.words import NOT_SPACE, valid_utf8_text

# Each step shifts the hash left by one bit, so a 16-bit hash depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

_NO_CUT = np.iinfo(np.uint16).max
_SPANS_DDL = "array<struct<start: long, stop: long>>"
_RESULT_SCHEMA = f"doc_id long, text string, n_chunks long, shared_bytes long, removed_bytes long, removed_spans {_SPANS_DDL}"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Chunks are at most ``max_chunk`` bytes, and about half that on average.

    Duplicates shorter than ``min_bytes`` are never removed, and those of at least ``certain_bytes()`` are always found.
    """

    max_chunk: int = 40
    min_bytes: int = 160
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.max_chunk < GEAR_WINDOW + 4 or self.min_bytes < 1:
            raise ValueError(
                f"max_chunk must be at least {GEAR_WINDOW + 4}, and min_bytes at least 1"
            )

    def certain_bytes(self) -> int:
        return self.min_bytes + 2 * self.max_chunk + GEAR_WINDOW


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _sliding_extreme(
    reduce_fn: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reduce_fn(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, max_chunk: int
) -> np.ndarray:
    """Return the byte offsets of all chunks. Boundaries prefer word starts and never split a UTF-8 character."""
    ranks = np.zeros(len(data) + 1, np.uint16)
    inside_word = np.frombuffer(data.tobytes().translate(NOT_SPACE), np.uint8)
    ranks[1:] = (
        1 + (compute_gear_hashes(data) >> 2) + (inside_word.astype(np.uint16) << 14)
    )
    ranks[:-1][data & 0xC0 == 0x80] = _NO_CUT
    # Avoid boundaries just after the start of a text, where the hash window still covers the previous text.
    ranks[np.minimum(text_offsets[:, None] + np.arange(GEAR_WINDOW), len(data))] = (
        _NO_CUT
    )
    ranks[text_offsets] = 0
    window_minima = _sliding_extreme(
        np.minimum, np.pad(ranks, max_chunk - 1), max_chunk
    )
    return np.flatnonzero(
        _sliding_extreme(np.maximum, window_minima, max_chunk) == ranks
    )


def _hash_digest_ranges(
    digests: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of digests using prefix sums."""
    powers = np.cumprod(np.full(len(digests), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(digests), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests * powers)])
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


class _ChunkChains(NamedTuple):
    """A block's distinct chained digests, with the minimum document ID and the occurrences of each."""

    keys: np.ndarray
    values: np.ndarray
    block: pa.Table
    chunks: np.ndarray
    # One entry per occurrence, sorted by key and then corpus order: its key index, row and chunk range.
    places: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


def _chain_chunks(chunking: ChunkingConfig, block: pa.Table) -> _ChunkChains:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, text_offsets = get_bytes_and_offsets(block["text"])
    chunk_offsets = find_chunk_offsets(data, text_offsets, chunking.max_chunk)
    rows = np.searchsorted(text_offsets, chunk_offsets[:-1], "right") - 1
    starts = np.flatnonzero(
        chunk_offsets[:-1] + chunking.min_bytes <= text_offsets[rows + 1]
    )
    stops = np.searchsorted(chunk_offsets, chunk_offsets[starts] + chunking.min_bytes)
    keys = _hash_digest_ranges(
        hash_spans(data, chunk_offsets[:-1], chunk_offsets[1:]), starts, stops
    )

    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = starts[order]
    stops = stops[order]
    is_first = run_start_mask(keys)
    rows = rows[starts]
    min_doc_ids = block["doc_id"].to_numpy()[rows[is_first]]
    return _ChunkChains(
        keys[is_first],
        min_doc_ids,
        block,
        chunk_offsets,
        np.cumsum(is_first) - 1,
        rows,
        starts,
        stops,
    )


def _remove_repeated_spans(chains: _ChunkChains, owners: CorpusTotals) -> pa.Table:
    block = chains.block
    chunk_offsets = chains.chunks
    is_first = run_start_mask(chains.places)
    data, text_offsets = get_bytes_and_offsets(block["text"])
    chunk_sizes = np.diff(chunk_offsets)
    bounds = np.searchsorted(chunk_offsets, text_offsets)

    def to_chunk_mask(occurrence_mask: np.ndarray) -> np.ndarray:
        start_counts, stop_counts = (
            np.bincount(endpoints[occurrence_mask], minlength=len(chunk_offsets))
            for endpoints in (chains.firsts, chains.stops)
        )
        return np.cumsum(start_counts - stop_counts)[:-1] > 0

    def count_bytes_per_text(chunk_mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(chunk_sizes * chunk_mask)[bounds])

    block_owns_key = (owners.values == chains.values) & owners.foremost
    is_duplicate = to_chunk_mask(~(is_first & block_owns_key[chains.places]))
    in_multiple_rows = owners.elsewhere.copy()
    in_multiple_rows[chains.places[~is_first & run_start_mask(chains.rows)]] = True

    rows = np.repeat(np.arange(len(block)), np.diff(bounds))
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(is_duplicate) | run_start_mask(rows)),
        len(is_duplicate),
    )
    duplicate_runs = np.flatnonzero(is_duplicate[run_bounds[:-1]])
    span_rows = rows[run_bounds[duplicate_runs]]
    starts, stops = (
        chunk_offsets[run_bounds[duplicate_runs + side]] - text_offsets[span_rows]
        for side in (0, 1)
    )

    deduplicated_texts = to_binary_array(
        data[np.repeat(~is_duplicate, chunk_sizes)],
        sizes_to_offsets(count_bytes_per_text(~is_duplicate)),
    ).cast(pa.string())
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": deduplicated_texts.take(
                pa.array(np.arange(len(block)), mask=block["text"].is_null().to_numpy())
            ),
            "n_chunks": np.diff(bounds),
            "shared_bytes": count_bytes_per_text(
                to_chunk_mask(in_multiple_rows[chains.places])
            ),
            "removed_bytes": count_bytes_per_text(is_duplicate),
            "removed_spans": to_struct_list_array(
                span_rows, len(block), start=starts, stop=stops
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate passages, returning each document's ``doc_id``, remaining ``text`` and deduplication statistics.

    The first occurrence of a passage, by ID and then by position, is kept. All others are removed, including later
    ones in the same text. ``removed_spans`` are byte ranges of the original UTF-8 text, ``removed_bytes`` is their
    total size, and ``shared_bytes`` is the size of the passages that also appear in other rows, whether kept or not.

    Null and empty texts are unchanged. Texts of any length are chunked in full. Among duplicate rows, or rows that
    share an ID, only one keeps a given passage. Rows with a null ID skip deduplication and are passed through. Empty
    input returns no rows.
    """
    docs = docs.select(docs["doc_id"].cast("long"), valid_utf8_text())
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    build_chains = partial(_chain_chunks, chunking)
    deduplicated = with_corpus_totals(
        docs_with_id,
        build_chains,
        np.minimum,
        _remove_repeated_spans,
        _RESULT_SCHEMA,
        block_bytes=chunking.block_bytes,
    )
    return deduplicated.union(
        docs.filter("doc_id IS NULL").selectExpr(
            "*", "0L", "0L", "0L", f"cast(array() AS {_SPANS_DDL})"
        )
    )
