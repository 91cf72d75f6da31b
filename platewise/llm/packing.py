"""Pack token IDs into fixed-length rows using best-fit decreasing bin packing.

A document is split only if it is longer than a row. The resulting segments and all other documents are packed longest
first, each into the row with the least remaining capacity that fits it. Documents are sharded by ID, and each shard is
tokenized and packed by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    expand_row_indices,
    sizes_to_offsets,
)
from platewise.llm.blocks import BLOCK_BYTES, assign_blocks
from platewise.llm.tokenizer import Codec, Vocabulary
from platewise.llm.words import valid_utf8_text

_PACKED_ROWS_SCHEMA = (
    "shard long, row int, row_length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<int>, doc_offsets array<long>"
)

# Keep row groups small: packed rows are wide, and both writers and readers buffer an entire row group.
_ROW_GROUP_BYTES = 16 << 20


class CapacitySegmentTree:
    """A max segment tree that indexes partially filled rows by remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.greatest = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _set(self, remaining: int, value: int) -> None:
        node = self.leaves + remaining
        while node and self.greatest[node] != value:
            self.greatest[node] = value
            value = max(value, self.greatest[node ^ 1])
            node = node // 2

    def add(self, row: int, remaining: int) -> None:
        self.rows.setdefault(remaining, []).append(row)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``size`` and return it with its remaining capacity, or None if no row fits."""
        if self.greatest[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.greatest[2 * node] < size)
        remaining = node - self.leaves
        if len(self.rows[remaining]) == 1:
            self._set(remaining, 0)
        return self.rows[remaining].pop(), remaining


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each segment's row index. Rows are numbered in creation order, and equal sizes keep their input order."""
    tree = CapacitySegmentTree(capacity)
    rows = np.zeros(len(sizes), np.int64)
    n_rows = 0
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        row, remaining = tree.take_tightest(size) or (n_rows, capacity)
        rows[segment], n_rows = row, max(n_rows, row + 1)
        if remaining > size:
            tree.add(row, remaining - size)
    return rows


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _pack_shard(shard: pa.Table, codec: Codec, row_length: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    tokens = [codec.encode(text.as_py()) for text in shard["text"]]
    lengths = np.array([len(token_ids) for token_ids in tokens])
    doc_indices, segment_indices = expand_row_indices(-(-lengths // row_length))
    starts = segment_indices * row_length
    sizes = np.minimum(lengths[doc_indices] - starts, row_length)

    rows = best_fit_decreasing(sizes, row_length)
    order = np.lexsort((-sizes, rows))
    rows = rows[order]
    doc_indices = doc_indices[order]
    starts = starts[order]
    sizes = sizes[order]
    n_rows = rows[-1] + 1
    bounds = np.searchsorted(rows, np.arange(n_rows + 1))
    token_offsets = sizes_to_offsets(sizes)
    ends = token_offsets[1:] - token_offsets[bounds[rows]]

    position_range = np.arange(
        row_length, dtype="<u2" if row_length <= 1 << 16 else "<u4"
    )
    input_ids = np.full((n_rows, row_length), codec.end_id, codec.dtype())
    position_ids = np.zeros(input_ids.shape, position_range.dtype)
    for row, doc_index, start, size, end in np.stack(
        [rows, doc_indices, starts, sizes, ends], axis=1
    ).tolist():
        input_ids[row, end - size : end] = tokens[doc_index][start : start + size]
        position_ids[row, end - size : end] = position_range[:size]

    row_offsets = np.arange(n_rows + 1) * row_length
    return pa.table(
        {
            "shard": pa.repeat(shard["block"][0], n_rows),
            "row": np.arange(n_rows, dtype=np.int32),
            "row_length": np.full(n_rows, row_length, np.int32),
            "n_tokens": np.diff(token_offsets[bounds]).astype(np.int32),
            "input_ids": to_binary_array(input_ids.ravel(), row_offsets),
            "position_ids": to_binary_array(position_ids.ravel(), row_offsets),
            "cu_seqlens": _to_list_array(
                bounds + np.arange(n_rows + 1),
                np.insert(ends, bounds[:-1], 0).astype(np.int32),
            ),
            "doc_ids": _to_list_array(
                bounds, shard["doc_id"].take(doc_indices).combine_chunks()
            ),
            "doc_numbers": _to_list_array(bounds, doc_indices.astype(np.int32)),
            "doc_offsets": _to_list_array(bounds, starts),
        }
    )


def pack_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_length: int = 2048,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length training sequences.

    Returns one row per sequence, keyed by ``shard`` and ``row``. Each shard holds about ``shard_bytes`` of text.

    ``input_ids`` and ``position_ids`` hold ``row_length`` little-endian integers, 16-bit if the values fit and 32-bit
    otherwise. Entries after the first ``n_tokens`` are padded with the end-of-text ID and position 0. Every document
    also ends with that ID. Positions reset at each segment, and ``cu_seqlens`` holds 0 followed by each segment's end
    offset. For each segment, ``doc_ids``, ``doc_numbers`` and ``doc_offsets`` give the document's ID, its index within
    the shard, and the segment's token offset in the document, so splitting is lossless.

    Null texts are dropped, and an empty text produces only the end-of-text ID. Texts are never truncated. Duplicate
    rows are all packed, and IDs may be null. Ties are broken by ID and text, so the result does not depend on input
    partitioning. Empty input returns no rows.
    """
    if row_length < 1:
        raise ValueError("row_length must be at least 1")
    texts = docs.select(docs["doc_id"].cast("long"), valid_utf8_text()).filter(
        "text IS NOT NULL"
    )
    codec_cache = []

    def pack(shard: pa.Table) -> pa.Table:
        # Each task gets its own copy of the cache, so the tokenizer is loaded once per task rather than per shard.
        if not codec_cache:
            codec_cache.append(vocabulary.load())
        return _pack_shard(shard, codec_cache[0], row_length)

    return (
        assign_blocks(texts, shard_bytes)[0]
        .groupBy("block")
        .applyInArrow(pack, _PACKED_ROWS_SCHEMA)
    )


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and read them back. A shard never spans multiple files."""
    options = {
        "compression": "zstd",
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": "false",
    }
    packed.write.options(**options).parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


class PackedBatch(NamedTuple):
    """A batch in the format attention kernels expect. ``cu_seqlens`` indexes the concatenated, unpadded rows."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    is_token: np.ndarray
    cu_seqlens: np.ndarray


def to_packed_batch(packed: pa.Table | pa.RecordBatch) -> PackedBatch:
    """Convert one or more packed rows, as read by a data loader with ``pyarrow.parquet``, to NumPy matrices."""
    row_length = packed["row_length"][0].as_py()

    def to_matrix(column: str) -> np.ndarray:
        data = get_bytes_and_offsets(packed[column])[0]
        return data.view(f"<u{len(data) // (len(packed) * row_length)}").reshape(
            len(packed), row_length
        )

    segment_lengths = np.concatenate(
        [np.diff(cu_seqlens) for cu_seqlens in packed["cu_seqlens"].to_pylist()]
    )
    is_token = np.arange(row_length) < packed["n_tokens"].to_numpy()[:, None]
    return PackedBatch(
        to_matrix("input_ids"),
        to_matrix("position_ids"),
        is_token,
        sizes_to_offsets(segment_lengths).astype(np.int32),
    )


def unpack_texts(packed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reassemble and decode documents from packed rows, returning ``doc_id`` and ``text``."""

    def iter_segments(shard: pa.Table) -> Iterator[tuple]:
        metadata = (
            shard[name].to_pylist()
            for name in ("doc_numbers", "doc_offsets", "doc_ids", "cu_seqlens")
        )
        for input_ids, doc_indices, offsets, doc_ids, cu_seqlens in zip(
            to_packed_batch(shard).input_ids, *metadata
        ):
            yield from zip(
                doc_indices, offsets, doc_ids, np.split(input_ids, cu_seqlens[1:])
            )

    def unpack(shard: pa.Table) -> pa.Table:
        codec, segments_by_doc = vocabulary.load(), {}
        for doc_index, _, doc_id, token_ids in sorted(
            iter_segments(shard), key=lambda segment: segment[:2]
        ):
            segments_by_doc.setdefault((doc_index, doc_id), []).append(token_ids)
        texts = [
            codec.decode(np.concatenate(segments)[:-1].tolist())
            for segments in segments_by_doc.values()
        ]
        return pa.table(
            {
                "doc_id": pa.array(
                    [doc_id for _, doc_id in segments_by_doc], pa.int64()
                ),
                "text": texts,
            }
        )

    return packed.groupBy("shard").applyInArrow(unpack, "doc_id long, text string")
