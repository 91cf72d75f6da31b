"""Tests for content-defined chunking and passage deduplication."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.arrays import get_bytes_and_offsets
from platewise.llm.passages import (
    GEAR_TABLE,
    ChunkingConfig,
    find_chunk_offsets,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import collect_by_doc_id, documents, prose

DEFAULT_CHUNKING = ChunkingConfig()


def split_into_chunks(*texts):
    data, offsets = get_bytes_and_offsets(pa.array(texts, pa.string()))
    return [
        data[start:stop].tobytes()
        for start, stop in pairwise(
            find_chunk_offsets(data, offsets, DEFAULT_CHUNKING.max_chunk)
        )
    ]


def brute_force_deduplicate(rows, min_bytes):
    """Scan documents in ID order and drop every previously seen run of chunks of at least `min_bytes` bytes."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        chunks, removed_indices = split_into_chunks(text), set()
        for start in range(len(chunks)):
            cumulative_sizes = np.cumsum(
                [len(chunk) for chunk in chunks[start : start + min_bytes]]
            )
            if cumulative_sizes[-1] >= min_bytes:
                run = tuple(
                    chunks[
                        start : start + np.searchsorted(cumulative_sizes, min_bytes) + 1
                    ]
                )
                removed_indices.update(
                    range(start, start + len(run)) if run in seen else ()
                )
                seen.add(run)
        deduplicated[doc_id] = b"".join(
            chunk for i, chunk in enumerate(chunks) if i not in removed_indices
        ).decode()
    return deduplicated


def test_hashes_match_gear_recurrence():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_are_bounded_valid_utf8_and_independent_of_batching():
    rng = random.Random(1)
    texts = [
        prose(rng, 300, "cc"),
        "",
        "😀" * 99,
        "a" * 300,
        prose(rng, 300).replace(" ", ""),
        "é",
    ]
    texts.append(prose(rng, 99, "bb"))
    chunks = split_into_chunks(*texts)
    assert "".join(chunk.decode() for chunk in chunks) == "".join(texts)
    assert (
        max(map(len, chunks)) <= DEFAULT_CHUNKING.max_chunk
        and len({len(chunk) for chunk in chunks}) > 20
    )
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]


def test_insertion_changes_only_nearby_chunks():
    text = prose(random.Random(2), 2000)
    for offset in (0, 777, 5001):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(f"{text[:offset]}xyz{text[offset:]}"))
            )
            <= 6
        )


@pytest.mark.parametrize(
    "chunking",
    [
        DEFAULT_CHUNKING,
        ChunkingConfig(block_bytes=9000),
        ChunkingConfig(min_bytes=1, block_bytes=30_000),
    ],
)
def test_deduplication_matches_brute_force(spark, chunking):
    rng = random.Random(3)
    shared_passages = [
        prose(rng, rng.randrange(10, 120), rng.choice(["aa", "cc"])) for _ in range(8)
    ]
    doc_passages = (
        rng.sample(
            [*rng.choices(shared_passages, k=2), prose(rng, 80), prose(rng, 9)], 3
        )
        for _ in range(90)
    )
    rows = list(zip(rng.sample(range(-99, 999), 90), map(" ".join, doc_passages)))
    results = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), chunking)
    )
    expected = brute_force_deduplicate(rows, chunking.min_bytes)
    for doc_id, text in rows:
        remaining_bytes = bytearray(text.encode())
        for start, stop in reversed(results[doc_id].removed_spans):
            del remaining_bytes[start:stop]
        assert remaining_bytes.decode() == results[doc_id].text == expected[doc_id]
        assert results[doc_id].removed_bytes == len(text.encode()) - len(
            remaining_bytes
        )
        assert results[doc_id].n_chunks == len(split_into_chunks(text))


def test_detects_long_duplicates_at_any_offset_and_ignores_short_ones(spark):
    rng = random.Random(4)
    sizes = [DEFAULT_CHUNKING.certain_bytes()] * 60 + [
        DEFAULT_CHUNKING.min_bytes - 1
    ] * 60
    passages = [prose(rng, 200)[:size] for size in sizes]
    rows = [
        (
            2 * index + copy,
            f"{prose(rng, 200_000 if index == copy == 1 else 40)}{copy}{passage}{copy}{prose(rng, 9)}",
        )
        for index, passage in enumerate(passages)
        for copy in (0, 1)
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, rows), ChunkingConfig(block_bytes=200_000)
        )
    )
    assert {doc_id for doc_id, row in results.items() if row.removed_bytes} == set(
        range(1, 120, 2)
    )
    assert {doc_id for doc_id, row in results.items() if row.shared_bytes} == set(
        range(120)
    )


def test_handles_edge_case_rows(spark):
    text = prose(random.Random(5), 100)
    unchanged_rows = [(1, None), (2, ""), (3, text), (None, text)]
    duplicate_ids = [*[3] * 40, *range(10, 60)]
    rows = [*unchanged_rows, *((doc_id, text) for doc_id in duplicate_ids)]
    result_df = remove_repeated_passages(
        documents(spark, rows), ChunkingConfig(block_bytes=5000)
    )
    expected = [*unchanged_rows, *((doc_id, "") for doc_id in duplicate_ids)]
    assert sorted(
        map(tuple, result_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)
    assert remove_repeated_passages(documents(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, 0, [])
    ]
    assert not remove_repeated_passages(documents(spark, [])).collect()
