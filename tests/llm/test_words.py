"""Tests for shared hashing utilities, corpus-wide aggregation over blocks and connected components."""

import random
import re
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.arrays import (
    get_bytes_and_offsets,
    hash_spans,
    mix64,
    slice_by_budget,
)
from platewise.llm.blocks import assign_blocks, with_corpus_totals
from platewise.llm.components import find_connected_components
from platewise.llm.words import NOT_SPACE, extract_normalised_words, split
from tests.llm.corpus import table

TEXTS = st.lists(
    st.none() | st.text("ab \n\x0b\x00\x1c\xa0é😀", max_size=40), max_size=8
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_consistent_and_collision_free(texts, width):
    hashes, offsets = split(pa.array(["skipped", *texts])[1:], NOT_SPACE).shingles(
        width
    )
    pairs = set()
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        pairs |= set(zip(shingles, hashes[start:stop].tolist(), strict=True))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


def test_span_hashes_are_sensitive_to_byte_value_order_and_length():
    spans = {bytes(length) for length in range(40)} | {
        b"aaaaaaaabbbbbbbb",
        b"bbbbbbbbaaaaaaaa",
    }
    spans |= {
        bytes(offset) + bytes([byte]) + bytes(30 - offset)
        for offset in range(31)
        for byte in range(256)
    }
    data, offsets = get_bytes_and_offsets(pa.array(list(spans)))
    assert len(set(hash_spans(data, offsets[:-1], offsets[1:]).tolist())) == len(spans)


def test_normalised_words_ignore_unicode_case_and_punctuation():
    raw, normalised = (
        extract_normalised_words(pa.array([text]))
        for text in ("«ÉTÉ»—Да,\xa0it's 2.0!", "été да it s 2 0")
    )
    assert raw.hashes().tolist() == normalised.hashes().tolist()


def test_slices_cover_all_rows_without_unnecessary_splits():
    assert list(slice_by_budget(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_budget(np.array([], int), 10)) == []


def test_block_totals_match_global_counts(spark):
    numbers = [0 if doc_id % 3 == 0 else doc_id % 140 for doc_id in range(200)]

    def aggregate_block(block):
        block_numbers = np.array([int(text) for text in block["text"].to_pylist()])
        keys, first_indices, counts = np.unique(
            mix64(block_numbers.astype(np.uint64)),
            return_index=True,
            return_counts=True,
        )
        return SimpleNamespace(
            keys=keys, values=counts, numbers=block_numbers[first_indices]
        )

    def finalise_block(block_counts, totals):
        is_consistent = totals.elsewhere == (totals.values > block_counts.values)
        return pa.table(
            {
                "number": block_counts.numbers,
                "total": totals.values,
                "consistent": is_consistent,
            }
        )

    docs_df = table(
        spark, list(enumerate(map(str, numbers))), "doc_id long, text string"
    )
    schema = "number long, total long, consistent boolean"
    totals_df = with_corpus_totals(
        docs_df, aggregate_block, np.add, finalise_block, schema, block_bytes=99
    )
    assert set(map(tuple, totals_df.collect())) == {
        (*item, True) for item in Counter(numbers).items()
    }


@pytest.mark.parametrize("crowded_id", ["7", "NULL"])
def test_skewed_key_is_distributed_evenly_across_blocks(spark, crowded_id):
    docs_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {crowded_id}, id) AS doc_id", "'the same old' AS text"
    )
    blocks_df, n_blocks = assign_blocks(docs_df, 20_000)
    sizes = dict(blocks_df.groupBy("block").count().collect())
    assert (
        len(sizes) == n_blocks == 30
        and sum(sizes.values()) == 30_000
        and max(sizes.values()) < 1200
    )


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-50, 250), 300)
    star = [(5000, leaf) for leaf in range(1000, 1400)]
    cycle = [(7001, 7002), (7002, 7000), (7000, 7001), (7002, 7000)]
    roots_df = find_connected_components(
        table(spark, [*pairwise(chain), *star, *cycle, (9000, 9000)], "a long, b long")
    )
    components = (chain, [5000, *range(1000, 1400)], [7000, 7001, 7002])
    assert sorted(roots_df.collect()) == sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node > min(nodes)
    )
