"""Detect benchmark contamination in documents using sliding-window SimHash.

A 64-bit SimHash is computed for each benchmark item and for every document window with the same word count.
Fingerprints are split into four 16-bit blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
``radius // 4`` bits in at least one block, so indexing all such variants of each item block finds every window within
the radius. Each candidate is then verified by computing the exact fraction of the item's shingle weight it contains.

SimHash only approximates similarity, so a truncated or edited copy can fall outside the radius. To improve recall, each
item's start, middle and end are also indexed as anchors. An anchor match makes the surrounding item-sized window a
candidate.

The benchmark index is shipped to the tasks, so matching never shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, size, xxhash64

from platewise.cluster import checkpoint_reliably, spread
from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_row_indices,
    mix64,
    sizes_to_offsets,
    slice_by_budget,
    find_in_sorted,
    run_start_mask,
    to_struct_list_array,
)
from platewise.llm.words import (
    WordSpans,
    hash_shingles,
    apply_text_udf,
    extract_normalised_words,
    valid_utf8_text,
)

FINGERPRINT_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_SHORT_WORD_BYTES = 3

# Shorter word sequences recur by chance and would produce too many candidates.
_MIN_ANCHOR_WORDS = 7

# Sized so that a tile's bit counts stay in the CPU cache while they are reused across item lengths.
_WINDOWS_PER_TILE = 4096
_FINGERPRINTS_PER_PASS = 1 << 20
_ENTRIES_PER_STEP = 1 << 19

_MATCHES_DDL = "array<struct<item_id: long, similarity: double, hamming: int, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching benchmark items against document windows.

    A window is a candidate if its fingerprint is within ``radius`` bits of an item's, or if it contains one of the
    item's anchors. A candidate matches if its similarity is at least ``threshold``. Shingles are ``width`` words long.
    A benchmark larger than ``part_bytes`` is searched in parts of roughly that size.
    """

    width: int = 5
    threshold: float = 0.75
    radius: int = 11
    part_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.radius < 0:
            raise ValueError(
                "width must be positive, threshold above 0 and at most 1, and radius at least 0"
            )


def compute_word_features(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Compute the SimHash feature for each word.

    Short words are so common that they would make all fingerprints similar, so they are hashed with the next word.
    """
    return np.where(
        words.ends - words.starts <= _SHORT_WORD_BYTES,
        mix64(hashes * GOLDEN_RATIO_64 + np.roll(hashes, -1)),
        hashes,
    )


def _count_voting_features(word_counts: np.ndarray) -> np.ndarray:
    """Return the number of features that contribute to the fingerprint for each window size.

    The last word's feature is excluded because it may extend past the window. If an even number remains, one more is
    dropped to avoid ties in the majority vote.
    """
    return np.where(word_counts > 1, (word_counts - 2) | 1, 0)


def _cumulative_bit_counts(hashes: np.ndarray, counter_dtype: np.dtype) -> np.ndarray:
    """Compute per-bit prefix sums, where row ``i`` counts how often each bit is set in the first ``i`` hashes.

    Several counters are packed into each 64-bit integer. They can overflow into each other, but the difference between
    two rows is exact as long as the distance between the rows fits in ``counter_dtype``.
    """
    bits = np.unpackbits(np.insert(hashes, 0, 0).view(np.uint8)).astype(
        counter_dtype, copy=False
    )
    return np.cumsum(bits.view(np.uint64).reshape(len(hashes) + 1, -1), axis=0)


def _pack_majority_bits(
    bit_counts: np.ndarray, counter_dtype: np.dtype, sizes: int | np.ndarray
) -> np.ndarray:
    return np.packbits(bit_counts.view(counter_dtype) > sizes // 2).view(np.uint64)


def compute_text_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature range. A bit is set if it is set in more than half of the features."""
    rows, positions = expand_row_indices(sizes)
    counter_dtype = np.min_scalar_type(sizes.max(initial=0))
    prefix_sums = _cumulative_bit_counts(
        hashes[starts[rows] + positions], counter_dtype
    )[sizes_to_offsets(sizes)]
    return _pack_majority_bits(
        np.diff(prefix_sums, axis=0), counter_dtype, sizes[:, None]
    )


def iter_window_fingerprints(
    hashes: np.ndarray, lengths: list[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window, one array per length. ``lengths`` must be in ascending order."""
    lengths_per_pass = ceil(_FINGERPRINTS_PER_PASS / max(len(hashes), 1))
    for batch_start in range(0, len(lengths), lengths_per_pass):
        batch_lengths = lengths[batch_start : batch_start + lengths_per_pass]
        counter_dtype = np.min_scalar_type(batch_lengths[-1])
        tiles_by_length = [[hashes[:0]] for _ in batch_lengths]
        for tile_start in range(0, len(hashes), _WINDOWS_PER_TILE):
            prefix_sums = _cumulative_bit_counts(
                hashes[tile_start : tile_start + _WINDOWS_PER_TILE + batch_lengths[-1]],
                counter_dtype,
            )
            for length, tiles in zip(batch_lengths, tiles_by_length):
                end_sums = prefix_sums[length : length + _WINDOWS_PER_TILE]
                tiles.append(
                    _pack_majority_bits(
                        end_sums - prefix_sums[: len(end_sums)], counter_dtype, length
                    )
                )
        yield from map(np.concatenate, tiles_by_length)


class HammingIndex:
    """Index for Hamming radius search, with one lookup table per fingerprint block.

    The radius is either a single value or one value per indexed fingerprint.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int | np.ndarray):
        self.fingerprints = fingerprints
        self.radii = np.full(len(fingerprints), radius, np.int16)
        self.tables = []
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        flip_masks = np.argsort(popcounts, kind="stable").astype(np.uint16)
        fingerprint_indices, mask_indices = expand_row_indices(
            np.searchsorted(
                popcounts[flip_masks], self.radii // FINGERPRINT_BLOCKS, "right"
            )
        )
        for block in fingerprints.view(np.uint16).reshape(-1, FINGERPRINT_BLOCKS).T:
            variants = block[fingerprint_indices] ^ flip_masks[mask_indices]
            values, counts = np.unique(variants, return_counts=True)
            entries = fingerprint_indices[np.argsort(variants, kind="stable")].astype(
                np.int32
            )
            self.tables.append(
                (values, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, matching fingerprint indices and Hamming distances.

        A pair is yielded once for each block that matches it.
        """
        for block, (values, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, FINGERPRINT_BLOCKS).T, self.tables
        ):
            is_indexed = np.zeros(_BLOCK_VALUES, bool)
            bucket_by_value = np.empty(_BLOCK_VALUES, np.int32)
            is_indexed[values], bucket_by_value[values] = True, np.arange(len(values))
            # Block values are always in range; mode="wrap" is only used to skip the bounds check.
            hits = np.flatnonzero(is_indexed.take(block, mode="wrap"))
            buckets = bucket_by_value.take(block[hits])
            starts = offsets.take(buckets)
            sizes = offsets[1:].take(buckets) - starts
            for chunk in slice_by_budget(sizes, _ENTRIES_PER_STEP):
                rows, positions = expand_row_indices(sizes[chunk])
                query_indices = hits[chunk].take(rows)
                fingerprint_indices = entries.take(starts[chunk].take(rows) + positions)
                distances = np.bitwise_count(
                    queries.take(query_indices)
                    ^ self.fingerprints.take(fingerprint_indices)
                )
                within_radius = np.flatnonzero(
                    distances <= self.radii.take(fingerprint_indices)
                )
                if len(within_radius):
                    yield query_indices[within_radius], fingerprint_indices[
                        within_radius
                    ], distances[within_radius]


class _Windows(NamedTuple):
    """Candidate word ranges as parallel arrays, with the source text and candidate item of each."""

    texts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    distances: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _Windows:
        return _Windows(*(column[indexer] for column in self))


def _get_indexed_spans(
    sizes: np.ndarray, config: DecontaminationConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, word offset and word count of each span to index: full items and their three anchors.

    Anchors are short enough that a single word substitution, insertion or deletion leaves the first or last one
    intact, and that any excerpt with at least the threshold fraction of shingles contains the middle one. Each distinct
    length costs a pass over the texts, so anchor lengths are rounded down to the form ``2**k - 1``.
    """
    min_excerpt_sizes = (
        np.ceil(config.threshold * (sizes - config.width + 1)).astype(np.int64)
        + config.width
        - 1
    )
    max_anchor_sizes = np.minimum((sizes - 1) // 2, 2 * min_excerpt_sizes - sizes)
    anchored_items = np.flatnonzero(max_anchor_sizes >= _MIN_ANCHOR_WORDS)
    anchor_sizes = (
        2 ** np.log2(max_anchor_sizes[anchored_items] + 1).astype(np.int64) - 1
    )
    anchor_offsets = (
        np.outer([0, 1, 2], sizes[anchored_items] - anchor_sizes).ravel() // 2
    )
    item_indices = np.append(np.arange(len(sizes)), np.tile(anchored_items, 3))
    return (
        item_indices,
        np.append(np.zeros_like(sizes), anchor_offsets),
        np.append(sizes, np.tile(anchor_sizes, 3)),
    )


class BenchmarkIndex:
    """Index of benchmark item fingerprints, grouped by length, with shingle weights for verification.

    A shingle's weight is the inverse of the number of items containing it, which down-weights shared template text.
    """

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        self.rule = config
        self.item_ids = items["item_id"].combine_chunks()
        words = extract_normalised_words(items["text"])
        word_counts = words.counts()
        self.items, self.leads, self.spans = _get_indexed_spans(word_counts, config)
        features = compute_word_features(words, words.hashes())
        feature_counts = _count_voting_features(self.spans)
        fingerprints = compute_text_fingerprints(
            features, words.bounds[self.items] + self.leads, feature_counts
        )
        radii = np.where(
            self.spans == word_counts[self.items],
            config.radius,
            min(config.radius, FINGERPRINT_BLOCKS - 1),
        )
        self.sizes = word_counts
        self.lengths = np.unique(feature_counts[feature_counts > 0]).tolist()
        self.by_length = [
            np.flatnonzero(feature_counts == length) for length in self.lengths
        ]
        self.indexes = [
            HammingIndex(fingerprints[length_group], radii[length_group])
            for length_group in self.by_length
        ]

        shingles, offsets = words.shingles(config.width)
        item_indices = np.repeat(np.arange(len(word_counts)), np.diff(offsets))
        self.keys, unique_indices = np.unique(
            self._key(shingles, item_indices), return_index=True
        )
        _, inverse_indices, frequencies = np.unique(
            shingles[unique_indices], return_inverse=True, return_counts=True
        )
        self.weights = 1 / frequencies[inverse_indices]
        self.totals = np.bincount(
            item_indices[unique_indices], self.weights, len(word_counts)
        )

    @staticmethod
    def _key(shingles: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
        return shingles ^ mix64(item_indices.astype(np.uint64))

    def _around(
        self,
        span_indices: np.ndarray,
        positions: np.ndarray,
        distances: np.ndarray,
        words: WordSpans,
    ) -> _Windows:
        """Expand the spans matched at ``positions`` to item-sized windows, clipped to text boundaries."""
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        item_indices = self.items[span_indices]
        unclipped_starts = positions - self.leads[span_indices]
        text_ends = words.bounds[text_indices + 1]
        starts = np.maximum(unclipped_starts, words.bounds[text_indices])
        ends = np.minimum(unclipped_starts + self.sizes[item_indices], text_ends)
        return _Windows(
            text_indices, starts, ends - starts, item_indices, distances
        ).take(positions + self.spans[span_indices] <= text_ends)

    def _candidates(self, words: WordSpans, hashes: np.ndarray) -> Iterator[_Windows]:
        word_counts = words.counts()
        features = compute_word_features(words, hashes)
        short_texts = np.flatnonzero(
            (word_counts >= self.rule.width) & (word_counts < self.sizes.max(initial=0))
        )
        text_fingerprints = compute_text_fingerprints(
            features,
            words.bounds[short_texts],
            _count_voting_features(word_counts[short_texts]),
        )
        for length_group, index, window_fingerprints in zip(
            self.by_length,
            self.indexes,
            iter_window_fingerprints(features, self.lengths),
        ):
            for query_indices, entries, distances in index.search(
                np.append(window_fingerprints, text_fingerprints)
            ):
                span_indices = length_group[entries]
                is_window = query_indices < len(window_fingerprints)
                yield self._around(
                    span_indices[is_window],
                    query_indices[is_window],
                    distances[is_window],
                    words,
                )
                text_indices = short_texts[
                    query_indices[~is_window] - len(window_fingerprints)
                ]
                item_indices = self.items[span_indices[~is_window]]
                candidates = _Windows(
                    text_indices,
                    words.bounds[text_indices],
                    word_counts[text_indices],
                    item_indices,
                    distances[~is_window],
                )
                yield candidates.take(candidates.sizes < self.sizes[item_indices])

    def _similarities(self, hashes: np.ndarray, windows: _Windows) -> np.ndarray:
        """Compute weighted containment: the fraction of the item's distinct shingle weight found in each window."""
        width = self.rule.width
        padded_sizes = np.maximum(windows.sizes, width)
        rows, positions = expand_row_indices(padded_sizes)
        padded_hashes = np.where(
            positions < windows.sizes[rows],
            hashes.take(windows.firsts[rows] + positions, mode="clip"),
            0,
        )
        starts = np.flatnonzero(positions + width <= padded_sizes[rows])
        rows = rows[starts]
        hits, key_indices = find_in_sorted(
            self.keys,
            self._key(hash_shingles(padded_hashes, starts, width), windows.items[rows]),
        )
        encoded_pairs = np.sort(rows[hits] * len(self.keys) + key_indices)
        rows, key_indices = np.divmod(
            encoded_pairs[run_start_mask(encoded_pairs)], len(self.keys)
        )
        return (
            np.bincount(rows, self.weights[key_indices], len(padded_sizes))
            / self.totals[windows.items]
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching items for each text, with the best window for each item."""
        words = extract_normalised_words(texts)
        hashes = words.hashes()
        best_windows = _Windows(*np.zeros((5, 0), np.int64))
        similarities = np.zeros(0)
        for windows in _rebatch_windows(self._candidates(words, hashes)):
            windows, scores = _concat_windows([best_windows, windows]), np.append(
                similarities, self._similarities(hashes, windows)
            )
            order = np.lexsort(
                (
                    windows.firsts,
                    windows.distances,
                    -scores,
                    windows.items,
                    windows.texts,
                )
            )
            is_group_start = run_start_mask(windows.texts[order]) | run_start_mask(
                windows.items[order]
            )
            best_indices = order[
                is_group_start & (scores[order] >= self.rule.threshold)
            ]
            best_windows = windows.take(best_indices)
            similarities = scores[best_indices]
        return to_struct_list_array(
            best_windows.texts,
            len(texts),
            item_id=self.item_ids.take(best_windows.items),
            similarity=similarities,
            hamming=best_windows.distances.astype(np.int32),
            first_word=best_windows.firsts - words.bounds[best_windows.texts],
            n_words=best_windows.sizes,
        )


def _concat_windows(batches: list[_Windows]) -> _Windows:
    return _Windows(*map(np.concatenate, zip(*batches)))


def _rebatch_windows(batches: Iterator[_Windows]) -> Iterator[_Windows]:
    """Regroup windows into batches large enough to verify efficiently, but whose shingles still fit in memory."""
    buffer, buffered_words = [], 0
    for batch in batches:
        for chunk in slice_by_budget(batch.sizes, _ENTRIES_PER_STEP):
            buffer.append(batch.take(chunk))
            buffered_words += batch.sizes[chunk].sum()
            if buffered_words >= _ENTRIES_PER_STEP:
                yield _concat_windows(buffer)
                buffer, buffered_words = [], 0
    if buffer:
        yield _concat_windows(buffer)


def _iter_match_columns(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[Column]:
    """Yield a column of matches for each part of the benchmark, collecting one part to the driver at a time."""
    items = (
        benchmark.select(benchmark["item_id"].cast("long"), valid_utf8_text())
        .filter("text IS NOT NULL")
        .distinct()
    )
    # Add a per-item overhead: its index entries use as much memory as a few hundred bytes of text.
    estimated_bytes = items.agg(F.sum(octet_length("text") + 256)).first()[0] or 1
    num_parts = ceil(estimated_bytes / config.part_bytes)
    for part in range(num_parts):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        ).toArrow()
        index = BenchmarkIndex(
            table.sort_by([("item_id", "ascending"), ("text", "ascending")]), config
        )
        yield apply_text_udf(index.matches, _MATCHES_DDL)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the best-matching window for each document and each benchmark item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``item_id``, ``similarity``, ``hamming``, and the window's ``first_word``
    (zero-based) and ``n_words``. Words are runs of letters and digits; case, punctuation and whitespace are ignored.
    Similarity ties are broken by the smallest Hamming distance to the item or an anchor, then by earliest position.

    Every window is checked, regardless of text length. A text shorter than an item is treated as a single window, and
    an item shorter than a shingle must match word for word. Documents and items with null text or fewer than two words
    never match. Ids, including nulls, are passed through: duplicate documents are reported separately, while duplicate
    items are reported once. Returns no rows if either input is empty.
    """
    docs = spread(docs.select("doc_id", "text"), docs)
    match_dfs = (
        docs.select("doc_id", matches.alias("matches"))
        for matches in _iter_match_columns(benchmark, config)
    )
    return reduce(DataFrame.union, match_dfs).selectExpr("doc_id", "inline(matches)")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, using the same matching as ``find_leaks``."""
    docs = spread(docs, docs)
    for part, matches in enumerate(_iter_match_columns(benchmark, config)):
        # Checkpoint between parts: filters in a single stage would load every part's index at once.
        docs = (checkpoint_reliably(docs) if part else docs).filter(size(matches) == 0)
    return docs
