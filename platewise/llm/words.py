"""Vectorised word splitting and shingling, using byte offsets and 64-bit hashes instead of Python strings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    expand_row_indices,
    hash_spans,
    mix64,
    sizes_to_offsets,
    slice_by_budget,
)

# Bytes of text a task processes at a time, regardless of Spark's batch size. A single longer text is not split.
TEXT_BATCH_BYTES = 1 << 19


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 for separators."""
    numbered = list(enumerate(patterns, 1))
    return bytes(
        next((n for n, pattern in numbered if re.match(pattern, bytes([byte]))), 0)
        for byte in range(256)
    )


NOT_SPACE = build_byte_classes(rb"\S")
WORDS_AND_PUNCTUATION = build_byte_classes(rb"[\w\x80-\xff]", rb"\S")
_LETTERS = build_byte_classes(rb"[a-z\x80-\xff]")
_LETTERS_AND_DIGITS = build_byte_classes(rb"[a-z0-9\x80-\xff]")


@dataclass(frozen=True)
class WordSpans:
    """Ordered word spans in ``data``. Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        counts = self.counts()
        padded = np.insert(
            self.hashes(), np.repeat(self.bounds[1:], np.maximum(width - counts, 0)), 0
        )
        num_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        text_idx, positions = expand_row_indices(num_shingles)
        return hash_shingles(
            padded,
            sizes_to_offsets(np.maximum(counts, width))[text_idx] + positions,
            width,
        ), sizes_to_offsets(num_shingles)


def hash_shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of the ``width`` words at each start position."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset:][starts]
    return mix64(combined)


def split(texts: pa.Array, byte_classes: bytes) -> WordSpans:
    """Split texts into words, defined as maximal runs of bytes of the same class. Null texts yield no words."""
    data, offsets = get_bytes_and_offsets(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return WordSpans(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, offsets)
    )


def extract_normalised_words(texts: pa.Array, digits: bool = True) -> WordSpans:
    """Extract lowercased runs of letters and, optionally, digits in any script, dropping punctuation and whitespace."""
    separator_pattern = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return split(normalised, _LETTERS_AND_DIGITS if digits else _LETTERS)


def slice_text_batches(
    texts: pa.Array, byte_budget: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), byte_budget)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorised function to the ``text`` column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in slice_text_batches(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(valid_utf8_text())
