"""Licence detection using the Dice coefficient of word bigrams.

A licence may be a whole file or one line of a long page, so every passage of a text is a candidate. With a threshold
``t``, a template of ``m`` bigrams can only match a passage that has between ``m * t / (2 - t)`` and ``m * (2 - t) / t``
bigrams, and the lower bound is also the minimum overlap. These bounds prune almost all templates for a text up front
and allow the passage search to stop early.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.cluster import spread
from platewise.llm.arrays import (
    expand_row_indices,
    sizes_to_offsets,
    slice_by_budget,
    find_in_sorted,
    run_start_mask,
)
from platewise.llm.licence_texts import LicenceTemplate, get_common_templates
from platewise.llm.words import hash_shingles, apply_text_udf, extract_normalised_words

MAX_TEMPLATE_CHARS = 16 << 20

_BIGRAMS_PER_STEP = 1 << 15

# Maps spelling variants to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
}

_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCHES_DDL = "array<struct<licence: string, terms: string, dice: double, first_word: long, n_words: long>>"


class _Match(NamedTuple):
    """An inclusive range of bigrams matching a template, with its Dice score and shared bigram count."""

    template: int
    dice: float
    shared: int
    first: int
    last: int


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all normalised word bigrams, and each text's offsets into them."""
    words = extract_normalised_words(texts)
    hashes = words.hashes()
    variant_hashes, canonical_hashes = (
        extract_normalised_words(pa.array([*SPELLINGS, *SPELLINGS.values()]))
        .hashes()
        .reshape(2, -1)
    )
    for variant, canonical in zip(variant_hashes, canonical_hashes):
        hashes[hashes == variant] = canonical
    starts = np.flatnonzero(~run_start_mask(words.texts())) - 1
    return hash_shingles(hashes, starts, 2), sizes_to_offsets(
        np.maximum(words.counts() - 1, 0)
    )


def _find_previous_occurrences(
    bigrams: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the position of each bigram's previous occurrence within the given texts, or -1 if there is none."""
    rows, local_indices = expand_row_indices(np.diff(offsets)[text_ids])
    positions = offsets[text_ids][rows] + local_indices
    positions = positions[np.argsort(bigrams[positions], kind="stable")]
    prev_positions = np.full(len(bigrams), -1)
    prev_positions[positions] = np.where(
        run_start_mask(bigrams[positions]), -1, np.roll(positions, 1)
    )
    return prev_positions


def _segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum within each consecutive segment of the given sizes."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)


class LicenceMatcher:
    """Matches texts against template bigram sets, using an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenceTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates go to every task, and may have {MAX_TEMPLATE_CHARS} characters at most"
            )
        self.templates = list(templates)
        self.threshold = threshold
        bigrams, offsets = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        self.sets = [
            np.unique(bigrams[start:stop]) for start, stop in pairwise(offsets)
        ]
        self.sizes = sizes = np.array(
            [len(bigram_set) for bigram_set in self.sets], np.int64
        )
        # The epsilon stops floating-point error from excluding a passage that is exactly at the threshold.
        self.fewest = np.maximum(
            np.ceil(sizes * threshold / (2 - threshold) - 1e-9), 1
        ).astype(np.int64)
        self.most = np.floor(sizes * (2 - threshold) / threshold + 1e-9).astype(
            np.int64
        )

        entries = np.concatenate([bigrams[:0], *self.sets])
        self.known, counts = np.unique(entries, return_counts=True)
        self.offsets = sizes_to_offsets(counts)
        self.owners = expand_row_indices(sizes)[0][np.argsort(entries, kind="stable")]
        self.memberships = expand_row_indices(counts)[0] * len(self.sets) + self.owners

    def _candidates(
        self, text_ids: np.ndarray, bigram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, template) pairs that meet the minimum overlap, given each text's indexed bigrams."""
        text_ids, bigram_ids = np.divmod(
            np.unique(text_ids * len(self.known) + bigram_ids), max(len(self.known), 1)
        )
        rows, local_indices = expand_row_indices(
            self.offsets[bigram_ids + 1] - self.offsets[bigram_ids]
        )
        pair_keys = (
            text_ids[rows] * len(self.sets)
            + self.owners[self.offsets[bigram_ids][rows] + local_indices]
        )
        pair_keys, shared_counts = np.unique(pair_keys, return_counts=True)
        text_ids, template_ids = np.divmod(pair_keys, max(len(self.sets), 1))
        is_candidate = shared_counts >= self.fewest[template_ids]
        return text_ids[is_candidate], template_ids[is_candidate]

    def _passages(
        self,
        hits: np.ndarray,
        pair_ids: np.ndarray,
        template_ids: np.ndarray,
        prev_positions: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield the best-scoring passage starting at each hit, if it meets the threshold.

        A hit is the position of a template bigram in a text. Hits must be sorted by candidate pair, then by position.
        """
        hit_keys = pair_ids * (len(prev_positions) + self.most.max()) + hits
        hits_in_window = np.searchsorted(
            hit_keys, hit_keys + self.most[template_ids]
        ) - np.arange(len(hits))
        candidate_starts = np.flatnonzero(hits_in_window >= self.fewest[template_ids])
        for batch in slice_by_budget(
            self.most[template_ids[candidate_starts]], _BIGRAMS_PER_STEP
        ):
            starts = candidate_starts[batch]
            first_positions = hits[starts]
            batch_templates = template_ids[starts]
            hit_counts = hits_in_window[starts]
            span_lengths = hits[starts + hit_counts - 1] - first_positions + 1
            rows, local_indices = expand_row_indices(span_lengths)
            distinct_counts = _segmented_cumsum(
                prev_positions[first_positions[rows] + local_indices]
                < first_positions[rows],
                span_lengths,
            )

            rows, local_indices = expand_row_indices(hit_counts)
            last_positions = hits[starts[rows] + local_indices]
            shared_counts = _segmented_cumsum(
                prev_positions[last_positions] < first_positions[rows], hit_counts
            )
            dice = (
                2
                * shared_counts
                / (
                    distinct_counts[
                        (sizes_to_offsets(span_lengths)[:-1] - first_positions)[rows]
                        + last_positions
                    ]
                    + self.sizes[batch_templates][rows]
                )
            )
            cutoffs = np.maximum(
                np.maximum.reduceat(dice, sizes_to_offsets(hit_counts)[:-1]),
                self.threshold,
            )
            best = np.flatnonzero(dice >= cutoffs[rows])
            best = best[run_start_mask(rows[best])]
            columns = (
                batch_templates[rows[best]],
                dice[best],
                shared_counts[best],
                first_positions[rows[best]],
                last_positions[best],
            )
            yield from map(_Match, *(column.tolist() for column in columns))

    def _search(self, bigrams: np.ndarray, offsets: np.ndarray) -> Iterator[_Match]:
        """Yield the matching passages of all candidate pairs. Positions index the flattened ``bigrams`` array."""
        positions, bigram_ids = find_in_sorted(self.known, bigrams)
        bounds = np.searchsorted(positions, offsets)
        text_ids, template_ids = self._candidates(
            expand_row_indices(np.diff(bounds))[0], bigram_ids
        )
        prev_positions = _find_previous_occurrences(
            bigrams, offsets, np.unique(text_ids)
        )
        counts = np.diff(bounds)[text_ids]
        for batch in slice_by_budget(counts, _BIGRAMS_PER_STEP):
            pair_ids, local_indices = expand_row_indices(counts[batch])
            indices = bounds[text_ids[batch]][pair_ids] + local_indices
            batch_templates = template_ids[batch][pair_ids]
            hit_indices = find_in_sorted(
                self.memberships, bigram_ids[indices] * len(self.sets) + batch_templates
            )[0]
            yield from self._passages(
                positions[indices[hit_indices]],
                pair_ids[hit_indices],
                batch_templates[hit_indices],
                prev_positions,
            )

    def _strongest(self, matches: list[_Match], offset: int) -> list[tuple]:
        """Greedily select non-overlapping matches, ranked by shared bigrams minus differing bigrams."""
        selected, covered_positions = [], set()
        for match in sorted(
            matches,
            key=lambda m: (round(m.shared * (2 / m.dice - 3)), m.first, m.template),
        ):
            if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
                covered_positions.update(span)
                selected.append(match)
        return [
            (
                *self.templates[m.template][:2],
                m.dice,
                m.first - offset,
                m.last - m.first + 2,
            )
            for m in selected
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        bigrams, offsets = _hash_bigrams(texts)
        matches_by_text = [[] for _ in range(len(texts))]
        starts = offsets.tolist()
        for match in self._search(bigrams, offsets):
            matches_by_text[bisect_right(starts, match.first) - 1].append(match)
        return pa.array(
            list(map(self._strongest, matches_by_text, starts)), pa.list_(_MATCH_TYPE)
        )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect licences in each document.

    Returns one row per document: ``doc_id``, the ``licence``, ``terms`` and ``dice`` of its best match, and all
    ``matches``. ``templates`` defaults to the common licence templates.

    Texts are normalised to lowercase alphanumeric words, so comment markers, bullets and line breaks are ignored.
    Passage length is capped by the size bound, and each match reports its zero-based ``first_word`` and ``n_words``.
    Matches are ordered strongest first, and any that overlap a stronger match are dropped. Ties go to the earlier
    passage, then to the earlier template.

    Texts with no match, including null and empty texts, get nulls and an empty list. Texts are never truncated.
    Templates with fewer than two words never match. Rows are scanned independently, so null and duplicate IDs do not
    affect the result. Empty input returns no rows.
    """
    matcher = LicenceMatcher(
        get_common_templates() if templates is None else templates, threshold
    )
    matches = apply_text_udf(matcher.matches, _MATCHES_DDL).alias("matches")
    scanned = spread(docs.select("doc_id", "text"), docs).select("doc_id", matches)
    best_match_exprs = (
        f"get(matches, 0).{name} AS {name}" for name in ("licence", "terms", "dice")
    )
    return scanned.selectExpr("doc_id", *best_match_exprs, "matches")
