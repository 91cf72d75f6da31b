"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

The join uses prefix filtering: under any global ordering of shingles, two sets can reach similarity ``t`` only if
their prefixes of ``n - ceil(t * n) + 1`` shingles overlap. The filter is applied under several orderings, and a pair
is verified only if it passes all of them. Each ordering puts rare shingles first, by the log2 bucket of their
document frequency, and breaks the many ties with its own salted hash.

1. Count shingle frequencies over all documents. Most documents are pruned here, because no other document contains
   any of their prefix shingles.
2. Collapse documents with identical sets into one representative. Also collapse variants of a text that differ only
   in shingles unique to each document, such as pages that each have their own timestamp.
3. Group representatives with similar prefixes by a blocking key (``family``), and split each family into packs of
   bounded size. The prefix index lists packs rather than documents, so a large cluster of near duplicates produces a
   few entries instead of a row per pair.
4. Send each pair of packs that overlaps under every ordering to one task, which applies the same filter to their
   document pairs and computes exact intersection sizes for the remaining candidates.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from platewise.cluster import checkpoint_reliably
from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    find_in_sorted,
    run_start_mask,
)
from platewise.llm.blocks import BLOCK_BYTES, CorpusTotals, with_corpus_totals
from platewise.llm.components import find_connected_components
from platewise.llm.words import NOT_SPACE, split
from platewise.operators.grouping import aggregate
from platewise.operators.joins import join_lookup
from platewise.operators.skew import find_hot_keys

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "has_own": pa.bool_(),
        # The remaining four fields are null for a document that cannot match any other.
        "reach": pa.int64(),
        "family": pa.int64(),
        "shingles": pa.binary(),
        "marks": pa.binary(),
    }
)
_PROFILE_DDL = (
    "doc_id long, n_shingles long, digest binary, has_own boolean, "
    "reach long, family long, shingles binary, marks binary"
)
_MEMBER_COLUMNS = (
    "doc_id",
    "digest",
    "copies",
    "n_shingles",
    "family",
    "shingles",
    "marks",
)

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings: documents are linked if their ``width``-word shingles have similarity of at least ``threshold``.

    The other fields only affect performance: the number of shingle orderings, the target pack sizes, and the bytes of
    text per block when counting shingles.
    """

    width: int = 5
    threshold: float = 0.75
    orders: int = 3
    pack_documents: int = 512
    pack_shingles: int = 1 << 17
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 1 <= self.orders <= 8:
            raise ValueError(
                "width must be positive, threshold above 0 and at most 1, and orders from 1 to 8"
            )

    def fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reaches(self, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        numerator, denominator = self.fraction()
        return part * denominator >= whole * numerator

    def prefix_length(self, size: int) -> int:
        numerator, denominator = self.fraction()
        return size * (denominator - numerator) // denominator + 1


class _ShingleSets(NamedTuple):
    """A block's distinct shingles, their document frequencies, and each document's set as indices into ``keys``."""

    keys: np.ndarray
    values: np.ndarray
    doc_ids: list[int]
    places: np.ndarray
    offsets: np.ndarray


def _build_shingle_sets(rule: JaccardConfig, block: pa.Table) -> _ShingleSets:
    shingles, offsets = split(pc.ascii_lower(block["text"]), NOT_SPACE).shingles(
        rule.width
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[offsets < len(shingles)]] = True
    keys, indices, counts = np.unique(
        shingles[distinct_mask], return_inverse=True, return_counts=True
    )
    return _ShingleSets(
        keys,
        counts,
        block["doc_id"].to_pylist(),
        indices,
        sizes_to_offsets(distinct_mask)[offsets],
    )


def _compute_prefixes(
    rule: JaccardConfig, shingles: np.ndarray, frequencies: np.ndarray
) -> dict:
    """Return a document's shared shingles, each with a bitmask (``marks``) of the orderings whose prefix contains it.

    ``reach`` is the highest document frequency in a prefix, minimised over the orderings. ``family`` is a blocking key
    that near duplicates usually share: the first shingle in the highest frequency bucket of the last prefix.
    """
    is_shared = frequencies > 1
    prefix_length = rule.prefix_length(len(shingles)) - (
        len(shingles) - np.count_nonzero(is_shared)
    )
    if prefix_length <= 0 or not len(shingles):
        return {}
    shingles = shingles[is_shared]
    frequencies = frequencies[is_shared]
    frequency_buckets = np.frexp(frequencies)[1]
    bitmasks = np.zeros(len(shingles), np.uint8)
    max_freqs = []
    for order, salt in enumerate(
        np.arange(rule.orders, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        prefix = np.lexsort((mix64(shingles + salt), frequency_buckets))[:prefix_length]
        bitmasks[prefix] |= 1 << order
        max_freqs.append(frequencies[prefix].max())
    blocking_key = shingles.view(np.int64)[prefix[frequency_buckets[prefix].argmax()]]
    return {
        "reach": min(max_freqs),
        "family": blocking_key,
        "shingles": shingles.tobytes(),
        "marks": bitmasks.tobytes(),
    }


def _compute_class_digest(
    rule: JaccardConfig, shingles: np.ndarray, shared: np.ndarray
) -> bytes:
    """Return the digest that identifies a shingle set's equivalence class.

    Sets of equal size with the same ``shared`` shingles are equally similar to any other set. They get the same digest
    if those shingles are also enough to link them to each other.
    """
    interchangeable = rule.reaches(len(shared), 2 * len(shingles) - len(shared))
    return xxhash.xxh3_128_digest(
        shared if interchangeable else shingles, seed=len(shingles)
    )


def _build_profiles(
    rule: JaccardConfig, fold_variants: bool, sets: _ShingleSets, totals: CorpusTotals
) -> pa.Table:
    rows = []
    for doc_id, (start, stop) in zip(sets.doc_ids, pairwise(sets.offsets.tolist())):
        indices = sets.places[start:stop]
        shingles = sets.keys[indices]
        frequencies = totals.values[indices]
        shared = shingles[frequencies > 1]
        digest = _compute_class_digest(
            rule, shingles, shared if fold_variants else shingles
        )
        row = {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "digest": digest,
            "has_own": len(shared) < len(shingles),
        }
        rows.append(row | _compute_prefixes(rule, shingles, frequencies))
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


class _Pack(NamedTuple):
    """A pack's members and their flattened shared shingles, with each shingle's member index and prefix bitmask."""

    members: pa.RecordBatch
    rows: np.ndarray
    shingles: np.ndarray
    marks: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.members[name].to_numpy()


def _unpack(packed: pa.ListScalar) -> _Pack:
    members = pa.RecordBatch.from_struct_array(packed.values)
    bitmasks, offsets = get_bytes_and_offsets(members["marks"])
    member_indices = np.repeat(np.arange(len(members)), np.diff(offsets))
    return _Pack(
        members,
        member_indices,
        get_bytes_and_offsets(members["shingles"])[0].view(np.uint64),
        bitmasks,
    )


def _count_overlaps(
    guest: _Pack, guest_mask: np.ndarray, host: _Pack, host_mask: np.ndarray
) -> np.ndarray:
    """Count the selected shingles shared by each pair of members of two packs, using incidence matrix products."""
    vocabulary = np.sort(guest.shingles[guest_mask])
    vocabulary = vocabulary[run_start_mask(vocabulary)]
    sides = []
    for pack, mask in ((guest, guest_mask), (host, host_mask)):
        matched, columns = find_in_sorted(vocabulary, pack.shingles[mask])
        sides.append((len(pack.members), pack.rows[mask][matched], columns))

    def build_incidence_matrix(
        side: tuple[int, np.ndarray, np.ndarray], start: int
    ) -> np.ndarray:
        n_members, rows, columns = side
        matrix = np.zeros(
            (n_members, min(_COLUMNS_PER_PRODUCT, len(vocabulary) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        return matrix

    overlaps = np.zeros((len(guest.members), len(host.members)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_PRODUCT):
        overlaps += (
            build_incidence_matrix(sides[0], start)
            @ build_incidence_matrix(sides[1], start).T
        ).astype(np.int64)
    return overlaps


def _compute_link_intersections(
    rule: JaccardConfig, guest: _Pack, host: _Pack
) -> np.ndarray:
    """Return the intersection size for each pair of members that meets the threshold, and 0 for all other pairs."""
    guest_sizes = guest.column("n_shingles")[:, None]
    host_sizes = host.column("n_shingles")
    candidates = rule.reaches(
        np.minimum(guest_sizes, host_sizes), np.maximum(guest_sizes, host_sizes)
    )
    if guest is host:
        candidates = np.triu(candidates, 1)
    for order in range(rule.orders):
        candidates &= (
            _count_overlaps(
                guest, guest.marks >> order & 1 > 0, host, host.marks >> order & 1 > 0
            )
            > 0
        )
    overlaps = _count_overlaps(
        guest,
        candidates.any(axis=1)[guest.rows],
        host,
        candidates.any(axis=0)[host.rows],
    )
    return np.where(
        candidates & rule.reaches(overlaps, guest_sizes + host_sizes - overlaps),
        overlaps,
        0,
    )


def _to_pair_batch(guest: _Pack, host: _Pack, shared: np.ndarray) -> pa.RecordBatch:
    guest_rows, host_rows = np.nonzero(shared)
    ids = (guest.column("doc_id")[guest_rows], host.column("doc_id")[host_rows])
    shared = shared[guest_rows, host_rows]
    union_sizes = (
        guest.column("n_shingles")[guest_rows]
        + host.column("n_shingles")[host_rows]
        - shared
    )
    return pa.record_batch(
        {
            "doc_id": np.minimum(*ids),
            "other_id": np.maximum(*ids),
            "jaccard": shared / union_sizes,
        }
    )


def _to_forest_batch(guest: _Pack, host: _Pack, shared: np.ndarray) -> pa.RecordBatch:
    """Return each linked member's smallest reachable id within these packs, and its number of linked documents."""
    adjacency = shared > 0
    sentinel = np.iinfo(np.int64).max
    guest_roots = guest.column("doc_id")
    host_roots = host.column("doc_id")
    while (adjacency & (guest_roots[:, None] != host_roots)).any():
        guest_roots = np.minimum(
            guest_roots, np.where(adjacency, host_roots, sentinel).min(axis=1)
        )
        host_roots = np.minimum(
            host_roots, np.where(adjacency, guest_roots[:, None], sentinel).min(axis=0)
        )
    link_counts = np.concatenate(
        [adjacency @ host.column("copies"), guest.column("copies") @ adjacency]
    )
    members = pa.concat_batches(
        [pack.members.select(["digest", "doc_id"]) for pack in (guest, host)]
    )
    members = members.append_column(
        "root", pa.array(np.concatenate([guest_roots, host_roots]))
    )
    return members.append_column("links", pa.array(link_counts)).filter(
        pa.array(link_counts > 0)
    )


def _iter_prefix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each pack's distinct prefix shingles, with their bitmasks ORed across the pack's members."""
    for batch in batches:
        for row, packed in enumerate(batch["members"]):
            pack = _unpack(packed)
            shingles, indices = np.unique(
                pack.shingles[pack.marks > 0], return_inverse=True
            )
            bitmasks = np.zeros(len(shingles), np.int16)
            np.bitwise_or.at(bitmasks, indices, pack.marks[pack.marks > 0])
            entries = pa.StructArray.from_arrays(
                [shingles.view(np.int64), bitmasks], ["shingle", "marks"]
            )
            entry_list = pa.ListArray.from_arrays([0, len(entries)], entries)
            yield pa.record_batch(
                {"pack": batch["pack"][row : row + 1], "entries": entry_list}
            )


def _collapse_duplicates(
    docs: DataFrame, rule: JaccardConfig, fold_variants: bool
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their class digest, and one representative per class that survives prefix pruning."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").filter(
        "doc_id IS NOT NULL"
    )
    # Frequencies only determine the shingle orderings, so an occasional overcount from a hash collision is harmless.
    count_fn = partial(_build_shingle_sets, rule)
    profile_fn = partial(_build_profiles, rule, fold_variants)
    profiles = checkpoint_reliably(
        with_corpus_totals(
            docs,
            count_fn,
            np.add,
            profile_fn,
            _PROFILE_DDL,
            np.uint32,
            rule.block_bytes,
        )
    )
    class_aggs = {
        name: f"first({name})"
        for name in ("n_shingles", "reach", "family", "shingles", "marks")
    }
    sets = aggregate(
        profiles.filter("reach > 1"),
        ["digest"],
        doc_id="min(doc_id)",
        copies="count(*)",
        **class_aggs,
    )
    return profiles.select("doc_id", "n_shingles", "digest", "has_own"), sets


def _pack_weight_expr(rule: JaccardConfig) -> str:
    """Return a SQL aggregate that sums shared shingle counts, with a minimum per set to limit documents per pack."""
    return f"sum(greatest(length(marks), {rule.pack_shingles // rule.pack_documents}))"


def _build_packs(
    sets: DataFrame, rule: JaccardConfig, connected: str = "false"
) -> DataFrame:
    """Hash-partition each family into packs whose ``members`` are whole sets. ``pack`` sorts by ascending weight.

    Packs of a family known to be ``connected`` share a group id (``party``). Every other pack gets its own.
    """
    pack_counts = aggregate(
        sets,
        ["family"],
        parts=f"ceil({_pack_weight_expr(rule)} / {rule.pack_shingles}D)",
    )
    sets = sets.selectExpr(*_MEMBER_COLUMNS, f"{connected} AS connected")
    bucketed = join_lookup(
        sets, pack_counts, ["family"], "pmod(xxhash64(digest), parts) AS part"
    )
    group_expr = "xxhash64(family, if(bool_and(connected), -1, part)) AS party"
    pack_expr = f"struct({_pack_weight_expr(rule)} AS weight, {group_expr}, part, min(n_shingles) AS smallest, max(n_shingles) AS largest)"
    packs = aggregate(
        bucketed,
        ["family", "part"],
        pack=pack_expr,
        members=f"collect_list(struct({', '.join(_MEMBER_COLUMNS)}))",
    )
    return checkpoint_reliably(packs.select("pack", "members"))


def _build_prefix_index(packs: DataFrame) -> DataFrame:
    schema = f"pack {packs.schema['pack'].dataType.simpleString()}, entries array<struct<shingle: long, marks: short>>"
    return packs.mapInArrow(_iter_prefix_entries, schema).selectExpr(
        "pack", "inline(entries)"
    )


def _filter_candidate_pairs(
    prefix_matches: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Keep the pack pairs that pass the size filter and whose prefixes overlap under every ordering."""
    numerator, denominator = rule.fraction()
    smaller = least("guest.largest", "host.largest")
    larger = greatest("guest.smallest", "host.smallest")
    prefix_matches = prefix_matches.filter(smaller * denominator >= larger * numerator)
    pair_bitmasks = aggregate(
        prefix_matches, ["guest", "host"], marks="bit_or(guest_marks & host_marks)"
    )
    return pair_bitmasks.filter(f"marks = {(1 << rule.orders) - 1}").select(
        "guest", "host"
    )


def _alias_join_side(index: DataFrame, name: str) -> DataFrame:
    return index.selectExpr("shingle", f"pack AS {name}", f"marks AS {name}_marks")


def _find_all_candidates(packs: DataFrame, rule: JaccardConfig) -> DataFrame:
    index = _build_prefix_index(packs)
    return _filter_candidate_pairs(
        _alias_join_side(index, "guest")
        .join(_alias_join_side(index, "host"), "shingle")
        .filter("guest < host"),
        rule,
    )


def _find_cross_group_candidates(packs: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Find candidate pairs across groups. Joining to each shingle's groups first avoids generating same-group pairs."""
    index = _build_prefix_index(packs)
    right = _alias_join_side(index, "host").withColumn("party", col("host.party"))
    left = _alias_join_side(index, "guest").join(
        right.select("shingle", "party").distinct(), "shingle"
    )
    prefix_matches = left.filter("guest.party != party").join(
        right, ["shingle", "party"]
    )
    return _filter_candidate_pairs(prefix_matches.filter("guest < host"), rule)


def _meetings(pairs: DataFrame, packs: DataFrame) -> DataFrame:
    """Join pack pairs to their members and add self-comparison rows. Only a pair's smaller pack is shuffled twice."""
    cross_pairs = pairs.join(packs.toDF("guest", "guests"), "guest").join(
        packs.toDF("host", "hosts"), "host"
    )
    self_pairs = packs.filter("size(members) > 1").selectExpr("members AS hosts")
    return cross_pairs.select("guests", "hosts").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _verify_candidates(
    pack_pairs: DataFrame,
    rule: JaccardConfig,
    to_batch: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for guest_members, host_members in zip(batch["guests"], batch["hosts"]):
                host = _unpack(host_members)
                guest = _unpack(guest_members) if guest_members.is_valid else host
                yield to_batch(
                    guest, host, _compute_link_intersections(rule, guest, host)
                )

    return pack_pairs.mapInArrow(verify, schema)


def _build_spanning_forest(pack_pairs: DataFrame, rule: JaccardConfig) -> DataFrame:
    return checkpoint_reliably(
        _verify_candidates(
            pack_pairs,
            rule,
            _to_forest_batch,
            "digest binary, doc_id long, root long, links long",
        )
    )


def _build_all_pack_pairs(sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    packs = _build_packs(sets.filter("reach > copies"), rule)
    return _meetings(_find_all_candidates(packs, rule), packs)


def _with_component(rows: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return join_lookup(
        rows,
        roots.withColumnRenamed("node", node_col),
        [node_col],
        f"coalesce(root, {node_col}) AS component",
    )


def _find_roots_without_link_counts(sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Find the exact connected components without verifying pairs that are already connected.

    The first pass compares a pack only with the largest pack for each shingle, which connects most of any cluster in
    linear time. The second pass repacks those packs that had a prefix shingle found in more than two packs, treating
    each large component as one group, and compares them with all packs of other groups.
    """
    packs = _build_packs(sets.filter("reach > copies"), rule)
    index = _build_prefix_index(packs)
    largest_packs = aggregate(
        index,
        ["shingle"],
        host="max(pack)",
        host_marks="max_by(marks, pack)",
        company="count(*)",
    )
    prefix_matches = _alias_join_side(index, "guest").join(
        largest_packs.filter("company > 1"), "shingle"
    )
    prefix_matches = aggregate(
        prefix_matches,
        ["guest", "host", "guest_marks", "host_marks"],
        crowded="max(company) > 2",
    )
    prefix_matches = checkpoint_reliably(prefix_matches)
    first_pass_pairs = _filter_candidate_pairs(
        prefix_matches.filter("guest < host"), rule
    )
    forest = _build_spanning_forest(_meetings(first_pass_pairs, packs), rule)
    roots = find_connected_components(forest.select("doc_id", "root"))

    unresolved_packs = packs.join(
        prefix_matches.filter("crowded").selectExpr("guest AS pack"),
        "pack",
        "left_semi",
    )
    sets = _with_component(
        unresolved_packs.selectExpr("inline(members)"), "doc_id", roots
    )
    size_flags = aggregate(
        sets, ["component"], large=f"{_pack_weight_expr(rule)} > {rule.pack_shingles}"
    )
    sets = join_lookup(sets, size_flags, ["component"], "large").withColumn(
        "family", expr("if(large, component, family)")
    )
    packs = _build_packs(checkpoint_reliably(sets), rule, connected="large")
    forest = _build_spanning_forest(
        _meetings(_find_cross_group_candidates(packs, rule), packs), rule
    )
    return find_connected_components(roots.union(forest.select("doc_id", "root")))


def find_similar_pairs(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets: ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    The ids are representatives. See ``find_similarity_groups`` for the documents each represents, and for edge cases.
    """
    pack_pairs = _build_all_pack_pairs(
        _collapse_duplicates(docs, rule, fold_variants=False)[1], rule
    )
    return _verify_candidates(
        pack_pairs, rule, _to_pair_batch, "doc_id long, other_id long, jaccard double"
    )


def find_similarity_groups(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``representative_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle width forms a single
    shingle. ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest
    id with an identical shingle set. ``n_links`` counts the other documents linked to this one, including duplicates.
    Counting requires verifying every pair of near duplicates in a cluster that cannot be collapsed. With
    ``count_links=False`` the column is omitted, and the cost per cluster is linear in its size instead of quadratic.

    Null or blank text has no shingles and matches nothing. Long text is never truncated. Rows with a null id are
    excluded from matching and returned with nulls. Repeated rows count as duplicates of each other. Different texts
    should have different ids, or their components may get the same id. The threshold is inclusive. Empty input returns
    no rows.
    """
    documents, sets = _collapse_duplicates(docs, rule, fold_variants=True)
    classes = sets.selectExpr(
        "digest", "doc_id AS representative", "copies - 1 AS links"
    )
    output_exprs = [
        "coalesce(component, doc_id) AS component_id",
        "if(has_own, doc_id, coalesce(representative, doc_id)) AS representative_id",
    ]
    if count_links:
        forest = _build_spanning_forest(_build_all_pack_pairs(sets, rule), rule)
        roots = find_connected_components(forest.select("doc_id", "root"))
        link_counts = classes.unionByName(
            forest.selectExpr("digest", "doc_id AS representative", "links")
        )
        classes = aggregate(
            link_counts,
            ["digest"],
            representative="min(representative)",
            links="sum(links)",
        )
        output_exprs.append("coalesce(links, 0) AS n_links")
    else:
        roots = _find_roots_without_link_counts(sets, rule)

    classes = _with_component(classes, "representative", roots)
    (hot_digests,) = find_hot_keys(documents, ["digest"])
    groups = join_lookup(
        documents, classes, ["digest"], *output_exprs, hot_keys=hot_digests
    ).drop("digest", "has_own")
    null_id_docs = docs.filter("doc_id IS NULL").selectExpr("bigint(doc_id) AS doc_id")
    return groups.unionByName(null_id_docs, allowMissingColumns=True)


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, plus all rows with a null id.

    Rows that share an id count as one document. It is dropped if any of them is a duplicate; otherwise the row whose
    text sorts first is kept. Documents without words form singleton components.
    """
    groups = find_similarity_groups(docs, rule, count_links=False)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    unique_docs = aggregate(
        docs.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        row="min_by(struct(*), struct(text))",
    )
    return docs.filter("doc_id IS NULL").union(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    )
