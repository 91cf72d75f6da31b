"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from platewise.llm import jaccard
from platewise.llm.arrays import mix64
from platewise.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.llm.corpus import documents, replace_random_words, prose, words

SMALL_SIZE_LIMITS = {"pack_documents": 6, "pack_shingles": 600, "block_bytes": 20_000}


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard(rows, config):
    """Return the similarity of each pair that meets the threshold and the expected row for each document."""
    sets = {doc_id: shingles(text, config.width) for doc_id, text in rows}
    pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    links = {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(config.threshold))
    }
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    def build_expected_row(doc_id):
        representative = min(
            [
                doc_id,
                *(a for (a, b), value in links.items() if b == doc_id and value == 1),
            ]
        )
        n_links = sum(doc_id in pair for pair in links)
        return (
            doc_id,
            len(sets[doc_id]),
            min(components[doc_id]),
            representative,
            n_links,
        )

    return links, sorted(map(build_expected_row, sets))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base_text = prose(rng, 90)
    footer = prose(rng, 30)
    long_text = prose(rng, 30_000)
    window_words = words(rng, 300)
    texts = [f"{prose(rng, rng.randrange(1, 80))}\n{footer}" for _ in range(50)]
    texts += [base_text] * 40 + [
        replace_random_words(rng, base_text, rng.randrange(1, 5)) for _ in range(90)
    ]
    texts += [
        replace_random_words(rng, text, edits)
        for text in [prose(rng, 60) for _ in range(15)]
        for edits in (0, 1, 2, 3)
    ]
    texts += [" ".join(window_words[start : start + 70]) for start in range(0, 230, 8)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[:60_000],
        base_text.upper().replace(" ", " \t\r\n"),
    ]
    texts += [
        None,
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "one two",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "x " * 9,
        "x " * 99,
    ]
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "rule",
    [
        JaccardConfig(),
        JaccardConfig(**SMALL_SIZE_LIMITS),
        JaccardConfig(2, 0.6, orders=8, **SMALL_SIZE_LIMITS),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, rows, rule):
    assert (
        sorted(find_similarity_groups(documents(spark, rows), rule).collect())
        == brute_force_jaccard(rows, rule)[1]
    )


def test_components_are_the_same_without_counting_links(spark, rows):
    config = JaccardConfig(**SMALL_SIZE_LIMITS)
    groups_df = find_similarity_groups(
        documents(spark, rows, partitions=7), config, count_links=False
    )
    assert sorted(groups_df.collect()) == [
        row[:4] for row in brute_force_jaccard(rows, config)[1]
    ]


def test_finds_all_similar_pairs_between_representatives(spark, rows):
    config = JaccardConfig(**SMALL_SIZE_LIMITS)
    links, results = brute_force_jaccard(rows, config)
    representatives = {row[3] for row in results}
    expected = [
        (*pair, float(value))
        for pair, value in links.items()
        if representatives.issuperset(pair)
    ]
    assert sorted(
        find_similar_pairs(documents(spark, rows), config).collect()
    ) == sorted(expected)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in zip("aabb", (104, 79, 104, 78))
    ]
    rows = [
        *enumerate(texts),
        (7, "twice the same"),
        (7, "twice the same"),
        (None, texts[0]),
    ]
    assert sorted(
        find_similarity_groups(documents(spark, rows)).collect(), key=str
    ) == [
        (0, 100, 0, 0, 1),
        (1, 75, 0, 1, 1),
        (2, 100, 2, 2, 0),
        (3, 74, 3, 3, 0),
        (7, 1, 7, 7, 1),
        (7, 1, 7, 7, 1),
        (None, None, None, None, None),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark, rows):
    docs_df = documents(
        spark, [*rows, *rows[:20], (None, rows[0][1]), (None, rows[0][1])]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    components = {row[2] for row in brute_force_jaccard(rows, JaccardConfig())[1]}
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        [*components, None, None], key=str
    )


@pytest.fixture
def counts(monkeypatch):
    """Record the number of candidate pack pairs and the number of packs in each verification pass."""
    counts, original = [], jaccard._meetings

    def record_counts(pairs, packs):
        counts.append((pairs.count(), packs.count()))
        return original(pairs, packs)

    monkeypatch.setattr(jaccard, "_meetings", record_counts)
    return counts


def test_variants_with_unique_words_match_brute_force(spark):
    page = " ".join(f"w{n}" for n in range(64))
    # Exactly at the threshold: two variants with 10 unique words each, or the base page and a variant with 20.
    lengths = [0, 1, 1, 2, 9, 10, 10, 10, 11, 11, 20, 20, 21, 21]
    rows = [
        (doc_id, page + "".join(f" {doc_id}:{n}" for n in range(length)))
        for doc_id, length in enumerate(lengths)
    ]
    for case_rows in ([*rows, (99, rows[2][1])], rows[5:]):
        assert (
            sorted(find_similarity_groups(documents(spark, case_rows)).collect())
            == brute_force_jaccard(case_rows, JaccardConfig())[1]
        )


def test_counts_links_between_timestamped_copies_without_pairwise_comparison(
    spark, counts
):
    page = prose(random.Random(5), 100)
    rows = [(doc_id, f"{page} served at {doc_id}") for doc_id in range(20_000)]
    groups = find_similarity_groups(documents(spark, [(-1, page), *rows])).toPandas()
    assert set(zip(groups["component_id"], groups["n_links"])) == {(-1, 20_000)}
    assert groups["representative_id"].tolist() == groups["doc_id"].tolist()
    assert all(n_pairs <= 1 and n_packs <= 2 for n_pairs, n_packs in counts)


def test_connects_large_duplicate_cluster_with_few_pack_comparisons(spark, counts):
    rng = random.Random(4)
    original = prose(rng, 100)
    near_duplicates = [replace_random_words(rng, original, 1) for _ in range(3000)]
    outliers = [replace_random_words(rng, original, 5) for _ in range(100)]
    docs_df = documents(
        spark, list(enumerate([*[original] * 20_000, *near_duplicates, *outliers]))
    )
    groups = find_similarity_groups(
        docs_df, JaccardConfig(pack_documents=50), count_links=False
    ).toPandas()
    assert len(groups) == 23_100 and set(
        groups["component_id"][groups["doc_id"] < 23_000]
    ) == {0}
    assert all(n_pairs < 12 * n_packs < 1500 for n_pairs, n_packs in counts)


def test_empty_input_returns_no_rows(spark):
    assert not find_similarity_groups(documents(spark, [])).collect()
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_each_additional_prefix_ordering_prunes_more_candidates():
    rng = np.random.default_rng(0)
    config = JaccardConfig()
    sets = [
        np.sort(mix64(rng.choice(2000, 60, replace=False).astype(np.uint64)))
        for _ in range(80)
    ]
    bitmasks = [
        np.frombuffer(
            jaccard._compute_prefixes(config, hashes, np.full(60, 2))["marks"], np.uint8
        )
        for hashes in sets
    ]
    candidates, counts = list(combinations(range(len(sets)), 2)), []
    for order in range(config.orders):
        prefixes = [
            set(hashes[masks >> order & 1 > 0]) for hashes, masks in zip(sets, bitmasks)
        ]
        assert {len(prefix) for prefix in prefixes} == {16}
        candidates = [(a, b) for a, b in candidates if prefixes[a] & prefixes[b]]
        counts.append(len(candidates))
    assert counts[0] > 1.5 * counts[1] > 2.25 * counts[2]
