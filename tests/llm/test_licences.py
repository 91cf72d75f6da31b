"""Tests for licence scanning against a brute-force comparison of passages and templates."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from platewise.llm.licence_texts import LicenceTemplate, get_common_templates
from platewise.llm.licences import LicenceMatcher, scan_licences
from tests.llm.corpus import collect_by_doc_id, documents, replace_random_words, prose

FULL_TEXTS = {
    template.licence: template.text for template in reversed(get_common_templates())
}


def max_dice_score(text, template, threshold):
    bigrams = list(pairwise(text.split()))
    template_bigrams = set(pairwise(template.split()))
    spans = combinations(range(len(bigrams) + 1), 2)
    max_length = len(template_bigrams) * (2 - threshold) / threshold + 1e-9
    passages = (
        set(bigrams[start:stop]) for start, stop in spans if stop - start <= max_length
    )
    return max(
        (
            2 * len(passage & template_bigrams) / (len(passage) + len(template_bigrams))
            for passage in passages
        ),
        default=0,
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_length_filter_has_no_false_negatives(threshold):
    rng, n_matches = random.Random(1), 0
    for _ in range(12):
        template = prose(rng, rng.randrange(6, 22))
        variants = [
            replace_random_words(rng, template, rng.randrange(4)).split()[
                rng.randrange(3) :
            ]
            for _ in range(12)
        ]
        texts = [
            f"{prose(rng, 8)} {' '.join(variant)} {prose(rng, 8)}"
            for variant in variants
        ]
        results = (
            LicenceMatcher([LicenceTemplate("X", "any", template)], threshold)
            .matches(pa.array(texts))
            .to_pylist()
        )
        for text, matches in zip(texts, results):
            expected = max_dice_score(text, template, threshold)
            assert bool(matches) == (expected >= threshold)
            for match in matches:
                passage = set(
                    pairwise(text.split()[match["first_word"] :][: match["n_words"]])
                )
                template_bigrams = set(pairwise(template.split()))
                assert match["dice"] == 2 * len(passage & template_bigrams) / (
                    len(passage) + len(template_bigrams)
                )
                assert threshold <= match["dice"] <= expected
                n_matches += 1
    assert 0 < n_matches < 144


def test_each_template_matches_only_its_own_licence():
    templates = get_common_templates()
    results = (
        LicenceMatcher(templates, 0.85)
        .matches(pa.array([template.text for template in templates]))
        .to_pylist()
    )
    assert [
        [(match["licence"], match["dice"]) for match in matches] for matches in results
    ] == [[(template.licence, 1.0)] for template in templates]


def test_matches_are_independent_of_batching():
    rng = random.Random(3)
    templates = get_common_templates()
    notices = [
        replace_random_words(rng, template.text, len(template.text) // 200)
        for template in templates
    ]
    halves = [
        half
        for notice in notices
        for half in (notice[: len(notice) // 2], notice[len(notice) // 2 :])
    ]
    multi_licence_texts = [
        f" {prose(rng, rng.randrange(3))} ".join(rng.choices(notices, k=4))
        for _ in range(150)
    ]
    texts = [None, *halves, "", *multi_licence_texts]
    matcher = LicenceMatcher(templates, 0.85)
    unbatched_matches = [
        matcher.matches(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert matcher.matches(pa.array(texts)).to_pylist() == unbatched_matches and all(
        unbatched_matches[-150:]
    )


def test_detects_licences_despite_wording_and_formatting_variations(spark):
    rng = random.Random(2)
    # The company and the notices are fictional.
    reworded = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Example Works")
        .replace("\n", "\n * ")
    )
    texts = [
        f"/* Copyright 2031 Example Works. All rights reserved.\n * {reworded} */\nint main() {{}}",
        f"{prose(rng, 200_000)} RELEASED under the “MIT” licence. {prose(rng, 9)}",
        "This work is licensed under the GNU General\nPublic License, v. 2",
        "Photos: licensed under CC BY-NC-SA 4.0. Code: licensed under the Apache License, Version 2.0.",
        "The pilot was licensed under the old rules, and lost the MIT parking license. All rights are theirs.",
    ]
    results = collect_by_doc_id(scan_licences(documents(spark, list(enumerate(texts)))))
    assert [
        [match.licence for match in results[doc_id].matches]
        for doc_id in range(len(texts))
    ] == [
        ["BSD-3-Clause", "All-Rights-Reserved"],
        ["MIT"],
        ["GPL-2.0"],
        ["CC-BY-NC-SA-4.0", "Apache-2.0"],
        [],
    ]
    assert (
        results[0][1:3] == ("BSD-3-Clause", "permissive") and 0.95 < results[0].dice < 1
    )
    assert results[1].matches[0][2:] == (1.0, 200_000, 5)


def test_handles_edge_case_rows_and_templates(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (None, "All rights reserved"),
    ]
    results = (
        scan_licences(documents(spark, rows * 2)).select("doc_id", "licence").collect()
    )
    expected = [
        (doc_id, None if doc_id else "All-Rights-Reserved") for doc_id, _ in rows * 2
    ]
    assert sorted(results, key=str) == sorted(expected, key=str)
    assert not scan_licences(documents(spark, [])).collect()
    for templates in (
        [],
        [LicenceTemplate("X", "any", None), LicenceTemplate("Y", "any", "reserved")],
    ):
        assert {
            row[1:4]
            for row in scan_licences(documents(spark, rows), templates).collect()
        } == {(None, None, None)}


def test_finds_every_occurrence_of_a_repeated_notice():
    (matches,) = LicenceMatcher(get_common_templates(), 0.85).matches(
        pa.array(["All rights reserved. " * 20_000])
    )
    assert len(matches) == 20_000
