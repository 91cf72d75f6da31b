"""Tests for language identification against a reference implementation and on held-out texts."""

import random
from collections import Counter
from math import exp, log

import pytest

from platewise.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, prose


def make_labelled_df(spark, rows):
    return documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "lang string"
    )


def extract_char_ngrams(word, length):
    padded = word if length == 1 else f" {word} "
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [padded]
    )


def brute_force_language(training, text, max_ngram_length):
    scores = dict.fromkeys({language for _, language in training}, 0.0)
    for word in text.split():
        for length in (0, *range(max_ngram_length, 0, -1)):
            counts = {language: Counter() for language in scores}
            for training_text, language in training:
                counts[language].update(
                    feature
                    for token in training_text.split()
                    for feature in extract_char_ngrams(token, length)
                )
            known_features = [
                feature
                for feature in extract_char_ngrams(word, length)
                if any(feature in freqs for freqs in counts.values())
            ]
            floor = (
                min(min(freqs.values()) / freqs.total() for freqs in counts.values())
                / 2
            )
            for language, freqs in counts.items():
                scores[language] += sum(
                    log(freqs[feature] / freqs.total() or floor) / len(known_features)
                    for feature in known_features
                )
            if known_features:
                break
    best_language = max(scores, key=scores.get)
    return best_language, 1 / sum(
        exp(score - scores[best_language]) for score in scores.values()
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (prose(rng, 200, language), language) for language in [*SYLLABLES, "bb"] * 10
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        make_labelled_df(
            spark,
            [
                *training,
                (None, "dd"),
                ("123", "ee"),
                ("words without a language", None),
            ],
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 70, 9999])
def test_ngram_backoff_scores_match_brute_force_for_any_broadcast_size(
    spark, broadcast_bytes
):
    training = [
        ("the cat sat on the mat there", "en"),
        ("die katze saß auf der matte the", "de"),
        ("on dort", "fr"),
    ]
    texts = [
        "the",
        "on the",
        "katzen",
        "theory mat",
        "tat tat on on",
        "zz",
        "ß",
        "sattel dorthin on",
    ]
    model = fit_language_model(make_labelled_df(spark, training), 4, broadcast_bytes)
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    assert len(model.common.keys) == {0: 0, 70: 2, 9999: 13}[broadcast_bytes]
    for doc_id, text in enumerate(texts):
        language, score = brute_force_language(training, text, 4)
        assert predictions[doc_id] == (doc_id, language, pytest.approx(score, rel=1e-5))


def test_classifies_short_held_out_texts_ignoring_existing_labels(spark, model):
    rng = random.Random(2)
    rows = [
        (prose(rng, rng.randrange(1, 9), language), language)
        for language in list(SYLLABLES) * 60
    ]
    predictions = collect_by_doc_id(
        identify_languages(
            make_labelled_df(spark, [(text, "aa") for text, _ in rows]), model
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(len(rows))] == [
        language for _, language in rows
    ]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    text_with_dominant_suffix = (
        f"{prose(rng, 60_000, 'aa')} {prose(rng, 150_000, 'cc')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "漢字"),
        (5, text_with_dominant_suffix),
        (6, "ka" * 50_000),
    ]
    predictions_df = identify_languages(
        documents(spark, [*rows, rows[3], (None, "KALO, Mi!")]), model
    )
    results = {
        doc_id: tuple(row[1:])
        for doc_id, row in collect_by_doc_id(predictions_df).items()
    }
    assert model.languages == ["bb", "aa", "cc"] and predictions_df.count() == 8
    assert [results[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0)] * 3 + [
        ("bb", pytest.approx(1 / 3))
    ]
    assert [results[doc_id][0] for doc_id in (5, 6, None)] == ["cc", "aa", "aa"]


def test_ignores_invalid_utf8_bytes(spark, model):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, concat('kalo ', string(X'C3FF')) AS text")
    assert identify_languages(docs_df, model).first().lang_pred == "aa"


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert not identify_languages(documents(spark, []), model).collect()
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_model
    ).collect() == [(1, "und", 0)]
