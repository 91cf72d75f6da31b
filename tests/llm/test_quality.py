"""Tests for importance weights against a reference implementation, and for importance resampling."""

import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.quality import (
    ImportanceModel,
    ResamplingConfig,
    fit_importance_model,
    hash_ngrams,
    filter_resampled,
    resample,
    resampling_config_from_labels,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    table,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_ngram_buckets(text, n_buckets):
    return hash_ngrams(pa.array([text]), n_buckets)[0].ravel().tolist()


def junk(rng, count):
    """Generate synthetic spam in a randomly chosen style."""
    tokens = words(rng, count)
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            f"{tokens[0]} " * count,
        ]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randrange(20, 300)))
        for doc_id in range(600)
    ]


def test_weights_match_target_to_raw_likelihood_ratio(spark, rows):
    raw_rows = rows[:60]
    target_rows = rows[1:5] + rows[101:105]
    model = fit_importance_model(
        documents(spark, raw_rows), documents(spark, target_rows), buckets=500
    )
    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in get_ngram_buckets(text, 500))
        for corpus in (raw_rows, target_rows)
    )
    for doc_id, row in collect_by_doc_id(
        resample(documents(spark, raw_rows), ResamplingConfig(model, 0.5))
    ).items():
        log_ratios = []
        for bucket in get_ngram_buckets(raw_rows[doc_id][1], 500):
            raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 500)
            log_ratios.append(
                log(
                    (target_counts[bucket] + 500 * raw_prob)
                    / (target_counts.total() + 500)
                    / raw_prob
                )
            )
        assert row.log_weight == pytest.approx(
            np.mean(log_ratios) * min(len(log_ratios), 2 * model.passage_tokens)
        )


def test_sample_has_requested_size_and_follows_weights(spark):
    log_ratios = np.zeros(64)
    log_ratios[get_ngram_buckets("heavy", 64)[0]] = log(3)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sampled_ids, repartitioned_ids, reseeded_ids = (
        {
            row.doc_id
            for row in filter_resampled(
                df, ResamplingConfig(ImportanceModel(log_ratios), 0.05, seed=seed)
            ).collect()
        }
        for df, seed in [(docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1)]
    )
    assert (
        len(sampled_ids) == len(reseeded_ids) == 2000
        and sampled_ids == repartitioned_ids != reseeded_ids
    )
    assert np.mean([doc_id % 2 == 0 for doc_id in sampled_ids]) == pytest.approx(
        0.745, abs=0.03
    )


@pytest.mark.parametrize("max_examples", [1000, 80])
def test_drops_unlabelled_spam_and_keeps_unlabelled_prose(spark, rows, max_examples):
    docs_df = documents(spark, rows)
    labels_df = table(
        spark, [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(200)], LABEL_SCHEMA
    )
    config = resampling_config_from_labels(
        docs_df, with_clashing_columns(labels_df), max_examples
    )
    results = collect_by_doc_id(resample(docs_df, config))
    sampled_df = filter_resampled(docs_df, config)
    assert (
        np.mean(
            [results[doc_id].kept == (doc_id % 5 > 0) for doc_id in range(200, 600)]
        )
        > 0.98
    )
    assert sampled_df.dtypes == docs_df.dtypes and set(
        collect_by_doc_id(sampled_df)
    ) == {doc_id for doc_id, row in results.items() if row.kept}


def test_handles_edge_case_rows(spark, rows):
    rng = random.Random(2)
    text_with_spam_suffix = f"{prose(rng, 2000)} {'buy $$$ ' * 8000}"
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, text_with_spam_suffix),
        (-5, prose(rng, 150_000)),
        (None, rows[1][1]),
    ]
    labels = [(doc_id, int(doc_id % 5 > 0), None) for doc_id in range(300)] + [
        (1, 1, 0),
        (None, 1, 0),
        (5, None, 1),
    ]
    docs_df = documents(spark, [*rows, *edge_case_rows, rows[2], rows[5]])
    results = resample(
        docs_df,
        resampling_config_from_labels(docs_df, table(spark, labels, LABEL_SCHEMA)),
    ).collect()
    sampled_counts = Counter(row.doc_id for row in results if row.kept)
    assert len(results) == docs_df.count()
    assert [sampled_counts[doc_id] for doc_id in (-1, -2, -3, -4, -5, None, 2, 5)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        0,
    ]


def test_keeps_all_rows_when_labels_are_empty_and_handles_empty_input(spark, rows):
    for docs_df in (documents(spark, rows[:20]), documents(spark, [])):
        results = resample(
            docs_df,
            resampling_config_from_labels(docs_df, table(spark, [], LABEL_SCHEMA)),
        ).collect()
        assert [(row.log_weight, row.kept) for row in results] == [
            (0, True)
        ] * docs_df.count()
