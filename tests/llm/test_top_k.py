"""Tests for top-k search against a brute-force ranking of all scores."""

import random

import pytest

from platewise.llm import top_k
from platewise.llm.top_k import SearchConfig, quantize, top_k_search
from tests.llm.corpus import table, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(table(spark, rows, "vec_id long, vector array<long>"))


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(spark, rows, queries, config=SearchConfig()):
    return sorted(
        top_k_search(
            make_vectors_df(spark, rows), make_vectors_df(spark, queries), config
        ).collect()
    )


@pytest.mark.parametrize(
    ("rule", "spread"),
    [
        (SearchConfig(), 99),
        (SearchConfig(3, 4, block_values=200), 1),
        (SearchConfig(7, 3), 2**28),
    ],
)
def test_results_match_brute_force(spark, rule, spread):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(10)] for _ in range(800)]
    vectors += [vectors[0]] * 400 + [[0] * 10]
    rows = list(zip(rng.sample(range(-999, 10**15), len(vectors)), vectors))
    assert search(spark, rows, rows[::30], rule) == brute_force_top_k(
        rows, rows[::30], rule.k
    )


def test_finds_best_match_that_is_not_top_ranked_in_any_dimension(spark):
    rows = [
        (0, [60, 60]),
        *(
            (sign * n, [100 + n, -100][::sign])
            for n in range(1, 99)
            for sign in (1, -1)
        ),
    ]
    assert search(spark, rows, [(1000, [1, 1])], SearchConfig(k=1)) == [
        (1000, 1, 0, 120)
    ]


def test_threshold_prunes_most_entries(spark, monkeypatch):
    rng = random.Random(1)
    counts = []
    original = top_k._entries_from_threshold
    rows = [
        (vec_id, [round(rng.gauss(0, 30)) for _ in range(16)]) for vec_id in range(5000)
    ]

    def record_count(*args):
        counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(top_k, "_entries_from_threshold", record_count)
    queries = [*rows[:10], *((-n, [0] * 16) for n in range(1, 11))]
    assert search(spark, rows, queries) == brute_force_top_k(rows, queries, 5)
    assert counts[0] < 0.03 * len(rows) * len(queries)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [1, 1, 1, 9, 9])]
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
        (7, [2**62]),
        (1, [1, 2, 3]),
        (2, [5]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows[:3] + invalid_rows
    ) == brute_force_top_k(valid_rows, valid_rows[:3], 5)
    assert (
        search(spark, [], valid_rows)
        == search(spark, valid_rows, [])
        == search(spark, valid_rows[:1], valid_rows[:1])
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark,
        [([0.5, -0.001, 0.00391, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        1,
        None,
        None,
        None,
    ]
