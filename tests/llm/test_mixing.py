"""Tests for weighted per-source targets and the Pareto sampling used to meet them."""

import random
from collections import Counter

import numpy as np
import pytest

from platewise.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    solve_inclusion_scale,
    mix,
    plan_mix,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, table, with_clashing_columns


def make_sized_documents(spark, sizes_by_source, partitions=3):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "source string",
        partitions,
    )


def make_weights_df(spark, *weights):
    return with_clashing_columns(
        table(spark, list(weights), "source string, weight double")
    )


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs_df = make_sized_documents(
        spark, dict.fromkeys([None, "a", "B", "～", "😀", "", "a10", "a2"], [1, 2])
    )
    expected = {"": 3, "B": 1, "a": 2, "a10": 3, "a2": 1, "～": 2, "😀": 3, None: 1}
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = make_sized_documents(
        spark, {"a": [10] * 5, "b": [10] * 60, "c": [10] * 35}
    )
    plan = (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)))
        .toPandas()
        .groupby("source")
    )
    # Of 1500 words, a's share of 750 is capped at 100. Then c's share of 933 is capped at 700, leaving 700 for b.
    assert (
        plan["target"].first().to_dict()
        == plan["taken"].sum().to_dict()
        == {"a": 100, "b": 700, "c": 700}
    )
    assert plan["source_size"].first().to_dict() == {"a": 50, "b": 600, "c": 350}
    assert Counter(plan.get_group("b")["copies"]) == {1: 50, 2: 10}


def test_capped_inclusion_probabilities_yield_target_word_count():
    sizes = np.array([900, 100, 30, 4])
    counts = np.array([1, 3, 10, 50])
    for target_words in (0, 50, 1000, 1699):
        probabilities = np.minimum(
            1, solve_inclusion_scale(sizes, counts, target_words, 1) * sizes
        )
        assert (probabilities * sizes) @ counts == pytest.approx(target_words)


def test_sampling_skewed_sources_meets_targets_and_follows_inclusion_probabilities(
    spark,
):
    rng = random.Random(1)
    counts = {"hot": 6000, "b": 400, "c": 50}
    sizes = {
        source: [int(rng.lognormvariate(3, 1.2)) for _ in range(count)]
        for source, count in counts.items()
    }
    weights_df = make_weights_df(spark, ("hot", 40), ("b", 9), ("c", 0.5))
    config = MixConfig(budget=0.5)
    plan = (
        plan_mix(make_sized_documents(spark, sizes), weights_df, config)
        .toPandas()
        .sort_values("doc_id")
    )
    for _, source_plan in plan.groupby("source"):
        assert source_plan["taken"].sum() == pytest.approx(
            source_plan["target"].iloc[0], rel=0.03
        )
    assert (plan["taken"] == plan["copies"] * plan["size"]).all() and set(
        plan["copies"]
    ) == {0, 1, 2}

    hot_rows = plan[plan["source"] == "hot"]
    for _, size_bucket in hot_rows.groupby(np.digitize(hot_rows["size"], [10, 30, 80])):
        assert size_bucket["copies"].mean() == pytest.approx(
            size_bucket["inclusion_probability"].mean(), abs=0.02
        )
    assert hot_rows["inclusion_probability"].nunique() > 100
    assert set(hot_rows["copies"][hot_rows["inclusion_probability"] == 1]) == {1}

    for seed, should_match in ((0, True), (1, False)):
        other_plan = plan_mix(
            make_sized_documents(spark, sizes, 7),
            weights_df,
            MixConfig(budget=0.5, seed=seed),
        ).toPandas()
        assert (
            other_plan.sort_values("doc_id")["copies"].tolist()
            == plan["copies"].tolist()
        ) == should_match


def test_mix_plan_is_unchanged_without_broadcast(spark, monkeypatch):
    columns = (
        "id AS doc_id",
        "repeat('w ', int(id % 9)) AS text",
        "if(id % 3 = 0, NULL, string(id % 50)) AS source",
    )
    docs_df = spark.range(60_000).selectExpr(*columns)
    expected_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)))
    monkeypatch.setattr("platewise.llm.mixing.broadcast_if_small", lambda df: df)
    assert_same_rows(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2))), expected_df
    )


def test_mix_output_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "w " * 100_000, "a"),
        (None, "x\xa0y\tz", None),
        (4, "", "hollow"),
    ]
    rows += [
        (5, "w", "unlisted"),
        (6, "w", "unweighted"),
        *[(7, "w " * 1000, "repeated")] * 100,
    ]
    weights = [
        ("a", 1),
        ("a", 50),
        (None, 1),
        ("hollow", 5),
        ("unweighted", None),
        ("repeated", 1),
        ("absent", 9),
    ]
    docs_df = documents(spark, rows, "source string")
    weights = make_weights_df(spark, *weights)
    plan = plan_mix(docs_df, weights).collect()
    mixed_df = mix(docs_df, weights)
    copies = Counter()
    for row in plan:
        copies[row.doc_id] += row.copies
    assert len(plan) == len(rows) and +copies == {3: 2, None: 2, 7: 100}
    assert {row.doc_id: row.size for row in plan} == {
        1: 0,
        2: 0,
        3: 100_000,
        None: 2,
        4: 0,
        5: 1,
        6: 1,
        7: 1000,
    }
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and Counter(row.doc_id for row in mixed_df.collect()) == +copies
    )


def test_heavily_duplicated_row_meets_target_without_partition_skew(spark):
    docs_df = spark.range(9001).selectExpr(
        "if(id = 0, 1L, 2L) AS doc_id", "'w' AS text", "'a' AS source"
    )
    partition_ids = (
        mix(docs_df, make_weights_df(spark, ("a", 1)))
        .selectExpr("spark_partition_id() AS task")
        .toPandas()["task"]
    )
    assert (
        len(partition_ids) in (13_501, 13_502)
        and partition_ids.value_counts().max() < len(partition_ids) / 2
    )


def test_handles_oversized_budget_and_empty_input(spark):
    docs_df = make_sized_documents(spark, {"a": [3, 5], "b": [7]})
    empty_df = make_sized_documents(spark, {})
    assert {
        row.copies
        for row in plan_mix(
            docs_df, assign_cyclic_weights(docs_df, (1, 7)), MixConfig(budget=9)
        ).collect()
    } == {2}
    assert not mix(empty_df, assign_cyclic_weights(empty_df, (1,))).collect()
