"""Mix data sources to target weights using Pareto order sampling.

Each source's target is first filled with full copies of all its documents. The remainder is sampled with unequal
inclusion probabilities: documents are ranked by the ratio of their random odds to their inclusion odds, and a
predetermined number of them is selected.

A fixed-size sample fixes the number of documents, but the target is in words. Each source is therefore stratified into
bands of similar document length, and each band is sampled separately.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platewise.cluster import checkpoint_reliably, repartition_by_keys, spread
from platewise.llm.arrays import run_start_mask
from platewise.llm.sampling import uniform
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small, join_lookup
from platewise.operators.ordering import with_row_numbers
from platewise.operators.skew import find_hot_keys

BANDS_PER_DOUBLING = 4

# Heavily duplicated rows that need more copies than this are exploded across multiple tasks.
_MAX_COPIES_IN_PLACE = 1000

_BANDS_SCHEMA = "source string, band long, whole long, scale double, drawn long"


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The mix targets ``budget`` times the input word count, with at most ``max_copies`` of any document.

    After the full copies, a document's inclusion probability is proportional to ``size ** length_bias``: 0 samples
    uniformly, and 1 samples in proportion to size.
    """

    budget: float = 1.5
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.length_bias < 0:
            raise ValueError(
                "budget and length_bias must be at least 0, and max_copies at least 1"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``. Sources sort by code point, nulls last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    weight = get(lit([float(weight) for weight in pattern]), pattern_index)
    return with_row_numbers(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source's ``target`` exceeds its cap."""
    cap = col("source_size") * float(config.max_copies)
    has_weight = col("weight") > 0
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = has_weight & (col("weight") * words_per_weight >= cap)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(has_weight & ~is_capped, col("weight"))),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def solve_inclusion_scale(
    sizes: np.ndarray, counts: np.ndarray, target_words: float, length_bias: float
) -> float:
    """Solve for the scale at which the expected number of sampled words equals ``target_words``.

    Inclusion probabilities are ``min(1, scale * size ** length_bias)``, so the longest documents may be capped at 1.
    ``sizes`` must be in descending order, and ``counts`` holds the number of documents of each size.
    """
    word_totals = sizes * counts
    size_weights = sizes**length_bias
    scales = (target_words - (np.cumsum(word_totals) - word_totals)) / np.cumsum(
        (word_totals * size_weights)[::-1]
    )[::-1]
    feasible = np.flatnonzero(scales * size_weights <= 1)
    return float(scales[feasible[0] if len(feasible) else -1])


def _compute_sample_sizes(config: MixConfig, histogram: pa.Table) -> pa.Table:
    """Compute each band's sample size from one source's document size histogram.

    The sample size is the rounded sum of the band's inclusion probabilities. The rounding error, in words, carries
    over to the next band. A source of ``w`` words has fewer than ``sqrt(2 * w)`` distinct sizes, so even the largest
    histogram fits in a single task.
    """
    histogram = histogram.sort_by([("size", "descending")])
    sizes, counts, bands = (
        histogram[name].to_numpy() for name in ("size", "documents", "band")
    )
    full_copies, remaining_words = divmod(
        histogram["target"][0].as_py(), histogram["source_size"][0].as_py()
    )
    scale = solve_inclusion_scale(sizes, counts, remaining_words, config.length_bias)
    probabilities = np.minimum(1, scale * sizes**config.length_bias)

    band_starts = np.flatnonzero(run_start_mask(bands))
    size_stats = (
        np.stack(
            [
                probabilities == 1,
                probabilities,
                probabilities * sizes,
                np.ones(len(sizes)),
            ]
        )
        * counts
    )
    sample_sizes, carry_words = [], 0.0
    for min_docs, expected_docs, expected_words, max_docs in np.add.reduceat(
        size_stats, band_starts, axis=1
    ).T:
        mean_size = expected_words / expected_docs if expected_docs else 1
        sample_sizes.append(
            int(
                np.clip(
                    round(expected_docs + carry_words / mean_size), min_docs, max_docs
                )
            )
        )
        carry_words += expected_words - sample_sizes[-1] * mean_size
    plan_columns = {
        "whole": np.full(len(band_starts), int(full_copies)),
        "scale": np.full(len(band_starts), scale),
        "drawn": sample_sizes,
    }
    return pa.table(
        {
            "source": histogram["source"].take(band_starts),
            "band": bands[band_starts],
            **plan_columns,
        }
    )


def _join_on_source(
    df: DataFrame, lookup: DataFrame, *columns: str, keys: tuple[str, ...] = ("source",)
) -> DataFrame:
    """Add columns from a lookup table with one row per join key, using a null-safe join."""
    join_key = struct(*keys)
    df = df.withColumn("key", join_key)
    hinted_lookup = broadcast_if_small(lookup)
    hot_keys = find_hot_keys(df, ["key"])[0] if hinted_lookup is lookup else None
    return join_lookup(
        df,
        hinted_lookup.withColumn("key", join_key).drop(*keys),
        ["key"],
        *columns,
        hot_keys=hot_keys,
    ).drop("key")


def _document_key() -> Column:
    return struct(col("doc_id"), xxhash64("source", "text").alias("content"))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Build the per-document sampling plan with a single scan of the texts.

    Targets and sample sizes come from a size histogram, and ranks from a global sort.
    """
    docs = spread(docs.selectExpr("doc_id", "string(source) AS source", "text"), docs)
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        _document_key().alias("identity"),
    )
    doc_sizes = checkpoint_reliably(
        doc_sizes.withColumn("band", floor(log2("size") * BANDS_PER_DOUBLING))
    )
    histogram = checkpoint_reliably(
        aggregate(doc_sizes, ["source", "band", "size"], documents="count(*)")
    )

    weights = weights.selectExpr(
        "string(source) AS source", "greatest(nanvl(double(weight), 0D), 0D) AS weight"
    )
    sources = histogram.selectExpr("source", "size * documents AS words").unionByName(
        weights, allowMissingColumns=True
    )
    sources = aggregate(
        sources,
        ["source"],
        source_size="coalesce(sum(words), 0)",
        weight="coalesce(max(weight), 0)",
    )
    sources = _with_targets(checkpoint_reliably(sources), config)

    def plan_source(source_histogram: pa.Table) -> pa.Table:
        return _compute_sample_sizes(config, source_histogram)

    by_source = _join_on_source(
        histogram.filter("size > 0"), sources, "source_size", "target"
    ).groupBy("source")
    bands = checkpoint_reliably(by_source.applyInArrow(plan_source, _BANDS_SCHEMA))
    plan = _join_on_source(
        doc_sizes, bands, "whole", "scale", "drawn", keys=("source", "band")
    )

    probability = least(
        coalesce(col("scale") * F.pow("size", config.length_bias), lit(0.0)), lit(1.0)
    )
    random_value = uniform(config.seed, "identity")
    rank = try_divide(
        random_value * (1 - probability), (1 - random_value) * probability
    )
    plan = plan.withColumns({"inclusion_probability": probability, "rank": rank})
    ranked = with_row_numbers(plan, ["source", "band"], ["rank", "identity"], "place")
    ranked = ranked.withColumn(
        "copies", expr("coalesce(whole + int(place <= drawn), 0)")
    )
    return _join_on_source(
        ranked, sources, "source_size", "target", "copies * size AS taken"
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to include. ``weights`` has ``source`` and ``weight`` columns.

    Returns one row per document: ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken``, ``source``, ``copies``, and the ``inclusion_probability`` of its last copy. Documents are never
    split, so a small source may miss its target by a fraction of a document. Sampling is deterministic given the seed,
    ID, source and text, regardless of partitioning.

    Null and blank texts have size 0 and are never selected. A null source is treated as a separate source. A source
    without a positive weight gets no budget, and duplicate weight entries resolve to the maximum. If every source
    reaches its cap, the mix falls short of the budget. IDs may be null or duplicated: every row counts, and duplicate
    rows get consecutive ranks. Empty input returns no rows.
    """
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion_probability",
    )
    return _build_mix_plan(docs, weights, config).select(*columns)


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate rows according to ``plan_mix``. Rows with the same ID, source and text are interchangeable."""
    copy_counts = aggregate(
        _build_mix_plan(docs, weights, config).filter("copies > 0"),
        ["identity"],
        copies="sum(copies)",
    )
    rows = docs.select(
        struct("*").alias("row"), "doc_id", docs["source"].cast("string"), "text"
    )
    sampled = (
        rows.select("row", _document_key().alias("identity"))
        .dropDuplicates(["identity"])
        .join(copy_counts, "identity")
    )
    unskewed = sampled.filter(f"copies <= {_MAX_COPIES_IN_PLACE}").selectExpr(
        "row", "copies"
    )
    split_expr = f"explode(sequence(copies, 1, -{_MAX_COPIES_IN_PLACE})) AS left"
    skewed = repartition_by_keys(
        sampled.filter(f"copies > {_MAX_COPIES_IN_PLACE}").selectExpr("*", split_expr),
        "identity",
        "left",
    )
    copy_batches = unskewed.union(
        skewed.selectExpr("row", f"least(left, {_MAX_COPIES_IN_PLACE})")
    )
    return copy_batches.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )
