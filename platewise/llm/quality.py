"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k``
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count_if, expr, lit

from platewise.cluster import checkpoint_reliably, run_concurrently, spread
from platewise.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask
from platewise.llm.sampling import uniform
from platewise.llm.words import (
    WORDS_AND_PUNCTUATION,
    apply_text_udf,
    split,
    slice_text_batches,
    valid_utf8_text,
)
from platewise.operators.grouping import aggregate
from platewise.operators.ordering import with_row_numbers

MAX_BUCKETS = 1 << 22

# The target model uses the raw distribution as a prior, weighted as this many n-grams per bucket.
_PRIOR_PER_BUCKET = 1.0

_MIN_PLAUSIBLE_WEIGHT = 0.01

_START, _DITTO = np.uint64(1), np.uint64(2)


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two rows of bucket ids (each token's unigram and the bigram ending in it) and each token's text index.

    Tokens are case-sensitive runs of word characters or punctuation. Consecutive repeats are replaced with a sentinel
    so that repeating a high-scoring word does not produce a high-scoring text.
    """
    words = split(texts, WORDS_AND_PUNCTUATION)
    tokens = words.hashes()
    text_indices = words.texts()
    is_text_start = run_start_mask(text_indices)
    tokens = np.where(is_text_start | run_start_mask(tokens), tokens, _DITTO)
    bigrams = mix64(
        np.where(is_text_start, _START, np.roll(tokens, 1)) * GOLDEN_RATIO_64 + tokens
    )
    return (np.stack([tokens, bigrams]) % np.uint64(buckets)).view(
        np.int64
    ), text_indices


def count_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in slice_text_batches(batch["text"]):
                counts += np.bincount(
                    hash_ngrams(batch["text"][chunk], buckets)[0].ravel(),
                    minlength=buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = aggregate(partial_counts, ["bucket"], n="sum(n)").toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability.

    A text longer than ``passage_tokens`` is normalised to that length, so every token contributes but length alone
    does not determine selection. The fewer target n-grams there are per bucket, the more the model overfits, scoring
    its training documents above equally good ones; ``optimism`` estimates this bias per n-gram.
    """

    log_ratios: np.ndarray
    optimism: float = 0.0
    passage_tokens: int = 128

    def least_plausible(self) -> float:
        """Return the lowest log weight that overfitting or chance could explain for a text from the target."""
        return -2 * self.passage_tokens * self.optimism + log(_MIN_PLAUSIBLE_WEIGHT)

    def log_weights(self, texts: pa.Array) -> pa.Array:
        buckets, text_indices = hash_ngrams(texts, len(self.log_ratios))
        lengths = np.bincount(text_indices, minlength=len(texts))
        sums = np.bincount(
            text_indices, self.log_ratios[buckets].sum(axis=0), len(texts)
        )
        return pa.array(
            sums * self.passage_tokens / np.maximum(lengths, self.passage_tokens),
            mask=lengths == 0,
        )


def fit_importance_model(
    raw: DataFrame, target: DataFrame, buckets: int = 1 << 14
) -> ImportanceModel:
    """Fit the raw and target models on each DataFrame's ``text`` column. With no target text, all weights are 1."""
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"the model goes to every task, so it may have from 1 to {MAX_BUCKETS} buckets"
        )
    raw_counts, target_counts = run_concurrently(
        raw.sparkSession,
        lambda: count_buckets(spread(raw.select("text"), raw), buckets),
        lambda: count_buckets(target, buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    prior = _PRIOR_PER_BUCKET * buckets
    total = target_counts.sum() + prior
    return ImportanceModel(
        np.log((target_counts / raw_probs + prior) / total),
        optimism=buckets / (2 * total),
    )


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. Noise is derived from ``seed`` and the document ids, so reruns are deterministic.

    The sample size ``k`` is the larger of ``share`` of the non-blank documents, rounded up, and the number of
    documents with a log weight of at least ``room_from``.
    """

    model: ImportanceModel
    share: float
    room_from: float = inf
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(f"share must be from 0 to 1, not {self.share}")

    def log_weight(self) -> Column:
        return apply_text_udf(self.model.log_weights, "double")

    def key(self, log_weight: Column) -> Column:
        return log_weight - F.log(-F.log(uniform(self.seed, "doc_id")))


def resampling_config_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 500_000
) -> ResamplingConfig:
    """Build a resampling config that targets documents labelled ``quality`` 1 and not ``toxic``.

    The target model is fitted on a random sample of at most ``max_examples`` of them, whose ids are broadcast; the
    raw model is fitted on all documents. The sampling fraction is the positive quality label rate, and the sample size
    is at least the number of documents that could plausibly come from the target. Null quality labels are ignored,
    and a document with several labels gets the worst one. With no positive labels, all weights are 1.
    """
    doc_labels = aggregate(
        labels, ["doc_id"], good="min(int(quality = 1))", toxic="bool_or(toxic <=> 1)"
    )
    is_example = expr("good = 1 AND NOT toxic")
    random_key = uniform(1, "doc_id")
    positive_rate, num_examples = doc_labels.agg(
        avg("good"), count_if(is_example)
    ).first()
    # Pre-filter to about twice the sample size so that each task does not emit a full sample of its own.
    examples = doc_labels.filter(
        is_example & (random_key * num_examples <= 2 * max_examples)
    ).select("doc_id")
    examples = examples.orderBy(random_key, "doc_id").limit(max_examples)
    target = docs.select("doc_id", "text").join(
        broadcast(examples), "doc_id", "left_semi"
    )
    model = fit_importance_model(docs, target)
    return ResamplingConfig(
        model, positive_rate or 0.0, room_from=model.least_plausible()
    )


def _draw(docs: DataFrame, config: ResamplingConfig) -> tuple[DataFrame, float]:
    """Return each document's log weight and sample key, along with the minimum key in the sample."""
    weights = docs.select("doc_id", config.log_weight().alias("log_weight"))
    keyed = checkpoint_reliably(
        weights.withColumn("sample_key", config.key(col("log_weight")))
    )
    count, min_size = keyed.agg(
        F.count("log_weight"), count_if(col("log_weight") >= config.room_from)
    ).first()
    sample_size = max(ceil(config.share * count), min_size)
    if not sample_size:
        return keyed, inf
    ranked = with_row_numbers(
        keyed.selectExpr("-sample_key AS descending").dropna(),
        [],
        ["descending"],
        "place",
    )
    return keyed, -ranked.filter(f"place = {sample_size}").first()["descending"]


def resample(docs: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return one row per document: ``doc_id``, ``log_weight``, ``sample_key`` (log weight plus noise) and ``kept``.

    Null or blank texts have a null weight and are never kept. Long texts are not truncated. Rows tied at the cutoff
    are all kept, so duplicate rows are kept or dropped together. A null id is treated like any other id. Empty input
    returns no rows.
    """
    keyed, cutoff = _draw(spread(docs.select("doc_id", "text"), docs), config)
    return keyed.withColumn("kept", coalesce(col("sample_key") >= cutoff, lit(False)))


def filter_resampled(docs: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return the rows that ``resample`` keeps. Weights are recomputed on read to avoid shuffling the texts."""
    docs = spread(docs, docs)
    _, cutoff = _draw(docs, config)
    return docs.filter(config.key(config.log_weight()) >= cutoff)
