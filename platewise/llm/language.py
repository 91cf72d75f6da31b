"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

A known word is scored by its log frequency in each language. An unknown word is scored by the mean log frequency of
its known n-grams, at the longest length with any match. A language that lacks the word or n-gram gets a smoothing floor
instead, so only a feature's log ratio to that floor (``lead``) is stored. The predicted language is the one with the
highest total over a text's words.

The most common words are sent to every task and scored during the scan. All other words are scored with joins, so
the vocabulary can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    desc,
    expr,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from platewise.cluster import (
    checkpointed,
    checkpoint_reliably,
    repartition_by_keys,
    spread,
)
from platewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    expand_row_indices,
    hash_spans,
    sizes_to_offsets,
    find_in_sorted,
    to_struct_list_array,
)
from platewise.llm.words import (
    WordSpans,
    apply_text_udf,
    extract_normalised_words,
    slice_text_batches,
    valid_utf8_text,
)
from platewise.operators.grouping import aggregate
from platewise.operators.joins import broadcast_if_small, join_lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Features are keyed by their length in characters, with length 0 reserved for whole words.
_WHOLE_WORD_LENGTH = 0
_COUNT_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_LOG_RATIOS = 400_000

_SCORES_DDL = "struct<has_letter: boolean, totals: array<double>, others: array<struct<word: string, n: long>>>"


def _extract_word_strings(words: WordSpans, indices: np.ndarray) -> pa.Array:
    starts = words.starts[indices]
    lengths = words.ends[indices] - words.starts[indices]
    rows, byte_offsets = expand_row_indices(lengths)
    return to_binary_array(
        words.data[starts[rows] + byte_offsets], sizes_to_offsets(lengths)
    ).cast(pa.string())


def _word_features_expr(length: int) -> str:
    """Return a SQL expression for a word's features of the given length.

    Words are padded with spaces to mark their boundaries. A lone space is excluded, because it would count as evidence
    even for an unseen script.
    """
    if length == _WHOLE_WORD_LENGTH:
        return "array(word)"
    return f"array_remove(regexp_extract_all(' ' || word || ' ', '(?=(.{{{length}}}))'), ' ')"


class CommonWords:
    """In-memory lookup from the hashes of common words to their per-language log ratios."""

    def __init__(self, table: pa.Table, n_languages: int):
        word_bytes, offsets = get_bytes_and_offsets(table["feature"])
        hashes = hash_spans(word_bytes, offsets[:-1], offsets[1:])
        log_ratios = table["leads"].take(np.argsort(hashes)).combine_chunks()
        self.keys = np.sort(hashes)
        self.offsets = log_ratios.offsets.to_numpy()
        self.n_languages = n_languages
        self.languages, self.leads = (
            field.to_numpy() for field in log_ratios.flatten().flatten()
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-language totals over common words, and counts of its unmatched words (``others``)."""
        words = extract_normalised_words(texts, digits=False)
        unique_hashes, first_indices, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        matched, key_indices = find_in_sorted(self.keys, unique_hashes)
        rows, entry_offsets = expand_row_indices(
            self.offsets[key_indices + 1] - self.offsets[key_indices]
        )
        entry_indices = self.offsets[key_indices][rows] + entry_offsets
        text_indices = words.texts()
        languages = self.languages[entry_indices]
        log_ratios = self.leads[entry_indices]
        totals = np.zeros((len(texts), self.n_languages))
        for language in np.flatnonzero(np.bincount(languages)):
            scores = np.bincount(
                matched[rows], log_ratios * (languages == language), len(unique_hashes)
            )
            totals[:, language] = np.bincount(text_indices, scores[inverse], len(texts))

        is_unmatched = (np.bincount(matched, minlength=len(unique_hashes)) == 0)[
            inverse
        ]
        pair_keys, counts = np.unique(
            text_indices[is_unmatched] * len(unique_hashes) + inverse[is_unmatched],
            return_counts=True,
        )
        text_ids, word_ids = np.divmod(pair_keys, max(len(unique_hashes), 1))
        columns = {
            "has_letter": pc.match_substring_regex(texts, r"\pL"),
            "totals": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.n_languages, totals.ravel()
            ),
            "others": to_struct_list_array(
                text_ids,
                len(texts),
                word=_extract_word_strings(words, first_indices[word_ids]),
                n=counts,
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``features`` holds the log ratios (``leads``) for each ``length`` and ``feature``. ``languages`` is sorted by
    descending training word count.
    """

    languages: list[str]
    longest: int
    features: DataFrame
    common: CommonWords

    def _mean_leads(self, words: DataFrame, length: int) -> DataFrame:
        """Average the known features' log ratios per ``key`` and ``language``. ``word`` is set only if none match."""
        known_features = self.features.filter(f"length = {length}").select(
            "feature", "leads"
        )
        if length != _WHOLE_WORD_LENGTH:
            known_features = broadcast_if_small(
                known_features, _MAX_BROADCAST_LOG_RATIOS // max(len(self.languages), 1)
            )
        word_features = words.selectExpr(
            "key",
            "word",
            f"posexplode_outer({_word_features_expr(length)}) AS (place, feature)",
        )
        # A word can be as long as a whole text, so keep it only on its first feature row to limit shuffle size.
        word_features = join_lookup(
            word_features.withColumn("word", expr("if(place > 0, NULL, word)")),
            known_features,
            ["feature"],
            "leads",
        )
        word_features = word_features.selectExpr(
            "key", "word", "posexplode_outer(leads)"
        ).selectExpr("key", "word", "pos", "col.*")
        agg_exprs = {
            "word": "max(word)",
            "lead": "sum(lead)",
            "hits": "count_if(pos = 0)",
        }
        sums = aggregate(
            word_features.repartition("key"), ["key", "language"], **agg_exprs
        )
        sums = sums.withColumn("hits", F.sum("hits").over(Window.partitionBy("key")))
        return sums.filter("hits = 0 OR lead IS NOT NULL").selectExpr(
            "key",
            "language",
            "float(try_divide(lead, hits)) AS lead",
            "if(hits = 0, word, NULL) AS word",
        )

    def evidence(self, words: DataFrame) -> DataFrame:
        """Return each word's log ratio (``lead``) by ``key`` and ``language``, at the first matching backoff level."""
        level_scores = []
        for length in (_WHOLE_WORD_LENGTH, *range(self.longest, 0, -1)):
            level_scores.append(checkpoint_reliably(self._mean_leads(words, length)))
            words = level_scores[-1].filter("word IS NOT NULL")
            if words.isEmpty():
                break
        return reduce(DataFrame.union, level_scores).filter("word IS NULL").drop("word")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for batch_slice in slice_text_batches(texts, _COUNT_BATCH_BYTES):
                words = extract_normalised_words(texts[batch_slice], digits=False)
                _, first_indices, counts = np.unique(
                    words.hashes(), return_index=True, return_counts=True
                )
                columns = {
                    "lang": pa.repeat(language, len(counts)),
                    "word": _extract_word_strings(words, first_indices),
                    "n": counts,
                }
                yield pa.record_batch(columns)


def count_features(docs: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count the occurrences (``n``) of each ``feature`` per ``lang`` across all labelled texts.

    N-grams are extracted from distinct words, so their cost scales with the vocabulary rather than the corpus.
    """
    labelled = spread(
        docs.select(docs["lang"].cast("string"), valid_utf8_text()).dropna(), docs
    )
    word_counts = labelled.mapInArrow(_count_words, "lang string, word string, n long")
    word_counts = aggregate(
        repartition_by_keys(word_counts, "word"), ["lang", "word"], n="sum(n)"
    )
    feature_exprs = ", ".join(
        _word_features_expr(length) for length in range(max_ngram_length + 1)
    )
    features = word_counts.selectExpr(
        "lang", "n", f"posexplode(array({feature_exprs})) AS (length, features)"
    )
    features = features.selectExpr(
        "lang", "length", "n", "explode(features) AS feature"
    )
    return aggregate(features, ["lang", "length", "feature"], n="sum(n)")


def _with_log_ratios(
    counts: DataFrame, language_stats: DataFrame, languages: list[str]
) -> DataFrame:
    """Compute log ratios to the smoothing floor: half the lowest frequency in any language at that feature length."""
    floor = F.min(col("least") / col("total")).over(Window.partitionBy("length")) / 2
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    floors = language_stats.withColumns(
        {"language": language_index.cast("int"), "floor": floor * col("total")}
    )
    log_ratios_expr = "collect_list(struct(language, float(ln(n / floor)) AS lead))"
    counts_with_floor = counts.join(broadcast_if_small(floors), ["lang", "length"])
    return aggregate(
        counts_with_floor, ["length", "feature"], leads=log_ratios_expr, n="sum(n)"
    )


def _collect_most_common_words(features: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words that fit in ``max_bytes``, taking whole log-frequency buckets."""
    words = features.filter(f"length = {_WHOLE_WORD_LENGTH}").withColumn(
        "band", F.floor(8 * log2("n"))
    )
    buckets = aggregate(
        words, ["band"], size="sum(octet_length(feature) + 12 + 8 * size(leads))"
    ).collect()
    selected = [
        bucket
        for bucket, _ in buckets
        if sum(size for other, size in buckets if other >= bucket) <= max_bytes
    ]
    return words.filter(col("band").isin(selected)).select("feature", "leads").toArrow()


def fit_language_model(
    docs: DataFrame, max_ngram_length: int = 5, broadcast_bytes: int = 32 << 20
) -> LanguageModel:
    """Fit a model on all words, and n-grams of up to ``max_ngram_length`` characters, from rows with non-null ``lang``.

    Duplicate rows are counted. ``broadcast_bytes`` caps the lookup sent to every task and does not affect predictions.
    """
    with checkpointed(count_features(docs, max_ngram_length)) as counts:
        language_stats = checkpoint_reliably(
            aggregate(counts, ["lang", "length"], total="sum(n)", least="min(n)")
        )
        top_languages = (
            language_stats.filter(f"length = {_WHOLE_WORD_LENGTH}")
            .orderBy(desc("total"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(top_languages) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, so it cannot be a column of languages"
            )
        languages = [row["lang"] for row in top_languages]
        features = checkpoint_reliably(
            _with_log_ratios(counts, language_stats, languages)
        )
    common_words = CommonWords(
        _collect_most_common_words(features, broadcast_bytes), len(languages)
    )
    return LanguageModel(languages, max_ngram_length, features, common_words)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its normalised likelihood (``score``, from 0 to 1) for each document.

    Predictions use only ``text``, without truncation. Text that is null or has no letters gets ``und`` with score 0, as
    does all text if the model has no languages. Ties, such as for an unseen script, go to the language with the most
    training words. Rows are scored independently, so null and duplicate ids have no effect. Empty input returns no rows.
    """
    scored = spread(docs.select("doc_id", "text"), docs).withColumn(
        "scored", apply_text_udf(model.common.score, _SCORES_DDL)
    )
    doc_scores = checkpoint_reliably(
        scored.select("doc_id", "scored.*", monotonically_increasing_id().alias("row"))
    )
    unmatched_words = doc_scores.selectExpr("row", "inline(others)").withColumn(
        "key", xxhash64("word")
    )
    log_ratios = unmatched_words.join(
        model.evidence(unmatched_words.select("key", "word").distinct()), "key"
    )
    log_ratios = aggregate(log_ratios, ["row", "language"], lead="sum(n * lead)")
    log_ratios = aggregate(
        log_ratios,
        ["row"],
        leads="map_from_entries(collect_list(struct(language, lead)))",
    )

    totals_expr = "transform(totals, (total, language) -> total + coalesce(leads[language], 0)) AS totals"
    doc_scores = doc_scores.join(log_ratios, "row", "left").selectExpr(
        "doc_id", "has_letter", totals_expr
    )
    doc_scores = doc_scores.withColumn(
        "best", when(col("has_letter"), array_max("totals"))
    )
    best_language = get(
        lit(model.languages), (array_position("totals", col("best")) - 1).cast("int")
    )
    probability = expr(
        "try_divide(1, aggregate(totals, 0D, (all, total) -> all + exp(total - best)))"
    )
    predictions = doc_scores.select(
        "doc_id",
        best_language.cast("string").alias("lang_pred"),
        probability.alias("score"),
    )
    return predictions.fillna({"lang_pred": UNDETERMINED, "score": 0.0})
