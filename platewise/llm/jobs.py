"""Jobs that run the operators on a directory of tables, using their production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platewise.llm import (
    decontamination,
    jaccard,
    language,
    licences,
    mixing,
    packing,
    passages,
    quality,
    top_k,
)
from platewise.llm.tokenizer import Vocabulary
from platewise.sources.filesystem import generate_run_name
from platewise.workspace import Source, Workspace

SOURCE_WEIGHTS = (3, 1, 2)


def read_input(spark: SparkSession, tables: Source, name: str) -> DataFrame:
    return spark.read.parquet(Workspace(spark, tables).input_path(name))


def identify_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Train on two thirds of the documents, then predict every document's language from its text alone."""
    docs = read_input(spark, source, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    return decontamination.find_leaks(
        read_input(spark, source, "documents"), read_input(spark, source, "benchmark")
    )


def search_embeddings(
    spark: SparkSession, source: Source, query_every: int = 50, scale: int = 256
) -> DataFrame:
    """Find the five nearest neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_input(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", scale).alias("vector")
    )
    return top_k.top_k_search(vectors, vectors.filter(col("vec_id") % query_every == 0))


def scan_licences(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the licences in each document."""
    return licences.scan_licences(read_input(spark, source, "documents"))


def remove_repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate long passages across the documents, keeping only the first occurrence of each."""
    return passages.remove_repeated_passages(read_input(spark, source, "documents"))


def pack_token_ids(
    spark: SparkSession, source: Source, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize the documents and write them as packed training sequences to a new directory under ``packed_tokens``."""
    sequences = packing.pack_tokens(
        read_input(spark, source, "documents"), Vocabulary.read(vocabulary)
    )
    return packing.write_packed(
        sequences,
        Workspace(spark, source).output_path(f"packed_tokens/{generate_run_name()}"),
    )


def group_similar_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a near-duplicate group and count the documents similar to it."""
    return jaccard.find_similarity_groups(read_input(spark, source, "documents"))


def resample_by_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag whether it is sampled."""
    docs = read_input(spark, source, "documents")
    return quality.resample(
        docs,
        quality.resampling_config_from_labels(
            docs, read_input(spark, source, "labels")
        ),
    )


def mix_sources(
    spark: SparkSession, source: Source, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many words each document contributes to the mix, cycling ``weights`` over sources in name order."""
    docs = read_input(spark, source, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, weights))
