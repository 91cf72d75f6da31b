"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage processes text of any length without
truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.cli import main
from platewise.llm import decontamination, jaccard, mixing, packing, quality
from platewise.llm.jobs import SOURCE_WEIGHTS, read_input
from platewise.llm.tokenizer import Vocabulary
from platewise.sources.filesystem import generate_run_name
from platewise.workspace import Source, Workspace


def select_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Sample documents that resemble those labelled as high quality.

    Null and blank texts are dropped. Duplicate rows get the same score, so they are kept or dropped together. A null
    ID is treated like any other ID.
    """
    labels = read_input(spark, sf_dir, "labels")
    return quality.filter_resampled(
        docs, quality.resampling_config_from_labels(docs, labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Rows that share an ID are deduplicated to one row. Texts with no words never match another text, and all rows with
    a null ID are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows are filtered on text alone, so IDs may be null or duplicated. Null and empty texts are kept.
    """
    return decontamination.drop_leaks(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    Texts with no words are dropped. Null is treated as a separate source, and duplicate rows are counted individually.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Tokenize the documents and pack them into fixed-length sequences.

    Null texts are skipped. Empty texts, duplicate rows and rows with a null ID are all included.
    """
    return packing.pack_tokens(docs, Vocabulary.read())


STAGES = [
    ("select_by_quality", select_by_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("pack_token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Apply the stages to ``documents``, and return the packed sequences.

    Each stage's output is written as Parquet to a new directory under ``corpus`` and read back by the next stage.
    """
    docs = read_input(spark, sf_dir, "documents")
    run_dir = Workspace(spark, sf_dir).output_path(f"corpus/{generate_run_name()}")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(available={"run": run})
