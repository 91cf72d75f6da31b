"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices. For a given query, each slice yields a partial score per row, and a row's
score is the sum of its ``m`` partial scores.

1. Each task finds its local top ``k`` rows per slice and computes their full scores. The ``k``-th best of these is a
   cutoff: a lower bound on the true top ``k`` scores.
2. The cutoffs are broadcast. A row that reaches a cutoff scores at least ``cutoff / m`` in some slice, so tasks emit
   every row that meets this uniform threshold. Rows that meet it in every slice tighten the cutoff, and any other row
   is pruned if its upper bound, with the missing partial scores just under the threshold, is below the new cutoff.
3. The remaining candidates are looked up and scored exactly.

Queries are processed in blocks of bounded size, and each block is searched against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from platewise.cluster import checkpoint_reliably, repartition_by_keys
from platewise.llm.arrays import expand_row_indices
from platewise.operators.grouping import aggregate

# Inner products of vectors below this squared norm fit in 64 bits, with headroom for the score bounds.
MAX_SQUARED_LENGTH = float(1 << 62)

_LOWEST = -(1 << 62)
_HIGHEST_ID = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE_INT = 1 << 53
_QUERIES_PER_PRODUCT = 64


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: ``k`` results per query, with queries broadcast in blocks of about ``block_values`` values."""

    k: int = 5
    slices: int = 2
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.k, self.slices, self.block_values) < 1:
            raise ValueError("k, slices and block_values must be at least 1")


def quantize(embedding: str, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is not finite."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    norm_in_range = f"aggregate(vector, 0D, (total, x) -> total + double(x) * x) < {MAX_SQUARED_LENGTH}"
    return aggregate(
        vectors.filter(f"vec_id IS NOT NULL AND {norm_in_range}"),
        ["vec_id"],
        vector="min(vector)",
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    rows, cols = expand_row_indices(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = cols < width
    matrix[rows[in_bounds], cols[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


@dataclass(frozen=True)
class _PartialScores:
    """Partial scores for a chunk of queries, indexed by (slice, query, row). Rows are sorted by id."""

    queries: np.ndarray
    vec_ids: np.ndarray
    entries: np.ndarray
    is_own: np.ndarray


def _iter_partial_scores(
    batches: Iterator[pa.RecordBatch], block: Broadcast, slices: int
) -> Iterator[_PartialScores]:
    query_ids, queries = block.value
    for batch in batches:
        batch = batch.sort_by("vec_id")
        vec_ids = batch["vec_id"].to_numpy()
        rows = _to_matrix(batch["vector"], queries.shape[1])
        bound = (
            int(np.abs(queries).max(initial=0))
            * int(np.abs(rows).max(initial=0))
            * rows.shape[1]
        )
        exact_type = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
        row_slices = (
            rows.astype(exact_type).reshape(len(rows), slices, -1).transpose(1, 2, 0)
        )
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            query_idx = np.arange(
                start, min(start + _QUERIES_PER_PRODUCT, len(queries))
            )
            query_slices = (
                queries[query_idx]
                .astype(exact_type)
                .reshape(len(query_idx), slices, -1)
                .transpose(1, 0, 2)
            )
            partial_scores = (query_slices @ row_slices).astype(np.int64)
            yield _PartialScores(
                query_idx,
                vec_ids,
                partial_scores,
                query_ids[query_idx, None] == vec_ids,
            )


def _compute_local_top_k(
    rows: DataFrame, block: Broadcast, config: SearchConfig
) -> DataFrame:
    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partials in _iter_partial_scores(batches, block, config.slices):
            remaining = np.where(partials.is_own, _LOWEST, partials.entries)
            is_top_k = np.zeros_like(partials.is_own)
            for _ in range(config.k):
                best = remaining.argmax(axis=2)
                is_top_k[np.arange(len(is_top_k)), best] = True
                np.put_along_axis(remaining, best[..., None], _LOWEST, axis=2)
            query_idx, row_idx = np.nonzero(is_top_k & ~partials.is_own)
            scores = partials.entries[:, query_idx, row_idx].sum(axis=0)
            order = np.lexsort((-scores, query_idx))
            order = order[expand_row_indices(np.bincount(query_idx))[1] < config.k]
            columns = (
                partials.queries[query_idx[order]],
                partials.vec_ids[row_idx[order]],
                scores[order],
            )
            yield pa.record_batch(list(columns), ["query", "vec_id", "score"])

    return rows.mapInArrow(select_top_k, "query long, vec_id long, score long")


def _entries_from_threshold(
    rows: DataFrame, block: Broadcast, cutoffs: Broadcast, slices: int
) -> DataFrame:
    """Return rows that meet the threshold in any slice (``complete`` if in all), with score upper bound ``most``."""

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kth_scores, kth_ids = cutoffs.value
        for partials in _iter_partial_scores(batches, block, slices):
            # Rows with a higher id than the k-th row must exceed the cutoff, which avoids emitting many ties.
            min_scores = kth_scores[partials.queries, None] + (
                partials.vec_ids > kth_ids[partials.queries, None]
            )
            thresholds = -(-min_scores // slices)
            meets_threshold = partials.entries >= thresholds
            query_idx, row_idx = np.nonzero(
                meets_threshold.any(axis=0) & ~partials.is_own
            )
            known = meets_threshold[:, query_idx, row_idx]
            upper = np.where(
                known,
                partials.entries[:, query_idx, row_idx],
                thresholds[query_idx, row_idx] - 1,
            ).sum(axis=0)
            columns = (
                partials.queries[query_idx],
                partials.vec_ids[row_idx],
                known.all(axis=0),
                upper,
            )
            yield pa.record_batch(
                list(columns), ["query", "vec_id", "complete", "most"]
            )

    return rows.mapInArrow(
        emit_candidates, "query long, vec_id long, complete boolean, most long"
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Rank and keep the top ``k`` rows per query. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).filter(col("rank") <= k)


def _search_block(
    rows: DataFrame, queries: pa.Table, width: int, config: SearchConfig
) -> DataFrame:
    spark = rows.sparkSession
    block = spark.sparkContext.broadcast(
        (queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], width))
    )
    kth = (
        _rank_top_k(_compute_local_top_k(rows, block, config), config.k)
        .filter(f"rank = {config.k}")
        .toArrow()
    )
    kth_scores = np.full(len(queries), _LOWEST)
    kth_ids = np.full(len(queries), _HIGHEST_ID)
    kth_scores[kth["query"].to_numpy()], kth_ids[kth["query"].to_numpy()] = (
        kth["score"],
        kth["vec_id"],
    )

    cutoffs = spark.sparkContext.broadcast((kth_scores, kth_ids))
    entries = checkpoint_reliably(
        _entries_from_threshold(rows, block, cutoffs, config.slices)
    )
    block.unpersist()
    cutoffs.unpersist()
    complete = _rank_top_k(
        entries.filter("complete").selectExpr("query", "vec_id", "most AS score"),
        config.k,
    )
    bounds = broadcast(
        complete.filter(f"rank = {config.k}").selectExpr("query", "score AS cutoff")
    )
    candidates = (
        entries.filter("NOT complete")
        .join(bounds, "query", "left")
        .filter("cutoff IS NULL OR most >= cutoff")
    )

    indexed = pa.table(
        {
            "query": np.arange(len(queries)),
            "query_id": queries["vec_id"],
            "asked": queries["vector"],
        }
    )
    query_df = broadcast(
        spark.createDataFrame(indexed, "query long, query_id long, asked array<long>")
    )
    product = "aggregate(zip_with(asked, vector, (x, y) -> coalesce(x * y, 0)), 0L, (total, x) -> total + x) AS score"
    rescored = (
        candidates.join(rows, "vec_id")
        .join(query_df, "query")
        .selectExpr("query", "vec_id", product)
    )
    top_k = _rank_top_k(rescored.union(complete.drop("rank")), config.k)
    return top_k.join(query_df, "query").select("query_id", "rank", "vec_id", "score")


def top_k_search(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A row with the query's own id is excluded. Ties are broken
    by the smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if the id, the vector or any component is null, or if their scores could overflow 64 bits.
    Shorter or empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, the result is empty.
    """
    # Duplicate vectors tie for every query, so only the first k + 1 can appear in the results.
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = (
        _clean_vectors(vectors)
        .withColumn("place", row_num)
        .filter(col("place") <= config.k + 1)
        .drop("place")
    )
    rows, queries = checkpoint_reliably(
        repartition_by_keys(rows, "vec_id")
    ), checkpoint_reliably(_clean_vectors(queries))

    num_queries, max_dim = queries.agg(count("*"), F.max(size("vector"))).first()
    width = config.slices * ceil((max_dim or 1) / config.slices)
    num_blocks = ceil(max(num_queries, 1) * width / config.block_values)
    query_blocks = (
        queries.filter(pmod(xxhash64("vec_id"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    results = (
        checkpoint_reliably(_search_block(rows, block.toArrow(), width, config))
        for block in query_blocks
    )
    return reduce(DataFrame.union, results)
