"""Feature rows packed into matrix blocks for iterative algorithms."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil
from operator import itemgetter
from types import MappingProxyType
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.cluster import checkpointed
from platewise.functions.literals import quoted
from platewise.operators.counters import Rate

# Sized so that a block's widest activations fit in the CPU cache.
BLOCK_ROWS = 2048

# The result of a pass: a possibly nested mapping of scalars and arrays that are summed across blocks and tasks.
Sums = dict[Hashable, Any]
Encoder = Callable[[np.ndarray], np.ndarray]

NO_RATES: Mapping[str, Rate] = MappingProxyType({})

# Above this many partitions, partial sums are tree-aggregated before they are collected.
_MAX_SUMS_AT_ONCE = 64

# A longer lineage would retain more shuffle files and need more recomputation after a failure.
_ROUNDS_PER_JOB = 8


class Block(NamedTuple):
    inputs: np.ndarray
    labels: np.ndarray
    folds: np.ndarray


def input_vector_expr(features: Sequence[str], kind: str = "double") -> str:
    return f"cast(array({', '.join(map(quoted, features))}) AS array<{kind}>) AS inputs"


def iter_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split Arrow batches into blocks, yielding each with its ``input_vector_expr`` column as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, rows["inputs"].flatten().to_numpy().reshape(rows.num_rows, -1)


def merge_sums(parts: Iterable[Sums]) -> Sums:
    """Merge partial sums by key, in double precision."""
    totals: Sums = {}
    for part in parts:
        for key, value in part.items():
            if isinstance(value, dict):
                totals[key] = merge_sums([totals.get(key, {}), value])
            else:
                totals[key] = totals.get(key, 0.0) + np.asarray(value, np.float64)
    return totals


def _union_rdds(dfs: Sequence[DataFrame]) -> RDD:
    return dfs[0].sparkSession.sparkContext.union([df.rdd for df in dfs])


def _select_partitions(rows: RDD, numbers: Sequence[int]) -> RDD:
    """Prune the RDD to the given partitions so that no tasks are launched for the others."""
    jvm = rows.context._jvm
    partition_filter = jvm.PythonUtils.toSeq(list(numbers)).toSet()
    pruned = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        rows._jrdd.rdd(), partition_filter
    )
    return RDD(pruned.toJavaRDD(), rows.context, rows._jrdd_deserializer)


@dataclass(frozen=True)
class _BlockCodec:
    """Serialise blocks to and from three binary columns. ``empty`` is a zero-row block giving the dtype and width."""

    empty: Block

    def pack(self, block: Block) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in block._asdict().items()}
        )

    def unpack(self, row: Sequence[bytes]) -> Block:
        labels, folds = (np.frombuffer(cell, np.int32) for cell in row[1:])
        dtype = self.empty.inputs.dtype
        width = self.empty.inputs.shape[1]
        return Block(
            np.frombuffer(row[0], dtype).reshape(len(labels), width), labels, folds
        )

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield self.unpack([cell.as_buffer() for cell in row])


class _RunLengthCodec(_BlockCodec):
    """Zstd codec for blocks whose adjacent rows share runs of values, such as a player's rows from one game."""

    def pack(self, block: Block) -> pa.RecordBatch:
        return super().pack(
            block._replace(
                inputs=np.frombuffer(
                    pa.compress(block.inputs.tobytes(), "zstd"), np.uint8
                )
            )
        )

    def unpack(self, row: Sequence[bytes]) -> Block:
        num_values = len(np.frombuffer(row[1], np.int32)) * self.empty.inputs.shape[1]
        return super().unpack(
            [
                pa.decompress(row[0], num_values * self.empty.inputs.itemsize, "zstd"),
                *row[1:],
            ]
        )


@dataclass(frozen=True)
class _RateCodec(_BlockCodec):
    """Codec for randomly ordered float32 rows that splits the columns into byte planes before compressing.

    Rates compress poorly, so each is stored as its underlying count plus an XOR residual against the rate recomputed
    from that count. The residual is usually zero, and keeps the encoding lossless for values that are not such ratios.
    """

    rates: np.ndarray
    divisors: np.ndarray
    units: np.ndarray
    epsilons: np.ndarray

    @classmethod
    def of(cls, features: Sequence[str], rates: Mapping[str, Rate]) -> _RateCodec:
        encodable = {
            name: rate
            for name, rate in rates.items()
            if name in features and rate.divisor in features
        }
        return cls(
            _make_empty_block(np.empty((0, len(features)), np.float32)),
            np.array([features.index(name) for name in encodable], int),
            np.array(
                [features.index(rate.divisor) for rate in encodable.values()], int
            ),
            np.array([rate.unit for rate in encodable.values()], float)[:, None],
            np.array([rate.epsilon for rate in encodable.values()], float)[:, None],
        )

    def pack(self, block: Block) -> pa.RecordBatch:
        words = block.inputs.T.copy().view(np.uint32)
        with np.errstate(all="ignore"):
            denominators = self._wholes(words)
            rate_bits = words[self.rates]
            words[self.rates] = np.rint(
                rate_bits.view(np.float32) * denominators
            ).astype(np.uint32)
            words = np.vstack([words, rate_bits ^ self._quotients(words, denominators)])
        planes = words.view(np.uint8).reshape(-1, words.itemsize).T
        return super().pack(
            block._replace(
                inputs=np.frombuffer(pa.compress(planes.tobytes(), "zstd"), np.uint8)
            )
        )

    def unpack(self, row: Sequence[bytes]) -> Block:
        labels, folds = (np.frombuffer(cell, np.int32) for cell in row[1:])
        width = self.empty.inputs.shape[1]
        itemsize = self.empty.inputs.itemsize
        num_columns = width + len(self.rates)
        planes = np.frombuffer(
            pa.decompress(row[0], len(labels) * num_columns * itemsize, "zstd"),
            np.uint8,
        )
        words = (
            np.stack(planes.reshape(itemsize, -1), axis=1)
            .view(np.uint32)
            .reshape(num_columns, len(labels))
        )
        with np.errstate(all="ignore"):
            words[self.rates] = words[width:] ^ self._quotients(
                words, self._wholes(words)
            )
        return Block(
            np.ascontiguousarray(words[:width].view(np.float32).T), labels, folds
        )

    def _wholes(self, words: np.ndarray) -> np.ndarray:
        """Return the denominator of each rate."""
        return (
            np.fmax(words[self.divisors].view(np.float32), 1) + self.epsilons
        ) * self.units

    def _quotients(self, words: np.ndarray, denominators: np.ndarray) -> np.ndarray:
        return (words[self.rates] / denominators).astype(np.float32).view(np.uint32)


class _SparseCodec(_BlockCodec):
    """Codec for sparse inputs that stores the non-zero values followed by a bitmap of their positions."""

    def pack(self, block: Block) -> pa.RecordBatch:
        is_nonzero = block.inputs.ravel() != 0
        # Pad to whole 64-bit words to keep the next block's values aligned.
        bitmap = np.packbits(np.pad(is_nonzero, (0, -len(is_nonzero) % 64)))
        values = block.inputs.ravel()[np.flatnonzero(is_nonzero)]
        return super().pack(
            block._replace(inputs=np.concatenate([values.view(np.uint8), bitmap]))
        )

    def unpack(self, row: Sequence[bytes]) -> Block:
        labels, folds = (np.frombuffer(cell, np.int32) for cell in row[1:])
        inputs = np.zeros(
            (len(labels), self.empty.inputs.shape[1]), self.empty.inputs.dtype
        )
        values, bitmap = np.split(
            np.frombuffer(row[0], np.uint8), [-8 * ceil(inputs.size / 64)]
        )
        inputs.ravel()[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values.view(
            inputs.dtype
        )
        return Block(inputs, labels, folds)


class _RowVectorCodec(_BlockCodec):
    """Codec for data stored as one vector per row and batched into blocks on read."""

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        for batch, inputs in iter_matrices(batches):
            yield Block(inputs, batch["label"].to_numpy(), batch["fold"].to_numpy())


@dataclass(frozen=True)
class RowBlocks:
    """A dataset of blocks, backed by one or more DataFrames in ``parts``."""

    parts: Sequence[DataFrame]
    packing: _BlockCodec

    @cached_property
    def rows(self) -> RDD:
        return _union_rdds(self.parts)

    @property
    def empty(self) -> Block:
        return self.packing.empty

    @property
    def partitions(self) -> int:
        return self.rows.getNumPartitions()

    def sum_over_blocks(self, map_fn: Callable[[Block], Sums]) -> Sums:
        """Apply ``map_fn`` to every block and sum the results in a single pass.

        Blocks are transferred to Python through Arrow, since an RDD of rows would encode every byte as text.
        """
        iter_blocks = self.packing.blocks

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"sums": [pickle.dumps(merge_sums(map(map_fn, iter_blocks(batches))))]}
            )

        def add(*parts: Sums) -> Sums:
            return merge_sums(parts)

        partial_sums = _union_rdds(
            [part.mapInArrow(sum_partition, "sums binary") for part in self.parts]
        )
        depth = 1 if partial_sums.getNumPartitions() <= _MAX_SUMS_AT_ONCE else 3
        # Derive the zero value from the empty block so the result has the right shapes even with no rows.
        zeros = add(map_fn(self.empty))
        return partial_sums.map(lambda row: pickle.loads(row.sums)).treeAggregate(
            zeros, add, add, depth
        )

    def sum_over_partitions(
        self,
        map_fn: Callable[[int, Iterable[Block]], Sums],
        numbers: range,
        finalise: Callable[[Sums], Any],
    ) -> Any:
        """Call ``map_fn`` with each selected partition's index and blocks, then ``finalise`` with the total.

        A single task sums the results in partition order. Only the result of ``finalise`` is collected.
        """
        return self.fold_over_partitions(
            None,
            lambda _, *args: map_fn(*args),
            [numbers],
            lambda _, sums: finalise(sums),
        )

    def fold_over_partitions(
        self,
        state: Any,
        map_fn: Callable[[Any, int, Iterable[Block]], Sums],
        rounds: Sequence[range],
        update_fn: Callable[[Any, Sums], Any],
    ) -> Any:
        """Like ``sum_over_partitions`` for each round, with ``update_fn`` mapping a state and total to the next state.

        Within a job, the state is passed between tasks and only the final state is collected.
        """
        for start in range(0, len(rounds), _ROUNDS_PER_JOB):
            state_rdd = self.rows.context.parallelize([state], 1)
            for partition_ids in rounds[start : start + _ROUNDS_PER_JOB]:
                state_rdd = self._after_round(
                    state_rdd, map_fn, partition_ids, update_fn
                )
            (state,) = state_rdd.collect()
            state_rdd.cleanShuffleDependencies()
        return state

    def _after_round(
        self, state_rdd: RDD, map_fn: Callable, numbers: range, update_fn: Callable
    ) -> RDD:
        unpack = self.packing.unpack

        def sum_partition(
            index: int, pairs: Iterable[tuple[Any, list]]
        ) -> list[tuple[int, Sums, Any]]:
            ((state, rows),) = pairs
            return [
                (
                    index,
                    map_fn(state, numbers[index], map(unpack, rows)),
                    None if index else state,
                )
            ]

        def update_state(partial_sums: Iterable[tuple[int, Sums, Any]]) -> list[Any]:
            _, sums, (state, *_) = zip(*sorted(partial_sums, key=itemgetter(0)))
            return [update_fn(state, merge_sums(sums))]

        pairs = state_rdd.cartesian(_select_partitions(self.rows, numbers).glom())
        # Without the second shuffle, every task in the next round would recompute this round's total.
        return (
            pairs.mapPartitionsWithIndex(sum_partition)
            .repartition(1)
            .mapPartitions(update_state)
            .repartition(1)
        )


def _select_vectors(
    rows: DataFrame, features: Sequence[str], fold: str, kind: str, *extra_cols: str
) -> DataFrame:
    return rows.selectExpr(
        input_vector_expr(features, kind),
        "int(label) AS label",
        f"int({fold}) AS fold",
        *extra_cols,
    )


def _make_empty_block(inputs: np.ndarray) -> Block:
    return Block(inputs, np.empty(0, np.int32), np.empty(0, np.int32))


def _serialise_blocks(
    vectors: DataFrame, codec: _BlockCodec, encode: Encoder = np.asarray
) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, inputs in iter_matrices(batches):
            yield codec.pack(
                Block(
                    encode(inputs), batch["label"].to_numpy(), batch["fold"].to_numpy()
                )
            )

    return vectors.mapInArrow(pack, "inputs binary, labels binary, folds binary")


@contextmanager
def packed(
    rows: DataFrame,
    features: Sequence[str],
    encode: Encoder = np.asarray,
    sparse: bool = False,
) -> Iterator[RowBlocks]:
    """Convert labelled rows to matrices once and checkpoint them for the duration of the context.

    ``encode`` is applied to each matrix before serialisation. If ``sparse`` is set, zeros are not stored.
    """
    codec = (_SparseCodec if sparse else _BlockCodec)(
        _make_empty_block(encode(np.empty((0, len(features)))))
    )
    with checkpointed(
        _serialise_blocks(_select_vectors(rows, features, "0", "double"), codec, encode)
    ) as blocks_df:
        yield RowBlocks([blocks_df], codec)


def stream_blocks(rows: DataFrame, features: Sequence[str], fold: str) -> RowBlocks:
    """Read already materialised rows as float32 matrices, rebuilding them on each pass without caching.

    ``fold`` is an integer SQL expression that assigns each row to a fold, such as its season.
    """
    empty = _make_empty_block(np.empty((0, len(features)), np.float32))
    return RowBlocks(
        [_select_vectors(rows, features, fold, "float")], _RowVectorCodec(empty)
    )


@contextmanager
def compact_blocks(
    rows: DataFrame, features: Sequence[str], fold: str
) -> Iterator[RowBlocks]:
    """Like ``stream_blocks``, but built once, compressed and checkpointed for the duration of the context."""
    codec = _RunLengthCodec(_make_empty_block(np.empty((0, len(features)), np.float32)))
    with checkpointed(
        _serialise_blocks(_select_vectors(rows, features, fold, "float"), codec)
    ) as blocks_df:
        yield RowBlocks([blocks_df], codec)


@contextmanager
def dealt_blocks(
    rows: DataFrame,
    features: Sequence[str],
    fold: str,
    shards: int,
    waves: int,
    rates: Mapping[str, Rate] = NO_RATES,
) -> Iterator[RowBlocks]:
    """Like ``stream_blocks``, but sharded and sorted by ``_draw``, and checkpointed for the duration of the context.

    Randomly ordered rows compress poorly in a shuffle, so the shards are written in several ``waves``, each of which
    frees its shuffle files before the next begins. Features listed in ``rates`` are stored more compactly.
    """
    codec = _RateCodec.of(features, rates)
    vectors = _select_vectors(rows, features, fold, "float", "_draw")
    shard = expr(f"int(pmod(_draw, {shards}))")
    with ExitStack() as checkpoints:
        parts = []
        for start, end in pairwise(shards * wave // waves for wave in range(waves + 1)):
            sharded_df = vectors.filter(shard.between(start, end - 1)).repartitionById(
                end - start, shard - start
            )
            blocks_df = _serialise_blocks(
                sharded_df.sortWithinPartitions("_draw", "label"), codec
            )
            parts.append(checkpoints.enter_context(checkpointed(blocks_df)))
        yield RowBlocks(parts, codec)
