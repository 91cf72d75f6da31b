"""Distributed training of outcome models. Networks trained together share each pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from platewise.cluster import checkpointed, kept_in_columns, run_concurrently
from platewise.config import TrainingSettings
from platewise.functions.literals import quoted
from platewise.models.averaging import TrainingState
from platewise.models.blocks import (
    Block,
    RowBlocks,
    Sums,
    merge_sums,
    compact_blocks,
    dealt_blocks,
    stream_blocks,
)
from platewise.models.census import DatasetStats, Examples
from platewise.models.descent import fit_linear_models
from platewise.models.linear import fit_linear
from platewise.models.network import (
    Network,
    mean_loss_and_accuracy,
    compute_metric_sums,
)
from platewise.operators.counters import Rate
from platewise.operators.splitting import with_sampling_key
from platewise.schemas import PITCH_KEY

log = logging.getLogger(__name__)

METRICS = ("train_loss", "train_acc", "val_loss", "val_acc")

# An averaged model progresses only as far as one replica, so don't add workers that would take fewer steps than this.
MIN_BATCHES_PER_WORKER = 64

# Number of shuffles used to shard a large table. Each scans all rows but keeps only its own subset on disk.
# Wide tables use more, so that shuffle size does not grow with the number of features.
SYNC_ROUNDS = 4
FEATURES_PER_SYNC_ROUND = 18

# MLlib caches a copy of the training data per model. Concurrent fits hold at most this many values in total.
# If a single fit would exceed the limit, the linear models share one compressed copy instead.
LINEAR_VALUES_AT_ONCE = 100_000_000

# Probabilities are clipped to this minimum during scoring, so that one outlier cannot dominate a model comparison.
PROBABILITY_FLOOR = 1e-15


@dataclass(frozen=True)
class ModelSpec:
    """A model to fit: its features, hidden layer sizes (none for a linear model) and train/validation split.

    It is trained on the folds up to ``last_training_fold``, and validated on the later ones up to
    ``last_validation_fold`` (all by default). Validation rows affect neither the weights nor the input scaling.
    """

    features: Sequence[str]
    hidden_layers: Sequence[int] = ()
    last_training_fold: int = 0
    last_validation_fold: int | None = None


@dataclass(frozen=True)
class FittedModel:
    """A trained network that takes unscaled features, with per-epoch ``METRICS`` (None for an empty split)."""

    design: ModelSpec
    network: Network
    census: DatasetStats
    history: dict[str, list[float | None]]

    @property
    def val_loss(self) -> float | None:
        return self.history["val_loss"][-1]

    @property
    def val_acc(self) -> float | None:
        return self.history["val_acc"][-1]


@dataclass(frozen=True)
class _ModelView:
    """Applies one model's column selection, feature scaling and train/validation split to a block."""

    design: ModelSpec
    columns: Sequence[int]
    mean: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0

    def sides(self, block: Block) -> tuple[Examples, Examples]:
        validation_mask = block.folds > self.design.last_training_fold
        if self.design.last_validation_fold is not None:
            validation_mask &= block.folds <= self.design.last_validation_fold
        return self.training_side(block), self._examples(block, validation_mask)

    def training_side(self, block: Block) -> Examples:
        return self._examples(block, block.folds <= self.design.last_training_fold)

    def _examples(self, block: Block, chosen: np.ndarray) -> Examples:
        inputs = block.inputs if chosen.all() else block.inputs[chosen]
        uses_all_columns = list(self.columns) == list(range(inputs.shape[1]))
        inputs = (
            inputs if uses_all_columns else inputs.take(self.columns, axis=1)
        ) - np.float32(self.mean)
        inputs *= np.float32(1 / self.scale)
        return Examples(inputs, block.labels[chosen])


def _compute_block_stats(views: Sequence[_ModelView], block: Block) -> Sums:
    return {
        model_id: DatasetStats.of_block(*view.sides(block))
        for model_id, view in enumerate(views)
    }


def _score_splits(network: Network, splits: Sequence[Examples]) -> Sums:
    metric_sums = (
        compute_metric_sums(
            network.logits(split.inputs), split.labels, -np.log(PROBABILITY_FLOOR)
        )
        for split in splits
    )
    return dict(zip(("training", "validation"), metric_sums))


def _score_block(
    views: Sequence[_ModelView], networks: Mapping[int, Network], block: Block
) -> Sums:
    return {
        model_id: _score_splits(network, views[model_id].sides(block))
        for model_id, network in networks.items()
    }


# Progress within an epoch: each model's training state, and the metric sums of the shards processed so far.
_TrainingProgress = tuple[Mapping[int, TrainingState], Sums]


@dataclass(frozen=True)
class _TrainingRound:
    """Per-shard task that trains replicas of the networks and scores the previous epoch's networks."""

    views: Sequence[_ModelView]
    finished: Mapping[int, Network]
    settings: TrainingSettings
    seed: Sequence[int]

    def __call__(
        self, progress: _TrainingProgress, shard: int, blocks: Iterable[Block]
    ) -> Sums:
        states, _ = progress
        replicas = {model_id: state.copy() for model_id, state in states.items()}
        rngs = {
            model_id: np.random.default_rng([*self.seed, shard])
            for model_id in replicas
        }
        row_counts = dict.fromkeys(replicas, 0)
        metric_sums = {}
        for block in blocks:
            for model_id, replica in replicas.items():
                splits = self.views[model_id].sides(block)
                replica.train(splits[0], self.settings, rngs[model_id])
                row_counts[model_id] += len(splits[0].labels)
                if model_id in self.finished:
                    metric_sums = merge_sums(
                        [
                            metric_sums,
                            {model_id: _score_splits(self.finished[model_id], splits)},
                        ]
                    )
        return {
            "copies": {
                i: replica.weighted(row_counts[i]) for i, replica in replicas.items()
            },
            "cards": metric_sums,
        }


def _average_worker_states(
    progress: _TrainingProgress, sums: Sums
) -> _TrainingProgress:
    """Average the worker replicas and accumulate their metric sums after a round."""
    states, metric_sums = progress
    averaged = {
        model_id: state.average_of(sums["copies"][model_id])
        for model_id, state in states.items()
    }
    return averaged, merge_sums([metric_sums, sums["cards"]])


@dataclass(frozen=True)
class Shards:
    """Labelled rows with no null features. The random ``_draw`` column sets each row's shard and position within it.

    There is one shard per worker for each of an epoch's ``rounds``. Linear models use the existing partitioning.
    """

    rows: DataFrame
    settings: TrainingSettings
    seed: int
    rounds: int
    rates: Mapping[str, Rate]

    def fit(self, fold: str, specs: Sequence[ModelSpec]) -> list[FittedModel]:
        """Fit one model per spec. ``fold`` is a SQL expression for a row's fold number."""
        if not specs:
            return []
        features = list(dict.fromkeys(name for spec in specs for name in spec.features))
        views = [
            _ModelView(spec, [features.index(name) for name in spec.features])
            for spec in specs
        ]
        histories = [{metric: [] for metric in METRICS} for _ in specs]

        def record_metrics(metric_sums: Sums) -> None:
            for model_id, sums in metric_sums.items():
                epoch_metrics = (
                    *mean_loss_and_accuracy(sums["training"]),
                    *mean_loss_and_accuracy(sums["validation"]),
                )
                for values, value in zip(histories[model_id].values(), epoch_metrics):
                    values.append(value)
                log.info(
                    "model %d, epoch %d: %s",
                    model_id + 1,
                    len(values),
                    dict(zip(METRICS, epoch_metrics)),
                )

        streamed_blocks = stream_blocks(self.rows, features, fold)
        dataset_stats = [
            DatasetStats(**sums)
            for sums in streamed_blocks.sum_over_blocks(
                partial(_compute_block_stats, views)
            ).values()
        ]
        states = {}
        for model_id, (spec, stats) in enumerate(zip(specs, dataset_stats)):
            if spec.hidden_layers:
                views[model_id] = replace(
                    views[model_id], mean=stats.mean, scale=stats.scale
                )
                states[model_id] = TrainingState.untrained(
                    stats, spec.hidden_layers, self.seed
                )
        networks = self._fit_linear(features, fold, views, dataset_stats)
        num_shards = self.settings.workers * self.rounds
        num_shuffles = min(
            self.rounds, max(SYNC_ROUNDS, ceil(len(features) / FEATURES_PER_SYNC_ROUND))
        )
        blocks_context = (
            dealt_blocks(
                self.rows, features, fold, num_shards, num_shuffles, self.rates
            )
            if states
            else nullcontext(streamed_blocks)
        )
        with blocks_context as blocks:
            networks |= self._train(blocks, views, states, record_metrics)
            record_metrics(
                blocks.sum_over_blocks(partial(_score_block, views, networks))
            )

        for model_id in states:
            networks[model_id] = networks[model_id].for_unscaled_inputs(
                views[model_id].mean, views[model_id].scale
            )
        return [
            FittedModel(spec, networks[i], dataset_stats[i], histories[i])
            for i, spec in enumerate(specs)
        ]

    def _fit_linear(
        self,
        features: Sequence[str],
        fold: str,
        views: Sequence[_ModelView],
        dataset_stats: Sequence[DatasetStats],
    ) -> dict[int, Network]:
        def fit_with_mllib(spec: ModelSpec, stats: DatasetStats) -> Network:
            training_df = self.rows.filter(f"int({fold}) <= {spec.last_training_fold}")
            return fit_linear(
                training_df, spec.features, stats, self.settings.max_linear_passes
            )

        specs = {
            i: view.design
            for i, view in enumerate(views)
            if not view.design.hidden_layers
        }
        max_matrix_size = max(
            (
                dataset_stats[i].training_rows * len(spec.features)
                for i, spec in specs.items()
            ),
            default=0,
        )
        networks, trainable_ids = {}, [
            i for i in specs if np.count_nonzero(dataset_stats[i].training_labels) > 1
        ]
        if trainable_ids and max_matrix_size > LINEAR_VALUES_AT_ONCE:
            scaled_views = {
                i: replace(
                    views[i], mean=dataset_stats[i].mean, scale=dataset_stats[i].scale
                )
                for i in trainable_ids
            }
            selectors = {
                model_id: view.training_side for model_id, view in scaled_views.items()
            }
            last_fold = max(specs[i].last_training_fold for i in trainable_ids)
            with compact_blocks(
                self.rows.filter(f"int({fold}) <= {last_fold}"), features, fold
            ) as blocks:
                networks = fit_linear_models(
                    blocks, selectors, dataset_stats, self.settings.max_linear_passes
                )
        fit_tasks = {
            i: partial(fit_with_mllib, spec, dataset_stats[i])
            for i, spec in specs.items()
            if i not in networks
        }
        concurrency = max(LINEAR_VALUES_AT_ONCE // max(max_matrix_size, 1), 1)
        return networks | dict(
            zip(
                fit_tasks,
                run_concurrently(
                    self.rows.sparkSession, *fit_tasks.values(), at_once=concurrency
                ),
            )
        )

    def _train(
        self,
        blocks: RowBlocks,
        views: Sequence[_ModelView],
        states: Mapping[int, TrainingState],
        record_metrics: Callable[[Sums], None],
    ) -> dict[int, Network]:
        """Train on every shard in every epoch, recording metrics for all epochs except the last."""
        latest_networks = {}
        num_workers = self.settings.workers
        for epoch in range(self.settings.epochs if states else 0):
            train_shard = _TrainingRound(
                views, latest_networks, self.settings, (self.seed, epoch)
            )
            rounds = [
                range(start, start + num_workers)
                for start in range(0, blocks.partitions, num_workers)
            ]
            states, metric_sums = blocks.fold_over_partitions(
                (states, {}), train_shard, rounds, _average_worker_states
            )
            record_metrics(
                metric_sums
                if metric_sums or not latest_networks
                else _score_block(views, latest_networks, blocks.empty)
            )
            latest_networks = {
                model_id: state.network for model_id, state in states.items()
            }
        return latest_networks


@contextmanager
def in_shards(
    rows: DataFrame,
    settings: TrainingSettings,
    seed: int,
    widen: Callable[[DataFrame], DataFrame] | None = None,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = PITCH_KEY,
    only_fitted: bool = False,
    rates: Mapping[str, Rate] | None = None,
) -> Iterator[Shards]:
    """Shard rows by a seeded hash of their keys, so that training does not depend on input partitioning or order.

    There is one shard per worker and round, with enough rounds to limit each shard to ``steps_per_round`` batches.
    ``widen`` adds expensive columns after the rows are counted, and only ``columns`` are kept. With ``widen``, the
    result is materialised in columnar format; otherwise the input is re-read on each pass.

    Networks and large linear models use single-precision inputs, so a large table is cast to float when
    ``only_fitted`` indicates that it will not be scored afterwards.
    """
    rows = with_sampling_key(rows, key)
    row_count = rows.count()
    num_batches = max(row_count, 1) / settings.batch_size
    settings = replace(
        settings,
        workers=min(settings.workers, ceil(num_batches / MIN_BATCHES_PER_WORKER)),
    )
    num_rounds = ceil(num_batches / (settings.workers * settings.steps_per_round))
    rows = widen(rows) if widen else rows
    hashed_df = rows.select(
        *map(quoted, columns or rows.columns),
        xxhash64("_lot", lit(seed)).alias("_draw"),
    )
    if only_fitted and row_count * len(hashed_df.columns) > LINEAR_VALUES_AT_ONCE:
        double_cols = (name for name, dtype in hashed_df.dtypes if dtype == "double")
        hashed_df = hashed_df.withColumns(
            {name: col(quoted(name)).cast("float") for name in double_cols}
        )
    with kept_in_columns(hashed_df) if widen else nullcontext(hashed_df) as prepared_df:
        yield Shards(prepared_df, settings, seed, num_rounds, rates or {})


def fit_models(
    rows: DataFrame,
    fold: str,
    specs: Sequence[ModelSpec],
    settings: TrainingSettings,
    seed: int,
) -> list[FittedModel]:
    """Fit one model per spec on rows that have a ``label`` and no null features.

    ``fold`` is a SQL expression for a row's fold number.
    """
    with checkpointed(rows) as checkpointed_df, in_shards(
        checkpointed_df, settings, seed
    ) as shards:
        return shards.fit(fold, specs)
