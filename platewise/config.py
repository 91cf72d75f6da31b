"""Job configuration: data locations, training date range and model hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

# Capped because the workers' model replicas are all averaged on a single node.
MAX_WORKERS = 512


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, start: date | str, end: date | str) -> DateRange:
        return cls(date.fromisoformat(str(start)), date.fromisoformat(str(end)))

    def after_warm_up(self, days: int) -> date:
        """Return the first date after a warm-up period of ``days`` full days from the start of the range."""
        return self.start + timedelta(days=days)


@dataclass(frozen=True)
class ParkCorrection:
    """An override for a venue whose club is incorrect in one season's leaderboard."""

    season: int
    venue_name: str
    club_name: str
    team: str


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training an outcome model. Dropout applies to the last hidden layer.

    ``workers`` tasks train model replicas in parallel. The replicas are averaged after at most ``steps_per_round``
    steps.
    """

    epochs: int = 10
    hidden_layers: Sequence[int] = (512, 128)
    batch_size: int = 128
    learning_rate: float = 0.001
    dropout: float = 0.25
    workers: int = 8
    steps_per_round: int = 500
    max_linear_passes: int = 500

    def __post_init__(self) -> None:
        if (
            min(
                self.epochs,
                self.batch_size,
                self.steps_per_round,
                self.max_linear_passes,
            )
            < 1
        ):
            raise ValueError(
                "epochs, batch_size, steps_per_round and max_linear_passes must be at least 1"
            )
        if not 1 <= self.workers <= MAX_WORKERS:
            raise ValueError(
                f"workers must be from 1 to {MAX_WORKERS}, not {self.workers}"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a job. See ``examples/config.yaml`` for a description of each setting."""

    data_dir: str | None = None
    inputs: Mapping[str, str] = field(default_factory=dict)
    output_dir: str | None = None
    outputs: Mapping[str, str] = field(default_factory=dict)

    seasons: Sequence[int] | None = None
    teams: Sequence[str] | None = None
    park_seasons: Sequence[int] = tuple(range(2000, 2024))
    park_corrections: Sequence[ParkCorrection] = (
        ParkCorrection(2020, "Ovrelin Dome", "Kiln Cats", "KLN"),
    )

    training_range: DateRange = DateRange(date(2008, 2, 27), date(2023, 5, 11))
    last_training_season: int = 2020
    validation_share: float = 0.2
    seed: int = 42
    training: TrainingSettings = TrainingSettings()

    inboxes: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int = 1000
    replay_batches: int = 3
    writes_per_compaction: int = 16

    max_plain_csv_rows: int | None = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"validation_share must be at least 0 and below 1, not {self.validation_share}"
            )
        if (
            min(self.files_per_batch, self.replay_batches, self.writes_per_compaction)
            < 1
        ):
            raise ValueError(
                "files_per_batch, replay_batches and writes_per_compaction must be at least 1"
            )

    def compresses_csv(self, row_count: int) -> bool:
        return (
            self.max_plain_csv_rows is not None and row_count > self.max_plain_csv_rows
        )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a configuration from a mapping. Unknown keys raise an error instead of being silently ignored."""
        parsers = {
            "training_range": lambda values: DateRange.parse(**values),
            "training": lambda values: TrainingSettings(**values),
            "park_corrections": lambda entries: tuple(
                ParkCorrection(**entry) for entry in entries
            ),
        }
        return cls(
            **{
                name: parsers[name](value) if name in parsers else value
                for name, value in settings.items()
            }
        )
