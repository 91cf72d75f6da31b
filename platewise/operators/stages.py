"""Feature operators wrapped as ``pyspark.ml`` stages, for building custom feature tables.

Each stage has a name and appends ``<name>__<column>`` columns, leaving the input columns unchanged. The stages work
in a standard ``Pipeline``, but ``FeatureUnion`` fits them more cheaply because none depends on another's output.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import Any, Self

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from platewise.cluster import checkpoint_reliably
from platewise.config import DateRange
from platewise.functions.literals import quoted
from platewise.operators.features import GAME_STATE, History, with_opening_day
from platewise.operators.head_to_head import AllTimeHeadToHead, EarlierHeadToHead
from platewise.operators.joins import broadcast_if_small
from platewise.operators.parks import build_park_lookup, with_park_factors
from platewise.operators.rolling import RollingHistory
from platewise.operators.skew import find_hot_keys
from platewise.sources import filesystem


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _to_iso_date(value: date | str) -> str:
    return date.fromisoformat(str(value)).isoformat()


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        if self.instance.table is not None:
            self.instance.table.write.parquet(f"{path}/table")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> NamedStage:
        stage = super().load(path)
        if filesystem.exists(self.sparkSession, f"{path}/table"):
            stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


class NamedStage(Params, DefaultParamsWritable, DefaultParamsReadable):
    """Base stage that takes params as keyword arguments. Its optional lookup ``table`` is saved with the stage."""

    name = _make_param("name", "prefix of the output columns", TypeConverters.toString)
    columns = _make_param(
        "columns", "which features or statistics to output", TypeConverters.toListString
    )

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__()
        self.table = table
        self._set(**params)

    @property
    def output_columns(self) -> list[str]:
        return [
            f"{self.getOrDefault('name')}__{column}"
            for column in self.getOrDefault("columns")
        ]

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)


class _ColumnAppender(NamedStage, Transformer):
    def _enrich(self, df: DataFrame) -> DataFrame:
        return df

    @abstractmethod
    def _value(self, column: str) -> str:
        """Return the SQL expression for one output column, evaluated against the enriched DataFrame."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_aliases = zip(self.getOrDefault("columns"), self.output_columns)
        output_exprs = [
            f"{self._value(column)} AS {quoted(alias)}"
            for column, alias in column_aliases
        ]
        return self._enrich(dataset).selectExpr(
            *map(quoted, dataset.columns), *output_exprs
        )


class PassThrough(_ColumnAppender):
    """Uses input columns as features unchanged."""

    def _value(self, column: str) -> str:
        return quoted(column)


class GameState(_ColumnAppender):
    """Appends any of the ten game-state features. For days_since_start, pass the season openers as ``table``."""

    def _enrich(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.table is None
            else with_opening_day(df, broadcast_if_small(self.table))
        )

    def _value(self, column: str) -> str:
        return GAME_STATE[column]


class Ballpark(_ColumnAppender):
    """Appends park factors (1b, 2b, 3b, hr, bb) from ``table`` by team, stat and season. Unknown parks get null."""

    def _enrich(self, df: DataFrame) -> DataFrame:
        return with_park_factors(df, build_park_lookup(self.table))

    def _value(self, column: str) -> str:
        return f"park_{column}"


class _RollingParams(NamedStage):
    role = _make_param("role", "batter or pitcher", TypeConverters.toString)
    days = _make_param(
        "days", "length of the window in calendar days", TypeConverters.toInt
    )
    start = _make_param("start", "first day of the training range", _to_iso_date)
    end = _make_param("end", "last day of the training range", _to_iso_date)

    def history(self) -> History:
        get_param = self.getOrDefault
        return RollingHistory(
            get_param("role"),
            {get_param("days"): get_param("columns")},
            DateRange.parse(get_param("start"), get_param("end")),
        )


class _HeadToHeadParams(NamedStage):
    point_in_time = _make_param(
        "point_in_time",
        "count only meetings before the row's date",
        TypeConverters.toBoolean,
    )
    keep_all_pairs = _make_param(
        "keep_all_pairs",
        "keep pairs without a requested outcome",
        TypeConverters.toBoolean,
    )

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__(table, **params)
        self._setDefault(point_in_time=False, keep_all_pairs=False)

    def history(self) -> History:
        get_param = self.getOrDefault
        if get_param("point_in_time"):
            return EarlierHeadToHead(get_param("columns"))
        return AllTimeHeadToHead(get_param("columns"), get_param("keep_all_pairs"))


class _HistoryModel(_ColumnAppender, Model):
    def fitted_to(self, appearances_df: DataFrame) -> Self:
        self.table = self.history().fit(appearances_df)
        return self

    def _enrich(self, df: DataFrame) -> DataFrame:
        history = self.history()
        # Checkpoint to truncate the lineage. Otherwise each stage would repeat the upstream query plan three times.
        requests_df = checkpoint_reliably(df.select(*history.key))
        (hot_keys,) = find_hot_keys(requests_df, history.key)
        return history.attach(df, history.extend(self.table, requests_df), hot_keys)

    def _value(self, column: str) -> str:
        (block,) = self.history().blocks
        return f"{block}_{column}"


class RollingModel(_RollingParams, _HistoryModel):
    """Fitted rolling statistics, for any player and date."""


class HeadToHeadModel(_HeadToHeadParams, _HistoryModel):
    """Appends fitted head-to-head statistics for any batter-pitcher pair."""


class Rolling(_RollingParams, Estimator):
    """Fits batter or pitcher statistics over a single rolling window."""

    def _fit(self, dataset: DataFrame) -> RollingModel:
        return self._copyValues(RollingModel()).fitted_to(dataset)


class HeadToHead(_HeadToHeadParams, Estimator):
    """Fits head-to-head statistics for each batter-pitcher pair."""

    def _fit(self, dataset: DataFrame) -> HeadToHeadModel:
        return self._copyValues(HeadToHeadModel()).fitted_to(dataset)


class FeatureUnion(Estimator):
    """Fits every stage on the same input and returns a standard ``PipelineModel`` that appends all their outputs."""

    def __init__(self, stages: Sequence[NamedStage]):
        super().__init__()
        output_columns = get_feature_columns(stages)
        if len(set(output_columns)) < len(output_columns):
            raise ValueError(
                f"two stages have an output of the same name: {output_columns}"
            )
        self.stages = list(stages)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return PipelineModel(
            [
                stage.fit(dataset) if isinstance(stage, Estimator) else stage
                for stage in self.stages
            ]
        )


def get_feature_columns(stages: Sequence[NamedStage]) -> list[str]:
    return [name for stage in stages for name in stage.output_columns]
