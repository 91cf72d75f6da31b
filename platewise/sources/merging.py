"""Incremental merges into stored tables, with cost proportional to batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from platewise.operators.grouping import aggregate
from platewise.operators.joins import semi_join_on_ids
from platewise.operators.revisions import newest_versions, revised, signed_changes
from platewise.operators.skew import repartition_for_aggregation
from platewise.schemas import PITCH_KEY
from platewise.sources.stored_table import StoredTable


def read_existing_for_batch(
    table: StoredTable, batch_df: DataFrame, id_column: str = "game_pk"
) -> DataFrame:
    """Read the existing rows for the IDs in a batch, selecting only the batch's columns."""
    if not table.exists:
        return batch_df.limit(0)
    return semi_join_on_ids(table.read(), batch_df, id_column).selectExpr(
        *batch_df.columns
    )


def upsert_versions(
    table: StoredTable,
    versions_df: DataFrame,
    batch_id: int | None = None,
    keep_condition: str = "true",
) -> None:
    """Upsert pitches, keeping only the latest version of each, even if that version belongs in another partition.

    New pitches are appended. A pitch is removed if its latest version fails the SQL predicate ``keep_condition``.
    """
    if table.has_batch(batch_id):
        return
    keys_df = versions_df.select(*PITCH_KEY).distinct()
    partitions_to_rewrite = table.partitions_in(
        read_existing_for_batch(table, versions_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
    )
    partitions_to_rewrite |= table.overgrown_partitions_in(versions_df)
    existing_df = table.read(partitions_to_rewrite, versions_df.schema)
    merged_df = revised(existing_df, versions_df, keep_condition)
    table.write(
        table.clustered(
            merged_df, *PITCH_KEY, row_count=existing_df.count() + versions_df.count()
        ),
        partitions_to_rewrite,
        batch_id,
    )


def get_latest_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` number for each key."""
    return aggregate(
        df, key_columns, latest=f"max_by(struct({', '.join(df.columns)}), batch)"
    ).select("latest.*")


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: each batch appends its changes, and ``fold`` reduces them to the current state.

    Files are sorted by ``id_column`` to enable data skipping on ID lookups; ``fold`` must not combine rows with
    different IDs. Once the table reaches ``max_writes``, the next batch first compacts it using ``fold``.
    """

    table: StoredTable
    id_column: str
    fold: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.fold(self.table.read())

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows for the IDs in a batch."""
        return self.fold(
            semi_join_on_ids(
                self.table.read(schema=batch_df.schema), batch_df, self.id_column
            )
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, unless the batch is already committed."""
        if self.table.has_batch(batch_id):
            return
        if len(self.table.folders()) >= self.table.max_writes:
            self.table.replace(self.read().orderBy(self.id_column))
        self.table.append(changes_df.sortWithinPartitions(self.id_column), batch_id)


def track_revisions(
    change_log: ChangeLog, versions_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch of pitch versions to ``change_log`` and return the resulting ``signed_changes``.

    Changes are computed against earlier batches only, so retrying a batch after a failure gives the same result.
    """
    batch_df = versions_df.selectExpr("*", f"{batch_id}L AS batch")
    change_log.add(
        newest_versions(repartition_for_aggregation(batch_df, ["game_pk"])), batch_id
    )
    added_df = change_log.table.read().filter(f"batch = {batch_id}")
    previous_df = read_existing_for_batch(change_log.table, added_df).filter(
        f"batch < {batch_id}"
    )
    return signed_changes(previous_df.drop("batch"), added_df.drop("batch"))
