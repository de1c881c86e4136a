"""Merge-on-read upserts whose cost scales with the changed rows rather than the table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.incremental.tiers import TieredTable
from countinghouse.operators.joins import (
    MATCH_ID,
    build_key_range_filter,
    bloom_prefilter,
    anti_join,
)
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import Load, Snapshot


@dataclass(frozen=True)
class MergeResult:
    """The rows written by a merge (`added`) and the existing rows they superseded (`retired`)."""

    added: DataFrame
    retired: DataFrame

    def signed(self) -> DataFrame:
        """Union added (`sign` 1) and retired (`sign` -1) rows, for updating aggregates incrementally."""
        added = self.added.select(*self.retired.columns)
        return added.withColumn("sign", F.lit(1)).unionByName(
            self.retired.withColumn("sign", F.lit(-1))
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the lowest `precedence` value per `match_id` across all merges.

    Merges are commutative and idempotent, so loads can be split, replayed or reordered. A merge appends new rows
    and writes tombstones for superseded ones, including their `remembered` columns, to the small `<name>_retired`
    table, which readers anti-join. Both tables are sorted by id, so a merge reads only the pages around its ids.
    """

    name: str
    precedence: str = "row_no"
    remembered: tuple[str, ...] = ()

    @property
    def _winners(self) -> TieredTable:
        return TieredTable(self.name, MATCH_ID)

    @property
    def _retired(self) -> TieredTable:
        return TieredTable(f"{self.name}_retired", MATCH_ID)

    def rows(
        self, snapshot: Snapshot, lookup_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row per id, optionally prefiltered to `lookup_ids` (false positives are possible)."""
        df = snapshot[self.name]
        range_filter = F.lit(True)
        if lookup_ids is not None:
            range_filter = build_key_range_filter(lookup_ids, MATCH_ID)
            df = bloom_prefilter(df.filter(range_filter), MATCH_ID, lookup_ids)
        if self._retired.name not in snapshot:
            return df
        tombstones = snapshot[self._retired.name].filter(range_filter)
        if lookup_ids is None:
            return anti_join(df, tombstones, [MATCH_ID, self.precedence])
        return df.join(tombstones, [MATCH_ID, self.precedence], "left_anti").select(
            *df.columns
        )

    def merge(self, load: Load, incoming: DataFrame) -> MergeResult:
        """Upsert rows that are unique by `match_id`. Existing rows are shuffled only for the incoming ids."""
        tombstone_struct = F.struct(self.precedence, *self.remembered)
        is_initial_load = self.name not in load
        if is_initial_load:
            upserts = incoming.withColumn(
                "beats", F.when(F.lit(False), tombstone_struct)
            )
        else:
            incoming = materialize(incoming)
            existing = self.rows(load, incoming.select(MATCH_ID)).select(
                MATCH_ID, tombstone_struct.alias("beats")
            )
            should_upsert = F.isnull("beats") | (
                F.col(self.precedence) < F.col("beats")[self.precedence]
            )
            upserts = incoming.join(existing, MATCH_ID, "left").filter(should_upsert)
        added = self._winners.append(load, upserts)
        tombstones = added.filter(F.isnotnull("beats")).select(MATCH_ID, "beats.*")
        return MergeResult(
            added,
            (
                tombstones.limit(0)
                if is_initial_load
                else self._retired.append(load, tombstones)
            ),
        )

    def compact(self, load: Load) -> None:
        """Rewrite the table as one folder and purge superseded rows, which merges never physically delete."""
        self._winners.replace(load, self.rows(load))
        if self._retired.name in load:
            self._retired.replace(load, load[self._retired.name].limit(0))
