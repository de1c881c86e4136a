"""Tiered compaction to keep key lookups fast on tables with frequent small appends."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from countinghouse.sources.store import Load

FOLDERS_PER_TIER = 8
# Parquet stores min/max statistics per page, so a lookup reads about this many rows per key.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class TieredTable:
    """A stored table with files sorted by `key` and automatic tiered compaction.

    When the last `FOLDERS_PER_TIER` folders share a tier, they are compacted into one range-partitioned folder in the
    next tier. Folder count and write amplification therefore grow logarithmically with the number of loads.
    `combine` may reduce the rows of consecutive appends, provided the result is logically equivalent.
    """

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, load: Load, rows: DataFrame) -> DataFrame:
        """Append `rows`, compact any full tiers, and return the appended rows as stored."""
        tiers = self._tiers(load)
        added = load.append(
            self.name, rows.sortWithinPartitions(self.key), options=SMALL_PAGE_OPTIONS
        )
        tiers.append(0)
        while tiers[-FOLDERS_PER_TIER:] == tiers[-1:] * FOLDERS_PER_TIER:
            rows_to_compact = load.spark.read.schema(added.schema).parquet(
                *load.folders(self.name)[-FOLDERS_PER_TIER:]
            )
            self._rewrite(load, rows_to_compact, keep=len(tiers) - FOLDERS_PER_TIER)
        return added

    def replace(self, load: Load, rows: DataFrame) -> None:
        """Overwrite an existing table with `rows`."""
        self._rewrite(load, rows, keep=0)

    def _rewrite(self, load: Load, rows: DataFrame, keep: int) -> None:
        tiers = self._tiers(load)
        sorted_rows = (
            self.combine(rows)
            .repartitionByRange(self.key)
            .sortWithinPartitions(self.key)
        )
        load.append(self.name, sorted_rows, keep=keep, options=SMALL_PAGE_OPTIONS)
        tiers[keep:] = [tiers[keep] + 1]

    def _tiers(self, load: Load) -> list[int]:
        folder_count = len(load.folders(self.name)) if self.name in load else 0
        return load.progress.setdefault(f"{self.name} tiers", [0] * folder_count)
