"""Unified access to the bronze, silver and gold layers, whether stored or computed on demand."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from countinghouse.functions.text import upper
from countinghouse.operators.joins import (
    MATCH_ID,
    get_distinct_ids,
    lookup_by_id,
    normalize_ids,
)
from countinghouse.operators.keys import with_surrogate_key
from countinghouse.plans import gold, silver
from countinghouse.schema import (
    DIMENSIONS,
    ENTITIES,
    GOLD_SCHEMAS,
    GOLD_SOURCES,
    SILVER_SCHEMAS,
)
from countinghouse.sources.landed import LandedBronze
from countinghouse.sources.store import NotLoaded, TableStore

# Default as-of date for age and tenure calculations.
DEFAULT_AS_OF = date(2026, 1, 1)
ALL_KEYS = frozenset(next(iter(columns)) for columns in GOLD_SCHEMAS.values())
# Key of the progress entry that records a store's latest gold load.
GOLD_LOAD = "gold_load"
LATE_ACCOUNTS = "late.accounts"


def _cache_plan(
    method: Callable[["Warehouse", str], DataFrame],
) -> Callable[["Warehouse", str], DataFrame]:
    """Cache a table's query plan per warehouse to avoid rebuilding and reanalysing it."""

    @wraps(method)
    def wrapper(wh: "Warehouse", name: str) -> DataFrame:
        if (method, name) not in wh._plans:
            wh._plans[method, name] = method(wh, name)
        return wh._plans[method, name]

    return wrapper


class Warehouse:
    """Provides access to the bank's tables by layer and name.

    `stored` maps names such as `bronze.loans` or `gold.dim_loan` to DataFrames. Any silver or gold table not in
    `stored` is computed lazily from the upstream layer, so the same report runs on a loaded warehouse or directly on
    raw extracts, where Catalyst prunes the cleaning steps and lookups that the report does not need.

    Assigning numeric surrogate keys requires a shuffle, which is unnecessary for reports that only join on the key.
    In computed tables, key columns not listed in `numbered` therefore hold the upper-cased id instead of a number.

    Computed silver tables also parse dates using `date_formats`; see `functions.dates.parse_format`.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored: Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        numbered: Collection[str] = ALL_KEYS,
        date_formats: Sequence[str] = (),
    ):
        self.spark = spark
        self.stored = stored
        self.as_of = as_of
        self.numbered = numbered
        self.date_formats = date_formats
        self._plans: dict[tuple, DataFrame] = {}

    @classmethod
    def open(cls, store: TableStore, version: int | None = None) -> "Warehouse":
        """Open the snapshot of the latest gold load, even if a newer refresh is in progress or has failed.

        With `version`, use the latest gold load at or before that store version.
        """
        latest_load = store.snapshot(version).progress.get(GOLD_LOAD)
        if latest_load is None:
            raise NotLoaded(f"no gold layer has been loaded into {store.location}")
        return cls(
            store.spark,
            store.snapshot(latest_load["version"]),
            date.fromisoformat(latest_load["as_of"]),
        )

    @classmethod
    def over_landed(
        cls,
        spark: SparkSession,
        folder: str,
        as_of: date = DEFAULT_AS_OF,
        numbered: Collection[str] = (),
        extract: str = "raw",
    ) -> "Warehouse":
        """Create an unmaterialized warehouse with the `<extract>_<entity>.parquet` tables in `folder` as bronze."""
        return cls(spark, LandedBronze(spark, folder, extract), as_of, numbered)

    def reading(self, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Return a copy with all keys numbered, in which `tables` (e.g. from a running load) override stored tables."""
        return Warehouse(
            self.spark,
            ChainMap(tables, self.stored),
            self.as_of,
            date_formats=self.date_formats,
        )

    def bronze(self, entity: str) -> DataFrame:
        """Return an entity's raw extract, with `row_no`."""
        return self.stored[f"bronze.{entity}"]

    @_cache_plan
    def silver(self, entity: str) -> DataFrame:
        """Return an entity's silver table, with one cleaned, typed row per id."""
        return self._silver(entity, sifted=False)

    @_cache_plan
    def whole_silver(self, entity: str) -> DataFrame:
        """Return `silver` for jobs that read every column. Runs an eager scan to reduce the rows shuffled."""
        return self._silver(entity, sifted=True)

    def _silver(self, entity: str, sifted: bool) -> DataFrame:
        if f"silver.{entity}" in self.stored:
            return self.stored[f"silver.{entity}"].selectExpr(*SILVER_SCHEMAS[entity])
        account_ids_df = (
            normalize_ids(self.nearest_stored("accounts"), "account_id")
            if entity == "transactions"
            else None
        )
        clean_df = silver.clean_rows(
            self.bronze(entity),
            ENTITIES[entity],
            account_ids_df,
            self.date_formats,
            sifted=sifted,
        )
        return clean_df.selectExpr(*SILVER_SCHEMAS[entity])

    @_cache_plan
    def gold(self, table: str) -> DataFrame:
        """Return a dimension or fact table of the star schema."""
        is_stored = f"gold.{table}" in self.stored
        return (
            self.stored[f"gold.{table}"]
            if is_stored
            else gold.TABLE_BUILDERS[table](self)
        ).selectExpr(*GOLD_SCHEMAS[table])

    def identified(self, table: str) -> DataFrame:
        """Return a gold table with the `record_id` of each source silver row. Does not support `dim_date`."""
        id_column = GOLD_SOURCES[table].id_column
        if f"gold.{table}" not in self.stored:
            df = gold.TABLE_BUILDERS[table](self)
        elif id_column in GOLD_SCHEMAS[table]:
            df = self.gold(table)
        else:
            return self.stored[f"identified.{table}"]
        return df.select(*GOLD_SCHEMAS[table], upper(id_column).alias(gold.RECORD_ID))

    def late_accounts(self) -> DataFrame:
        """Return late-arriving accounts from the daily updates that are not yet in silver. Requires `late.accounts`."""
        return self.stored[LATE_ACCOUNTS].join(
            self.ids("accounts"), MATCH_ID, "left_anti"
        )

    def accounts(self) -> DataFrame:
        """Return every account in the dimension with the silver schema, which includes the balance."""
        silver_df = self.silver("accounts")
        return (
            silver_df.union(self.late_accounts().select(silver_df.columns))
            if LATE_ACCOUNTS in self.stored
            else silver_df
        )

    def with_parent_keys(self, entity: str, df: DataFrame | None = None) -> DataFrame:
        """Add each parent's surrogate key to a silver table, or to `df` derived from it. Unmatched keys are null."""
        child = ENTITIES[entity]
        df = self.silver(entity) if df is None else df
        for parent in child.parents:
            df = lookup_by_id(
                df,
                parent.id_column,
                self.keys(parent.name),
                spread_by=child.id_column,
                keys_like=self.nearest_stored(entity),
            )
        return df

    def in_calendar(self, fact_table: str) -> DataFrame:
        """Join a fact table to the date dimension, dropping rows outside its date range.

        The date dimension has one row per day and does not grow with the data, so it is always broadcast.
        """
        return self.gold(fact_table).join(
            self.gold("dim_date").hint("broadcast"), "DateKey"
        )

    def nearest_stored(self, entity: str) -> DataFrame:
        """Return an entity's silver table if stored, otherwise its bronze table. Either requires only a scan."""
        return (
            self.silver(entity)
            if f"silver.{entity}" in self.stored
            else self.bronze(entity)
        )

    @_cache_plan
    def ids(self, entity: str) -> DataFrame:
        """Return the `match_id` of each row in a silver table."""
        return get_distinct_ids(self.nearest_stored(entity), ENTITIES[entity].id_column)

    @_cache_plan
    def keys(self, entity: str) -> DataFrame:
        """Return the mapping from `match_id` to surrogate key for an entity's dimension."""
        dimension, key_column = DIMENSIONS[entity]
        if f"gold.{dimension}" in self.stored:
            return self.gold(dimension).select(
                upper(ENTITIES[entity].id_column).alias(MATCH_ID), key_column
            )
        return self.with_key(self.ids(entity), key_column, MATCH_ID)

    def with_key(
        self,
        df: DataFrame,
        key_column: str,
        id_column: str,
        bucket_digits: int = 3,
        packed_parts: int | None = None,
    ) -> DataFrame:
        """Add a surrogate key named `key_column`. Values in `id_column` must be unique."""
        if key_column in self.numbered:
            return with_surrogate_key(
                df, key_column, upper(id_column), bucket_digits, packed_parts
            )
        return df.withColumn(key_column, upper(id_column))
