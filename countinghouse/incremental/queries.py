"""Incremental loads run from scratch on a folder of landed raw tables. Each returns its stored output."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from countinghouse.incremental import accounts, history, orphans
from countinghouse.incremental.transactions import (
    current_transactions,
    load_new_transactions,
)
from countinghouse.plans.loads import load_gold, load_silver, open_stored_layer
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.landed import read_landed
from countinghouse.sources.store import TableStore

# As-of date of the `next_<entity>` extracts.
NEXT_AS_OF = date(2026, 2, 1)


def incremental_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean transaction table by merging the deliveries in successive loads."""
    wh = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    load_new_transactions(store, wh.bronze("transactions"), wh.ids("accounts"))
    return current_transactions(store)


def upsert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean accounts and upsert all account updates."""
    wh = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    accounts.upsert_accounts(
        store, wh.silver("accounts"), read_landed(spark, folder, "raw_account_updates")
    )
    return accounts.current_accounts(store)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD2 history of each account's owner, branch and status."""
    wh = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    history.update_history(
        store, wh.silver("accounts"), read_landed(spark, folder, "raw_account_updates")
    )
    return history.account_history(store)


def recover_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transaction fact table, then backfill transactions for late-arriving accounts in the updates."""
    wh = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    load_silver(store, wh, ["accounts", "transactions"])
    load_gold(store, wh.reading(store.snapshot()), ["fact_transactions"])
    return orphans.recover_orphan_transactions(
        store, read_landed(spark, folder, "raw_account_updates")
    )


def _run_two_loads(
    store: TableStore,
    folder: str,
    second_gold_load: Callable[[TableStore, Warehouse], None],
) -> list[Warehouse]:
    """Load the `raw` extracts, then the `next` extracts, and return the warehouse after each load."""
    first_source = Warehouse.over_landed(store.spark, folder)
    second_source = Warehouse.over_landed(
        store.spark, folder, NEXT_AS_OF, extract="next"
    )
    warehouses = []
    for source, gold_load in (
        (first_source, load_gold),
        (second_source, second_gold_load),
    ):
        load_silver(store, source)
        gold_load(store, open_stored_layer(store, "silver", source.as_of))
        warehouses.append(Warehouse.open(store))
    return warehouses
