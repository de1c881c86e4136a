"""Incremental loading of deliveries into the clean transaction table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.incremental.deliveries import (
    DEFAULT_LOADS,
    process_new_deliveries,
    quarantine_rows,
)
from countinghouse.incremental.merge import UpsertTable
from countinghouse.operators.joins import MATCH_ID
from countinghouse.plans.silver import clean_rows, get_rejected_rows
from countinghouse.schema import SILVER_SCHEMAS, TRANSACTIONS
from countinghouse.session import together
from countinghouse.sources.store import Load, TableStore

CLEAN_TRANSACTIONS = UpsertTable("current.transactions")
REJECTED = "rejected.transaction_deliveries"


def merge_transactions(load: Load, delivery: DataFrame, account_ids: DataFrame) -> None:
    """Clean and upsert raw transactions. A row replaces an existing one only if its `row_no` is lower."""
    cleaned = clean_rows(delivery, TRANSACTIONS, account_ids, sifted=True).withColumns(
        {
            MATCH_ID: upper("transaction_id"),
            "delivery_days": F.datediff("extract_date", "transaction_date"),
        }
    )
    together(
        load.spark,
        lambda: CLEAN_TRANSACTIONS.merge(load, cleaned),
        lambda: quarantine_rows(
            load, REJECTED, get_rejected_rows(delivery, TRANSACTIONS)
        ),
    )


def load_new_transactions(
    store: TableStore,
    raw: DataFrame,
    account_ids: DataFrame,
    loads: int = DEFAULT_LOADS,
) -> None:
    """Upsert unprocessed deliveries of `raw`. The result is identical to a full refresh."""
    process_new_deliveries(
        store,
        CLEAN_TRANSACTIONS.name,
        raw,
        lambda load, batch: merge_transactions(load, batch, account_ids),
        loads,
    )


def current_transactions(store: TableStore) -> DataFrame:
    """Return the clean transactions with their extract date, row number and delivery lag in days."""
    transactions = CLEAN_TRANSACTIONS.rows(store.snapshot())
    return transactions.select(
        *SILVER_SCHEMAS["transactions"], "extract_date", "row_no", "delivery_days"
    )
