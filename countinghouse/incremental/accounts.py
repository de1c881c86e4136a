"""Upserts of daily account updates into the stored account table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import is_filled, upper
from countinghouse.incremental.deliveries import (
    DEFAULT_LOADS,
    process_new_deliveries,
    quarantine_rows,
)
from countinghouse.incremental.merge import UpsertTable
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import MATCH_ID, normalize_ids
from countinghouse.plans.silver import get_rejected_rows, standardize_rows
from countinghouse.schema import ACCOUNTS, SILVER_SCHEMAS
from countinghouse.session import together
from countinghouse.sources.store import Load, TableStore

CURRENT_ACCOUNTS = UpsertTable("current.accounts", precedence="precedence")
REJECTED_TABLE = "rejected.account_updates"


def _precedence(updated_on: Column, row_no: Column) -> Column:
    """Build a sort key: latest delivery first, then lowest row number. Rows with no update date sort last."""
    newest_first = F.coalesce(-F.unix_date(updated_on), F.lit(2**31 - 1))
    return F.struct(
        newest_first.alias("newest_first"), row_no.cast("bigint").alias("row_no")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update for each account, keeping the first occurrence within a delivery."""
    standardized = standardize_rows(
        updates.filter(is_filled("account_id")), ACCOUNTS
    ).withColumns(
        {
            MATCH_ID: upper("account_id"),
            "precedence": _precedence(F.col("extract_date"), F.col("row_no")),
        }
    )
    return (
        keep_first(standardized, [MATCH_ID], "precedence")
        .withColumnRenamed("extract_date", "updated_on")
        .drop("row_no")
    )


def initialize_accounts(load: Load, accounts: DataFrame) -> None:
    """Initialize the table from the silver accounts if it does not exist."""
    if CURRENT_ACCOUNTS.name not in load:
        null_date = F.lit(None).cast("date")
        metadata_columns = {
            MATCH_ID: upper("account_id"),
            "updated_on": null_date,
            "precedence": _precedence(null_date, F.lit(0)),
            "outcome": F.lit("kept"),
        }
        CURRENT_ACCOUNTS.merge(load, accounts.withColumns(metadata_columns))


def merge_updates(load: Load, updates: DataFrame) -> None:
    """Upsert raw updates. Each replaces the entire account row unless that row is from a later delivery."""
    update_ids = normalize_ids(updates, "account_id")
    initial_accounts = CURRENT_ACCOUNTS.rows(load, update_ids).filter(
        F.col("outcome") != "inserted"
    )
    outcomes = initial_accounts.select(MATCH_ID, F.lit("updated").alias("outcome"))
    incoming = (
        get_latest_updates(updates)
        .join(outcomes, MATCH_ID, "left")
        .fillna({"outcome": "inserted"})
    )
    together(
        load.spark,
        lambda: CURRENT_ACCOUNTS.merge(load, incoming),
        lambda: quarantine_rows(
            load, REJECTED_TABLE, get_rejected_rows(updates, ACCOUNTS)
        ),
    )


def upsert_accounts(
    store: TableStore,
    accounts: DataFrame,
    updates: DataFrame,
    loads: int = DEFAULT_LOADS,
) -> None:
    """Initialize the table from the silver `accounts` if needed, then upsert unprocessed deliveries of `updates`."""
    with store.load() as load:
        initialize_accounts(load, accounts)
    process_new_deliveries(store, CURRENT_ACCOUNTS.name, updates, merge_updates, loads)


def current_accounts(store: TableStore) -> DataFrame:
    """Return the current row for each account, with its update date and outcome (kept, updated or inserted)."""
    return CURRENT_ACCOUNTS.rows(store.snapshot()).select(
        *SILVER_SCHEMAS["accounts"], "updated_on", "outcome"
    )
