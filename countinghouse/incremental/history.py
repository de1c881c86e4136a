"""Type 2 slowly changing dimension (SCD2) tracking each account's owner, branch and status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.incremental.deliveries import process_new_deliveries
from countinghouse.operators.aggregate import union_by_name
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import bloom_prefilter
from countinghouse.plans.silver import first_occurrences
from countinghouse.schema import ACCOUNTS
from countinghouse.sources.store import Load, TableStore

STATES_TABLE = "history.account_states"
HISTORY_TABLE = "history.accounts"
TRACKED_COLUMNS = ("customer_id", "branch_id", "account_status")


def _select_states(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    return accounts.select(
        *[upper(name).alias(name) for name in ("account_id", *TRACKED_COLUMNS)],
        *extra_columns,
    )


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Collapse each account's daily states into contiguous SCD2 versions. `valid_to` is exclusive.

    States are deduplicated per account and extract date, so duplicates do not increase the window partition size.
    """
    account_window = Window.partitionBy("account_id").orderBy("extract_date")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    changes = (
        keep_first(states, ["account_id", "extract_date"], "row_no")
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(account_window)),
        )
        .filter(~F.col("unchanged"))
    )
    valid_to = F.lead("extract_date").over(account_window)
    return changes.select(
        "account_id",
        F.row_number().over(account_window).alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("extract_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def update_account_history(load: Load, accounts: DataFrame, updates: DataFrame) -> None:
    """Apply raw `updates` to the history, which is seeded with the silver `accounts` as undated initial versions.

    Affected accounts are rebuilt from all their states, so a replayed delivery adds no version and a
    late-arriving one is inserted in date order.
    """
    new_states = _select_states(
        first_occurrences(updates, ACCOUNTS, "extract_date"), "extract_date", "row_no"
    )
    if HISTORY_TABLE not in load:
        load.replace(
            HISTORY_TABLE,
            build_scd2_versions(
                load.replace(
                    STATES_TABLE, union_by_name([new_states, _select_states(accounts)])
                )
            ),
        )
        return
    affected_ids = load.append(STATES_TABLE, new_states).select("account_id").distinct()
    rebuilt = build_scd2_versions(
        bloom_prefilter(load[STATES_TABLE], "account_id", affected_ids).join(
            affected_ids, "account_id", "left_semi"
        )
    )
    load.replace(
        HISTORY_TABLE,
        load[HISTORY_TABLE]
        .join(affected_ids, "account_id", "left_anti")
        .unionByName(rebuilt),
    )


def update_history(
    store: TableStore, accounts: DataFrame, updates: DataFrame, loads: int = 1
) -> None:
    """Apply unprocessed deliveries of `updates` to the account history."""
    process_new_deliveries(
        store,
        HISTORY_TABLE,
        updates,
        lambda load, batch: update_account_history(load, accounts, batch),
        loads,
    )


def account_history(store: TableStore) -> DataFrame:
    """Return all stored versions of every account."""
    return store.snapshot()[HISTORY_TABLE]
