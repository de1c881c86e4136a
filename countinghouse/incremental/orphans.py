"""Recovery of orphan transactions for late-arriving accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import folded
from countinghouse.incremental.accounts import get_latest_updates
from countinghouse.marts.views import publish_to_catalog
from countinghouse.operators.aggregate import union_by_name, aggregate_by
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import MATCH_ID
from countinghouse.plans.late_accounts import RECOVERED, post_late_accounts
from countinghouse.plans.loads import publish_gold
from countinghouse.plans.warehouse import GOLD_LOAD, LATE_ACCOUNTS, Warehouse
from countinghouse.sources.store import Load, NotLoaded, TableStore


def _upsert_late_arriving_accounts(
    load: Load, wh: Warehouse, updates: DataFrame
) -> None:
    """Upsert the latest update for each account missing from silver, with its first-seen date and load version."""
    first_seen_columns = {
        "account_arrived_on": F.col("extract_date"),
        "recorded_in": F.lit(load.version),
    }
    existing = [load[LATE_ACCOUNTS]] if LATE_ACCOUNTS in load else []
    occurrences = updates.withColumns(
        {MATCH_ID: folded("account_id"), **first_seen_columns}
    ).select(MATCH_ID, *first_seen_columns)
    first_seen = aggregate_by(
        union_by_name([occurrences, *existing]),
        MATCH_ID,
        **{name: F.min(name) for name in first_seen_columns},
    )
    unmatched = union_by_name([get_latest_updates(updates), *existing]).join(
        wh.ids("accounts"), MATCH_ID, "left_anti"
    )
    load.replace(
        LATE_ACCOUNTS,
        keep_first(unmatched.drop(*first_seen_columns), [MATCH_ID], "precedence").join(
            first_seen, MATCH_ID
        ),
    )


def recover_orphan_transactions(store: TableStore, updates: DataFrame) -> DataFrame:
    """Add new accounts from `updates` to a loaded warehouse and backfill their orphan transactions into the fact table.

    Idempotent: each transaction appears once in the fact table, attributed to its account's current owner. Silver
    is unchanged, and later gold loads preserve the recovered rows. Returns all transactions recovered so far.
    """
    snapshot = store.snapshot()
    is_gold_published = GOLD_LOAD in snapshot.progress
    wh = (
        Warehouse.open(store) if is_gold_published else Warehouse(store.spark, snapshot)
    )
    layer_tables = [
        name for name in wh.stored if name.startswith(("bronze.", "silver.", "gold."))
    ]
    if any(snapshot.folders(name) != wh.stored.folders(name) for name in layer_tables):
        raise NotLoaded(
            f"a refresh of {store.location} is unfinished: load the gold layer first"
        )
    with store.load() as load:
        _upsert_late_arriving_accounts(load, wh, updates)
        post_late_accounts(load, wh)
        if is_gold_published:
            publish_gold(load, wh)
    if is_gold_published:
        publish_to_catalog(store)
    return store.snapshot()[RECOVERED]
