"""Daily transaction totals per branch, updated incrementally from the raw transaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.functions.numbers import money_sum
from countinghouse.incremental.merge import UpsertTable
from countinghouse.incremental.tiers import TieredTable
from countinghouse.operators.aggregate import sum_measures, aggregate_by
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import BRANCHES, TOTAL
from countinghouse.sources.store import Load, TableStore
from countinghouse.streaming.jobs import start_micro_batch_loads
from countinghouse.streaming.ledger import build_account_parent_lookup, merge_batch

TOTALS_TABLE = "live.daily_branch_totals"
LEDGER = UpsertTable(
    "live.daily_branch_ledger", remembered=("transaction_date", "branch_id", "amount")
)
_STORED_SCHEMA = f"transaction_date date, branch_id string, transaction_count bigint, amounts bigint, amount {TOTAL}"


def _aggregate_corrections(corrections: DataFrame) -> DataFrame:
    count_aggs = sum_measures("transaction_count", "amounts")
    return aggregate_by(
        corrections,
        "transaction_date",
        "branch_id",
        **count_aggs,
        amount=money_sum("amount"),
    )


def start_branch_totals(
    transactions: DataFrame, wh: Warehouse, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends deltas to the totals, adding new transactions and retracting superseded ones."""
    account_lookup = build_account_parent_lookup(wh, BRANCHES)

    def process_batch(load: Load, batch: DataFrame) -> None:
        changes = (
            merge_batch(load, LEDGER, batch, account_lookup)
            .signed()
            .filter(F.isnotnull("transaction_date"))
        )
        corrections = changes.select(
            "transaction_date",
            "branch_id",
            F.col("sign").alias("transaction_count"),
            F.when(F.isnotnull("amount"), F.col("sign")).alias("amounts"),
            (F.col("amount") * F.col("sign")).alias("amount"),
        )
        TieredTable(TOTALS_TABLE, "transaction_date", _aggregate_corrections).append(
            load, _aggregate_corrections(corrections)
        )

    return start_micro_batch_loads(
        transactions, store, TOTALS_TABLE, process_batch, every
    )


def daily_branch_totals(store: TableStore) -> DataFrame:
    """Return the current daily totals. Accounts without a known branch are grouped under a null `branch_id`."""
    total_amount = F.when(F.col("amounts") > 0, F.col("amount")).alias("total_amount")
    totals = _aggregate_corrections(
        store.snapshot().or_empty(TOTALS_TABLE, _STORED_SCHEMA)
    ).filter(F.col("transaction_count") > 0)
    return totals.select(
        "transaction_date", "branch_id", "transaction_count", total_amount
    )
