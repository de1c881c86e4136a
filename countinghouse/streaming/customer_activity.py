"""First and last activity dates per customer, updated incrementally so that churn risk needs no full refresh.

Each batch writes rows only for the customers it affects. A customer has at most a few rows, which are merged on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.incremental.merge import UpsertTable
from countinghouse.incremental.tiers import TieredTable
from countinghouse.marts.churn import CHURN_MONTHS
from countinghouse.operators.activity import flag_inactive
from countinghouse.operators.aggregate import union_by_name, sum_measures, aggregate_by
from countinghouse.operators.joins import build_key_range_filter, bloom_prefilter
from countinghouse.plans.gold import CALENDAR_END, CALENDAR_START
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import CUSTOMERS
from countinghouse.sources.store import Load, TableStore
from countinghouse.streaming.jobs import start_micro_batch_loads
from countinghouse.streaming.ledger import build_account_parent_lookup, merge_batch

ACTIVITY_TABLE = "live.customer_activity"
ACTIVE_DAYS_TABLE = "live.customer_days"
LEDGER = UpsertTable(
    "live.customer_ledger", remembered=("transaction_date", "customer_id")
)
# Sentinel id for unknown customers, whose transactions still count towards the latest date. Real ids are never blank.
UNKNOWN_CUSTOMER_ID = ""
_STORED_SCHEMA = (
    "customer_id string, first_transaction_date date, last_transaction_date date, transaction_count bigint, "
    "version int, is_recount boolean"
)


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    daily_counts = aggregate_by(
        counts, "customer_id", "transaction_date", **sum_measures("transaction_count")
    )
    return daily_counts.filter(F.col("transaction_count") != 0)


def _aggregate_activity_spans(daily_counts: DataFrame) -> DataFrame:
    date_bounds = {
        "first_transaction_date": F.min("transaction_date"),
        "last_transaction_date": F.max("transaction_date"),
    }
    return aggregate_by(
        daily_counts, "customer_id", **date_bounds, **sum_measures("transaction_count")
    )


def _merge_activity_spans(spans: DataFrame) -> DataFrame:
    """Merge each customer's latest recount, if any, and all later deltas into one row."""
    last_recount = F.max(F.when(F.col("is_recount"), F.col("version")).otherwise(0))
    current_spans = spans.withColumn(
        "since", last_recount.over(Window.partitionBy("customer_id"))
    ).filter("version >= since")
    return aggregate_by(
        current_spans,
        "customer_id",
        first_transaction_date=F.min("first_transaction_date"),
        last_transaction_date=F.max("last_transaction_date"),
        **sum_measures("transaction_count"),
        version=F.max("version"),
        is_recount=F.bool_or("is_recount"),
    )


def start_customer_activity(
    transactions: DataFrame, wh: Warehouse, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates customer activity spans with each batch's new transactions.

    A min or max date cannot be retracted by subtraction, so customers with a negative count delta on any day are
    recomputed from their daily transaction counts. All other customers are updated incrementally.
    """
    account_lookup = build_account_parent_lookup(wh, CUSTOMERS).fillna(
        {"customer_id": UNKNOWN_CUSTOMER_ID}
    )

    def process_batch(load: Load, batch: DataFrame) -> None:
        changes = (
            merge_batch(load, LEDGER, batch, account_lookup)
            .signed()
            .withColumnRenamed("sign", "transaction_count")
        )
        valid_changes = changes.filter(
            F.col("transaction_date").between(CALENDAR_START, CALENDAR_END)
        )
        daily_deltas = TieredTable(
            ACTIVE_DAYS_TABLE, "customer_id", _aggregate_daily_counts
        ).append(load, _aggregate_daily_counts(valid_changes))
        spans = _aggregate_activity_spans(daily_deltas).withColumn(
            "is_recount", F.lit(False)
        )
        ids_to_recount = (
            daily_deltas.filter(F.col("transaction_count") < 0)
            .select("customer_id")
            .distinct()
        )
        if not ids_to_recount.isEmpty():
            history = bloom_prefilter(
                load[ACTIVE_DAYS_TABLE].filter(
                    build_key_range_filter(ids_to_recount, "customer_id")
                ),
                "customer_id",
                ids_to_recount,
            )
            recounts = ids_to_recount.join(
                _aggregate_activity_spans(_aggregate_daily_counts(history)),
                "customer_id",
                "left",
            )
            spans = union_by_name(
                [spans.join(ids_to_recount, "customer_id", "left_anti"), recounts]
            ).fillna({"is_recount": True})
        TieredTable(ACTIVITY_TABLE, "customer_id", _merge_activity_spans).append(
            load, spans.withColumn("version", F.lit(load.version))
        )

    return start_micro_batch_loads(
        transactions, store, ACTIVITY_TABLE, process_batch, every
    )


def customer_activity(store: TableStore, months: int = CHURN_MONTHS) -> DataFrame:
    """Return each known customer's activity, flagged `at_risk` if inactive for the last `months` of the stream."""
    spans = _merge_activity_spans(
        store.snapshot().or_empty(ACTIVITY_TABLE, _STORED_SCHEMA)
    )
    activity = spans.filter(F.col("transaction_count") > 0).drop(
        "version", "is_recount"
    )
    flagged = flag_inactive(activity, "last_transaction_date", months).filter(
        F.col("customer_id") != UNKNOWN_CUSTOMER_ID
    )
    return flagged.select(*activity.columns, F.col("is_inactive").alias("at_risk"))
