"""Reconciliation of raw data, fact tables and reporting views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.functions.dates import parse_date
from countinghouse.functions.numbers import money_sum, parse_money, zero_if_null
from countinghouse.functions.text import folded, is_filled
from countinghouse.marts.views import VIEWS
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    union_by_name,
    aggregate_by,
)
from countinghouse.operators.joins import (
    MATCH_ID,
    flag_known_ids,
    lookup_join,
    bloom_prefilter,
)
from countinghouse.plans.silver import get_rejected_rows
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import TOTAL, TRANSACTIONS
from countinghouse.session import run_in_parallel
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import TableStore

NOT_LOADED = "rejected.transactions_not_loaded"

# Maps each view's measures to the fact totals they should sum to.
VIEW_MEASURES = {
    "customer_summary": {
        "total_transactions": "transaction_rows",
        "total_transaction_amount": "transaction_amount",
        "corrected_transaction_amount": "transaction_amount",
        "total_loans": "loan_rows",
        "total_loan_amount": "loan_amount",
        "corrected_loan_amount": "loan_amount",
        "total_complaints": "complaint_rows",
    },
    "branch_performance": {
        "total_transactions": "transaction_rows",
        "total_transaction_amount": "transaction_amount",
        "corrected_transaction_amount": "transaction_amount",
        "total_complaints": "complaint_rows",
    },
    "loan_performance": {"total_loans": "loan_rows"},
    "complaint_analysis": {"total_complaints": "complaint_rows"},
}
# Flags for fact rows that a view excludes because their dimension key is null.
UNASSIGNED_FLAGS = {
    "customer_summary": "no_customer",
    "branch_performance": "no_branch",
}


def transactions_not_loaded(wh: Warehouse) -> DataFrame:
    """Return raw transactions excluded from the fact table, with the rejection reason in `outcome`.

    The first applicable reason is used: 'no_id', 'duplicate', 'no_account' or 'no_date'. Identical rows with the
    same outcome are grouped and counted in `copies`. Few IDs have rejected rows, so they are identified on a
    narrow projection before their full rows are fetched.
    """
    raw_df = wh.bronze("transactions")
    keyed_df = raw_df.filter(is_filled("transaction_id")).withColumn(
        MATCH_ID, folded("transaction_id")
    )
    first_row = F.min(F.struct("row_no", "account_id", "transaction_date"))
    per_id_df = aggregate_by(
        keyed_df, MATCH_ID, rows=F.count("*"), first=first_row
    ).select(MATCH_ID, "rows", "first.*")
    outcome = (
        F.when(~F.col("has_account"), "no_account")
        .when(parse_date("transaction_date").isNull(), "no_date")
        .otherwise("loaded")
    )
    affected_ids_df = materialize(
        flag_known_ids(
            per_id_df,
            "account_id",
            wh.ids("accounts"),
            "has_account",
            spread_by=MATCH_ID,
            keys_like=raw_df,
        )
        .filter((F.col("rows") > 1) | (outcome != "loaded"))
        .select(MATCH_ID, F.col("row_no").alias("first_row_no"), outcome.alias("fate"))
    )

    distinct_df = aggregate_by(
        bloom_prefilter(keyed_df, MATCH_ID, affected_ids_df),
        *keyed_df.columns,
        delivered=F.count("*"),
    )
    joined_df = lookup_join(
        distinct_df,
        affected_ids_df,
        [MATCH_ID],
        how="inner",
        spread_by="row_no",
        keys_like=keyed_df,
    )
    retained_count = (F.col("row_no") == F.col("first_row_no")).cast("bigint")
    outcome_counts = F.array(
        F.struct(F.col("fate").alias("outcome"), retained_count.alias("copies")),
        F.struct(
            F.lit("duplicate").alias("outcome"),
            (F.col("delivered") - retained_count).alias("copies"),
        ),
    )
    rejected_df = joined_df.select(*raw_df.columns, F.inline(outcome_counts)).filter(
        "copies > 0 AND outcome <> 'loaded'"
    )
    missing_id_df = aggregate_by(
        get_rejected_rows(raw_df, TRANSACTIONS), *raw_df.columns, copies=F.count("*")
    )
    return union_by_name(
        [rejected_df, prepend_literal_columns(missing_id_df, outcome="no_id")]
    )


def reconcile_transactions(wh: Warehouse, store: TableStore) -> DataFrame:
    """Write transactions excluded from the fact table, then aggregate all raw rows by extract month and outcome."""
    with store.load() as load:
        rejected_df = load.replace(NOT_LOADED, transactions_not_loaded(wh))
    # Derive loaded totals as raw minus rejected to avoid deduplicating again.
    entries_df = union_by_name(
        [
            prepend_literal_columns(
                wh.bronze("transactions"), outcome="loaded", copies=1
            ),
            rejected_df.withColumns(
                {"outcome": F.lit("loaded"), "copies": -F.col("copies")}
            ),
            rejected_df,
        ]
    ).withColumn("amount", parse_money("amount"))
    monthly_totals_df = aggregate_by(
        entries_df,
        F.trunc("extract_date", "month").alias("extract_month"),
        "outcome",
        row_count=F.sum("copies"),
        null_amount_count=F.sum(F.when(F.isnull("amount"), F.col("copies"))),
        total_amount=money_sum(F.col("amount") * F.col("copies")),
    )
    return monthly_totals_df.filter(F.col("row_count") > 0).fillna(0)


def _aggregate_fact_totals(wh: Warehouse) -> DataFrame:
    """Aggregate fact table row counts and amounts by the `no_customer` and `no_branch` flags."""
    row_count = F.count("*")
    no_customer = F.isnull("CustomerKey").alias("no_customer")
    no_branch = F.isnull("BranchKey").alias("no_branch")
    per_account_df = aggregate_by(
        wh.gold("fact_transactions"),
        "AccountKey",
        "CustomerKey",
        rows=row_count,
        amount=money_sum("Amount"),
    ).join(
        wh.gold("dim_account").select("AccountKey", "BranchKey"), "AccountKey", "left"
    )
    return union_by_name(
        [
            aggregate_by(
                per_account_df,
                no_customer,
                no_branch,
                transaction_rows=F.sum("rows"),
                transaction_amount=F.sum("amount"),
            ),
            aggregate_by(
                wh.gold("fact_loans"),
                no_customer,
                loan_rows=row_count,
                loan_amount=money_sum("LoanAmount"),
            ),
            aggregate_by(
                wh.gold("fact_complaints"),
                no_customer,
                no_branch,
                complaint_rows=row_count,
            ),
        ]
    )


def mart_consistency(wh: Warehouse) -> DataFrame:
    """Reconcile each additive measure in the four views with its source fact table.

    `unassigned` is the total of fact rows with a null key for the view's dimension. `difference` is the unexplained
    remainder, which is 0 except for amounts that the views count multiple times.
    """

    def build_expected_total(view: str, measure: str, fact_column: str) -> Column:
        total = F.col(fact_column).cast(TOTAL)
        is_unassigned = (
            F.col(UNASSIGNED_FLAGS[view]) if view in UNASSIGNED_FLAGS else F.lit(False)
        )
        return F.struct(
            F.lit(view).alias("view_name"),
            F.lit(measure).alias("measure"),
            total.alias("fact_total"),
            F.when(is_unassigned, total).alias("unassigned"),
        )

    def aggregate_view_totals(view: str) -> DataFrame:
        sums = {
            measure: zero_if_null(money_sum(measure)) for measure in VIEW_MEASURES[view]
        }
        totals_df = aggregate_by(VIEWS[view](wh), **sums)
        return prepend_literal_columns(
            totals_df.unpivot([], list(sums), "measure", "view_total"), view_name=view
        )

    expected_totals = [
        build_expected_total(view, *pair)
        for view, measures in VIEW_MEASURES.items()
        for pair in measures.items()
    ]
    entries_df = union_by_name(
        [
            *map(aggregate_view_totals, VIEW_MEASURES),
            _aggregate_fact_totals(wh).select(F.inline(F.array(*expected_totals))),
        ]
    )
    aggregations = {
        name: zero_if_null(F.sum(name))
        for name in ("view_total", "fact_total", "unassigned")
    }
    difference = F.col("view_total") + F.col("unassigned") - F.col("fact_total")
    return aggregate_by(entries_df, "view_name", "measure", **aggregations).withColumn(
        "difference", difference
    )


def published_view_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row count and measure totals of each reporting view, read by name from the session catalog."""

    def read_view_totals(view: str) -> DataFrame:
        view_df = spark.table(f"{prefix}gold.{view}")
        measures = [
            *VIEW_MEASURES[view],
            *{"total_balance"}.intersection(view_df.columns),
        ]
        totals_df = aggregate_by(
            view_df,
            row_count=F.count("*"),
            **{name: zero_if_null(money_sum(name)) for name in measures},
        )
        return prepend_literal_columns(
            totals_df.unpivot("row_count", measures, "measure", "view_total"),
            view_name=view,
        )

    return union_by_name(
        run_in_parallel(spark, read_view_totals, VIEW_MEASURES)
    ).select("view_name", "measure", "row_count", "view_total")
