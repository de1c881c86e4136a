"""Transaction mart reports. Amounts are summed as stored, with no sign adjustment for transaction type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import money_sum, multiply_money, safe_divide
from countinghouse.functions.text import upper
from countinghouse.operators.aggregate import (
    Measures,
    summarize_children,
    sum_measures,
    aggregate_by,
    aggregate_ignoring_case,
)
from countinghouse.operators.joins import repartition_by_size, lookup_join
from countinghouse.plans.warehouse import Warehouse


def _volume_measures() -> Measures:
    return {"transaction_count": F.count("*"), "total_amount": money_sum("Amount")}


def _aggregate_by_account(wh: Warehouse, **measures: Column) -> DataFrame:
    """Aggregate transactions per account and add `BranchKey`. Aggregating first avoids join skew on hot accounts."""
    per_account = aggregate_by(wh.gold("fact_transactions"), "AccountKey", **measures)
    return per_account.join(
        wh.gold("dim_account").select("AccountKey", "BranchKey"), "AccountKey"
    )


def accounts_with_region(wh: Warehouse) -> DataFrame:
    """Return the account dimension with each account's branch `region`, which is null if unknown."""
    regions = wh.gold("dim_branch").select("BranchKey", "region")
    return lookup_join(
        wh.gold("dim_account"), regions, ["BranchKey"], spread_by="account_id"
    )


def branch_performance(wh: Warehouse) -> DataFrame:
    """Return one row of account, transaction and complaint metrics per branch.

    `corrected_transaction_amount` is the plain sum. `total_transaction_amount` matches existing dashboards,
    which count each amount once per complaint at the branch.
    """
    row_count = F.count("*")
    transaction_aggs = {
        "total_transactions": row_count,
        "transacted": money_sum("Amount"),
    }
    complaint_aggs = {
        "total_complaints": row_count,
        "days": F.sum("ResolutionDays"),
        "timed": F.count("ResolutionDays"),
    }
    summary = summarize_children(
        wh.gold("dim_branch"),
        "BranchKey",
        (wh.gold("dim_account"), {"total_accounts": row_count}),
        (
            _aggregate_by_account(wh, **transaction_aggs),
            sum_measures(*transaction_aggs),
        ),
        (wh.gold("fact_complaints"), complaint_aggs),
    )
    return summary.select(
        "BranchKey",
        "branch_id",
        "branch_name",
        "city",
        "region",
        "total_accounts",
        "total_transactions",
        multiply_money("transacted", "total_complaints").alias(
            "total_transaction_amount"
        ),
        "total_complaints",
        safe_divide("days", "timed").alias("avg_resolution_days"),
        F.col("transacted").alias("corrected_transaction_amount"),
    )


def branch_volume(wh: Warehouse) -> DataFrame:
    """Rank branches by transaction count. Branches with the same name remain separate rows."""
    volumes = branch_performance(wh).select(
        "branch_name",
        "region",
        "total_transactions",
        "total_transaction_amount",
        "corrected_transaction_amount",
    )
    return volumes.orderBy(F.desc("total_transactions"))


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Return transaction count and total amount for each calendar month with transactions."""
    per_month = aggregate_by(
        wh.in_calendar("fact_transactions"),
        "Year",
        "Month",
        "MonthName",
        **_volume_measures()
    )
    return per_month.orderBy("Year", "Month")


def channel_usage(wh: Warehouse) -> DataFrame:
    """Return transaction count and total amount per channel, ordered by count descending."""
    per_channel = aggregate_ignoring_case(
        wh.gold("fact_transactions"), "TransactionChannel", **_volume_measures()
    )
    return per_channel.orderBy(F.desc("transaction_count"))


def avg_value_by_region(wh: Warehouse) -> DataFrame:
    """Return the average transaction amount by the account's branch region, highest first."""
    measures = {**_volume_measures(), "amounts": F.count("Amount")}
    per_branch = aggregate_by(
        _aggregate_by_account(wh, **measures), "BranchKey", **sum_measures(*measures)
    )
    with_region = per_branch.join(wh.gold("dim_branch"), "BranchKey")
    return (
        aggregate_ignoring_case(with_region, "region", **sum_measures(*measures))
        .select(
            "region",
            safe_divide("total_amount", "amounts").alias("avg_transaction_value"),
            "transaction_count",
        )
        .orderBy(F.desc("avg_transaction_value"))
    )


def top_merchants(wh: Warehouse, k: int = 20) -> DataFrame:
    """Return the top `k` merchants by total transaction amount, breaking ties by name."""
    purchases = wh.gold("fact_transactions").filter(F.col("MerchantName") != "")
    per_merchant = aggregate_ignoring_case(
        purchases, "MerchantName", **_volume_measures()
    )
    return per_merchant.orderBy(F.desc("total_amount"), "MerchantName").limit(k)


def monthly_account_activity(wh: Warehouse, *dimensions: Column) -> DataFrame:
    """Aggregate volume by account, `month_start` and `dimensions`, adding the customer key and uppercase region.

    Pre-aggregating to one row per account, month and dimension value avoids join skew on hot accounts.
    """
    month = month_start("FullDate").alias("month_start")
    activity = aggregate_by(
        wh.in_calendar("fact_transactions"),
        "AccountKey",
        month,
        *dimensions,
        **_volume_measures()
    )
    accounts = accounts_with_region(wh).select(
        "AccountKey", "CustomerKey", upper("region").alias("region")
    )
    return activity.join(accounts, "AccountKey")


def dashboard_transaction_totals(wh: Warehouse) -> DataFrame:
    """Build a dashboard cube of volume and exact distinct customer counts over month, region and channel.

    `rolled_up` is a grouping bitmask that distinguishes a rolled-up dimension from a null value: 4 for month,
    2 for region and 1 for channel.
    """
    activity = monthly_account_activity(
        wh, upper("TransactionChannel").alias("channel")
    )
    dim_bits = {"month_start": 4, "region": 2, "channel": 1}
    measures = sum_measures(*_volume_measures())
    # Each customer has at most one row per combination, all in one partition, so the 8x expansion needs no shuffle.
    base_totals = aggregate_by(activity, "CustomerKey", *dim_bits, **measures)
    partitioned = repartition_by_size(base_totals, "CustomerKey", sized_like=activity)
    exploded = partitioned.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dim_bits)))))
    )
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dim_bits.items()
    }
    per_customer = aggregate_by(
        exploded.withColumns(masked_dims),
        "CustomerKey",
        "rolled_up",
        *dim_bits,
        **measures
    )
    return aggregate_by(
        per_customer,
        "rolled_up",
        *dim_bits,
        **measures,
        customer_count=F.count("CustomerKey")
    )
