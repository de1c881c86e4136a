"""The gold star schema: five dimension tables and three fact tables, built from silver and upstream dimensions.

Surrogate keys are assigned before foreign keys are looked up. In a large warehouse that join leaves rows clustered
by parent, so the files compress well and later per-account or per-customer aggregations shrink before the shuffle.
"""

from __future__ import annotations

from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.functions.dates import age_on, date_key
from countinghouse.functions.text import upper
from countinghouse.operators.cleanse import nullify_invalid
from countinghouse.operators.joins import (
    MATCH_ID,
    is_large,
    lookup_by_id,
    estimate_packed_partition_count,
)
from countinghouse.sources.scratch import materialize

if TYPE_CHECKING:
    from countinghouse.plans.warehouse import Warehouse

# Inclusive range of the date dimension. Fact dates may fall outside it.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2036, 1, 1)
# Transactions are by far the largest table, so their surrogate keys use 65,536 buckets.
TRANSACTION_BUCKET_DIGITS = 4
# Column holding the upper-cased ID of a gold row's source row in silver.
RECORD_ID = "record_id"


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day, with its date key, date parts and English month and weekday names."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return days.select(
        date_key(day).alias("DateKey"),
        day.alias("FullDate"),
        F.dayofmonth(day).alias("Day"),
        F.month(day).alias("Month"),
        F.date_format(day, "MMMM").alias("MonthName"),
        F.quarter(day).alias("Quarter"),
        F.year(day).alias("Year"),
        F.date_format(day, "EEEE").alias("WeekdayName"),
    )


def dim_date(wh: Warehouse) -> DataFrame:
    """Build the date dimension."""
    return calendar(wh.spark)


def dim_customer(wh: Warehouse) -> DataFrame:
    """Build the customer dimension, with each customer's age on the warehouse's as-of date."""
    customers = wh.silver("customers").withColumn(
        "age", age_on("date_of_birth", wh.as_of)
    )
    return wh.with_key(customers, "CustomerKey", "customer_id")


def dim_branch(wh: Warehouse) -> DataFrame:
    """Build the branch dimension."""
    return wh.with_key(wh.silver("branches"), "BranchKey", "branch_id")


def dim_account(wh: Warehouse) -> DataFrame:
    """Build the account dimension. The foreign key is null for an unknown customer or branch."""
    return wh.with_parent_keys(
        "accounts", wh.with_key(wh.silver("accounts"), "AccountKey", "account_id")
    )


def dim_loan(wh: Warehouse) -> DataFrame:
    """Build the loan dimension, with invalid interest rates set to null."""
    loans = nullify_invalid(
        wh.silver("loans"), "interest_rate", "is_interest_rate_valid"
    )
    return wh.with_key(loans, "LoanKey", "loan_id")


def _with_date_key(df: DataFrame, date_column: str) -> DataFrame:
    return df.filter(F.col(date_column).isNotNull()).withColumn(
        "DateKey", date_key(date_column)
    )


def to_fact_rows(transactions: DataFrame) -> DataFrame:
    """Drop silver transactions without a date, add `DateKey` and rename columns to match the fact table."""
    return _with_date_key(transactions, "transaction_date").withColumnsRenamed(
        {
            "amount": "Amount",
            "transaction_type": "TransactionType",
            "merchant_name": "MerchantName",
            "transaction_channel": "TransactionChannel",
        }
    )


def fact_transactions(wh: Warehouse) -> DataFrame:
    """Build the fact table of transactions with a date and a known account. The customer, if known, is the account's."""
    account_keys = wh.gold("dim_account").select(
        upper("account_id").alias(MATCH_ID), "AccountKey", "CustomerKey"
    )
    source_df = wh.nearest_stored("transactions")

    def add_transaction_key(
        df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        return wh.with_key(
            df,
            "TransactionKey",
            "transaction_id",
            TRANSACTION_BUCKET_DIGITS,
            num_partitions,
        )

    def join_accounts(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        join_options = {
            "spread_by": "transaction_id",
            "keys_like": source_df,
            "packed_parts": num_partitions,
        }
        return lookup_by_id(
            df, "account_id", account_keys, how="inner", keep_id=False, **join_options
        )

    # Rows dropped by the account join must not leave gaps in the surrogate keys.
    needs_sequential_key = "TransactionKey" in wh.numbered
    if "silver.transactions" in wh.stored or (
        needs_sequential_key and is_large(wh.bronze("transactions"))
    ):
        fact_df = to_fact_rows(wh.whole_silver("transactions")).filter(
            "is_valid_account"
        )
        num_partitions = estimate_packed_partition_count(source_df, account_keys)
        return join_accounts(
            add_transaction_key(
                fact_df.drop("transaction_date", "is_valid_account"), num_partitions
            ),
            num_partitions,
        )
    # Computing `is_valid_account` would cost a shuffle here, so let the inner join drop unknown accounts.
    # Key assignment reads its input twice, so materialize it first.
    fact_df = join_accounts(
        to_fact_rows(wh.silver("transactions")).drop("is_valid_account")
    )
    return add_transaction_key(
        materialize(fact_df) if needs_sequential_key else fact_df
    )


def fact_loans(wh: Warehouse) -> DataFrame:
    """Build the fact table of loans with a start date, including those with an unknown customer."""
    loans = wh.with_key(
        _with_date_key(wh.silver("loans"), "loan_start_date"), "FactLoanKey", "loan_id"
    )
    with_loan_key = loans.withColumn(MATCH_ID, upper("loan_id")).join(
        wh.keys("loans"), MATCH_ID, "left"
    )
    return wh.with_parent_keys("loans", with_loan_key).withColumnRenamed(
        "loan_amount", "LoanAmount"
    )


def fact_complaints(wh: Warehouse) -> DataFrame:
    """Build the fact table of complaints with a date, with negative resolution times set to null."""
    complaints = wh.with_key(
        _with_date_key(wh.silver("complaints"), "complaint_date"),
        "ComplaintKey",
        "complaint_id",
    )
    cleaned_df = nullify_invalid(
        complaints, "resolution_days", "is_resolution_days_valid"
    )
    return wh.with_parent_keys("complaints", cleaned_df).withColumnsRenamed(
        {
            "complaint_category": "ComplaintCategory",
            "complaint_status": "ComplaintStatus",
            "resolution_days": "ResolutionDays",
        }
    )


TABLE_BUILDERS = {
    "dim_date": dim_date,
    "dim_customer": dim_customer,
    "dim_branch": dim_branch,
    "dim_account": dim_account,
    "dim_loan": dim_loan,
    "fact_transactions": fact_transactions,
    "fact_loans": fact_loans,
    "fact_complaints": fact_complaints,
}

# The dimensions each table takes foreign keys from. They must be written before that table.
KEY_DEPENDENCIES = {
    "dim_account": ("dim_customer", "dim_branch"),
    "fact_transactions": ("dim_account",),
    "fact_loans": ("dim_loan", "dim_customer"),
    "fact_complaints": ("dim_customer", "dim_branch"),
}
