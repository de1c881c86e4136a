"""Counts of data quality issues found during cleaning. They are informational and never fail a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.numbers import zero_if_null
from countinghouse.functions.text import folded
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    combine_scalar_results,
    union_by_name,
    sum_measures,
    aggregate_by,
)
from countinghouse.operators.joins import MATCH_ID
from countinghouse.plans.warehouse import Warehouse

# Target gold table for each entity.
GOLD_TABLES = {
    "customers": "dim_customer",
    "accounts": "dim_account",
    "transactions": "fact_transactions",
    "loans": "fact_loans",
    "complaints": "fact_complaints",
    "branches": "dim_branch",
}


def _count_if_or_null(condition: Column) -> Column:
    """Like `count_if`, but return null instead of 0 for empty input."""
    return F.sum(condition.cast("int"))


def _count_retained_rows(wh: Warehouse, entity: str) -> DataFrame:
    counts_df = combine_scalar_results(
        aggregate_by(wh.bronze(entity), raw=F.count("*")),
        aggregate_by(wh.silver(entity), kept=F.count("*")),
    )
    return counts_df.withColumn("removed", F.col("raw") - F.col("kept"))


def duplicate_customers(wh: Warehouse) -> DataFrame:
    """Count the raw customer rows dropped as duplicates or for having no id."""
    return _count_retained_rows(wh, "customers").select(
        F.col("removed").alias("duplicate_customer_rows")
    )


def account_reconciliation(wh: Warehouse) -> DataFrame:
    """Return the bronze and silver account row counts and their difference."""
    return _count_retained_rows(wh, "accounts").toDF(
        "bronze_account_rows", "silver_account_rows", "rows_removed_as_duplicates"
    )


def email_defects(wh: Warehouse) -> DataFrame:
    """Count customers with missing and invalid emails. The invalid count includes missing emails."""
    return aggregate_by(
        wh.silver("customers"),
        total_customers=F.count("*"),
        missing_email_count=_count_if_or_null(F.isnull("email")),
        invalid_email_count=_count_if_or_null(~F.col("is_email_valid")),
    )


def transaction_defects(wh: Warehouse) -> DataFrame:
    """Count transactions with an unknown account, or a missing or unparseable date or amount. Counts may overlap."""
    return aggregate_by(
        wh.silver("transactions"),
        total_transactions=F.count("*"),
        invalid_account_ref_count=_count_if_or_null(~F.col("is_valid_account")),
        unparseable_date_count=_count_if_or_null(F.isnull("transaction_date")),
        non_numeric_amount_count=_count_if_or_null(F.isnull("amount")),
    )


def orphan_accounts(wh: Warehouse) -> DataFrame:
    """Count accounts whose customer is missing or unknown."""
    accounts_per_customer_df = aggregate_by(
        wh.silver("accounts"),
        folded("customer_id").alias(MATCH_ID),
        accounts=F.count("*"),
    )
    unmatched_df = accounts_per_customer_df.join(
        wh.ids("customers"), MATCH_ID, "left_anti"
    )
    return aggregate_by(
        unmatched_df, orphan_account_count=zero_if_null(F.sum("accounts"))
    )


def invalid_interest_rates(wh: Warehouse) -> DataFrame:
    """Count loans whose interest rate is out of range, missing or unparseable."""
    return aggregate_by(
        wh.silver("loans"),
        invalid_interest_rate_count=F.count_if(~F.col("is_interest_rate_valid")),
    )


def invalid_resolution_days(wh: Warehouse) -> DataFrame:
    """Count complaints whose resolution time is negative or, despite the output column name, missing or unparseable."""
    invalid_count = F.count_if(~F.col("is_resolution_days_valid"))
    return aggregate_by(
        wh.silver("complaints"), negative_resolution_days_count=invalid_count
    )


def layer_parity(wh: Warehouse) -> DataFrame:
    """Return each entity's row counts in bronze, silver and gold."""
    counts_df = union_by_name(
        prepend_literal_columns(layer_count_df, entity=entity)
        for entity, gold_table in GOLD_TABLES.items()
        for layer_count_df in (
            aggregate_by(wh.bronze(entity), bronze_rows=F.count("*")),
            aggregate_by(wh.silver(entity), silver_rows=F.count("*")),
            aggregate_by(wh.gold(gold_table), gold_rows=F.count("*")),
        )
    )
    return aggregate_by(
        counts_df, "entity", **sum_measures("bronze_rows", "silver_rows", "gold_rows")
    )
