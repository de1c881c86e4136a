"""Customer mart: demographics, holdings and retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.numbers import (
    bucketize,
    money_sum,
    multiply_money,
    safe_divide,
    zero_if_null,
)
from countinghouse.functions.text import has_label
from countinghouse.operators.aggregate import (
    global_aggregate,
    summarize_children,
    sum_measures,
    aggregate_by,
    aggregate_ignoring_case,
)
from countinghouse.plans.warehouse import Warehouse

# Inclusive lower bound of each age group after the first, and the group labels.
AGE_EDGES = (25, 35, 45, 55, 65)
AGE_GROUPS = ("Under 25", "25-34", "35-44", "45-54", "55-64", "65+")
RETENTION_MONTHS = 12


def customer_summary(wh: Warehouse) -> DataFrame:
    """Return one row per customer with account, balance, transaction, loan and complaint totals.

    The `corrected_` amounts are the plain sums. `total_transaction_amount` and `total_loan_amount` match existing
    dashboards, where join fan-out counts each amount once per combination of the customer's other rows. They are
    computed by multiplication, so the fan-out is never materialized.
    """
    row_count = F.count("*")
    accounts = wh.with_parent_keys("accounts", wh.accounts())
    summary = summarize_children(
        wh.gold("dim_customer"),
        "CustomerKey",
        (
            accounts,
            {
                "total_accounts": row_count,
                "total_balance": money_sum("current_balance"),
            },
        ),
        (
            wh.gold("fact_transactions"),
            {"total_transactions": row_count, "transacted": money_sum("Amount")},
        ),
        (
            wh.gold("fact_loans"),
            {"total_loans": row_count, "borrowed": money_sum("LoanAmount")},
        ),
        (wh.gold("fact_complaints"), {"total_complaints": row_count}),
    )
    fanout_cols = ("total_accounts", "total_complaints")
    return summary.select(
        "CustomerKey",
        "customer_id",
        "first_name",
        "last_name",
        "age",
        "employment_status",
        "annual_income",
        "city",
        "customer_since",
        "total_accounts",
        "total_balance",
        "total_transactions",
        multiply_money("transacted", "total_loans", *fanout_cols).alias(
            "total_transaction_amount"
        ),
        "total_loans",
        multiply_money("borrowed", "total_transactions", *fanout_cols).alias(
            "total_loan_amount"
        ),
        "total_complaints",
        F.col("transacted").alias("corrected_transaction_amount"),
        F.col("borrowed").alias("corrected_loan_amount"),
    )


def _active_accounts(wh: Warehouse) -> DataFrame:
    return wh.gold("dim_account").filter(has_label("account_status", "Active"))


def active_customers(wh: Warehouse) -> DataFrame:
    """Count customers with at least one active account."""
    return aggregate_by(
        _active_accounts(wh), active_customers=F.count_distinct("CustomerKey")
    )


def volume_by_age_group(wh: Warehouse) -> DataFrame:
    """Return transaction count and amount per age group for known customers, highest count first."""
    measures = {
        "transaction_count": F.count("*"),
        "total_transaction_amount": money_sum("Amount"),
    }
    per_customer = aggregate_by(wh.gold("fact_transactions"), "CustomerKey", **measures)
    age_group = bucketize(F.col("age"), AGE_EDGES, AGE_GROUPS, default="Unknown").alias(
        "age_group"
    )
    enriched = per_customer.join(wh.gold("dim_customer"), "CustomerKey")
    return aggregate_by(enriched, age_group, **sum_measures(*measures)).orderBy(
        F.desc("transaction_count")
    )


def balance_by_segment(wh: Warehouse) -> DataFrame:
    """Return account count and total balance per customer employment status, highest balance first."""
    measures = {
        "total_accounts": F.count("*"),
        "total_balance": money_sum("current_balance"),
    }
    per_customer = aggregate_by(
        wh.with_parent_keys("accounts", wh.accounts()), "CustomerKey", **measures
    )
    enriched = per_customer.join(wh.gold("dim_customer"), "CustomerKey")
    segments = aggregate_ignoring_case(
        enriched, "employment_status", **sum_measures(*measures)
    )
    return segments.orderBy(F.desc("total_balance"))


def retention_rate(wh: Warehouse) -> DataFrame:
    """Return the share of all customers who joined at least a year ago and still have an active account.

    That share is `corrected_retention_rate`. `retention_rate` matches existing dashboards, which count these
    customers' active accounts instead of the customers themselves, so it can exceed 1.
    """
    active_counts = aggregate_by(
        _active_accounts(wh), "CustomerKey", accounts=F.count("*")
    )
    has_min_tenure = F.col("customer_since") <= F.add_months(
        F.lit(wh.as_of), -RETENTION_MONTHS
    )
    retained_accounts = F.when(has_min_tenure, F.col("accounts"))
    return aggregate_by(
        wh.gold("dim_customer").join(active_counts, "CustomerKey", "left"),
        retention_rate=safe_divide(
            zero_if_null(F.sum(retained_accounts)), F.count("*")
        ),
        corrected_retention_rate=safe_divide(F.count(retained_accounts), F.count("*")),
    )


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Return the share of each signup-year cohort that transacts in that year and in each later year.

    Every cohort has a row for each year through the latest transaction year, even when the share is 0.
    """
    signups = (
        wh.gold("dim_customer")
        .select("CustomerKey", F.year("customer_since").alias("joined_in"))
        .dropna()
    )
    active_years = (
        wh.in_calendar("fact_transactions").select("CustomerKey", "Year").distinct()
    )
    active_counts = aggregate_by(
        active_years.join(signups, "CustomerKey"),
        "joined_in",
        "Year",
        customers=F.count("*"),
    )
    last_year = F.greatest(global_aggregate(active_years, F.max("Year")), "joined_in")
    cohorts = aggregate_by(signups, "joined_in", cohort_size=F.count("*")).withColumn(
        "last_year", last_year
    )
    return (
        cohorts.withColumn("Year", F.explode(F.sequence("joined_in", "last_year")))
        .join(active_counts, ["joined_in", "Year"], "left")
        .select(
            "joined_in",
            (F.col("Year") - F.col("joined_in")).alias("years_since_joining"),
            "cohort_size",
            F.coalesce("customers", F.lit(0)).alias("transacting_customers"),
        )
        .withColumn(
            "retained_share", safe_divide("transacting_customers", "cohort_size")
        )
        .orderBy("joined_in", "years_since_joining")
    )
