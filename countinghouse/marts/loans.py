"""Loan mart: size, yield, uptake and defaults of the loan book."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import money_sum, safe_divide
from countinghouse.functions.text import has_label, upper
from countinghouse.marts.transactions import accounts_with_region
from countinghouse.operators.aggregate import (
    sum_measures,
    aggregate_by,
    aggregate_ignoring_case,
    with_share_of_total,
)
from countinghouse.plans.warehouse import Warehouse

# Maps each output count column to the loan status it counts.
STATUS_COUNTS = {
    "active_count": "Active",
    "paid_off_count": "Paid Off",
    "defaulted_count": "Defaulted",
}


def loan_book(wh: Warehouse) -> DataFrame:
    """Join the loan fact table to its dimension. Only loans with a start date are included."""
    return wh.gold("fact_loans").join(wh.gold("dim_loan"), "LoanKey")


def loan_performance(wh: Warehouse) -> DataFrame:
    """Return loan count, mean amount, mean valid interest rate, status counts and default rate per loan type."""
    per_type = aggregate_ignoring_case(
        loan_book(wh),
        "loan_type",
        total_loans=F.count("*"),
        lent=money_sum("LoanAmount"),
        amounts=F.count("LoanAmount"),
        rate_sum=F.sum("interest_rate"),
        rates=F.count("interest_rate"),
        **{
            name: F.count_if(has_label("loan_status", status))
            for name, status in STATUS_COUNTS.items()
        },
    )
    return per_type.select(
        "loan_type",
        "total_loans",
        safe_divide("lent", "amounts").alias("avg_loan_amount"),
        safe_divide("rate_sum", "rates").alias("avg_interest_rate"),
        *STATUS_COUNTS,
        safe_divide("defaulted_count", "total_loans").alias("default_rate"),
    )


def loan_revenue(wh: Warehouse) -> DataFrame:
    """Estimate annual interest on the full principal of loans with a valid rate, per loan type, highest first."""
    interest = F.col("LoanAmount") * F.col("interest_rate") / 100
    per_type = aggregate_ignoring_case(
        loan_book(wh).filter(F.col("interest_rate").isNotNull()),
        "loan_type",
        estimated_annual_interest_revenue=F.sum(interest.cast("decimal(38,6)")),
        loan_count=F.count("*"),
    )
    return per_type.orderBy(F.desc("estimated_annual_interest_revenue"))


def avg_loan_size(wh: Warehouse) -> DataFrame:
    """Return the mean loan amount across the loan fact table."""
    mean = safe_divide(money_sum("LoanAmount"), F.count("LoanAmount"))
    return aggregate_by(wh.gold("fact_loans"), overall_avg_loan_size=mean)


def avg_loan_size_by_type(wh: Warehouse) -> DataFrame:
    """Return the mean loan amount per loan type, highest first."""
    return (
        loan_performance(wh)
        .select("loan_type", "avg_loan_amount")
        .orderBy(F.desc("avg_loan_amount"))
    )


def default_rate_by_type(wh: Warehouse) -> DataFrame:
    """Return the default rate per loan type, highest first."""
    rates = loan_performance(wh).select(
        "loan_type", "total_loans", "defaulted_count", "default_rate"
    )
    return rates.orderBy(F.desc("default_rate"))


def _loan_uptake_by_region(wh: Warehouse, account_order: Column) -> DataFrame:
    """Aggregate loans by the region of the borrower's first account in `account_order`, since loans have no branch."""
    accounts_with_branch = accounts_with_region(wh).filter(
        F.col("BranchKey").isNotNull()
    )
    customer_regions = aggregate_by(
        accounts_with_branch, "CustomerKey", region=F.min_by("region", account_order)
    )
    measures = {
        "loan_count": F.count("*"),
        "total_loan_amount": money_sum("LoanAmount"),
    }
    borrowers = aggregate_by(wh.gold("fact_loans"), "CustomerKey", **measures).join(
        customer_regions, "CustomerKey"
    )
    return aggregate_ignoring_case(
        borrowers, "region", **sum_measures(*measures)
    ).orderBy(F.desc("loan_count"))


def loan_uptake_by_region(wh: Warehouse) -> DataFrame:
    """Aggregate loans by the alphabetically first region in which the borrower holds an account."""
    return _loan_uptake_by_region(
        wh, F.struct(F.isnull("region"), upper("region"), "region")
    )


def loan_uptake_by_first_account(wh: Warehouse) -> DataFrame:
    """Aggregate loans by the region of the borrower's account with the lowest id."""
    return _loan_uptake_by_region(wh, upper("account_id"))


def loan_status_mix(wh: Warehouse) -> DataFrame:
    """Return each status's share of all loans, including those without a start date.

    This is the closest available proxy for an approval rate.
    """
    status_counts = aggregate_ignoring_case(
        wh.silver("loans"), "loan_status", loan_count=F.count("*")
    )
    return with_share_of_total(status_counts, "loan_count", "pct_of_total")


def loan_statuses(wh: Warehouse) -> DataFrame:
    """Return the distinct loan statuses."""
    return loan_status_mix(wh).select("loan_status")


def loan_amortization(wh: Warehouse) -> DataFrame:
    """Return the scheduled opening balance, instalments and interest per month and loan type.

    Each loan is repaid in equal monthly instalments, from the month after it starts through the month it ends. Loans
    without a positive amount, a valid rate or at least one repayment month are excluded. Schedules scale linearly with
    principal, so loans with the same terms are pre-aggregated, and each month's balance is computed in closed form.
    """
    loans = wh.silver("loans").filter("loan_amount > 0 AND is_interest_rate_valid")
    start_month = month_start("loan_start_date")
    end_month = month_start("loan_end_date")
    loan_groups = aggregate_by(
        loans.filter(end_month > start_month),
        upper("loan_type").alias("loan_type"),
        start_month.alias("start"),
        F.months_between(end_month, start_month).cast("int").alias("term"),
        (F.col("interest_rate").cast("double") / 1200).alias("rate"),
        loans=F.count("*"),
        principal=F.sum("loan_amount").cast("double"),
    )
    term = F.col("term")
    rate = F.col("rate")
    instalments_paid = F.col("paid")

    def annuity_factor(num_periods: Column) -> Column:
        return F.when(
            rate > 0, -F.expm1(-num_periods * F.log1p(rate)) / rate
        ).otherwise(num_periods)

    loan_groups = loan_groups.withColumn(
        "instalment", F.col("principal") / annuity_factor(term)
    )
    schedule = loan_groups.withColumn("paid", F.explode(F.sequence(F.lit(0), term - 1)))
    balance = F.col("instalment") * annuity_factor(term - instalments_paid)
    return aggregate_by(
        schedule,
        F.add_months("start", instalments_paid + 1).alias("month_start"),
        "loan_type",
        loan_count=F.sum("loans"),
        opening_balance=F.sum(balance),
        instalments_due=F.sum("instalment"),
        interest_due=F.sum(balance * rate),
    )
