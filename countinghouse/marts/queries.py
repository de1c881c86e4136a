"""Report entry points that run directly on a folder of landed raw tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.marts import (
    churn,
    complaints,
    customers,
    estimates,
    loans,
    scorecard,
    transactions,
)
from countinghouse.marts.views import publish_view
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.store import TableStore


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the view of each customer's holdings and activity."""
    return publish_view(
        Warehouse.over_landed(spark, folder, numbered=["CustomerKey"]),
        "customer_summary",
    )


def branch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the view of each branch's accounts, transactions and complaints."""
    return publish_view(
        Warehouse.over_landed(spark, folder, numbered=["BranchKey"]),
        "branch_performance",
    )


def loan_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the view of each loan type's size, rate and status mix."""
    return publish_view(Warehouse.over_landed(spark, folder), "loan_performance")


def complaint_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the view of complaints per region, branch name and category."""
    return publish_view(Warehouse.over_landed(spark, folder), "complaint_analysis")


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers with an active account."""
    return customers.active_customers(Warehouse.over_landed(spark, folder))


def volume_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction volume per age group."""
    return customers.volume_by_age_group(Warehouse.over_landed(spark, folder))


def balance_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate account balances by employment status."""
    return customers.balance_by_segment(Warehouse.over_landed(spark, folder))


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return account-level and customer-level retention rates."""
    return customers.retention_rate(Warehouse.over_landed(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have not transacted for six months."""
    return churn.churn_risk(
        Warehouse.over_landed(spark, folder, numbered=["CustomerKey"])
    )


def inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts with an active status but no transactions for six months."""
    return churn.inactive_accounts(Warehouse.over_landed(spark, folder))


def monthly_churn_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn and reactivation metrics per month."""
    return churn.monthly_churn_history(Warehouse.over_landed(spark, folder))


def branch_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches by transaction count."""
    return transactions.branch_volume(Warehouse.over_landed(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction count and total amount per month."""
    return transactions.monthly_trend(Warehouse.over_landed(spark, folder))


def channel_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction count and total amount per channel."""
    return transactions.channel_usage(Warehouse.over_landed(spark, folder))


def avg_value_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average transaction amount per region."""
    return transactions.avg_value_by_region(Warehouse.over_landed(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 merchants by total transaction amount."""
    return transactions.top_merchants(Warehouse.over_landed(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct transacting customers per region and month, and over the trailing six months."""
    return estimates.approx_monthly_active_customers(
        Warehouse.over_landed(spark, folder)
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount percentiles per transaction type and channel."""
    return estimates.approx_amount_percentiles(Warehouse.over_landed(spark, folder))


def loan_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate annual interest revenue per loan type."""
    return loans.loan_revenue(Warehouse.over_landed(spark, folder))


def avg_loan_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average loan amount."""
    return loans.avg_loan_size(Warehouse.over_landed(spark, folder))


def avg_loan_size_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average loan amount per loan type."""
    return loans.avg_loan_size_by_type(Warehouse.over_landed(spark, folder))


def loan_uptake_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loans by each borrower's alphabetically first region."""
    return loans.loan_uptake_by_region(Warehouse.over_landed(spark, folder))


def loan_uptake_by_first_account(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loans by the region of each borrower's first account."""
    return loans.loan_uptake_by_first_account(Warehouse.over_landed(spark, folder))


def loan_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct loan statuses."""
    return loans.loan_statuses(Warehouse.over_landed(spark, folder))


def loan_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of loans in each status."""
    return loans.loan_status_mix(Warehouse.over_landed(spark, folder))


def default_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank loan types by default rate."""
    return loans.default_rate_by_type(Warehouse.over_landed(spark, folder))


def complaints_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints per branch name and region."""
    return complaints.complaints_by_branch(Warehouse.over_landed(spark, folder))


def complaint_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints per category."""
    return complaints.complaint_categories(Warehouse.over_landed(spark, folder))


def avg_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average complaint resolution time in days."""
    return complaints.avg_resolution_time(Warehouse.over_landed(spark, folder))


def resolution_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average resolution time in days for each complaint category."""
    return complaints.resolution_time_by_category(Warehouse.over_landed(spark, folder))


def complaint_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of complaints per account holder in each region."""
    return complaints.complaint_rate_by_region(Warehouse.over_landed(spark, folder))


def complaints_vs_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compare churn between customers with and without complaints."""
    return complaints.complaints_vs_churn(Warehouse.over_landed(spark, folder))


def complaint_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending complaints per branch at each month end."""
    return complaints.complaint_backlog(Warehouse.over_landed(spark, folder))


def activity_around_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complainant's transaction activity in the 90 days before and after a complaint."""
    return complaints.activity_around_complaints(Warehouse.over_landed(spark, folder))


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bank-wide KPIs as a single row."""
    return scorecard.kpi_scorecard(Warehouse.over_landed(spark, folder))


def dashboard_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the transaction totals for every dashboard filter combination."""
    cube = transactions.dashboard_transaction_totals(
        Warehouse.over_landed(spark, folder)
    )
    with TableStore.temporary(spark).load() as load:
        return load.replace("report.dashboard_transaction_totals", cube)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each annual customer cohort that transacts in each subsequent year."""
    return customers.cohort_retention(Warehouse.over_landed(spark, folder))


def loan_amortization(spark: SparkSession, folder: str) -> DataFrame:
    """Return scheduled balances, instalments and interest per month and loan type."""
    return loans.loan_amortization(Warehouse.over_landed(spark, folder))
