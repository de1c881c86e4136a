"""Bank-wide KPI scorecard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.numbers import money_sum, safe_divide, zero_if_null
from countinghouse.functions.text import has_label
from countinghouse.marts.churn import CHURN_MONTHS
from countinghouse.marts.customers import active_customers, retention_rate
from countinghouse.marts.loans import loan_book
from countinghouse.operators.aggregate import (
    combine_scalar_results,
    sum_measures,
    aggregate_by,
)
from countinghouse.plans.warehouse import Warehouse

KPI_COLUMNS = (
    "total_customers",
    "active_customers",
    "corrected_retention_rate",
    "churn_rate",
    "total_balance",
    "total_transactions",
    "total_transaction_amount",
    "total_loan_amount",
    "default_rate",
    "open_complaints",
    "avg_resolution_days",
)


def _compute_transaction_kpis(wh: Warehouse) -> DataFrame:
    """Compute transaction volume and the retained customer count in a single scan of the fact table."""
    measures = {
        "total_transactions": F.count("*"),
        "total_transaction_amount": money_sum("Amount"),
    }
    with_dates = wh.gold("fact_transactions").join(
        F.broadcast(wh.gold("dim_date")), "DateKey", "left"
    )
    per_customer = aggregate_by(
        with_dates, "CustomerKey", last_day=F.max("FullDate"), **measures
    )
    per_day = aggregate_by(
        per_customer,
        "last_day",
        customers=F.count("CustomerKey"),
        **sum_measures(*measures)
    )
    cutoff = F.add_months(F.max("last_day").over(Window.partitionBy()), -CHURN_MONTHS)
    with_retained = per_day.withColumn(
        "stayed", F.when(F.col("last_day") >= cutoff, F.col("customers"))
    )
    return aggregate_by(with_retained, **sum_measures("stayed", *measures)).fillna(0)


def kpi_scorecard(wh: Warehouse) -> DataFrame:
    """Return one row of customer, balance, transaction, loan and complaint KPIs, all from the same load."""
    kpis = combine_scalar_results(
        aggregate_by(wh.keys("customers"), total_customers=F.count("*")),
        active_customers(wh),
        retention_rate(wh),
        aggregate_by(
            wh.accounts(), total_balance=zero_if_null(money_sum("current_balance"))
        ),
        _compute_transaction_kpis(wh),
        aggregate_by(
            loan_book(wh),
            total_loan_amount=zero_if_null(money_sum("LoanAmount")),
            default_rate=safe_divide(
                F.count_if(has_label("loan_status", "Defaulted")), F.count("*")
            ),
        ),
        aggregate_by(
            wh.gold("fact_complaints"),
            open_complaints=F.count_if(has_label("ComplaintStatus", "Open")),
            avg_resolution_days=F.avg("ResolutionDays"),
        ),
    )
    churned_count = F.col("total_customers") - F.col("stayed")
    return kpis.withColumn(
        "churn_rate", safe_divide(churned_count, "total_customers")
    ).select(*KPI_COLUMNS)
