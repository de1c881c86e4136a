"""Customer churn and loan default prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import date_key
from countinghouse.functions.text import has_label, upper
from countinghouse.learning.classifier import (
    ClassificationResult,
    is_held_out,
    train_and_score,
)
from countinghouse.marts.churn import CHURN_MONTHS
from countinghouse.operators.aggregate import (
    global_aggregate,
    summarize_children,
    aggregate_by,
)
from countinghouse.operators.cleanse import nullify_invalid
from countinghouse.operators.joins import MATCH_ID, lookup_by_id
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.scratch import create_local_dataframe


def churn_examples(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Build features as of `months` before the data ends, and a `churned` label, for customers active before then."""
    transactions = wh.in_calendar("fact_transactions")
    cutoff = F.add_months(global_aggregate(transactions, F.max("FullDate")), -months)
    days_before_cutoff = F.when(
        F.col("FullDate") < F.col("cutoff"), F.datediff("cutoff", "FullDate")
    )
    activity = aggregate_by(
        transactions.withColumn("cutoff", cutoff),
        "CustomerKey",
        days_inactive=F.min(days_before_cutoff),
        transaction_count=F.count(days_before_cutoff),
        churned=F.every(days_before_cutoff.isNotNull()),
    ).filter(F.col("transaction_count") > 0)
    complaints = wh.gold("fact_complaints").withColumn("cutoff", cutoff)
    prior_complaints = complaints.filter(F.col("DateKey") < date_key("cutoff"))
    customers = activity.join(wh.gold("dim_customer"), "CustomerKey")
    return summarize_children(
        customers, "CustomerKey", (prior_complaints, {"complaint_count": F.count("*")})
    ).select(
        "customer_id",
        is_held_out("customer_id").alias("is_test"),
        "days_inactive",
        "transaction_count",
        "complaint_count",
        "churned",
    )


def predict_churn(wh: Warehouse, months: int = CHURN_MONTHS) -> ClassificationResult:
    """Predict each customer's probability of not transacting for `months`, from prior activity and complaints."""
    feature_cols = ["days_inactive", "transaction_count", "complaint_count"]
    return train_and_score(
        churn_examples(wh, months), "churned", "churn_probability", feature_cols
    )


def loan_examples(wh: Warehouse) -> DataFrame:
    """Build loan and borrower features with a `defaulted` label, which is null unless defaulted or paid off."""
    borrowers = wh.silver("customers").select(
        upper("customer_id").alias(MATCH_ID), "annual_income", "employment_status"
    )
    loans = nullify_invalid(
        wh.silver("loans"), "interest_rate", "is_interest_rate_valid"
    )
    defaulted = F.when(has_label("loan_status", "Defaulted"), True).when(
        has_label("loan_status", "Paid Off"), False
    )
    return lookup_by_id(loans, "customer_id", borrowers, spread_by="loan_id").select(
        "loan_id",
        is_held_out("loan_id").alias("is_test"),
        defaulted.alias("defaulted"),
        "loan_type",
        "interest_rate",
        "loan_amount",
        "annual_income",
        "employment_status",
    )


def predict_defaults(wh: Warehouse) -> ClassificationResult:
    """Train a default risk model on defaulted and paid-off loans, then score all loans."""
    return train_and_score(
        loan_examples(wh),
        "defaulted",
        "default_probability",
        numbers=["interest_rate", "loan_amount", "annual_income"],
        categories=["loan_type", "employment_status"],
    )


def model_accuracy(wh: Warehouse) -> DataFrame:
    """Return each classifier's ROC AUC on its test set, or null if the test set is missing a class."""
    models = {
        "churn_prediction": predict_churn,
        "loan_default_prediction": predict_defaults,
    }
    rows = [(name, predict(wh).test_auc) for name, predict in models.items()]
    return create_local_dataframe(wh.spark, rows, "model string, test_auc double")
