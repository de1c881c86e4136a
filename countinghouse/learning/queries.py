"""Entry points that train and apply each model on a landing folder of raw tables.

A classifier's test AUC is stored in its probability column's metadata: `result.schema[-1].metadata["test_auc"]`.
"""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.learning import anomalies, risk, segments
from countinghouse.plans.warehouse import Warehouse


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from earlier activity each customer's probability of making no transactions in the last six months."""
    return risk.predict_churn(Warehouse.over_landed(spark, folder)).rows


def loan_default_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's probability of default."""
    result = risk.predict_defaults(Warehouse.over_landed(spark, folder))
    return result.rows.select("loan_id", "is_test", "defaulted", "default_probability")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of five behavioural segments."""
    return segments.customer_segments(Warehouse.over_landed(spark, folder))


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose amount, sign, channel or merchant is anomalous for the account, with the reason."""
    return anomalies.unusual_transactions(Warehouse.over_landed(spark, folder))
