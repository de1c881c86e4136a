"""Customer segments learned from behaviour rather than assigned by employment status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.learning.features import signed_log, standardise_features
from countinghouse.learning.kmeans import fit_centres, nearest_centre
from countinghouse.marts.customers import customer_summary
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.scratch import materialize

SEGMENT_FEATURES = (
    "total_balance",
    "total_transactions",
    "corrected_transaction_amount",
    "corrected_loan_amount",
)


def with_segments(customers: DataFrame, k: int = 5) -> DataFrame:
    """Add a `segment` from 1 to `k` by clustering the log-transformed, standardised `SEGMENT_FEATURES` columns."""
    customers = materialize(customers)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    feature_cols = [f"_{name}" for name in SEGMENT_FEATURES]
    scaled_features = standardise_features(
        customers, [signed_log(name) for name in SEGMENT_FEATURES]
    )
    features_df = customers.withColumns(
        dict(zip(feature_cols, scaled_features, strict=True))
    )
    segment = nearest_centre(feature_cols, fit_centres(features_df, feature_cols, k))[
        "cluster"
    ]
    return features_df.select(*customers.columns, segment.alias("segment"))


def customer_segments(wh: Warehouse, k: int = 5) -> DataFrame:
    """Return each customer's balance, transaction and loan features with their assigned segment."""
    return with_segments(
        customer_summary(wh).select("customer_id", *SEGMENT_FEATURES), k
    )
