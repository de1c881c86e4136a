"""Approximate metrics that use small mergeable sketches to avoid the large shuffle an exact result would need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.marts.transactions import monthly_account_activity
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import MONEY

# HyperLogLog with 2**14 registers: a standard error of 0.8% in 8 KB.
HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
KLL_SIZE = 8192
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_monthly_active_customers(
    wh: Warehouse, trailing_months: int = 6
) -> DataFrame:
    """Estimate distinct transacting customers per region, for each month and the `trailing_months` ending with it.

    The fact table is scanned once. Each month's sketch is then merged into every rolling window that includes it.
    """
    activity = monthly_account_activity(wh).filter(F.col("CustomerKey").isNotNull())
    monthly_sketches = aggregate_by(
        activity,
        "month_start",
        "region",
        transaction_count=F.sum("transaction_count"),
        customers=F.hll_sketch_agg("CustomerKey", HLL_BITS),
    )
    exploded = monthly_sketches.withColumn(
        "months_later", F.explode(F.lit(list(range(trailing_months))))
    )
    is_current_month = F.col("months_later") == 0
    rolling_counts = aggregate_by(
        exploded,
        F.add_months("month_start", F.col("months_later")).alias("month_start"),
        "region",
        transaction_count=F.max(F.when(is_current_month, F.col("transaction_count"))),
        active_customers=F.max(
            F.when(is_current_month, F.hll_sketch_estimate("customers"))
        ),
        **{
            f"active_customers_{trailing_months}m": F.hll_sketch_estimate(
                F.hll_union_agg("customers")
            )
        },
    )
    return rolling_counts.filter(F.col("transaction_count").isNotNull())


def approx_amount_percentiles(wh: Warehouse) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per transaction type and channel.

    The sketch stores integer pennies, so each percentile is an actual value from the data, even for large amounts.
    """
    sketches = aggregate_by(
        wh.gold("fact_transactions").filter(F.col("Amount").isNotNull()),
        upper("TransactionType").alias("transaction_type"),
        upper("TransactionChannel").alias("channel"),
        amount_count=F.count("*"),
        pennies=F.kll_sketch_agg_bigint(
            (F.col("Amount") * 100).cast("bigint"), KLL_SIZE
        ),
    )
    percentiles = {
        name: (
            F.kll_sketch_get_quantile_bigint("pennies", F.lit(rank)).cast(
                "decimal(18,0)"
            )
            / 100
        ).cast(MONEY)
        for name, rank in PERCENTILES.items()
    }
    return sketches.withColumns(percentiles).drop("pennies")
