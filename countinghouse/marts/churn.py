"""Customer churn and account inactivity. Only transactions within the calendar's date range are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import safe_divide
from countinghouse.functions.text import has_label, upper
from countinghouse.operators.activity import flag_inactive
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import MATCH_ID
from countinghouse.plans.warehouse import Warehouse

CHURN_MONTHS = 6


def last_activity(wh: Warehouse, key: str, months: int = CHURN_MONTHS) -> DataFrame:
    """Return `last_transaction_date` for each `key` in the transaction fact table, flagged by `flag_inactive`.

    The null key's row is retained because its transactions count towards the overall latest date.
    """
    last_dates = aggregate_by(
        wh.in_calendar("fact_transactions"),
        key,
        last_transaction_date=F.max("FullDate"),
    )
    # Always evaluates to the key. This stops a downstream join from pushing its null filter below the aggregation,
    # so the latest date and the flags share a single scan of the fact table.
    key_without_pushdown = F.when(F.isnotnull("last_transaction_date"), F.col(key))
    return flag_inactive(last_dates, "last_transaction_date", months).withColumn(
        key, key_without_pushdown
    )


def churn_risk(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Return customers who have transacted, but not in the last `months` of the data, longest inactive first."""
    inactive = last_activity(wh, "CustomerKey", months).filter("is_inactive")
    return (
        inactive.join(wh.gold("dim_customer"), "CustomerKey")
        .select(
            "CustomerKey",
            "customer_id",
            "first_name",
            "last_name",
            "last_transaction_date",
        )
        .orderBy("last_transaction_date")
    )


def churn_status(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Return a `churned` flag per `CustomerKey`. Unlike in `churn_risk`, having no transactions counts as churn."""
    activity = wh.keys("customers").join(
        last_activity(wh, "CustomerKey", months), "CustomerKey", "left"
    )
    return activity.select(
        "CustomerKey", F.coalesce("is_inactive", F.lit(True)).alias("churned")
    )


def inactive_accounts(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Return accounts marked active that have no transactions in the last `months`, or none at all."""
    marked_active = wh.accounts().filter(has_label("account_status", "Active"))
    return (
        marked_active.withColumn(MATCH_ID, upper("account_id"))
        .join(wh.keys("accounts"), MATCH_ID)
        .join(last_activity(wh, "AccountKey", months), "AccountKey", "left")
        .filter(F.coalesce("is_inactive", F.lit(True)))
        .select(
            "account_id",
            "customer_id",
            "current_balance",
            "last_transaction_date",
            "days_inactive",
        )
    )


def monthly_churn_history(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Return monthly counts of cumulative, transacting, churned (inactive for `months`) and reactivated customers.

    This avoids a cross join of customers and months. Each month in which a customer transacts emits at most one
    extra event, for the month in which they churn, and the monthly totals are running sums of those events.
    Every window partition holds at most one row per calendar month.
    """
    active_months = (
        wh.in_calendar("fact_transactions")
        .filter(F.col("CustomerKey").isNotNull())
        .select("CustomerKey", month_start("FullDate").alias("month"))
        .distinct()
    )
    customer_window = Window.partitionBy("CustomerKey").orderBy("month")
    churn_month = F.add_months("month", months)
    activity = active_months.select(
        "month",
        F.lag("month").over(customer_window).isNull().alias("is_first"),
        (F.col("month") > F.lag(churn_month).over(customer_window)).alias("is_return"),
        F.when(F.lead("month").over(customer_window) <= churn_month, None)
        .otherwise(churn_month)
        .alias("lapses_in"),
    )
    events = activity.withColumn(
        "event_month", F.explode(F.array_compact(F.array("month", "lapses_in")))
    )
    is_activity_event = F.col("event_month") == F.col("month")
    changes = aggregate_by(
        events,
        "event_month",
        transacting=F.count_if(is_activity_event),
        joined=F.count_if(is_activity_event & F.col("is_first")),
        returned=F.count_if(is_activity_event & F.col("is_return")),
        lapsed=F.count_if(~is_activity_event),
    )
    return _monthly_running_totals(changes)


def _monthly_running_totals(changes: DataFrame) -> DataFrame:
    """Compute running totals of the monthly changes and forward-fill them over months with no events."""
    running_window = Window.orderBy("event_month")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = changes.withColumns(
        {
            "customers_seen": F.sum("joined").over(running_window),
            "churned_customers": F.sum(F.col("lapsed") - F.col("returned")).over(
                running_window
            ),
            "holds_until": F.coalesce(
                F.add_months(F.lead("event_month").over(running_window), -1),
                "event_month",
            ),
            "last_month": F.max(
                F.when(F.col("transacting") > 0, F.col("event_month"))
            ).over(full_window),
        }
    )
    fill_months = F.sequence("event_month", "holds_until", F.expr("INTERVAL 1 MONTH"))
    monthly = totals.withColumn("month_start", F.explode(fill_months)).filter(
        "month_start <= last_month"
    )
    is_event_month = (F.col("month_start") == F.col("event_month")).cast("int")
    return monthly.select(
        "month_start",
        "customers_seen",
        (F.col("transacting") * is_event_month).alias("transacting_customers"),
        "churned_customers",
        (F.col("returned") * is_event_month).alias("reactivated_customers"),
        safe_divide("churned_customers", "customers_seen").alias("churn_rate"),
    ).orderBy("month_start")
