"""Complaint mart: complaint volumes, resolution times and subsequent customer activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import date_from_key, month_start
from countinghouse.functions.numbers import money_sum, safe_divide
from countinghouse.functions.text import has_label, upper
from countinghouse.marts.churn import CHURN_MONTHS, churn_status
from countinghouse.marts.transactions import accounts_with_region
from countinghouse.operators.aggregate import (
    Measures,
    global_aggregate,
    sum_measures,
    aggregate_by,
    aggregate_ignoring_case,
)
from countinghouse.operators.joins import MATCH_ID, lookup_join, lookup_by_id
from countinghouse.operators.ranges import join_within_days
from countinghouse.plans.warehouse import Warehouse

# Maps each output count column to the complaint status it counts.
STATUS_COUNTS = {
    "open_count": "Open",
    "escalated_count": "Escalated",
    "resolved_count": "Resolved",
}
UNRESOLVED_STATUSES = ("Open", "Escalated")
# Exceeds the gap between any two dates with four-digit years, but can be added to a date without overflow.
UNBOUNDED_DAYS = 4_000_000


def _resolution_time_measures() -> Measures:
    return {"days": F.sum("ResolutionDays"), "timed": F.count("ResolutionDays")}


def _aggregate_by_known_branch(wh: Warehouse) -> DataFrame:
    counts = aggregate_by(
        wh.gold("fact_complaints"), "BranchKey", complaint_count=F.count("*")
    )
    return counts.join(wh.gold("dim_branch"), "BranchKey")


def complaint_analysis(wh: Warehouse) -> DataFrame:
    """Return complaint volume, mean resolution time and status counts per region, branch name and category.

    Complaints at an unknown branch have a null region and branch name.
    """
    measures = {
        "total_complaints": F.count("*"),
        **_resolution_time_measures(),
        **{
            name: F.count_if(has_label("ComplaintStatus", status))
            for name, status in STATUS_COUNTS.items()
        },
    }
    per_branch = aggregate_by(
        wh.gold("fact_complaints"), "BranchKey", "ComplaintCategory", **measures
    )
    enriched = per_branch.join(wh.gold("dim_branch"), "BranchKey", "left")
    group_cols = ("region", "branch_name", "ComplaintCategory")
    return aggregate_ignoring_case(
        enriched, *group_cols, **sum_measures(*measures)
    ).select(
        *group_cols,
        "total_complaints",
        safe_divide("days", "timed").alias("avg_resolution_days"),
        *STATUS_COUNTS,
    )


def complaints_by_branch(wh: Warehouse) -> DataFrame:
    """Count complaints per branch name and region, highest first. Branches that share both are merged."""
    counts = aggregate_ignoring_case(
        _aggregate_by_known_branch(wh),
        "branch_name",
        "region",
        **sum_measures("complaint_count"),
    )
    return counts.orderBy(F.desc("complaint_count"))


def complaint_categories(wh: Warehouse) -> DataFrame:
    """Count complaints per category, highest first."""
    counts = aggregate_ignoring_case(
        wh.gold("fact_complaints"), "ComplaintCategory", complaint_count=F.count("*")
    )
    return counts.orderBy(F.desc("complaint_count"))


def avg_resolution_time(wh: Warehouse) -> DataFrame:
    """Return the mean of all valid resolution times, in days."""
    return aggregate_by(
        wh.gold("fact_complaints"), avg_resolution_days=F.avg("ResolutionDays")
    )


def resolution_time_by_category(wh: Warehouse) -> DataFrame:
    """Return the mean resolution time per category, slowest first. Categories with no valid times are excluded."""
    with_resolution_time = wh.gold("fact_complaints").filter(
        F.col("ResolutionDays").isNotNull()
    )
    return (
        aggregate_ignoring_case(
            with_resolution_time, "ComplaintCategory", **_resolution_time_measures()
        )
        .select(
            "ComplaintCategory",
            safe_divide("days", "timed").alias("avg_resolution_days"),
        )
        .orderBy(F.desc("avg_resolution_days"))
    )


def complaint_rate_by_region(wh: Warehouse) -> DataFrame:
    """Return complaints at each region's branches per customer with an account in that region, highest first."""
    complaints = aggregate_ignoring_case(
        _aggregate_by_known_branch(wh), "region", **sum_measures("complaint_count")
    )
    customers = aggregate_by(
        accounts_with_region(wh),
        upper("region").alias("upper_region"),
        customer_count=F.count_distinct("CustomerKey"),
    )
    rate = safe_divide("complaint_count", "customer_count").alias(
        "complaints_per_customer"
    )
    return (
        complaints.join(customers, upper("region") == F.col("upper_region"))
        .select("region", "complaint_count", "customer_count", rate)
        .orderBy(F.desc("complaints_per_customer"))
    )


def complaints_vs_churn(wh: Warehouse, months: int = CHURN_MONTHS) -> DataFrame:
    """Compare the churn rates of customers with and without complaints."""
    complaint_counts = aggregate_by(
        wh.gold("fact_complaints"), "CustomerKey", complaints=F.count("*")
    )
    group = F.when(F.col("complaints") > 0, "Has complained").otherwise(
        "Never complained"
    )
    groups = aggregate_by(
        churn_status(wh, months).join(complaint_counts, "CustomerKey", "left"),
        group.alias("complaint_group"),
        customer_count=F.count("*"),
        churned_count=F.count_if("churned"),
    )
    return groups.withColumn(
        "churn_rate", safe_divide("churned_count", "customer_count")
    )


def complaint_backlog(wh: Warehouse) -> DataFrame:
    """Return the number of pending complaints and the age of the oldest, per branch and month end.

    Open and escalated complaints stay pending indefinitely. Others close after their resolution time, and are
    excluded if it is unknown. Complaints are pre-aggregated by opening and closing month before being exploded
    into monthly rows, so the exploded row count does not grow with the number of complaints.
    """
    days_open = (
        F.when(has_label("ComplaintStatus", *UNRESOLVED_STATUSES), UNBOUNDED_DAYS)
        .when(F.col("ResolutionDays") > UNBOUNDED_DAYS, UNBOUNDED_DAYS)
        .otherwise(F.col("ResolutionDays"))
    )
    cohorts = aggregate_by(
        wh.in_calendar("fact_complaints").filter(days_open.isNotNull()),
        "BranchKey",
        month_start("FullDate").alias("opened_in"),
        month_start(F.date_add("FullDate", days_open)).alias("closed_in"),
        complaints=F.count("*"),
        earliest=F.min("FullDate"),
    )
    last_pending = F.least(
        F.add_months("closed_in", -1), global_aggregate(cohorts, F.max("opened_in"))
    )
    pending = (
        cohorts.withColumn("last_pending", last_pending)
        .filter("opened_in <= last_pending")
        .withColumn(
            "month",
            F.explode(
                F.sequence("opened_in", "last_pending", F.expr("INTERVAL 1 MONTH"))
            ),
        )
    )
    backlog = aggregate_by(
        pending,
        F.last_day("month").alias("month_end"),
        "BranchKey",
        pending_count=F.sum("complaints"),
        earliest=F.min("earliest"),
    )
    return backlog.join(wh.gold("dim_branch"), "BranchKey", "left").select(
        "month_end",
        "branch_id",
        "pending_count",
        F.datediff("month_end", "earliest").alias("oldest_days"),
    )


def activity_around_complaints(wh: Warehouse, days: int = 90) -> DataFrame:
    """Summarize the customer's transactions in the `days` before and after each complaint.

    Only complaints with a date and a known customer are included. Both sides are reduced to one row per customer
    and day before the range join, so a heavily skewed customer costs no more than one with a complaint and a
    transaction every day.
    """
    customers = wh.gold("dim_customer").select(
        upper("customer_id").alias(MATCH_ID),
        "CustomerKey",
        F.col("customer_id").alias("known_id"),
    )
    dated_complaints = wh.silver("complaints").filter(
        F.col("complaint_date").isNotNull()
    )
    complaints = lookup_by_id(
        dated_complaints,
        "customer_id",
        customers,
        how="inner",
        spread_by="complaint_id",
    )
    join_keys = ["CustomerKey", "complaint_date"]

    daily_totals = aggregate_by(
        wh.gold("fact_transactions"),
        "CustomerKey",
        "DateKey",
        count=F.count("*"),
        amount=money_sum("Amount"),
    ).withColumn("day", date_from_key("DateKey"))
    in_range = join_within_days(
        complaints.select(*join_keys).distinct(),
        "complaint_date",
        daily_totals,
        "day",
        on="CustomerKey",
        days=days,
    )
    periods = {
        "before": F.col("day") < F.col("complaint_date"),
        "after": F.col("day") > F.col("complaint_date"),
    }
    measures = {
        f"{measure}_{period}": F.sum(F.when(in_period, F.col(measure)))
        for period, in_period in periods.items()
        for measure in ("count", "amount")
    }
    return (
        lookup_join(
            complaints,
            aggregate_by(in_range, *join_keys, **measures),
            join_keys,
            spread_by="complaint_id",
        )
        .select(
            "complaint_id",
            F.col("known_id").alias("customer_id"),
            "complaint_date",
            *measures,
        )
        .fillna(0)
    )
