"""Tests for mart reports, using scenarios small enough to verify by hand."""

from datetime import date

from countinghouse.marts import churn, complaints, customers, loans, transactions
from tests.comparison import collect_sorted_rows
from tests.made_up import make_warehouse, make_clean_bank_data


def make_clean_warehouse(spark, **overrides):
    tables = {
        table.removeprefix("raw_"): rows
        for table, rows in make_clean_bank_data().items()
    }
    return make_warehouse(spark, **tables | overrides)


def make_bank_with_activity(spark, **dates_by_customer):
    """Build a warehouse with one account per customer and one transaction per date.

    The ID "nobody" creates an orphan account with no customer record.
    """
    return make_warehouse(
        spark,
        customers=[
            {"customer_id": customer_id}
            for customer_id in dates_by_customer
            if customer_id != "nobody"
        ],
        accounts=[
            {
                "account_id": customer_id,
                "customer_id": customer_id,
                "account_status": "active",
            }
            for customer_id in dates_by_customer
        ],
        transactions=[
            {
                "transaction_id": f"{customer_id}{day}",
                "account_id": customer_id,
                "transaction_date": day,
            }
            for customer_id, dates in dates_by_customer.items()
            for day in dates
        ],
    )


def test_dashboards_report_join_fan_out_and_corrected_totals(spark):
    wh = make_clean_warehouse(spark)
    amount_columns = ("total_transaction_amount", "corrected_transaction_amount")
    summary = collect_sorted_rows(
        customers.customer_summary(wh),
        *amount_columns,
        "total_loan_amount",
        "corrected_loan_amount",
    )
    assert summary == [(240, 60, 1200, 100)]
    assert collect_sorted_rows(
        transactions.branch_performance(wh), *amount_columns
    ) == [(120, 60)]


def test_retention_by_account_can_exceed_one(spark):
    assert collect_sorted_rows(
        customers.retention_rate(make_clean_warehouse(spark))
    ) == [(2.0, 1.0)]


def test_loan_uptake_reports_differ_in_region_attribution(spark):
    wh = make_clean_warehouse(
        spark,
        branches=[
            {"branch_id": "B1", "region": "West"},
            {"branch_id": "B2", "region": "east"},
        ],
        accounts=[
            {"account_id": f"A{n}", "customer_id": "C1", "branch_id": f"B{n}"}
            for n in (0, 1, 2)
        ],
    )
    assert collect_sorted_rows(loans.loan_uptake_by_region(wh)) == [("east", 1, 100)]
    assert collect_sorted_rows(loans.loan_uptake_by_first_account(wh)) == [
        ("West", 1, 100)
    ]


def test_churn_is_measured_from_global_max_transaction_date(spark):
    wh = make_bank_with_activity(
        spark, nobody=["2025-12-31"], edge=["2025-06-30"], gone=["2025-06-29"], never=[]
    )
    assert collect_sorted_rows(churn.churn_risk(wh), "customer_id") == [("gone",)]
    assert collect_sorted_rows(complaints.complaints_vs_churn(wh)) == [
        ("Never complained", 3, 2, 2 / 3)
    ]
    assert collect_sorted_rows(
        churn.inactive_accounts(wh), "account_id", "days_inactive"
    ) == [("gone", 185), ("never", None)]


def test_customer_churns_after_six_inactive_months_and_can_reactivate(spark):
    wh = make_bank_with_activity(
        spark, steady=["2025-01-31", "2025-07-01"], back=["2025-01-01", "2025-08-01"]
    )
    history = churn.monthly_churn_history(wh).collect()
    assert [row.transacting_customers for row in history] == [2, 0, 0, 0, 0, 0, 1, 1]
    assert [row.churned_customers for row in history] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert [row.reactivated_customers for row in history] == [0, 0, 0, 0, 0, 0, 0, 1]


def test_facts_outside_date_dimension_are_kept_but_excluded_from_monthly_trend(spark):
    wh = make_bank_with_activity(spark, early=["1999-12-31"])
    assert collect_sorted_rows(transactions.channel_usage(wh)) == [(None, 1, None)]
    assert transactions.monthly_trend(wh).isEmpty()


def test_null_region_is_grouped_but_has_no_complaint_rate(spark):
    wh = make_clean_warehouse(spark, branches=[{"branch_id": "B1"}])
    assert collect_sorted_rows(transactions.avg_value_by_region(wh)) == [
        (None, 20.0, 3)
    ]
    assert complaints.complaint_rate_by_region(wh).isEmpty()


def test_backlog_excludes_complaints_resolved_on_month_end(spark):
    cases = [
        ("2025-01-21", "Resolved", "10"),
        ("2025-01-22", "Resolved", "10"),
        ("2025-02-28", "open", "0"),
    ]
    rows = [
        {
            "complaint_id": day,
            "complaint_date": day,
            "complaint_status": status,
            "resolution_days": resolution_days,
        }
        for day, status, resolution_days in cases
    ]
    assert collect_sorted_rows(
        complaints.complaint_backlog(make_warehouse(spark, complaints=rows))
    ) == [
        (date(2025, 1, 31), None, 1, 9),
        (date(2025, 2, 28), None, 1, 0),
    ]


def test_activity_windows_exclude_complaint_date(spark):
    activity_df = complaints.activity_around_complaints(make_clean_warehouse(spark))
    assert (
        collect_sorted_rows(
            activity_df, "count_before", "amount_before", "count_after", "amount_after"
        )
        == [(1, 10, 1, 30)] * 2
    )


def test_cohort_retention_includes_years_without_transactions(spark):
    signup_dates = {
        "C1": "2022-05-01",
        "C2": "2022-06-01",
        "C3": "2024-01-01",
        "C4": None,
    }
    wh = make_warehouse(
        spark,
        customers=[
            {"customer_id": customer_id, "customer_since": day}
            for customer_id, day in signup_dates.items()
        ],
        accounts=[{"account_id": "A1", "customer_id": "C1"}],
        transactions=[
            {"transaction_id": day, "account_id": "A1", "transaction_date": day}
            for day in ("2022-07-01", "2025-01-01")
        ],
    )
    assert collect_sorted_rows(customers.cohort_retention(wh)) == [
        *[
            (2022, 0, 2, 1, 0.5),
            (2022, 1, 2, 0, 0.0),
            (2022, 2, 2, 0, 0.0),
            (2022, 3, 2, 1, 0.5),
        ],
        *[(2024, 0, 1, 0, 0.0), (2024, 1, 1, 0, 0.0)],
    ]
