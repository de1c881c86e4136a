"""Registry of warehouse reports and of tables maintained by incremental and streaming jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from countinghouse.identity import branches, cities, groups, matching, pairs
from countinghouse.incremental.accounts import current_accounts
from countinghouse.incremental.history import account_history
from countinghouse.incremental.transactions import current_transactions
from countinghouse.learning import anomalies, risk, segments
from countinghouse.marts import (
    churn,
    complaints,
    customers,
    estimates,
    loans,
    scorecard,
    transactions,
)
from countinghouse.marts.views import VIEWS
from countinghouse.plans import load_reports
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality import audits, counts, plausibility, reconciliation
from countinghouse.sources.store import TableStore
from countinghouse.streaming import (
    branch_totals,
    customer_activity,
    feed_landing,
    quality_monitor,
)

Reports = dict[str, Callable[[Warehouse], DataFrame]]

BUSINESS_QUESTIONS: Reports = {
    "active_customers": customers.active_customers,
    "volume_by_age_group": customers.volume_by_age_group,
    "balance_by_segment": customers.balance_by_segment,
    "retention_rate": customers.retention_rate,
    "churn_risk": churn.churn_risk,
    "branch_volume": transactions.branch_volume,
    "monthly_trend": transactions.monthly_trend,
    "channel_usage": transactions.channel_usage,
    "avg_value_by_region": transactions.avg_value_by_region,
    "top_merchants": transactions.top_merchants,
    "loan_revenue": loans.loan_revenue,
    "avg_loan_size": loans.avg_loan_size,
    "avg_loan_size_by_type": loans.avg_loan_size_by_type,
    "loan_uptake_by_region": loans.loan_uptake_by_region,
    "loan_uptake_by_first_account": loans.loan_uptake_by_first_account,
    "loan_statuses": loans.loan_statuses,
    "loan_status_mix": loans.loan_status_mix,
    "default_rate_by_type": loans.default_rate_by_type,
    "complaints_by_branch": complaints.complaints_by_branch,
    "complaint_categories": complaints.complaint_categories,
    "avg_resolution_time": complaints.avg_resolution_time,
    "resolution_time_by_category": complaints.resolution_time_by_category,
    "complaint_rate_by_region": complaints.complaint_rate_by_region,
    "complaints_vs_churn": complaints.complaints_vs_churn,
}
DASHBOARDS: Reports = {
    "kpi_scorecard": scorecard.kpi_scorecard,
    "dashboard_transaction_totals": transactions.dashboard_transaction_totals,
    "inactive_accounts": churn.inactive_accounts,
    "monthly_churn_history": churn.monthly_churn_history,
    "cohort_retention": customers.cohort_retention,
    "loan_amortization": loans.loan_amortization,
    "complaint_backlog": complaints.complaint_backlog,
    "activity_around_complaints": complaints.activity_around_complaints,
    "approx_monthly_active_customers": estimates.approx_monthly_active_customers,
    "approx_amount_percentiles": estimates.approx_amount_percentiles,
}
QUALITY_COUNTS: Reports = {
    "dq_duplicate_customers": counts.duplicate_customers,
    "dq_emails": counts.email_defects,
    "dq_transactions": counts.transaction_defects,
    "dq_account_reconciliation": counts.account_reconciliation,
    "dq_orphan_accounts": counts.orphan_accounts,
    "dq_interest_rates": counts.invalid_interest_rates,
    "dq_resolution_days": counts.invalid_resolution_days,
    "dq_layer_parity": counts.layer_parity,
}
AUDITS: Reports = {
    "bronze_report": load_reports.bronze_report,
    "silver_report": load_reports.silver_report,
    "gold_report": load_reports.gold_report,
    "duplicate_keys": audits.duplicate_keys,
    "orphan_references": audits.orphan_references,
    "date_format_audit": audits.date_format_audit,
    "approx_column_profile": audits.column_profile,
    "implausible_records": plausibility.implausible_records,
    "repair_month_first_dates": lambda wh: plausibility.repair_month_first_dates(
        wh.bronze("transactions")
    ),
    "mart_consistency": reconciliation.mart_consistency,
}
IDENTITY: Reports = {
    "repair_city_spellings": lambda wh: cities.repair_city_spellings(
        wh.silver("customers")
    ),
    "similar_customer_pairs": lambda wh: pairs.similar_customer_pairs(
        wh.silver("customers")
    ),
    "customer_identity_groups": lambda wh: groups.resolve_identities(
        wh.silver("customers")
    ),
    "merged_customer_view": groups.merged_customer_view,
    "merged_branch_view": branches.merged_branch_view,
    "learned_customer_matching": lambda wh: matching.score_customer_matches(
        wh.silver("customers")
    ),
    "learned_match_weights": lambda wh: matching.match_weights(wh.silver("customers")),
}
MODELS: Reports = {
    "churn_prediction": lambda wh: risk.predict_churn(wh).rows,
    "loan_default_prediction": lambda wh: risk.predict_defaults(wh).rows,
    "model_accuracy": risk.model_accuracy,
    "customer_segments": segments.customer_segments,
    "unusual_transactions": anomalies.unusual_transactions,
}

REPORTS: Reports = (
    VIEWS
    | BUSINESS_QUESTIONS
    | DASHBOARDS
    | QUALITY_COUNTS
    | AUDITS
    | IDENTITY
    | MODELS
)

MAINTAINED_TABLES: dict[str, Callable[[TableStore], DataFrame]] = {
    "current_transactions": current_transactions,
    "current_accounts": current_accounts,
    "account_history": account_history,
    "landed_transactions": feed_landing.landed_transactions,
    "quarantined_lines": feed_landing.quarantined_lines,
    "daily_branch_totals": branch_totals.daily_branch_totals,
    "customer_activity": customer_activity.customer_activity,
    "delivery_quality": quality_monitor.delivery_quality,
}
