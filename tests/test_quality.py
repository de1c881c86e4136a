"""Tests that quality gates catch synthetic corruption and quality jobs persist rejected rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from countinghouse.plans.queries import loaded_warehouse
from countinghouse.quality import feeds
from countinghouse.quality.gate import GateFailure, source_gate, run_warehouse_gate
from countinghouse.quality.guarded_writes import WriteCandidate, replace_if_valid
from countinghouse.quality.plausibility import (
    implausible_records,
    repair_month_first_dates,
)
from countinghouse.quality.reconciliation import NOT_LOADED, reconcile_transactions
from countinghouse.schema import BRANCHES
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    make_raw_df,
    make_warehouse,
    make_clean_bank_data,
    write_landed,
)


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    return loaded_warehouse(
        spark, write_landed(tmp_path_factory.mktemp("tidy"), make_clean_bank_data())
    )


def with_lower_case_duplicates(id_column):
    return lambda df: df.union(df.withColumn(id_column, F.lower(id_column)))


def with_value(column, value):
    return lambda df: df.withColumn(column, F.lit(value))


CORRUPTIONS = [
    (
        "silver.customers",
        with_lower_case_duplicates("customer_id"),
        {"assert_unique_customers": 1, "assert_no_row_growth": 1},
    ),
    (
        "silver.accounts",
        with_lower_case_duplicates("account_id"),
        {"assert_unique_accounts": 2},
    ),
    (
        "silver.transactions",
        with_lower_case_duplicates("transaction_id"),
        {"assert_unique_transactions": 3},
    ),
    (
        "gold.fact_transactions",
        with_value("CustomerKey", 99),
        {"assert_transaction_customers": 3},
    ),
    (
        "gold.fact_transactions",
        with_value("AccountKey", 99),
        {"assert_transaction_accounts": 3},
    ),
    (
        "gold.fact_complaints",
        with_value("BranchKey", 99),
        {"assert_complaint_branches": 2},
    ),
    ("gold.dim_loan", with_value("interest_rate", 101), {"assert_rate_bounds": 1}),
    (
        "gold.fact_complaints",
        with_value("ResolutionDays", -1),
        {"assert_resolution_days": 2},
    ),
    ("gold.fact_loans", lambda df: df.limit(0), {"assert_views_nonempty": 1}),
]


def test_clean_data_passes_both_gates(sound):
    assert run_warehouse_gate(sound).summary == "10 of 10 assertions passed"
    assert source_gate(sound).summary == "8 of 8 assertions passed"


@pytest.mark.parametrize(
    ("table", "corrupt", "violated"),
    CORRUPTIONS,
    ids=[min(case[2]) for case in CORRUPTIONS],
)
def test_warehouse_gate_detects_each_corruption(sound, table, corrupt, violated):
    gate_result = run_warehouse_gate(
        sound.reading({table: corrupt(sound.stored[table])})
    )
    assert {
        name: count for name, count in gate_result.violations.items() if count
    } == violated
    with pytest.raises(GateFailure, match=f"{10 - len(violated)} of 10"):
        gate_result.raise_if_failed()


def test_rejected_write_leaves_target_table_unchanged(spark, store):
    def try_replace(*rows) -> bool:
        candidate = WriteCandidate(
            "bronze", BRANCHES, make_raw_df(spark, "raw_branches", rows)
        )
        return replace_if_valid(store, [candidate]).first().accepted

    assert try_replace({"branch_id": "B1"})
    assert try_replace({"branch_id": "B2"})
    assert not try_replace({"branch_id": "B3"}, {"branch_id": "B4", "city": "x" * 51})
    assert collect_sorted_rows(store.snapshot()["bronze.branches"], "branch_id") == [
        ("B2",)
    ]


def test_ingestion_is_atomic_per_file(spark, store):
    valid_line = 'T1,A1,,, 5 ,"Shop, ""Ltd""",ATM\r'
    files = {
        "good": ["header", valid_line, valid_line],
        "bad": ["header", valid_line, "cut,short"],
        "bare": ["header"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    report_df = feeds.ingest_valid_files(make_raw_df(spark, "feed_lines", lines), store)
    assert collect_sorted_rows(
        report_df, "file_name", "first_bad_line", "rows_landed"
    ) == [
        ("bad", 3, 0),
        ("bare", None, 0),
        ("good", None, 2),
    ]
    assert collect_sorted_rows(store.snapshot()[feeds.ACCEPTED_ROWS]) == [
        ("T1", "A1", None, None, " 5 ", 'Shop, "Ltd"', "ATM", "good", line_no)
        for line_no in (2, 3)
    ]


def test_rows_excluded_from_fact_table_are_stored_with_reason(spark, store):
    valid_row = {
        "transaction_id": "T1",
        "account_id": "A1",
        "transaction_date": "2025-01-01",
        "row_no": 1,
    }
    transactions = [
        *[valid_row] * 3,
        valid_row | {"transaction_id": " t1", "row_no": 2},
        valid_row | {"transaction_id": " ", "row_no": 3},
        valid_row
        | {
            "transaction_id": "T4",
            "account_id": "A9",
            "transaction_date": None,
            "row_no": 4,
        },
        valid_row | {"transaction_id": "T5", "transaction_date": "n/a", "row_no": 5},
    ]
    wh = make_warehouse(
        spark, accounts=[{"account_id": "A1"}], transactions=transactions
    )
    assert (
        dict(
            collect_sorted_rows(
                reconcile_transactions(wh, store), "outcome", "row_count"
            )
        )["loaded"]
        == 1
    )
    assert collect_sorted_rows(
        store.snapshot()[NOT_LOADED], "row_no", "outcome", "copies"
    ) == [
        (1, "duplicate", 2),
        (2, "duplicate", 1),
        (3, "no_id", 1),
        (4, "no_account", 1),
        (5, "no_date", 1),
    ]


def test_extract_date_resolves_day_month_ambiguity(spark):
    cases = [
        ("lost", "03-29-2025", date(2025, 3, 30)),
        ("after its delivery", "03-09-2025", date(2025, 3, 10)),
        ("months too early", "09-03-2025", date(2025, 9, 4)),
        ("right as it is", "09-03-2025", date(2025, 3, 10)),
        ("the same either way", "03-03-2025", date(2025, 3, 4)),
    ]
    rows = [
        {
            "transaction_id": name,
            "transaction_date": raw_date,
            "extract_date": extract_date,
        }
        for name, raw_date, extract_date in cases
    ]
    repairs_df = repair_month_first_dates(make_raw_df(spark, "raw_transactions", rows))
    assert collect_sorted_rows(
        repairs_df, "transaction_id", "repaired_date", "repair"
    ) == [
        ("after its delivery", date(2025, 3, 9), "corrected"),
        ("lost", date(2025, 3, 29), "recovered"),
        ("months too early", date(2025, 9, 3), "corrected"),
    ]


def test_implausible_records_flags_inconsistent_values_and_future_dates(spark):
    transaction_dates = {
        "T1": "2024-12-31",
        "T2": "2025-01-01",
        "T3": "2026-01-01",
        "T4": "2026-01-02",
    }
    wh = make_warehouse(
        spark,
        customers=[
            {
                "customer_id": "C1",
                "date_of_birth": "2030-01-01",
                "customer_since": "2020-01-01",
            }
        ],
        accounts=[
            {
                "account_id": "A1",
                "open_date": "2025-01-01",
                "account_status": "closed",
                "current_balance": "1",
            }
        ],
        transactions=[
            {"transaction_id": txn_id, "account_id": "a1", "transaction_date": day}
            for txn_id, day in transaction_dates.items()
        ],
        loans=[
            {
                "loan_id": "L1",
                "loan_amount": "0",
                "loan_start_date": "2025-01-02",
                "loan_end_date": "2025-01-01",
            }
        ],
        complaints=[
            {"complaint_id": "P1", "complaint_status": "Open", "resolution_days": "3"},
            {"complaint_id": "P2"},
        ],
    )
    assert collect_sorted_rows(implausible_records(wh), "record_id", "finding") == [
        ("A1", "closed_with_balance"),
        ("C1", "born_in_future"),
        ("C1", "joined_before_birth"),
        ("L1", "ends_before_start"),
        ("L1", "nothing_lent"),
        ("P1", "open_with_resolution_time"),
        ("T1", "before_account_opened"),
        ("T4", "dated_in_future"),
    ]
