"""End-to-end CLI tests on synthetic banking data."""

import pyarrow.parquet as pq
import pytest

from countinghouse.cli import main
from countinghouse.incremental.accounts import current_accounts
from countinghouse.incremental.transactions import current_transactions
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    make_arrow_table,
    make_clean_bank_data,
    write_extracts,
    write_landed,
)


@pytest.fixture
def run(store, capsys):
    def run_command(*args: str) -> tuple[int, str]:
        exit_code = main([*args, "--store", store.location])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_layer_load_report_and_sql_commands(spark, run, tmp_path):
    assert (
        run(
            "load-bronze",
            "--extracts",
            write_extracts(tmp_path, make_clean_bank_data()),
        )[0]
        == 0
    )
    assert run("load-silver")[0] == 0
    assert run("load-gold", "--as-of", "2026-01-01")[0] == 0
    assert run("gate") == (0, "10 of 10 assertions passed\n")
    assert (
        "|60.00|" in run("sql", "SELECT sum(Amount) AS total FROM fact_transactions")[1]
    )
    assert (
        run("report", "customer_summary", "--output", str(tmp_path / "summary"))[0] == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "summary")), "CustomerKey", "age"
    ) == [(1, 35)]

    assert run("publish", "--prefix", "bank_")[0] == 0
    query = "SELECT age FROM bank_gold.customer_summary JOIN bank_bronze.customers USING (customer_id)"
    assert collect_sorted_rows(spark.newSession().sql(query)) == [(35,)]
    assert run("load-gold", "--as-of", "2027-01-01")[0] == 0
    assert collect_sorted_rows(spark.newSession().sql(query)) == [(36,)]
    assert run("update-gold", "--as-of", "2028-01-01")[0] == 0
    assert "|dim_customer|C1       |changed|age " in run("changes")[1]


def test_refresh_fails_when_quality_gate_fails(run, tmp_path):
    exit_code, output = run(
        "refresh",
        "--extracts",
        write_extracts(tmp_path, make_clean_bank_data() | {"raw_loans": []}),
    )
    assert (exit_code, output) == (
        1,
        "error: 9 of 10 assertions passed; violated: assert_views_nonempty (1)\n",
    )


def test_refresh_fails_when_load_fails(run, tmp_path):
    exit_code, output = run("refresh", "--extracts", str(tmp_path))
    assert exit_code == 1 and "could not load bronze.branches" in output
    assert run("report", "churn_risk")[0] == 1


def test_incremental_commands(run, store, tmp_path):
    landed_dir = write_landed(
        tmp_path,
        make_clean_bank_data() | {"raw_account_updates": [{"account_id": "a1"}]},
    )
    for command in ("merge-transactions", "update-accounts", "reconcile", "land-feeds"):
        assert run(command, "--landed", landed_dir)[0] == 0
    assert "current.accounts/" in run("compact")[1]
    assert current_transactions(store).count() == 3
    assert collect_sorted_rows(current_accounts(store), "account_id", "outcome") == [
        ("A2", "kept"),
        ("a1", "updated"),
    ]


def test_commands_on_landed_tables(run, tmp_path):
    tables = make_clean_bank_data() | {"raw_account_updates": [{"account_id": "A3"}]}
    tables["raw_transactions"][0]["account_id"] = "A3"
    landed_args = ("--landed", write_landed(tmp_path, tables))
    assert main(["source-gate", *landed_args]) == 1
    assert main(["report", "avg_loan_size", *landed_args]) == 0
    assert run("load-silver", *landed_args)[0] == run("load-gold")[0] == 0
    assert "|T1 " in run("recover-orphans", *landed_args)[1]
    assert "bronze.customers has not been loaded" in run("gate")[1]
    assert run("gate", *landed_args)[0] == 0


def test_stream_commands(run, tmp_path):
    malformed_line = {"file_name": "monday.csv", "line_no": 2, "line_text": "cut,short"}
    for table_name, rows in {
        "raw_transactions": make_clean_bank_data()["raw_transactions"],
        "feed_lines": [malformed_line],
    }.items():
        pq.write_to_dataset(make_arrow_table(table_name, rows), tmp_path / table_name)
    landed_dir = write_landed(tmp_path, make_clean_bank_data())
    assert (
        run(
            "stream",
            "branch-totals",
            "--inbox",
            str(tmp_path / "raw_transactions"),
            "--landed",
            landed_dir,
        )[0]
        == 0
    )
    assert "|2025-03-01      |B1 " in run("show", "daily_branch_totals")[1]
    assert run("stream-feeds", "--inbox", str(tmp_path / "feed_lines"))[0] == 0
    assert "|malformed|cut,short|" in run("show", "quarantined_lines")[1]
