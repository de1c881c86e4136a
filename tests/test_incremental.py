"""Test that incremental loads produce the same tables when batches are split, replayed, reordered or interrupted."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from countinghouse.functions.text import is_filled
from countinghouse.incremental import accounts, history, tiers, transactions
from countinghouse.incremental.deliveries import process_new_deliveries
from countinghouse.incremental.merge import UpsertTable
from countinghouse.marts.customers import customer_summary
from countinghouse.plans import loads
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality.counts import account_reconciliation
from countinghouse.sources.landed import read_landed
from countinghouse.sources.store import TableStore
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    get_stage_row_counts,
)
from tests.made_up import make_arrow_table, make_raw_df, make_warehouse


def make_out_of_order_batches_with_replay(raw_df):
    return [
        raw_df.filter(F.dayofmonth("extract_date") % 3 == remainder)
        for remainder in (2, 0, 2, 1)
    ]


def expand_row_counts(counts_df) -> list[tuple]:
    return [row[:-1] for row in collect_sorted_rows(counts_df) for _ in range(row[-1])]


def test_transaction_merge_handles_out_of_order_and_replayed_batches(
    spark, store, messy_dir
):
    wh = Warehouse.over_landed(spark, messy_dir)
    raw_df = wh.bronze("transactions")
    for batch_index, batch_df in enumerate(
        make_out_of_order_batches_with_replay(raw_df)
    ):
        with store.load() as load:
            transactions.merge_transactions(load, batch_df, wh.ids("accounts"))
            if batch_index == 1:
                transactions.CLEAN_TRANSACTIONS.compact(load)
    assert_matches_sql(
        transactions.current_transactions(store),
        messy_dir,
        "incremental_transaction_load",
    )
    assert expand_row_counts(
        store.snapshot()[transactions.REJECTED]
    ) == collect_sorted_rows(raw_df.filter(~is_filled("transaction_id")))


def test_account_updates_handle_out_of_order_and_replayed_batches(
    spark, store, messy_dir
):
    initial_df = Warehouse.over_landed(spark, messy_dir).silver("accounts")
    updates_df = read_landed(spark, messy_dir, "raw_account_updates")
    for batch_df in make_out_of_order_batches_with_replay(updates_df):
        with store.load() as load:
            accounts.initialize_accounts(load, initial_df)
            accounts.merge_updates(load, batch_df)
            history.update_account_history(load, initial_df, batch_df)
    assert_matches_sql(accounts.current_accounts(store), messy_dir, "upsert_accounts")
    assert_matches_sql(
        store.snapshot()[history.HISTORY_TABLE], messy_dir, "account_history"
    )
    assert expand_row_counts(
        store.snapshot()[accounts.REJECTED_TABLE]
    ) == collect_sorted_rows(updates_df.filter(~is_filled("account_id")))


def test_interrupted_job_resumes_after_last_committed_load(
    spark, store, messy_dir, monkeypatch
):
    wh = Warehouse.over_landed(spark, messy_dir)
    original_merge = transactions.merge_transactions
    batch_row_counts = []

    def merge_and_fail_on_second_call(load, batch_df, account_ids):
        original_merge(load, batch_df, account_ids)
        batch_row_counts.append(batch_df.count())
        if len(batch_row_counts) == 2:
            raise InterruptedError

    monkeypatch.setattr(
        transactions, "merge_transactions", merge_and_fail_on_second_call
    )
    with pytest.raises(InterruptedError):
        transactions.load_new_transactions(
            store, wh.bronze("transactions"), wh.ids("accounts")
        )
    committed_df = transactions.current_transactions(store)
    assert max(collect_sorted_rows(committed_df, "extract_date")) == (
        date(2025, 12, 28),
    )

    for _ in range(2):
        transactions.load_new_transactions(
            store, wh.bronze("transactions"), wh.ids("accounts"), loads=1
        )
    assert len(batch_row_counts) == 3
    assert (
        batch_row_counts[0] + batch_row_counts[2] == wh.bronze("transactions").count()
    )
    assert_matches_sql(
        transactions.current_transactions(store),
        messy_dir,
        "incremental_transaction_load",
    )


def test_processes_late_deliveries_and_deliveries_with_new_rows(spark, store):
    def load_days(*days: int) -> list[int]:
        loaded_days = []
        raw_df = make_raw_df(
            spark,
            "raw_transactions",
            [{"extract_date": date(2026, 1, day), "row_no": 1} for day in days],
        )
        process_new_deliveries(
            store,
            "job",
            raw_df,
            lambda load, batch_df: loaded_days.extend(
                row.extract_date.day for row in batch_df.collect()
            ),
        )
        return loaded_days

    assert load_days(5, 3) == [3, 5]
    assert load_days(3, 4, 5, 5) == [4, 5, 5]
    assert load_days(3, 4, 5, 5) == []


def test_all_jobs_merge_changed_delivery_with_same_row_count(spark, store):
    wh = make_warehouse(spark)
    for version in (1, 2):
        row = {"transaction_id": f"T{version}", "account_id": f"A{version}"}
        transactions.load_new_transactions(
            store, make_raw_df(spark, "raw_transactions", [row]), wh.ids("accounts")
        )
        for job in accounts.upsert_accounts, history.update_history:
            job(
                store,
                wh.silver("accounts"),
                make_raw_df(spark, "raw_account_updates", [row]),
            )
    for read_table in (
        transactions.current_transactions,
        accounts.current_accounts,
        history.account_history,
    ):
        assert collect_sorted_rows(read_table(store), "account_id") == [
            ("A1",),
            ("A2",),
        ]


def test_reads_only_new_files_unless_source_was_filtered(spark, store, tmp_path):
    def write_and_load(
        file_prefix: str, days: list[int], condition: str | None = None
    ) -> list[int]:
        arrow_table = make_arrow_table(
            "raw_transactions", [{"extract_date": date(2026, 1, day)} for day in days]
        )
        pq.write_to_dataset(
            arrow_table,
            tmp_path / "raw_transactions.parquet",
            basename_template=file_prefix + " {i}.parquet",
        )
        raw_df = read_landed(spark, str(tmp_path), "raw_transactions")
        loaded_days = []
        raw_df = raw_df.filter(condition) if condition else raw_df
        process_new_deliveries(
            store,
            "job",
            raw_df,
            lambda load, batch_df: loaded_days.extend(
                row.extract_date.day for row in batch_df.collect()
            ),
        )
        return loaded_days

    assert write_and_load("a", [1, 2, 2], "day(extract_date) = 1") == [1]
    assert write_and_load("b", [3]) == [2, 2, 3]
    assert write_and_load("c", [2]) == [2]
    assert write_and_load("b", [3, 4]) == [4]


def test_multiple_loads_read_sorted_copy_instead_of_raw_table(spark, store, messy_dir):
    raw_df = read_landed(spark, messy_dir, "raw_transactions")
    batch_files = []
    stages = get_stage_row_counts(
        spark,
        lambda: process_new_deliveries(
            store,
            "job",
            raw_df,
            lambda load, batch_df: batch_files.append(batch_df.inputFiles()),
        ),
    )
    assert sum(rows_read for rows_read, _ in stages) == 2 * raw_df.count()
    assert len(batch_files) == 3 and len(
        {*raw_df.inputFiles()}.union(*batch_files)
    ) == 1 + sum(map(len, batch_files))


def test_merge_reads_similar_row_count_when_target_is_10x_larger(shuffling_spark):
    def make_keyed_rows(range_df):
        return range_df.select(
            F.format_string("T%09d", "id").alias("match_id"),
            F.col("id").alias("row_no"),
        )

    def count_rows_read(target_size: int) -> int:
        table = UpsertTable("ledger")
        with TableStore.temporary(shuffling_spark).load() as load:
            table.merge(load, make_keyed_rows(shuffling_spark.range(target_size)))
            with_late_duplicate_df = shuffling_spark.range(
                target_size, target_size + 500
            ).union(shuffling_spark.range(1))
            return sum(
                rows_read
                for rows_read, _ in get_stage_row_counts(
                    shuffling_spark,
                    lambda: table.merge(load, make_keyed_rows(with_late_duplicate_df)),
                )
            )

    assert count_rows_read(400_000) <= 1.2 * count_rows_read(40_000)


def test_tiered_table_auto_compacts_on_append(spark, store, monkeypatch):
    monkeypatch.setattr(tiers, "FOLDERS_PER_TIER", 2)
    for number in range(5):
        with store.load() as load:
            tiers.TieredTable("numbers", "id").append(
                load, spark.range(number, number + 1)
            )
        assert len(load.folders("numbers")) == (number + 1).bit_count()
    assert collect_sorted_rows(store.snapshot()["numbers"]) == [
        (number,) for number in range(5)
    ]
