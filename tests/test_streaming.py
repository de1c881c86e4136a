"""Streaming results match the batch jobs regardless of arrival order or interruptions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from countinghouse.functions.dates import date_from_key
from countinghouse.incremental import tiers
from countinghouse.marts.churn import churn_risk
from countinghouse.sources.files import Folder
from countinghouse.sources.landed import stream_landed
from countinghouse.streaming import feed_landing
from countinghouse.streaming.branch_totals import (
    daily_branch_totals,
    start_branch_totals,
)
from countinghouse.streaming.customer_activity import (
    customer_activity,
    start_customer_activity,
)
from countinghouse.streaming.quality_monitor import (
    delivery_quality,
    start_quality_monitor,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_arrow_table, make_dirty_bank_data, make_warehouse


@pytest.fixture(autouse=True)
def compact_after_every_other_batch(monkeypatch):
    monkeypatch.setattr(tiers, "FOLDERS_PER_TIER", 2)


class Inbox:
    """A streaming source directory in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str = "raw_transactions"):
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()
        self.stream = stream_landed(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, *batches) -> None:
        for rows in batches:
            file_name = f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(self.table, rows), self.folder / f".{file_name}"
            )
            (self.folder / f".{file_name}").rename(self.folder / file_name)


def run_stream_with_restart(inbox: Inbox, start_query) -> None:
    rows = make_dirty_bank_data()[inbox.table]
    inbox.deliver(rows[0::3], rows[1::3])
    start_query(inbox.stream).awaitTermination()
    inbox.deliver(rows[2::3])
    start_query(inbox.stream).awaitTermination()


def test_feed_landing(spark, store, tmp_path, messy_dir):
    inbox = Inbox(spark, tmp_path, "feed_lines")
    run_stream_with_restart(
        inbox, lambda lines: feed_landing.start_feed_landing(lines, store)
    )
    assert_matches_sql(
        feed_landing.read_line_outcomes(store), messy_dir, "parsed_feed_lines"
    )

    source_lines = {
        (line["file_name"], line["line_no"]): line["line_text"]
        for line in make_dirty_bank_data()["feed_lines"]
    }
    quarantined = feed_landing.quarantined_lines(store).collect()
    assert {line.status for line in quarantined} == {"malformed", "overwide"}
    assert all(
        line.line_text == source_lines[line.file_name, line.line_no]
        for line in quarantined
    )
    assert feed_landing.landed_transactions(store).count() + len(quarantined) == sum(
        n > 1 for _, n in source_lines
    )


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (start_branch_totals, daily_branch_totals),
        (start_customer_activity, customer_activity),
    ],
)
def test_late_first_occurrence_retracts_duplicate_from_aggregates(
    spark, store, tmp_path, start, read
):
    wh = make_warehouse(
        spark,
        customers=[{"customer_id": "C1"}],
        accounts=[{"account_id": "A1", "customer_id": "C1"}],
    )
    duplicate_row = {
        "transaction_id": "T1",
        "account_id": "A1",
        "transaction_date": "2025-01-01",
        "row_no": 9,
    }
    inbox = Inbox(spark, tmp_path)
    assert read(store).isEmpty()

    inbox.deliver([duplicate_row])
    start(inbox.stream, wh, store).awaitTermination()
    assert collect_sorted_rows(read(store), "transaction_count") == [(1,)]

    inbox.deliver(
        [duplicate_row | {"account_id": "unknown", "row_no": 1}], [duplicate_row]
    )
    start(inbox.stream, wh, store).awaitTermination()
    assert read(store).isEmpty()


@pytest.mark.parametrize("stop_after_publishing", [False, True])
def test_batch_replay_is_idempotent(
    spark, store, tmp_path, monkeypatch, stop_after_publishing
):
    wh = make_warehouse(spark, accounts=[{"account_id": "A1"}])
    valid_row = {
        "transaction_id": "T1",
        "account_id": " a1",
        "transaction_date": "2025-12-26",
        "amount": "1",
    }
    inbox = Inbox(spark, tmp_path)
    inbox.deliver([valid_row, valid_row | {"transaction_date": "2025-12-25"}], [{}])
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        if stop_after_publishing:
            original_create_text(folder, name, text)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Folder, "create_text", failing_create_text)
        start_quality_monitor(inbox.stream, wh, store).awaitTermination()
    start_quality_monitor(inbox.stream, wh, store).awaitTermination()

    assert collect_sorted_rows(delivery_quality(store)) == [
        (date(2026, 1, 2), 3, 1, 1, 1, 1, 1)
    ]


def test_running_stream_processes_new_files(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path)
    query = start_quality_monitor(
        inbox.stream, make_warehouse(spark), store, every="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            inbox.deliver([{}])
            query.processAllAvailable()
            assert collect_sorted_rows(delivery_quality(store), "row_count") == [
                (expected_count,)
            ]
    finally:
        query.stop()
