"""Test that large-table optimizations preserve results while reducing shuffle volume and task size."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from countinghouse.incremental import queries as incremental
from countinghouse.learning.anomalies import score_transactions
from countinghouse.marts.queries import dashboard_transaction_totals
from countinghouse.operators import dedupe, joins
from countinghouse.operators.constraints import ConstraintViolation, require_primary_key
from countinghouse.operators.dedupe import find_duplicate_keys
from countinghouse.operators.keys import with_surrogate_key
from countinghouse.plans import queries
from countinghouse.plans.load_reports import bronze_report, gold_report
from countinghouse.plans.silver import clean_rows
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality.date_recovery import find_recovered_dates
from countinghouse.quality.queries import quality_gate
from countinghouse.schema import ENTITIES, GOLD_SCHEMAS, to_ddl
from countinghouse.sources.scratch import materialize
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    get_stage_metrics,
    get_stage_row_counts,
)
from tests.made_up import make_dirty_bank_data, make_warehouse, write_landed

BULKY_ROWS, BULKY_CHARACTERS = 2000, 2000


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(joins, "LARGE_BYTES", 0)


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write the dirty bank data plus valid transactions whose synthetic merchant names dominate the dataset size."""
    bank_data = make_dirty_bank_data()
    rng = random.Random(0)
    common_fields = {
        "account_id": "Ac1",
        "transaction_date": "2024-05-06",
        "amount": "1",
    }
    merchant_names = [
        rng.randbytes(BULKY_CHARACTERS // 2).hex() for _ in range(BULKY_ROWS)
    ]
    for row_no, name in enumerate(merchant_names, start=10**6):
        bank_data["raw_transactions"].append(
            {
                "transaction_id": name[:20],
                "merchant_name": name,
                "row_no": row_no,
                **common_fields,
            }
        )
    return write_landed(tmp_path_factory.mktemp("bulky"), bank_data)


def count_bulk_shuffles(spark, job) -> int:
    """Estimate how many times `job` shuffles the long merchant names. A shuffle of compressed blocks counts as half."""
    return round(
        sum(stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, job))
        / (BULKY_ROWS * BULKY_CHARACTERS)
    )


def count_query_bulk_shuffles(spark, query, input_dir: str) -> int:
    """Return `count_bulk_shuffles` for a query, asserting that its result matches the reference SQL."""
    return count_bulk_shuffles(
        spark,
        lambda: assert_matches_sql(query(spark, input_dir), input_dir, query.__name__),
    )


def test_cleaning_does_not_shuffle_valid_rows(shuffling_spark, bulky_dir):
    assert (
        count_query_bulk_shuffles(
            shuffling_spark, queries.silver_transactions, bulky_dir
        )
        == 0
    )


def test_anti_join_with_few_keys_avoids_shuffling_unmatched_rows(shuffling_spark):
    df = materialize(
        shuffling_spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    )
    excluded_df = materialize(df.filter("id < 10"))
    unmatched_rows = []
    stages = get_stage_row_counts(
        shuffling_spark,
        lambda: unmatched_rows.extend(
            collect_sorted_rows(joins.anti_join(df, excluded_df, ["key"]))
        ),
    )
    assert unmatched_rows == collect_sorted_rows(df.filter("id >= 10 OR key IS NULL"))
    assert sum(rows_shuffled for _, rows_shuffled in stages) < 100


def test_stored_text_is_compressed_efficiently(spark, store, bulky_dir):
    with store.load() as load:
        load.replace(
            "rows", spark.read.parquet(f"{bulky_dir}/raw_transactions.parquet")
        )
    stored_bytes = sum(
        file.stat().st_size for file in Path(store.location).rglob("*.parquet")
    )
    assert 0 < stored_bytes < 0.7 * BULKY_ROWS * BULKY_CHARACTERS


def test_surrogate_key_assignment_shuffles_natural_key_once(spark, bulky_dir):
    names_df = spark.read.parquet(f"{bulky_dir}/raw_transactions.parquet").select(
        "merchant_name"
    )
    keyed_df = with_surrogate_key(
        names_df.filter("length(merchant_name) > 100"), "key", F.upper("merchant_name")
    )
    assert count_bulk_shuffles(spark, keyed_df.collect) == 1


def test_score_threshold_prunes_normal_accounts_without_dropping_anomalies(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    column_exprs = {
        "transaction_id": "string(id)",
        "account_id": "string(id % 100)",
        "transaction_date": "DATE'2024-05-06'",
        "transaction_type": "'Debit'",
        "amount": "CAST(CASE id WHEN 1 THEN 90000 WHEN 2 THEN 0 ELSE 50 + id % 7 END AS decimal(18,2))",
        "merchant_name": "string(if(id = 3, 9, id % 10))",
        "transaction_channel": "'Online'",
        "is_valid_account": "true",
    }
    transactions_df = materialize(
        session.range(20_000).selectExpr(*column_exprs.values()).toDF(*column_exprs)
    )
    flagged_rows = []
    stages = get_stage_row_counts(
        session,
        lambda: flagged_rows.extend(
            collect_sorted_rows(score_transactions(transactions_df, 7))
        ),
    )
    assert [row[0] for row in flagged_rows] == ["1", "2", "3"]
    assert flagged_rows == collect_sorted_rows(
        score_transactions(transactions_df).filter("anomaly_score >= 7")
    )
    assert sum(rows_shuffled >= 20_000 for _, rows_shuffled in stages) == 1


def test_fact_to_date_dimension_joins_use_broadcast(shuffling_spark):
    gold_tables = {
        f"gold.{name}": shuffling_spark.createDataFrame([], to_ddl(columns))
        for name, columns in GOLD_SCHEMAS.items()
    }
    plan = (
        gold_report(Warehouse(shuffling_spark, gold_tables))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_dashboard_totals_do_not_duplicate_shuffled_rows_per_filter(
    shuffling_spark, tmp_path
):
    accounts = [{"account_id": f"A{n}", "customer_id": f"C{n}"} for n in range(500)]
    transactions = [
        {"transaction_id": f"T{n}", "transaction_date": "2024-05-06", **row}
        for n, row in enumerate(accounts)
    ]
    input_dir = write_landed(
        tmp_path,
        {
            "raw_customers": accounts[5:],
            "raw_accounts": accounts,
            "raw_transactions": transactions,
        },
    )

    def assert_totals_match_sql() -> None:
        result_df = dashboard_transaction_totals(shuffling_spark, input_dir)
        assert_matches_sql(result_df, input_dir, "dashboard_transaction_totals")

    assert max(
        rows_shuffled
        for _, rows_shuffled in get_stage_row_counts(
            shuffling_spark, assert_totals_match_sql
        )
    ) <= len(transactions)


def test_date_recovery_shuffles_only_ids_with_unparsed_dates(
    shuffling_spark, bulky_dir, monkeypatch
):
    raw_wh = Warehouse.over_landed(shuffling_spark, bulky_dir)
    formats = queries.EXTRA_DATE_FORMATS
    source_wh = Warehouse(shuffling_spark, raw_wh.stored, date_formats=formats)
    wh = source_wh.reading(
        {f"silver.{name}": materialize(source_wh.silver(name)) for name in ENTITIES}
    )
    recovered_rows = []
    stages = get_stage_row_counts(
        shuffling_spark,
        lambda: recovered_rows.extend(
            collect_sorted_rows(find_recovered_dates(wh, formats))
        ),
    )
    assert max(rows_shuffled for _, rows_shuffled in stages) < BULKY_ROWS
    monkeypatch.setattr(joins, "LARGE_BYTES", 1 << 40)
    assert recovered_rows and recovered_rows == collect_sorted_rows(
        find_recovered_dates(wh, formats)
    )


def test_quality_gate_shuffles_transactions_only_for_key_assignment_and_lookup(
    shuffling_spark, bulky_dir
):
    assert count_query_bulk_shuffles(shuffling_spark, quality_gate, bulky_dir) == 1


def test_orphan_recovery_shuffles_non_orphans_only_for_fact_load(
    shuffling_spark, bulky_dir
):
    assert (
        count_query_bulk_shuffles(
            shuffling_spark, incremental.recover_orphan_transactions, bulky_dir
        )
        == 1
    )


def test_incremental_load_shuffles_batch_only_for_merge(shuffling_spark, bulky_dir):
    assert (
        count_query_bulk_shuffles(
            shuffling_spark, incremental.incremental_transaction_load, bulky_dir
        )
        == 1
    )


@pytest.fixture
def many_ids(spark, monkeypatch):
    """Return a single-file DataFrame of skewed IDs: 10% are "0" and the rest are unique."""
    monkeypatch.setattr(joins, "TASK_BYTES", 20_000)
    return materialize(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(if(id % 10 = 0, 0, id)) AS account_id"
        )
    )


def max_rows_per_task(spark, job) -> float:
    """Return the highest average number of shuffle records read per task across the stages of `job`."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in get_stage_metrics(spark, job)
    )


def test_duplicate_key_count_limits_rows_per_task(spark, many_ids):
    duplicates_df = find_duplicate_keys(many_ids, F.col("account_id"))
    assert max_rows_per_task(spark, duplicates_df.collect) < 10_000
    assert collect_sorted_rows(duplicates_df) == [("0", 5000)]


def test_control_totals_limit_rows_per_task(spark, many_ids):
    null_columns = dict.fromkeys(
        ENTITIES["accounts"].columns[1:], F.lit(None).cast("string")
    )
    wh = make_warehouse(spark).reading(
        {"bronze.accounts": many_ids.withColumns(null_columns)}
    )
    rows = []
    assert (
        max_rows_per_task(
            spark,
            lambda: rows.extend(
                collect_sorted_rows(bronze_report(wh).drop("total_chars"))
            ),
        )
        < 10_000
    )
    assert ("accounts", "account_id", 50_000, 0, 45_001) in rows
    assert ("accounts", "customer_id", 50_000, 50_000, 0) in rows


def test_primary_key_check_is_exact_and_limits_rows_per_task(spark, many_ids):
    ids_df = materialize(many_ids.replace({"1": " ", "2": "a", "3": "A "}))

    def assert_primary_key_violation() -> None:
        with pytest.raises(
            ConstraintViolation, match="missing in 1 rows and repeated in 5000$"
        ):
            require_primary_key(ids_df, "account_id")

    assert max_rows_per_task(spark, assert_primary_key_violation) < 10_000


@pytest.mark.parametrize("accounts, ids", [(60_000, 100), (100, 30_000)])
def test_cleaning_limits_rows_per_task_with_many_accounts_or_duplicates(
    shuffling_spark, monkeypatch, accounts, ids
):
    monkeypatch.setattr(joins, "TASK_BYTES", 20_000)
    # The filter has a fixed size, so scale it down along with the task size.
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    entity, rows = ENTITIES["transactions"], []
    account_id_expr = f"if(id < {ids}, concat('a', nullif(id, 0) * 2), 'A1')"
    column_exprs = dict.fromkeys(entity.columns, "string(NULL)")
    column_exprs |= {
        "transaction_id": f"string(id % {ids})",
        "account_id": account_id_expr,
        "row_no": "id",
    }
    transactions_df = (
        shuffling_spark.range(2 * ids, numPartitions=1)
        .selectExpr(*column_exprs.values())
        .toDF(*column_exprs)
    )
    accounts_df = shuffling_spark.range(accounts, numPartitions=1).selectExpr(
        "'A' || greatest(id, 2) AS account_id"
    )
    wh = Warehouse(
        shuffling_spark,
        {
            "bronze.transactions": materialize(transactions_df),
            "bronze.accounts": materialize(accounts_df),
        },
    )

    def collect_cleaned_rows() -> None:
        rows.extend(
            collect_sorted_rows(
                wh.whole_silver("transactions"), "transaction_id", "is_valid_account"
            )
        )

    assert max_rows_per_task(shuffling_spark, collect_cleaned_rows) < 20_000
    assert sorted(rows) == sorted((str(n), 0 < 2 * n < accounts) for n in range(ids))


def test_hash_collisions_and_saturated_filter_do_not_change_cleaned_rows(
    shuffling_spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(dedupe, "HASH_BITS", 10)
    monkeypatch.setattr(joins, "FILTER_WORDS", 16)
    wh = Warehouse.over_landed(shuffling_spark, messy_dir)
    args = wh.bronze("transactions"), ENTITIES["transactions"], wh.ids("accounts")
    assert collect_sorted_rows(clean_rows(*args, sifted=True)) == collect_sorted_rows(
        clean_rows(*args)
    )
