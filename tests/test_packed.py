"""Tests that shuffling rows as compressed blocks preserves results and reduces shuffle size."""

import pytest
from pyspark.sql import functions as F

from countinghouse.incremental.orphans import recover_orphan_transactions
from countinghouse.operators import joins, packed
from countinghouse.operators.keys import with_surrogate_key
from countinghouse.plans.loads import load_gold, load_silver
from countinghouse.sources.scratch import materialize
from tests.comparison import collect_sorted_rows, get_stage_metrics


@pytest.fixture(autouse=True)
def tasks_fill_several_buffers(monkeypatch):
    monkeypatch.setattr(packed, "BUFFER_BYTES", 100_000)


@pytest.fixture(scope="module")
def payments(shuffling_spark):
    """Return synthetic payments with missing values, skewed so that one account has half the rows."""
    columns = {
        "payment_id": "concat(if(id % 3 = 0, 'é', 'P'), id)",
        "account": "CASE WHEN id % 2 = 0 THEN 'A0' WHEN id % 11 > 0 THEN concat('A', id % 500) END",
        "amount": "CAST(nullif(id % 90, 0) * -99999999999999.99 AS decimal(18,2))",
        "day": "date_add(DATE'1500-01-01', int(nullif(id % 7, 0)))",
        "note": "CASE id % 4 WHEN 0 THEN '' WHEN 1 THEN 'Łódź market' END",
    }
    return materialize(
        shuffling_spark.range(24_000, numPartitions=2)
        .selectExpr(*columns.values())
        .toDF(*columns)
    )


def collect_with_shuffle_bytes(df) -> tuple[list[tuple], int]:
    """Collect a DataFrame and return its sorted rows and total shuffle write bytes."""
    rows = []
    stages = get_stage_metrics(
        df.sparkSession, lambda: rows.extend(collect_sorted_rows(df))
    )
    return rows, sum(stage.shuffleWriteBytes() for stage in stages)


def test_packed_surrogate_keys_match_unpacked_with_under_half_the_shuffle_bytes(
    payments,
):
    args = payments, "key", F.upper("payment_id")
    expected, unpacked_bytes = collect_with_shuffle_bytes(with_surrogate_key(*args))
    rows, packed_bytes = collect_with_shuffle_bytes(
        with_surrogate_key(*args, packed_parts=5)
    )
    assert rows == expected
    assert packed_bytes < unpacked_bytes / 2


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("accounts", [0, 300])
def test_packed_lookup_matches_regular_join_and_distributes_skewed_key(
    shuffling_spark, payments, how, accounts
):
    owners_df = shuffling_spark.range(accounts).selectExpr(
        "concat('A', nullif(id, 1)) account", "nullif(id, 3) owner"
    )
    joined_df = joins.lookup_join(
        payments,
        owners_df,
        ["account"],
        spread_by="payment_id",
        how=how,
        packed_parts=5,
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        payments.join(owners_df, "account", how)
    )
    assert all(
        count < 12_000
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_low_cardinality_and_sequential_columns_compress_efficiently(
    spark, monkeypatch
):
    monkeypatch.setattr(packed, "BUFFER_BYTES", 1 << 24)
    channel_expr = "elt(int(pmod(xxhash64(id), 4)) + 1, 'Online', 'Branch', 'ATM', 'Mobile App') AS channel"
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "id", channel_expr, f"int(id % 2) AS {packed.PARTITION_COLUMN}"
    )
    rows, shuffle_bytes = collect_with_shuffle_bytes(packed.repartition_packed(df, 2))
    assert rows == collect_sorted_rows(df)
    assert shuffle_bytes < len(rows) / 2


def test_packed_blocks_preserve_values_outside_encoding_sample(spark):
    value_exprs = [
        "if(id % 2 = 0, 9223372036854775807 - id, -9223372036854775807 + id)",
        "tinyint(id % 256 - 128)",
        "CAST(xxhash64(id) % 999999999999999999 AS decimal(18,0))",
        "CAST(xxhash64(id) AS decimal(38,4))",
        "date_add(DATE'1500-01-01', int(id * 100))",
        "repeat('é', int(id % 40))",
        "id / 7",
        "id % 3 = 0",
        "array(id, NULL)",
    ]
    columns = [
        f"if(id % 1000 >= 500, {expr}, NULL) AS value_{n}"
        for n, expr in enumerate(value_exprs)
    ]
    df = spark.range(6000, numPartitions=1).selectExpr(
        *columns, f"int(id % 1500 DIV 500) AS {packed.PARTITION_COLUMN}"
    )
    assert collect_sorted_rows(packed.repartition_packed(df, 3)) == collect_sorted_rows(
        df
    )


def test_only_large_tables_within_partition_limit_are_packed(payments, monkeypatch):
    assert joins.estimate_packed_partition_count(payments) is None
    monkeypatch.setattr(joins, "LARGE_BYTES", 0)
    assert joins.estimate_packed_partition_count(
        payments
    ) == joins.estimate_partition_count(payments)
    monkeypatch.setattr(joins, "TASK_BYTES", 1)
    assert joins.estimate_packed_partition_count(payments) is None
