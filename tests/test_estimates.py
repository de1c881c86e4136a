"""Test that sketch-based estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from countinghouse.marts import queries as marts
from countinghouse.marts.estimates import PERCENTILES
from countinghouse.quality import queries as quality
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def pair_by_key(approx_table, exact_table, *key_columns):
    approx_rows, exact_rows = (
        {tuple(row[name] for name in key_columns): row for row in t.to_pylist()}
        for t in (approx_table, exact_table)
    )
    assert (
        approx_rows.keys() == exact_rows.keys()
        and len(approx_rows) == approx_table.num_rows
    )
    return [(approx_rows[key], exact_rows[key]) for key in exact_rows]


def assert_close_counts(pairs, *approx_columns):
    for estimate, exact in pairs:
        assert estimate == exact | {
            name: pytest.approx(exact[name], rel=0.05, abs=2) for name in approx_columns
        }


def test_monthly_active_customers(spark, folder):
    approx_table = marts.approx_monthly_active_customers(spark, folder).toArrow()
    pairs = pair_by_key(
        approx_table,
        run_sql(folder, "exact_monthly_active_customers"),
        "month_start",
        "region",
    )
    assert_close_counts(pairs, "active_customers", "active_customers_6m")


def test_column_profile(spark, folder):
    approx_table = quality.approx_column_profile(spark, folder).toArrow()
    pairs = pair_by_key(
        approx_table, run_sql(folder, "exact_column_profile"), "entity", "column_name"
    )
    assert_close_counts(pairs, "distinct_raw", "distinct_folded")


def test_amount_percentiles(spark, folder):
    approx_table = marts.approx_amount_percentiles(spark, folder).toArrow()
    for estimate, exact in pair_by_key(
        approx_table, run_sql(folder, "sorted_amounts"), "transaction_type", "channel"
    ):
        amounts = exact["amounts"]
        assert estimate["amount_count"] == len(amounts)
        assert estimate["p50"] <= estimate["p90"] <= estimate["p99"]
        for name, quantile in PERCENTILES.items():
            lower_rank = bisect_left(amounts, estimate[name])
            upper_rank = bisect_right(amounts, estimate[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(amounts) + 1
            assert upper_rank >= (quantile - 0.002) * len(amounts) - 1


def test_empty_tables(spark, empty_dir):
    assert marts.approx_amount_percentiles(spark, empty_dir).isEmpty()
    assert marts.approx_monthly_active_customers(spark, empty_dir).isEmpty()
    assert {
        row[2:] for row in quality.approx_column_profile(spark, empty_dir).collect()
    } == {(0, 0, 0, None, 0, 0)}
