"""Tests for the physical plan properties that reports need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from countinghouse import catalog
from countinghouse.marts.views import VIEWS
from countinghouse.plans.warehouse import Warehouse

LAZY_REPORTS = (
    VIEWS
    | catalog.BUSINESS_QUESTIONS
    | catalog.DASHBOARDS
    | catalog.QUALITY_COUNTS
    | catalog.AUDITS
)
UNSCALABLE_OPERATOR_PATTERN = "Cartesian|NestedLoop|Python|Pandas|Arrow"


@pytest.fixture(scope="module")
def large(shuffling_spark, messy_dir) -> Warehouse:
    return Warehouse.over_landed(shuffling_spark, messy_dir)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_are_lazy_and_avoid_cross_joins_and_python_udfs(large, plan_of, name):
    sc = large.spark.sparkContext
    sc.setJobGroup(f"planning {name}", name)
    plan = plan_of(LAZY_REPORTS[name](large))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    assert not sc.statusTracker().getJobIdsForGroup(f"planning {name}")


@pytest.mark.parametrize("name", [*catalog.IDENTITY, "unusual_transactions"])
def test_matching_and_scoring_avoid_cross_joins_and_row_wise_udfs(
    large, monkeypatch, name
):
    step_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        step_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    step_dfs.append(catalog.REPORTS[name](large))
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in step_dfs)
    uses_graph_contraction = name in (
        "customer_identity_groups",
        "merged_customer_view",
    )
    assert set(re.findall(UNSCALABLE_OPERATOR_PATTERN, plans)) == (
        {"Arrow"} if uses_graph_contraction else set()
    )


def test_report_prunes_unused_tables_and_columns(spark, large, messy_dir, plan_of):
    for wh in (large, Warehouse.over_landed(spark, messy_dir)):
        plan = plan_of(LAZY_REPORTS["monthly_trend"](wh))
        assert set(re.findall(r"raw_\w+", plan)) == {"raw_transactions", "raw_accounts"}
        assert not re.search("merchant_name|customer_id|is_valid_account", plan)


def test_partial_deduplication_runs_before_shuffle(large, plan_of):
    assert "row_number(), 1, Partial" in plan_of(large.silver("loans"))
