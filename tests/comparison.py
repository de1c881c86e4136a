"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import re
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from countinghouse.sources.landed import LANDED_SCHEMAS
from countinghouse.sql_definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


def run_sql(
    folder: str, query_name: str, definitions: SqlDefinitions = DEFINITIONS
) -> pa.Table:
    """Run the named query in DuckDB against the landed tables in `folder`."""
    with duckdb.connect() as conn:
        for table in LANDED_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(conn.sql(definitions.statement(query_name)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _approx_row(row: tuple) -> tuple:
    return tuple(
        pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
        for value in row
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows are equal ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert actual_row == _approx_row(expected_row)
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    df: DataFrame,
    folder: str,
    query_name: str,
    definitions: SqlDefinitions = DEFINITIONS,
) -> None:
    """Assert that `df` equals the named query's result, including sort order if the query ends with ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(folder, query_name, definitions)
    assert_same_table(actual, expected)
    if order_by := re.search(
        r"^ORDER BY (.*)", definitions.select(query_name), re.MULTILINE
    ):
        for column in [term.split()[0] for term in order_by[1].split(",")]:
            assert tuple(actual[column].to_pylist()) == _approx_row(
                expected[column].to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=repr)


def get_stage_row_counts(
    spark: SparkSession, job: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run `job` and return the input and shuffle write record counts for each stage."""
    return [
        (stage.inputRecords(), stage.shuffleWriteRecords())
        for stage in get_stage_metrics(spark, job)
    ]


def get_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run `job` and return Spark's metrics for each stage."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(group_id, "measured")
    job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    return list(
        map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    )
