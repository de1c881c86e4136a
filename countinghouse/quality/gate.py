"""Data quality assertions that validate a source delivery or a warehouse load.

A quality gate is read-only and evaluates all of its assertions in one query, without stopping at the first failure.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.functions.numbers import parse_int, parse_rate, zero_if_null
from countinghouse.functions.text import blank_to_null, upper
from countinghouse.marts.views import VIEWS
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    combine_scalar_results,
    union_by_name,
    aggregate_by,
)
from countinghouse.operators.dedupe import find_duplicate_keys
from countinghouse.operators.joins import MATCH_ID, find_unmatched_keys
from countinghouse.plans.silver import RATE_BOUNDS
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES
from countinghouse.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)


class GateFailure(RuntimeError):
    """Raised when at least one quality gate assertion fails."""


@dataclass(frozen=True)
class Verdict:
    """Violation counts for each assertion in a quality gate, in definition order."""

    violations: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.violations.values())

    @property
    def summary(self) -> str:
        failed = [
            f"{name} ({count})" for name, count in self.violations.items() if count
        ]
        message = f"{len(self.violations) - len(failed)} of {len(self.violations)} assertions passed"
        return f"{message}; violated: {', '.join(failed)}" if failed else message

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise GateFailure(self.summary)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per assertion."""
        numbered = enumerate(self.violations.items(), start=1)
        rows = [
            (test_id, name, count, count == 0) for test_id, (name, count) in numbered
        ]
        return create_local_dataframe(
            spark, rows, "test_id int, name string, violations bigint, passed boolean"
        )


def evaluate(assertions: Mapping[str, DataFrame]) -> Verdict:
    """Evaluate named assertions, each a single-row DataFrame with a `violations` count, and log a summary."""
    counts = dict(
        union_by_name(
            prepend_literal_columns(assertion, name=name)
            for name, assertion in assertions.items()
        ).collect()
    )
    result = Verdict({name: counts[name] for name in assertions})
    log.log(logging.INFO if result.passed else logging.WARNING, result.summary)
    return result


def _normalize_id(column: str) -> Column:
    return upper(blank_to_null(column))


def unique(df: DataFrame, id_column: str) -> DataFrame:
    """Count IDs that occur more than once, ignoring case and leading or trailing spaces."""
    return aggregate_by(
        find_duplicate_keys(df, _normalize_id(id_column)), violations=F.count("*")
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count child rows whose non-null `key` has no match in the parent."""
    return aggregate_by(
        find_unmatched_keys(child_df, parent_df, key),
        violations=zero_if_null(F.sum("row_count")),
    )


def holds(df: DataFrame, condition: Column) -> DataFrame:
    """Count rows where `condition` is false. A null result is not a violation."""
    return aggregate_by(df, violations=F.count_if(~condition))


def check_row_count_at_most(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Count how many more rows `df` has than `reference_df`, with a minimum of zero."""
    counts_df = combine_scalar_results(
        aggregate_by(df, rows=F.count("*")),
        aggregate_by(reference_df, allowed=F.count("*")),
    )
    return counts_df.select(
        F.greatest(F.col("rows") - F.col("allowed"), F.lit(0)).alias("violations")
    )


def check_not_empty(*dfs: DataFrame) -> DataFrame:
    """Count one violation for each empty DataFrame."""
    non_empty_flags_df = union_by_name(
        df.select(F.lit(True).alias("has_row")).limit(1) for df in dfs
    )
    return aggregate_by(non_empty_flags_df, violations=len(dfs) - F.count("*"))


def build_warehouse_assertions(wh: Warehouse) -> dict[str, DataFrame]:
    """Build the uniqueness, row count, foreign key, range and non-empty view assertions for silver and gold."""
    transactions_df = wh.gold("fact_transactions")
    complaints_df = wh.gold("fact_complaints")
    return {
        "assert_unique_customers": unique(wh.silver("customers"), "customer_id"),
        "assert_unique_accounts": unique(wh.silver("accounts"), "account_id"),
        "assert_unique_transactions": unique(
            wh.silver("transactions"), "transaction_id"
        ),
        "assert_no_row_growth": check_row_count_at_most(
            wh.silver("customers"), wh.bronze("customers")
        ),
        "assert_transaction_customers": check_foreign_key(
            transactions_df, wh.gold("dim_customer"), "CustomerKey"
        ),
        "assert_transaction_accounts": check_foreign_key(
            transactions_df, wh.gold("dim_account"), "AccountKey"
        ),
        "assert_complaint_branches": check_foreign_key(
            complaints_df, wh.gold("dim_branch"), "BranchKey"
        ),
        "assert_rate_bounds": holds(
            wh.gold("dim_loan"), F.col("interest_rate").between(*RATE_BOUNDS)
        ),
        "assert_resolution_days": holds(complaints_df, F.col("ResolutionDays") >= 0),
        "assert_views_nonempty": check_not_empty(
            *[view(wh) for view in VIEWS.values()]
        ),
    }


def run_warehouse_gate(wh: Warehouse) -> Verdict:
    """Evaluate all assertions from `build_warehouse_assertions`."""
    return evaluate(build_warehouse_assertions(wh))


def source_gate(wh: Warehouse) -> Verdict:
    """Check uniqueness, foreign keys and ranges on the bronze layer to detect source defects before cleaning."""

    def check_parent_exists(child: str, parent: str) -> DataFrame:
        parent_id = _normalize_id(ENTITIES[parent].id_column).alias(MATCH_ID)
        return check_foreign_key(
            wh.bronze(child).select(parent_id), wh.ids(parent), MATCH_ID
        )

    return evaluate(
        {
            "assert_unique_customers": unique(wh.bronze("customers"), "customer_id"),
            "assert_unique_accounts": unique(wh.bronze("accounts"), "account_id"),
            "assert_unique_transactions": unique(
                wh.bronze("transactions"), "transaction_id"
            ),
            "assert_account_customers": check_parent_exists("accounts", "customers"),
            "assert_transaction_accounts": check_parent_exists(
                "transactions", "accounts"
            ),
            "assert_complaint_branches": check_parent_exists("complaints", "branches"),
            "assert_rate_bounds": holds(
                wh.bronze("loans"), parse_rate("interest_rate").between(*RATE_BOUNDS)
            ),
            "assert_resolution_days": holds(
                wh.bronze("complaints"), parse_int("resolution_days") >= 0
            ),
        }
    )
