"""Aggregation helpers shared across reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper

Measures = Mapping[str, Column]


def aggregate_by(df: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Group by `keys` and alias each aggregate with its keyword. Without keys, return a single row."""
    return df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def sum_measures(*names: str) -> Measures:
    """Return measures that sum pre-aggregated columns, preserving their names."""
    return {name: F.sum(name) for name in names}


def aggregate_ignoring_case(df: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate counts and sums like `aggregate_by`, but with case-insensitive `keys`.

    Each group is labelled with its lexicographically smallest spelling. Pre-aggregating by exact value keeps
    the pass over the large input a hash aggregation; `min` on a string would force a sort aggregation.
    """
    pre_aggregated = aggregate_by(df, *keys, **measures)
    upper_keys = [upper(key).alias(f"_{key}") for key in keys]
    min_labels = {key: F.min(key) for key in keys}
    return aggregate_by(
        pre_aggregated, *upper_keys, **min_labels, **sum_measures(*measures)
    ).select(*keys, *measures)


def summarize_children(
    parent: DataFrame, join_key: str, *children: tuple[DataFrame, Measures]
) -> DataFrame:
    """Add counts and sums from one-to-many child tables to each parent row, defaulting to 0.

    Each child table is aggregated to one row per key before the join, which avoids join fan-out and
    skew from parents with many child rows.
    """
    for child, measures in children:
        per_parent = aggregate_by(child, join_key, **measures)
        parent = parent.join(per_parent, join_key, "left").fillna(0, list(measures))
    return parent


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(aggregate).scalar()


def with_share_of_total(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add `share_col` with each row's fraction of the `count_col` total."""
    return df.withColumn(
        share_col, F.try_divide(count_col, global_aggregate(df, F.sum(count_col)))
    )


def prepend_literal_columns(df: DataFrame, **literals: str | int) -> DataFrame:
    """Prepend literal columns that identify each input after a `union_by_name`."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_scalar_results(*dfs: DataFrame) -> DataFrame:
    """Combine one-row results with different columns into a single row."""
    unioned = union_by_name(dfs)
    return aggregate_by(unioned, **{name: F.max(name) for name in unioned.columns})
