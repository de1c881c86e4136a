"""Column-level data cleansing. Invalid values are set to null or flagged; no rows are dropped."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import parse_date

Rule = Callable[[str], Column]


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Replace each named column with the result of its rule, in a single projection."""
    return df.withColumns({name: rule(name) for name, rule in rules.items()})


def normalize_dates(
    df: DataFrame, columns: Sequence[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse mixed-format string columns as dates. Unparseable values become null."""
    return apply_rules(
        df, dict.fromkeys(columns, partial(parse_date, extra_formats=extra_formats))
    )


def nullify_invalid(df: DataFrame, column: str, is_valid_col: str) -> DataFrame:
    """Set `column` to null where `is_valid_col` is false or null."""
    return df.withColumn(column, F.when(F.col(is_valid_col), F.col(column)))
