"""Schema, primary key and string length constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import any_exceeds_max_length, blank_to_null, upper
from countinghouse.operators.dedupe import split_duplicate_candidates
from countinghouse.operators.joins import is_large
from countinghouse.schema import Columns


class ConstraintViolation(RuntimeError):
    """Raised when a table violates a primary key or string length constraint."""


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {spark_type}) AS {name}"
            for name, spark_type in columns.items()
        ]
    )


def check_constraints(
    df: DataFrame, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Count rows with null keys, duplicate keys or over-length strings, returning one row with an `accepted` flag.

    Keys are trimmed and compared case-insensitively.
    """
    checks = df.select(
        upper(blank_to_null(key)).alias("key"),
        any_exceeds_max_length(max_lengths).alias("too_wide"),
    )
    counts = checks.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("key").isNull()).alias("null_key_rows"),
        (F.count("key") - F.count_distinct("key")).alias("repeated_key_rows"),
        F.count_if("too_wide").alias("overwide_rows"),
    )
    violations = (
        F.col("null_key_rows") + F.col("repeated_key_rows") + F.col("overwide_rows")
    )
    return counts.withColumn("accepted", violations == 0)


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise `ConstraintViolation` if `key` has null, blank or duplicate values."""
    if is_large(df):
        normalized_key = upper(blank_to_null(key))
        duplicate_candidates, _ = split_duplicate_candidates(
            df.filter(normalized_key.isNotNull()), normalized_key
        )
        df = duplicate_candidates.union(df.filter(normalized_key.isNull()))
    result = check_constraints(df, key, {}).first()
    if not result.accepted:
        raise ConstraintViolation(
            f"{key} is missing in {result.null_key_rows} rows and repeated in {result.repeated_key_rows}"
        )
