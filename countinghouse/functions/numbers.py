"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from countinghouse.schema import MONEY, RATE, TOTAL

# Stricter than Spark's casts, which also accept exponents and surrounding tabs.
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def _cast_if_matches(text: Column | str, pattern: str, spark_type: str) -> Column:
    value = F.trim(text)
    return F.when(value.rlike(pattern), value).try_cast(spark_type)


def parse_money(text: Column | str) -> Column:
    """Parse a plain decimal to two places (HALF_UP). Return null if invalid or over 16 integer digits."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, MONEY)


def parse_rate(text: Column | str) -> Column:
    """Parse a percentage like `parse_money`, but with at most 3 integer digits."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, RATE)


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer with an optional sign. Return null for anything else, including '5.0'."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def in_range(value: Column, low: float, high: float | None = None) -> Column:
    """Check that a value is between `low` and the optional `high`, inclusive. Return false for null."""
    return F.coalesce(
        value >= low if high is None else value.between(low, high), F.lit(False)
    )


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, using a decimal wide enough for any row count. Return null if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(TOTAL))


def multiply_money(total: Column | str, *counts: Column | str) -> Column:
    """Multiply a total exactly by each count, treating a count of 0 as 1. Return null on overflow."""
    product = F.col(total) if isinstance(total, str) else total
    for count in counts:
        product = F.try_multiply(product, F.greatest(count, F.lit(1)))
    return product.try_cast(TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[str], default: str
) -> Column:
    """Return a value's bucket label, or `default` for null. Each ascending edge belongs to the bucket above it."""
    bucket = F.when(value.isNull(), default)
    for edge, label in zip(edges, labels[:-1], strict=True):
        bucket = bucket.when(value < edge, label)
    return bucket.otherwise(labels[-1])


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a sum over no values."""
    return F.coalesce(value, F.lit(0))
