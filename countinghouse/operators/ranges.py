"""Range joins on date columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within_days(
    left: DataFrame,
    left_date: str,
    right: DataFrame,
    right_date: str,
    *,
    on: str,
    days: int
) -> DataFrame:
    """Join rows that share the join key `on` and whose dates are at most `days` apart.

    Dates are grouped into bins as wide as the search window, and the bin is added to the join key. A left row's window
    overlaps at most two bins, so it is compared only with nearby rows rather than its key's entire history.
    """

    def date_bin(date_column: str, offset_days: int = 0) -> Column:
        return F.floor((F.unix_date(date_column) + offset_days) / (2 * days + 1))

    binned_left = left.withColumn(
        "_period",
        F.explode(F.sequence(date_bin(left_date, -days), date_bin(left_date, days))),
    )
    pairs = binned_left.join(
        right.withColumn("_period", date_bin(right_date)), [on, "_period"]
    )
    return pairs.filter(F.abs(F.datediff(left_date, right_date)) <= days).drop(
        "_period"
    )
