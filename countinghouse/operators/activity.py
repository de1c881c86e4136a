"""Inactivity detection relative to the latest date in the data rather than the current date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import global_aggregate


def flag_inactive(activity: DataFrame, last_seen_col: str, months: int) -> DataFrame:
    """Add `is_inactive` and `days_inactive` to a DataFrame with one row per entity.

    An entity is inactive if its `last_seen_col` date is strictly before the cutoff: the column's maximum minus
    `months` calendar months.
    """
    return (
        activity.withColumn("_latest", global_aggregate(activity, F.max(last_seen_col)))
        .withColumn(
            "is_inactive", F.col(last_seen_col) < F.add_months("_latest", -months)
        )
        .withColumn("days_inactive", F.datediff("_latest", last_seen_col))
        .drop("_latest")
    )
