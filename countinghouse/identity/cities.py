"""Correct misspelt city names using their frequency in the data, without a reference list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.similarity import find_fuzzy_matches


def repair_city_spellings(customers: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Map each city in the silver customers table to its most likely spelling.

    Pick the most frequent city at edit distance 1 with at least `min_count_ratio` times as many customers, falling
    back to the original spelling. Corrections are not applied transitively.
    """
    city_counts = aggregate_by(
        customers.filter(F.col("city") != ""), "city", customer_count=F.count("*")
    )
    fuzzy_matches = find_fuzzy_matches(city_counts, "city", max_edits=1)
    candidates = fuzzy_matches.filter(
        F.col("other.customer_count") >= min_count_ratio * F.col("one.customer_count")
    )
    most_common = F.min_by(
        "other.city", F.struct(-F.col("other.customer_count"), "other.city")
    )
    repairs = aggregate_by(candidates, "one.city", repaired_city=most_common)
    return city_counts.join(repairs, "city", "left").withColumn(
        "repaired_city", F.coalesce("repaired_city", "city")
    )
