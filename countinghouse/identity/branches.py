"""Deduplicate branches recorded under multiple ids, which otherwise split their metrics in every report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.marts.transactions import branch_performance
from countinghouse.operators.aggregate import sum_measures, aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.pairs import cross_join_within_buckets
from countinghouse.plans.warehouse import Warehouse

BRANCH_METRICS = (
    "total_accounts",
    "total_transactions",
    "corrected_transaction_amount",
    "total_complaints",
)
MAX_CITY_EDIT_DISTANCE = 1


def _with_canonical_branch_id(branches: DataFrame) -> DataFrame:
    """Map each `BranchKey` to the smallest upper-cased id among its matching records, including itself."""
    city = F.coalesce(F.regexp_replace(upper("city"), r"\P{L}", ""), F.lit(""))
    attributes = F.struct(
        upper("branch_name").alias("name"),
        F.col("opening_date").alias("opened"),
        city.alias("city"),
    )
    match_key = F.when(
        (F.col("branch_name") != "") & F.isnotnull("opening_date"), attributes
    )
    normalized = branches.select(
        "BranchKey", upper("branch_id").alias("id"), match_key.alias("listing")
    )
    deduplicated = aggregate_by(normalized.dropna(), "listing", id=F.min("id"))

    opening_date = F.col("listing.opened")
    blocking_key = F.struct(
        "listing.name",
        F.least(*(F.date_format(opening_date, fmt) for fmt in ("yMMdd", "yddMM"))),
    )
    keyed = deduplicated.select(blocking_key, F.struct("*"))
    a, b = F.col("a.listing"), F.col("b.listing")
    city_missing = (a["city"] == "") | (b["city"] == "")
    city_matches = F.levenshtein(a["city"], b["city"]) <= MAX_CITY_EDIT_DISTANCE
    candidate_pairs = cross_join_within_buckets(
        keyed.toDF("bucket", "a"), keyed.toDF("bucket", "b")
    )
    matched_pairs = candidate_pairs.filter(
        F.when(city_missing, a["opened"] == b["opened"]).otherwise(city_matches)
    )
    canonical_ids = aggregate_by(matched_pairs, a.alias("listing"), twin=F.min("b.id"))
    resolved = lookup_join(normalized, canonical_ids, ["listing"], spread_by="id")
    return resolved.select("BranchKey", F.coalesce("twin", "id").alias("twin"))


def merged_branch_view(wh: Warehouse) -> DataFrame:
    """Return one row per deduplicated branch, identified by its smallest id, with metrics summed across its ids.

    Two records match if their names are equal ignoring case, their cities (letters only) are within edit distance 1,
    and their opening dates are equal or have day and month swapped. If either city is missing, the dates must be
    equal. Each id maps to the smallest id it matches. The region comes from the smallest id with a non-empty region.
    """
    branch_metrics = branch_performance(wh).join(
        _with_canonical_branch_id(wh.gold("dim_branch")), "BranchKey"
    )
    sort_key = upper("branch_id")
    aggregations = {
        "master_id": F.min_by("branch_id", sort_key),
        "record_count": F.count("*"),
        "branch_name": F.min_by("branch_name", sort_key),
        "region": F.min_by("region", F.when(F.col("region") != "", sort_key)),
        **sum_measures(*BRANCH_METRICS),
    }
    return aggregate_by(branch_metrics, "twin", **aggregations).select(*aggregations)
