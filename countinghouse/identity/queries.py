"""Identity resolution queries over a folder of landed raw tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.identity import branches, cities, groups, matching, pairs
from countinghouse.plans.warehouse import Warehouse


def _load_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.over_landed(spark, folder).silver("customers")


def repair_city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer city to its most likely canonical spelling."""
    return cities.repair_city_spellings(_load_silver_customers(spark, folder))


def similar_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer pairs with the same birth date and city and a name edit distance of at most two."""
    return pairs.similar_customer_pairs(_load_silver_customers(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to an identity group of ids that belong to the same person."""
    return groups.resolve_identities(_load_silver_customers(spark, folder))


def merged_customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per person, aggregating holdings and activity across their customer ids."""
    return groups.merged_customer_view(Warehouse.over_landed(spark, folder))


def learned_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate duplicate customer pairs with their predicted match probability."""
    return matching.score_customer_matches(_load_silver_customers(spark, folder))


def learned_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the learned match weight for each field and comparison level."""
    return matching.match_weights(_load_silver_customers(spark, folder))


def merged_branch_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per deduplicated branch, aggregating business metrics across its ids."""
    return branches.merged_branch_view(Warehouse.over_landed(spark, folder))
