"""Test identity resolution on edge cases that are rare in generated data. All customer records are synthetic."""

from pyspark.sql import functions as F

from countinghouse.identity.branches import merged_branch_view
from countinghouse.identity.cities import repair_city_spellings
from countinghouse.identity.groups import MAX_CUSTOMERS_PER_VALUE, resolve_identities
from countinghouse.identity.pairs import TILE_SIZE, similar_customer_pairs
from tests.comparison import collect_sorted_rows
from tests.made_up import make_warehouse


def silver_customers(spark, customers):
    customers_with_ids = [
        {"customer_id": f"C{index:04d}", **customer}
        for index, customer in enumerate(customers)
    ]
    return make_warehouse(spark, customers=customers_with_ids).silver("customers")


def test_large_block_yields_each_pair_once_across_partitions(spark):
    customer = {
        "first_name": "Ann",
        "last_name": "Lee",
        "date_of_birth": "1900-01-01",
        "city": "Marsh",
    }
    duplicate_count = 3 * TILE_SIZE
    pairs_df = similar_customer_pairs(
        silver_customers(
            spark, [customer] * duplicate_count + [customer | {"last_name": "Le"}]
        )
    )
    summary_df = pairs_df.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"),
        F.count_distinct("customer_id_a", "customer_id_b"),
        F.sum("name_distance"),
        F.max("task") > 0,
    )
    expected_pair_count = duplicate_count * (duplicate_count + 1) // 2
    assert collect_sorted_rows(summary_df) == [
        (expected_pair_count, expected_pair_count, duplicate_count, True)
    ]


def test_value_exceeding_customer_limit_is_treated_as_placeholder(spark):
    customers = [{"email": "family@example.test"}] * MAX_CUSTOMERS_PER_VALUE + [
        {"email": "none@example.test"}
    ] * (MAX_CUSTOMERS_PER_VALUE + 1)
    group_sizes_df = (
        resolve_identities(silver_customers(spark, customers))
        .groupBy("group_size")
        .count()
    )
    assert collect_sorted_rows(group_sizes_df) == [
        (1, MAX_CUSTOMERS_PER_VALUE + 1),
        (MAX_CUSTOMERS_PER_VALUE, MAX_CUSTOMERS_PER_VALUE),
    ]


def test_transitive_email_and_phone_matches_resolve_to_one_identity(spark):
    customers = [
        {"email": f"p{n // 2}@example.test", "phone_number": f"0100 {(n + 1) // 2:04d}"}
        for n in range(500)
    ]
    groups_df = resolve_identities(silver_customers(spark, customers))
    assert (
        collect_sorted_rows(groups_df, "master_id", "group_size")
        == [("C0000", 500)] * 500
    )


def test_city_spelling_corrections_are_not_transitive(spark):
    cities = ["Marsh"] * 100 + ["Mars"] * 10 + ["Mar"]
    corrections_df = repair_city_spellings(
        silver_customers(spark, [{"city": city} for city in cities])
    )
    assert collect_sorted_rows(corrections_df) == [
        ("MAR", 1, "MARS"),
        ("MARS", 10, "MARSH"),
        ("MARSH", 100, "MARSH"),
    ]


def test_branch_deduplication_matches_month_first_dates(spark):
    branch_details = {
        "B1": ("Marsh", "1967-10-06"),
        "B2": ("marsh\u00a0", "10-06-1967"),
        "B3": ("Mrsh", "6 October 1967"),
        "B4": ("Marsh", "1971-02-15"),
        "B5": ("Heath", "1967-10-06"),
        "B6": ("Marsh", None),
    }
    branches = [
        {
            "branch_id": branch_id,
            "branch_name": "Campus",
            "city": city,
            "opening_date": opening_date,
        }
        for branch_id, (city, opening_date) in branch_details.items()
    ]
    accounts = [
        {"account_id": branch_id, "branch_id": branch_id}
        for branch_id in ("B1", "B2", "B4")
    ]
    merged_df = merged_branch_view(
        make_warehouse(spark, branches=branches, accounts=accounts)
    )
    expected = [("B1", 3, 2), ("B4", 1, 1), ("B5", 1, 0), ("B6", 1, 0)]
    assert (
        collect_sorted_rows(merged_df, "master_id", "record_count", "total_accounts")
        == expected
    )
