"""Cleaning steps and layer loads that run on a folder of landed raw tables.

Loads write to a temporary store and return the stored result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators import cleanse
from countinghouse.operators.joins import MATCH_ID
from countinghouse.operators.keys import with_ordered_key
from countinghouse.plans import loads
from countinghouse.plans.load_reports import gold_report, silver_report
from countinghouse.plans.silver import standardize_rows
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality.date_recovery import find_recovered_dates
from countinghouse.schema import CUSTOMERS, ENTITIES, LOANS
from countinghouse.sources.landed import read_landed
from countinghouse.sources.store import TableStore

EXTRA_DATE_FORMATS = ("d/M/yy", "yyyy-M-d HH:mm")


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the silver text cleaning rules to the names and contact details of every raw customer row."""
    customers_df = standardize_rows(
        read_landed(spark, folder, "raw_customers"), CUSTOMERS
    )
    return customers_df.select(
        "row_no", "first_name", "last_name", "email", "address", "city", "postcode"
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original date string and the parsed date for every raw transaction."""
    date_col = F.col("transaction_date")
    raw_df = read_landed(spark, folder, "raw_transactions")
    dates_df = raw_df.select(
        "row_no", date_col.alias("raw_text"), date_col.alias("parsed_date")
    )
    return cleanse.normalize_dates(dates_df, ["parsed_date"])


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw loan's amount and rate as exact decimals. Unparseable values become null."""
    loans_df = standardize_rows(read_landed(spark, folder, "raw_loans"), LOANS)
    return loans_df.select("row_no", "loan_amount", "interest_rate")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential surrogate keys, starting at 1, to the distinct transaction ids in ascending order."""
    ids_df = Warehouse.over_landed(spark, folder).ids("transactions")
    return with_ordered_key(
        ids_df.withColumnRenamed(MATCH_ID, "transaction_id"),
        "surrogate_key",
        "transaction_id",
    )


def _load_silver(spark: SparkSession, folder: str, *entities: str) -> Warehouse:
    source = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    loads.load_silver(store, source, entities)
    return source.reading(store.snapshot())


def silver_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver branch table."""
    return _load_silver(spark, folder, "branches").silver("branches")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver customer table."""
    return _load_silver(spark, folder, "customers").silver("customers")


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver account table."""
    return _load_silver(spark, folder, "accounts").silver("accounts")


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver transaction table."""
    return _load_silver(spark, folder, "transactions").silver("transactions")


def silver_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver loan table."""
    return _load_silver(spark, folder, "loans").silver("loans")


def silver_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver complaint table."""
    return _load_silver(spark, folder, "complaints").silver("complaints")


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full silver layer and return a report that reconciles it with the raw row counts."""
    return silver_report(_load_silver(spark, folder, *ENTITIES))


def loaded_warehouse(
    spark: SparkSession, folder: str, date_formats: Sequence[str] = ()
) -> Warehouse:
    """Load the silver and gold layers and return the resulting warehouse."""
    source = Warehouse.over_landed(spark, folder)
    store = TableStore.temporary(spark)
    loads.load_silver(store, source, date_formats=date_formats)
    loads.load_gold(store, loads.open_stored_layer(store, "silver", source.as_of))
    return source.reading(store.snapshot())


def load_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full star schema and return a per-table load report."""
    return gold_report(loaded_warehouse(spark, folder))


def load_extra_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse with two-digit year and timestamp formats enabled, and report recovered dates and facts."""
    return find_recovered_dates(
        loaded_warehouse(spark, folder, EXTRA_DATE_FORMATS), EXTRA_DATE_FORMATS
    )
