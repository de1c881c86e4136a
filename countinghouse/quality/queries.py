"""Entry points for running quality gates and reports on a folder of landed raw tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.plans.queries import loaded_warehouse
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality import audits, counts, gate, plausibility, reconciliation
from countinghouse.quality.feeds import ingest_valid_files
from countinghouse.quality.guarded_writes import WriteCandidate, replace_if_valid
from countinghouse.schema import ENTITIES
from countinghouse.sources.landed import read_landed
from countinghouse.sources.store import TableStore


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver and gold layers and return one row for each of their ten assertions."""
    return gate.run_warehouse_gate(loaded_warehouse(spark, folder)).to_frame(spark)


def source_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each of the eight assertions on the raw tables."""
    return (
        gate.source_gate(Warehouse.over_landed(spark, folder))
        .to_frame(spark)
        .drop("test_id")
    )


def dq_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate raw customer rows."""
    return counts.duplicate_customers(Warehouse.over_landed(spark, folder))


def dq_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and invalid emails."""
    return counts.email_defects(Warehouse.over_landed(spark, folder))


def dq_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions with an invalid account, date or amount."""
    return counts.transaction_defects(Warehouse.over_landed(spark, folder))


def dq_account_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare account row counts before and after cleaning."""
    return counts.account_reconciliation(Warehouse.over_landed(spark, folder))


def dq_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts without a matching customer."""
    return counts.orphan_accounts(Warehouse.over_landed(spark, folder))


def dq_interest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans without a valid interest rate."""
    return counts.invalid_interest_rates(Warehouse.over_landed(spark, folder))


def dq_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints without a valid resolution time."""
    return counts.invalid_resolution_days(Warehouse.over_landed(spark, folder))


def dq_layer_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each entity's row counts across the bronze, silver and gold layers."""
    return counts.layer_parity(Warehouse.over_landed(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs that occur more than once in their extract."""
    return audits.duplicate_keys(Warehouse.over_landed(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with a missing or unmatched foreign key."""
    return audits.orphan_references(Warehouse.over_landed(spark, folder))


def date_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparseable and ambiguous dates in each raw date column."""
    return audits.date_format_audit(Warehouse.over_landed(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, lengths and approximate cardinality for each raw column."""
    return audits.column_profile(Warehouse.over_landed(spark, folder))


def mart_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reporting view totals with the fact tables."""
    return reconciliation.mart_consistency(Warehouse.over_landed(spark, folder))


def transaction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate raw transaction counts and amounts by extract month and load outcome."""
    return reconciliation.reconcile_transactions(
        Warehouse.over_landed(spark, folder), TableStore.temporary(spark)
    )


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transaction files with no invalid lines and return validation results for every file."""
    return ingest_valid_files(
        read_landed(spark, folder, "feed_lines"), TableStore.temporary(spark)
    )


def enforce_write_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write each entity's bronze and silver tables, enforcing primary key and column width constraints."""
    wh = Warehouse.over_landed(spark, folder)
    candidates = [
        WriteCandidate(layer, entity, read_table(name))
        for layer, read_table in (("bronze", wh.bronze), ("silver", wh.silver))
        for name, entity in ENTITIES.items()
    ]
    return replace_if_valid(TableStore.temporary(spark), candidates)


def implausible_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report silver records with inconsistent values, such as loans that end before they start."""
    return plausibility.implausible_records(Warehouse.over_landed(spark, folder))


def repair_month_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose dates day-first parsing rejects or misreads, with the most likely intended date."""
    return plausibility.repair_month_first_dates(
        read_landed(spark, folder, "raw_transactions")
    )
