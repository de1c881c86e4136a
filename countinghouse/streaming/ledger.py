"""Convert a stream with duplicate and late transactions into exact changes to the transaction fact table.

A transaction's first occurrence may arrive after a duplicate has been counted, and no watermark bounds the
delay. Spark's streaming deduplication can neither retract a row nor evict an id in that case, so the
ids are tracked in a stored table instead of in executor state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.incremental.merge import MergeResult, UpsertTable
from countinghouse.operators.joins import MATCH_ID, lookup_by_id
from countinghouse.plans.silver import first_occurrences
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import TRANSACTIONS, Entity
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import Load


def build_account_parent_lookup(wh: Warehouse, parent: Entity) -> DataFrame:
    """Map each account's `match_id` to its known customer or branch id, materialized once for all batches."""
    parents = wh.silver(parent.name).select(
        upper(parent.id_column).alias(MATCH_ID), parent.id_column
    )
    accounts = wh.silver("accounts").select(
        "account_id", F.col(parent.id_column).alias("named")
    )
    joined = lookup_by_id(accounts, "named", parents, spread_by="account_id")
    return materialize(
        joined.select(upper("account_id").alias(MATCH_ID), parent.id_column)
    )


def merge_batch(
    load: Load, ledger: UpsertTable, batch: DataFrame, account_lookup: DataFrame
) -> MergeResult:
    """Deduplicate raw transactions and upsert their ids and tracked columns into the ledger.

    A row excluded from the fact table by an invalid account or date can still supersede a valid row. It is stored
    with a null `transaction_date`.
    """
    known_accounts = account_lookup.withColumn("has_account", F.lit(True))
    deduplicated = first_occurrences(batch, TRANSACTIONS)
    entries = lookup_by_id(
        deduplicated,
        "account_id",
        known_accounts,
        spread_by="transaction_id",
        keys_like=batch,
    ).withColumns(
        {
            MATCH_ID: upper("transaction_id"),
            "transaction_date": F.when(F.col("has_account"), F.col("transaction_date")),
        }
    )
    return ledger.merge(load, entries.select(MATCH_ID, "row_no", *ledger.remembered))
