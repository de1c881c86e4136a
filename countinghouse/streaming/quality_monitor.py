"""Streaming data quality metrics: counts of invalid and late rows per transaction delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.functions.text import is_filled, upper
from countinghouse.operators.aggregate import union_by_name, sum_measures, aggregate_by
from countinghouse.operators.joins import MATCH_ID
from countinghouse.plans.silver import standardize_rows
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import TRANSACTIONS, to_ddl
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import Load, TableStore
from countinghouse.streaming.jobs import start_micro_batch_loads

DEFECTS_TABLE = "live.delivery_quality"
LATE_AFTER_DAYS = 7
COUNT_COLUMNS = (
    "row_count",
    "missing_id_count",
    "invalid_account_ref_count",
    "unparseable_date_count",
    "non_numeric_amount_count",
    "late_count",
)
_STORED_SCHEMA = to_ddl(
    {"extract_date": "date", **dict.fromkeys(COUNT_COLUMNS, "bigint")}
)


def _count_defects(raw_df: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Count defects per extract date and account id, aggregating before the join to avoid skew from hot accounts."""
    account_counts = aggregate_by(
        standardize_rows(raw_df, TRANSACTIONS),
        "extract_date",
        upper("account_id").alias(MATCH_ID),
        row_count=F.count("*"),
        missing_id_count=F.count_if(~is_filled("transaction_id")),
        unparseable_date_count=F.count_if(F.isnull("transaction_date")),
        non_numeric_amount_count=F.count_if(F.isnull("amount")),
        late_count=F.count_if(
            F.datediff("extract_date", "transaction_date") > LATE_AFTER_DAYS
        ),
    )
    joined = account_counts.join(
        account_ids.withColumn("known", F.lit(True)), MATCH_ID, "left"
    )
    return joined.withColumn(
        "invalid_account_ref_count",
        F.when(F.col("known"), 0).otherwise(F.col("row_count")),
    )


def start_quality_monitor(
    transactions: DataFrame, wh: Warehouse, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that adds each batch's counts, including duplicates, to the stored totals per extract date."""
    account_ids = materialize(wh.ids("accounts"))

    def process_batch(load: Load, batch: DataFrame) -> None:
        combined_counts = union_by_name(
            [
                load.or_empty(DEFECTS_TABLE, _STORED_SCHEMA),
                _count_defects(batch, account_ids),
            ]
        )
        load.replace(
            DEFECTS_TABLE,
            aggregate_by(
                combined_counts, "extract_date", **sum_measures(*COUNT_COLUMNS)
            ),
        )

    return start_micro_batch_loads(
        transactions, store, DEFECTS_TABLE, process_batch, every
    )


def delivery_quality(store: TableStore) -> DataFrame:
    """Return the current counts, one row per extract date. An input row can contribute to several counts."""
    return store.snapshot().or_empty(DEFECTS_TABLE, _STORED_SCHEMA)
