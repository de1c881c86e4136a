"""Cross-field plausibility checks for values that are well formed but logically inconsistent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import parse_month_first
from countinghouse.functions.text import has_label, upper
from countinghouse.operators.aggregate import prepend_literal_columns, union_by_name
from countinghouse.operators.joins import MATCH_ID, lookup_by_id
from countinghouse.plans.silver import first_occurrences
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES, TRANSACTIONS


def _find_rule_violations(
    entity: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    findings_df = df.select(
        F.col(ENTITIES[entity].id_column).alias("record_id"),
        F.explode(violated_rules).alias("finding"),
    )
    return prepend_literal_columns(
        findings_df.filter(F.isnotnull("finding")), entity=entity
    )


def implausible_records(wh: Warehouse) -> DataFrame:
    """Return one row per silver record and violated rule, based on its own fields, its account and the as-of date."""
    as_of = F.lit(wh.as_of)
    open_dates_df = wh.silver("accounts").select(
        upper("account_id").alias(MATCH_ID), "open_date"
    )
    transactions_df = lookup_by_id(
        wh.silver("transactions"),
        "account_id",
        open_dates_df,
        spread_by="transaction_id",
        keys_like=wh.nearest_stored("transactions"),
    )
    rules = {
        "customers": {
            "born_in_future": F.col("date_of_birth") > as_of,
            "joined_before_birth": F.col("customer_since") < F.col("date_of_birth"),
            "negative_income": F.col("annual_income") < 0,
        },
        "accounts": {
            "opened_in_future": F.col("open_date") > as_of,
            "closed_with_balance": has_label("account_status", "Closed")
            & (F.col("current_balance") != 0),
        },
        "transactions": {
            "dated_in_future": F.col("transaction_date") > as_of,
            "before_account_opened": F.col("transaction_date") < F.col("open_date"),
        },
        "loans": {
            "ends_before_start": F.col("loan_end_date") < F.col("loan_start_date"),
            "nothing_lent": F.col("loan_amount") <= 0,
        },
        "complaints": {
            "dated_in_future": F.col("complaint_date") > as_of,
            "open_with_resolution_time": has_label("complaint_status", "Open")
            & F.col("is_resolution_days_valid"),
        },
    }
    return union_by_name(
        _find_rule_violations(
            entity,
            transactions_df if entity == "transactions" else wh.silver(entity),
            entity_rules,
        )
        for entity, entity_rules in rules.items()
    )


def repair_month_first_dates(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated transactions whose date is more plausible parsed month-first, given the extract date.

    A transaction cannot be delivered before it occurs and is rarely delivered long after. The month-first date
    is therefore used if it is on or before the extract date and the day-first date is null, after the extract date
    or earlier than the month-first date. `repair` is 'recovered' if the loaded date was null, otherwise 'corrected'.
    """
    deduplicated_df = first_occurrences(
        raw_df.withColumn("raw_text", F.col("transaction_date")), TRANSACTIONS
    )
    parsed_df = deduplicated_df.select(
        "transaction_id",
        "raw_text",
        "extract_date",
        F.col("transaction_date").alias("loaded_date"),
        parse_month_first("raw_text").alias("repaired_date"),
    )
    loaded_date = F.col("loaded_date")
    repaired_date = F.col("repaired_date")
    extract_date = F.col("extract_date")
    needs_repair = (repaired_date <= extract_date) & (
        loaded_date.isNull()
        | (loaded_date > extract_date)
        | (loaded_date < repaired_date)
    )
    return parsed_df.filter(needs_repair).withColumn(
        "repair", F.when(loaded_date.isNull(), "recovered").otherwise("corrected")
    )
