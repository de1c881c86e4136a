"""Bronze-to-silver transformations: cast types, deduplicate by id, and flag invalid values without dropping them."""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions import text
from countinghouse.functions.dates import parse_date
from countinghouse.functions.numbers import in_range, parse_int, parse_money, parse_rate
from countinghouse.operators.aggregate import union_by_name
from countinghouse.operators.cleanse import Rule
from countinghouse.operators.dedupe import keep_first, split_duplicate_candidates
from countinghouse.operators.joins import (
    MATCH_ID,
    flag_known_ids,
    is_large,
    estimate_packed_partition_count,
    split_by_bloom_filter,
    split_by_skew,
    find_unmatched_ids,
)
from countinghouse.schema import ENTITIES, TRANSACTIONS, Entity, silver_columns_of_type
from countinghouse.sources.scratch import materialize

# Transaction type codes used by the source systems.
TRANSACTION_TYPES = {
    "WDRL": "Withdrawal",
    "DEP": "Deposit",
    "DBT": "Debit",
    "CR": "Credit",
    "TRF": "Transfer",
}
# Valid range for annual interest rates, in percent.
RATE_BOUNDS = (0, 100)
DEFAULT_CATEGORY = "Uncategorized"

# Date columns are parsed. Any other source column without a rule is only trimmed.
CLEANING_RULES: Mapping[str, Mapping[str, Rule]] = {
    "branches": {"city": text.folded},
    "customers": {
        "first_name": text.proper_case,
        "last_name": text.proper_case,
        "email": text.blank_to_null,
        "city": text.folded,
        "postcode": text.postcode,
        "annual_income": parse_money,
    },
    "accounts": {"current_balance": parse_money},
    "transactions": {
        "transaction_type": partial(text.decode_label, codes=TRANSACTION_TYPES),
        "amount": parse_money,
    },
    "loans": {
        "loan_type": text.proper_case,
        "loan_amount": parse_money,
        "interest_rate": parse_rate,
    },
    "complaints": {
        "complaint_category": partial(text.blank_to_default, default=DEFAULT_CATEGORY),
        "resolution_days": parse_int,
    },
}
# Validity flags that need no lookup. They are evaluated on the raw text, so a leading or trailing space makes
# an email invalid even though trimming removes it.
VALIDITY_FLAGS: Mapping[str, Mapping[str, Callable[[], Column]]] = {
    "customers": {"is_email_valid": lambda: text.is_email("email")},
    "loans": {
        "is_interest_rate_valid": lambda: in_range(
            parse_rate("interest_rate"), *RATE_BOUNDS
        )
    },
    "complaints": {
        "is_resolution_days_valid": lambda: in_range(
            parse_int("resolution_days"), low=0
        )
    },
}


@lru_cache(maxsize=len(ENTITIES))
def _cleaning_expressions(
    context: SparkContext, entity: str, date_formats: tuple[str, ...]
) -> dict[str, Column]:
    """Build an entity's cleaning expressions. Cached per SparkContext because this takes hundreds of JVM calls."""
    date_rules = dict.fromkeys(
        silver_columns_of_type(entity, "date"),
        partial(parse_date, extra_formats=date_formats),
    )
    rules = (
        dict.fromkeys(ENTITIES[entity].columns, F.trim)
        | date_rules
        | CLEANING_RULES[entity]
    )
    flags = {
        name: build_flag()
        for name, build_flag in VALIDITY_FLAGS.get(entity, {}).items()
    }
    return {name: rule(name) for name, rule in rules.items()} | flags


def standardize_rows(
    raw: DataFrame, entity: Entity, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply the cleaning rules to every raw row and add the row-level validity flags."""
    return raw.withColumns(
        _cleaning_expressions(
            raw.sparkSession.sparkContext, entity.name, tuple(date_formats)
        )
    )


def first_occurrences(
    raw: DataFrame, entity: Entity, *within: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean and deduplicate rows by id and any `within` columns, keeping the row with the lowest `row_no`.

    Values are cast before the shuffle, so it moves dates and decimals instead of strings, and Catalyst cannot
    inline the parsing expressions into downstream filters.
    """
    standardized_df = standardize_rows(
        raw.filter(text.is_filled(entity.id_column)), entity, date_formats
    )
    return keep_first(
        standardized_df, [text.upper(entity.id_column), *within], "row_no"
    )


def get_rejected_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows excluded from silver because their id is null or blank."""
    return raw.filter(~text.is_filled(entity.id_column))


def flag_valid_accounts(
    transactions_df: DataFrame, account_ids_df: DataFrame, raw: DataFrame
) -> DataFrame:
    """Add `is_valid_account` to the transactions that were cleaned from `raw`."""
    return flag_known_ids(
        transactions_df,
        "account_id",
        account_ids_df,
        "is_valid_account",
        spread_by="transaction_id",
        keys_like=raw,
    )


def _flag_by_unknown_accounts(
    transactions_df: DataFrame, unknown_ids_df: DataFrame, raw: DataFrame
) -> DataFrame:
    """Like `flag_valid_accounts`, but join on all referenced unknown ids, usually far fewer than the known ids."""
    num_partitions = estimate_packed_partition_count(raw, unknown_ids_df)
    flagged_df = flag_known_ids(
        transactions_df,
        "account_id",
        unknown_ids_df,
        "_unknown",
        spread_by="transaction_id",
        keys_like=raw,
        packed_parts=num_partitions,
    )
    return flagged_df.withColumn(
        "is_valid_account", F.isnotnull("account_id") & ~F.col("_unknown")
    ).drop("_unknown")


def clean_rows(
    raw: DataFrame,
    entity: Entity,
    account_ids_df: DataFrame | None = None,
    date_formats: Sequence[str] = (),
    *,
    sifted: bool = False,
) -> DataFrame:
    """Clean and deduplicate an extract. Transactions are flagged against `account_ids_df`, which may have duplicates.

    With `sifted`, a large extract is scanned eagerly for duplicate ids and unknown accounts, and only the candidate
    rows are shuffled. This is worthwhile when all columns are needed.
    """
    deduplicate = partial(first_occurrences, entity=entity, date_formats=date_formats)
    if not (sifted and is_large(raw)):
        deduped_df = deduplicate(raw)
        return (
            flag_valid_accounts(deduped_df, account_ids_df.distinct(), raw)
            if entity is TRANSACTIONS
            else deduped_df
        )
    candidates_df, passthrough_df = split_duplicate_candidates(
        raw.filter(text.is_filled(entity.id_column)), text.folded(entity.id_column)
    )
    if entity is TRANSACTIONS:
        account_key = text.folded("account_id")
        unknown_ids_df = materialize(
            find_unmatched_ids(raw.select(account_key.alias(MATCH_ID)), account_ids_df)
        )
        orphan_candidates_df, passthrough_df = split_by_bloom_filter(
            passthrough_df, account_key, unknown_ids_df
        )
        candidates_df = candidates_df.union(orphan_candidates_df)
        passthrough_df = passthrough_df.withColumn("is_valid_account", F.lit(True))
    candidates_df = materialize(candidates_df)
    deduped_df = union_by_name(
        map(deduplicate, split_by_skew(candidates_df, text.folded(entity.id_column)))
    )
    if entity is TRANSACTIONS:
        deduped_df = _flag_by_unknown_accounts(
            deduped_df, unknown_ids_df, candidates_df
        )
    # Like a shuffle, the generator stops Catalyst from inlining the parsing expressions into downstream filters.
    standardized_df = standardize_rows(passthrough_df, entity, date_formats).select(
        F.inline(F.array(F.struct("*")))
    )
    return deduped_df.unionByName(standardized_df)
