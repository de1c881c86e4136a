"""Report the dates and fact rows recovered by loading with additional date formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import parse_date, parse_format
from countinghouse.functions.text import folded, is_filled, upper
from countinghouse.operators.aggregate import prepend_literal_columns, union_by_name
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import is_large, bloom_prefilter
from countinghouse.plans.gold import RECORD_ID
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES, Entity, silver_columns_of_type
from countinghouse.sources.scratch import materialize

# Required date columns: a record is excluded from its fact table if the date is null.
FACT_DATES = ("transaction_date", "loan_start_date", "complaint_date")


def find_recovered_dates(wh: Warehouse, date_formats: Sequence[str]) -> DataFrame:
    """List date strings in retained rows that match no standard format, for a warehouse loaded with `date_formats`.

    `loaded_date` is the silver value and `matched_format` is the format that parsed it; both are null if none matched.
    `added_to_fact` is true if the record is in its fact table only because this date was recovered.
    """
    format_matches = [
        F.when(parse_format("raw_text", pattern).isNotNull(), pattern)
        for pattern in date_formats
    ]
    matched_format = F.coalesce(*format_matches, F.lit(None).cast("string")).alias(
        "matched_format"
    )
    return union_by_name(
        _find_unparsed_dates(wh, entity) for entity in ENTITIES.values()
    ).select(
        "entity",
        F.col("id").alias("record_id"),
        "column_name",
        "raw_text",
        "loaded_date",
        matched_format,
        "added_to_fact",
    )


def _find_unparsed_dates(wh: Warehouse, entity: Entity) -> DataFrame:
    date_columns = silver_columns_of_type(entity.name, "date")
    raw_df = wh.bronze(entity.name)
    unparsed_exprs = {
        f"raw_{name}": F.when(is_filled(name) & parse_date(name).isNull(), F.col(name))
        for name in date_columns
    }
    keyed_df = raw_df.filter(is_filled(entity.id_column)).withColumn(
        RECORD_ID, folded(entity.id_column)
    )
    silver_df = wh.silver(entity.name).withColumns(
        {RECORD_ID: upper(entity.id_column), "id": F.col(entity.id_column)}
    )
    if is_large(raw_df):
        # Prefilter to ids with an unparsed date in any row, since only those can have one in their first row.
        unparsed_ids_df = materialize(
            keyed_df.withColumns(unparsed_exprs)
            .dropna(how="all", subset=list(unparsed_exprs))
            .select(RECORD_ID)
        )
        keyed_df = bloom_prefilter(keyed_df, RECORD_ID, unparsed_ids_df)
        silver_df = bloom_prefilter(silver_df, RECORD_ID, unparsed_ids_df)
    deduped_df = keep_first(keyed_df.withColumns(unparsed_exprs), [RECORD_ID], "row_no")
    unparsed_df = deduped_df.select(RECORD_ID, *unparsed_exprs).dropna(
        how="all", subset=list(unparsed_exprs)
    )
    is_fact_eligible = (
        F.col("is_valid_account")
        if "is_valid_account" in silver_df.columns
        else F.lit(True)
    )

    def build_date_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"raw_{name}").alias("raw_text"),
            F.col(name).alias("loaded_date"),
            (F.isnotnull(name) & is_fact_eligible & F.lit(name in FACT_DATES)).alias(
                "added_to_fact"
            ),
        )

    unpivoted_df = unparsed_df.join(silver_df, RECORD_ID).select(
        "id", F.inline(F.array(*map(build_date_struct, date_columns)))
    )
    return prepend_literal_columns(
        unpivoted_df.dropna(subset="raw_text"), entity=entity.name
    )
