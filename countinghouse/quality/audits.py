"""Data quality audits and column profiles that show source system owners what to fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import parse_date, parse_month_first
from countinghouse.functions.text import folded, is_filled
from countinghouse.marts.estimates import HLL_BITS
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    union_by_name,
    aggregate_by,
)
from countinghouse.operators.joins import flag_known_ids
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES, Entity, silver_columns_of_type


def duplicate_keys(wh: Warehouse) -> DataFrame:
    """List each duplicate raw id with its row count, distinct version count and retained row number."""

    def find_duplicates(entity: Entity) -> DataFrame:
        versions_df = aggregate_by(
            wh.bronze(entity.name).filter(is_filled(entity.id_column)),
            folded(entity.id_column).alias("record_id"),
            *entity.columns[1:],
            copies=F.count("*"),
            row_no=F.min("row_no"),
        )
        id_counts_df = aggregate_by(
            versions_df,
            "record_id",
            row_count=F.sum("copies"),
            version_count=F.count("*"),
            first_row_no=F.min("row_no"),
        )
        return prepend_literal_columns(
            id_counts_df.filter(F.col("row_count") > 1), entity=entity.name
        )

    return union_by_name(find_duplicates(entity) for entity in ENTITIES.values())


def orphan_references(wh: Warehouse) -> DataFrame:
    """List silver rows whose foreign key is 'missing' (null or blank) or 'unknown' (unmatched), per relationship."""

    def find_orphans(child: Entity, parent: Entity) -> DataFrame:
        flagged_df = flag_known_ids(
            wh.silver(child.name),
            parent.id_column,
            wh.ids(parent.name),
            "has_parent",
            spread_by=child.id_column,
            keys_like=wh.nearest_stored(child.name),
        )
        orphans_df = flagged_df.filter(~F.col("has_parent")).select(
            F.col(child.id_column).alias("child_id"),
            F.col(parent.id_column).alias("parent_id"),
            F.when(is_filled(parent.id_column), "unknown")
            .otherwise("missing")
            .alias("reason"),
        )
        return prepend_literal_columns(
            orphans_df, child_entity=child.name, parent_entity=parent.name
        )

    return union_by_name(
        find_orphans(child, parent)
        for child in ENTITIES.values()
        for parent in child.parents
    )


def date_format_audit(wh: Warehouse) -> DataFrame:
    """Count the values in each raw date column by day-first parsing outcome.

    Outcomes are 'missing', 'unreadable', 'clear', 'ambiguous' (a different date if parsed month-first) or 'month_first'
    (only parses month-first). Date strings repeat heavily, so they are aggregated first and each is parsed once.
    """
    date_strings_df = union_by_name(
        prepend_literal_columns(
            wh.bronze(name).unpivot(
                [], silver_columns_of_type(name, "date"), "column_name", "text"
            ),
            entity=name,
        )
        for name in ENTITIES
    )
    parsed_df = aggregate_by(
        date_strings_df, "entity", "column_name", "text", rows=F.count("*")
    ).withColumns(
        {"day_first": parse_date("text"), "month_first": parse_month_first("text")}
    )
    outcome = (
        F.when(~is_filled("text"), "missing")
        .when(F.col("day_first") != F.col("month_first"), "ambiguous")
        .when(F.col("day_first").isNotNull(), "clear")
        .when(F.col("month_first").isNotNull(), "month_first")
        .otherwise("unreadable")
    )
    return aggregate_by(
        parsed_df,
        "entity",
        "column_name",
        outcome.alias("outcome"),
        row_count=F.sum("rows"),
    )


def column_profile(wh: Warehouse) -> DataFrame:
    """Profile each raw column's nulls, blanks, max length and estimated cardinality in one scan, shuffling no raw rows.

    A `distinct_raw` well above `distinct_folded` indicates inconsistent formatting of the same values.
    """

    def build_metric_inputs(name: str) -> list[Column]:
        # Reduce strings to numbers in compiled code first. HLL sketches need hashes anyway, as they skip empty strings.
        is_not_null = F.isnotnull(name)
        return [
            F.length(name).alias(f"{name}_length"),
            (F.trim(name) == "").alias(f"{name}_blank"),
            F.when(is_not_null, F.xxhash64(name)).alias(f"{name}_raw"),
            F.when(is_not_null, F.xxhash64(folded(name))).alias(f"{name}_folded"),
        ]

    def build_column_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(f"{name}_length")).alias("null_count"),
            F.count_if(f"{name}_blank").alias("blank_count"),
            F.max(f"{name}_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg(f"{name}_raw", HLL_BITS)).alias(
                "distinct_raw"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(f"{name}_folded", HLL_BITS)).alias(
                "distinct_folded"
            ),
        )

    def profile_entity(entity: Entity) -> DataFrame:
        metric_inputs_df = wh.bronze(entity.name).select(
            *[column for name in entity.columns for column in build_metric_inputs(name)]
        )
        stats_df = aggregate_by(
            metric_inputs_df, columns=F.array(*map(build_column_stats, entity.columns))
        )
        return prepend_literal_columns(
            stats_df.select(F.inline("columns")), entity=entity.name
        )

    return union_by_name(profile_entity(entity) for entity in ENTITIES.values())
