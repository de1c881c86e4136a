"""Audit reports for each load, computed from the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.numbers import money_sum, zero_if_null
from countinghouse.functions.text import is_filled
from countinghouse.marts.views import VIEWS
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    union_by_name,
    sum_measures,
    aggregate_by,
)
from countinghouse.operators.joins import count_by_key
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES, GOLD_SCHEMAS, Entity, silver_columns_of_type
from countinghouse.sources.scratch import create_local_dataframe

FACT_MEASURES = {
    "fact_transactions": "Amount",
    "fact_loans": "LoanAmount",
    "fact_complaints": "ResolutionDays",
}


def _count_value_frequencies(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the `rows` per `value` of each source column. ID columns have high cardinality and are counted separately."""
    id_columns = [table.id_column for table in (entity, *entity.parents)]
    non_id_values = bronze_df.unpivot(
        [],
        [name for name in entity.columns if name not in id_columns],
        "column_name",
        "value",
    )
    id_counts = [
        prepend_literal_columns(
            count_by_key(bronze_df.select(name)).toDF("value", "rows"), column_name=name
        )
        for name in id_columns
    ]
    return prepend_literal_columns(
        union_by_name(
            [
                *id_counts,
                aggregate_by(non_id_values, "column_name", "value", rows=F.count("*")),
            ]
        ),
        entity=entity.name,
    )


def bronze_report(wh: Warehouse) -> DataFrame:
    """Return control totals for each source column, for reconciliation with the source system."""
    frequencies = union_by_name(
        _count_value_frequencies(wh.bronze(name), entity)
        for name, entity in ENTITIES.items()
    )
    # List every column so that empty tables still get one report row per column.
    all_columns_df = create_local_dataframe(
        wh.spark,
        [
            (name, column)
            for name, entity in ENTITIES.items()
            for column in entity.columns
        ],
        "entity string, column_name string",
    )
    return aggregate_by(
        union_by_name([frequencies, all_columns_df]),
        "entity",
        "column_name",
        row_count=F.sum("rows"),
        null_count=F.sum(F.when(F.col("value").isNull(), F.col("rows"))),
        distinct_count=F.count("value"),
        total_chars=F.sum(F.length("value") * F.col("rows")),
    ).fillna(0)


def _count_any(conditions: list[Column]) -> Column:
    return F.count_if(F.array_contains(F.array(F.lit(False), *conditions), True))


def silver_report(wh: Warehouse) -> DataFrame:
    """Reconcile bronze and silver row counts per entity, and count loaded rows that are flagged or missing a date."""
    summaries = []
    for name, entity in ENTITIES.items():
        bronze_counts = aggregate_by(
            wh.bronze(name),
            rows_read=F.count("*"),
            rows_rejected=F.count_if(~is_filled(entity.id_column)),
        )
        silver_counts = aggregate_by(
            wh.silver(name),
            rows_loaded=F.count("*"),
            rows_flagged=_count_any(
                [~F.col(flag) for flag in silver_columns_of_type(name, "boolean")]
            ),
            rows_missing_date=_count_any(
                [
                    F.isnull(date_column)
                    for date_column in silver_columns_of_type(name, "date")
                ]
            ),
        )
        summaries += [
            prepend_literal_columns(bronze_counts, entity=name),
            prepend_literal_columns(silver_counts, entity=name),
        ]
    counts = union_by_name(summaries)
    return aggregate_by(counts, "entity", **sum_measures(*counts.columns[1:])).select(
        "entity",
        "rows_read",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")).alias(
            "duplicates_removed"
        ),
        "rows_loaded",
        "rows_flagged",
        "rows_missing_date",
    )


def gold_report(wh: Warehouse) -> DataFrame:
    """Return each gold table's row count, unresolved key counts and measure total. Inapplicable metrics are null."""
    # The date dimension has a fixed size, so broadcast it to avoid shuffling the fact tables.
    dates_df = F.broadcast(wh.gold("dim_date").select("DateKey", "FullDate"))
    summaries = []
    for table, columns in GOLD_SCHEMAS.items():
        df = wh.gold(table)
        metrics = {"row_count": F.count("*")}
        for metric, key in (
            ("without_customer", "CustomerKey"),
            ("without_branch", "BranchKey"),
        ):
            if key in columns:
                metrics[metric] = F.count_if(F.isnull(key))
        if table in FACT_MEASURES:
            df = df.join(dates_df, "DateKey", "left")
            metrics["outside_calendar"] = F.count_if(F.isnull("FullDate"))
            metrics["measure_total"] = zero_if_null(money_sum(FACT_MEASURES[table]))
        summaries.append(
            prepend_literal_columns(aggregate_by(df, **metrics), table_name=table)
        )
    return union_by_name(summaries)


def build_refresh_report(wh: Warehouse, gate_passed: bool) -> DataFrame:
    """Return the row count of every table and reporting view, along with the quality gate result."""
    objects = [
        *[("bronze", entity, wh.bronze(entity)) for entity in ENTITIES],
        *[("silver", entity, wh.silver(entity)) for entity in ENTITIES],
        *[("gold", table, wh.gold(table)) for table in GOLD_SCHEMAS],
        *[("view", name, view(wh)) for name, view in VIEWS.items()],
    ]
    return union_by_name(
        prepend_literal_columns(
            aggregate_by(df, row_count=F.count("*")), layer=layer, object_name=name
        )
        for layer, name, df in objects
    ).withColumn("gate_passed", F.lit(gate_passed))
