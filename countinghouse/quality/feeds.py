"""Validate incoming transaction files line by line before ingesting any of their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.csv_lines import split_fields, unquote, strip_trailing_cr
from countinghouse.functions.text import any_exceeds_max_length
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.schema import TRANSACTIONS, Entity
from countinghouse.sources.store import TableStore

FILE_REPORT = "report.feed_files"
ACCEPTED_ROWS = "bronze.feed_transactions"


def parse_lines(lines_df: DataFrame, entity: Entity = TRANSACTIONS) -> DataFrame:
    """Parse each line into the entity's string columns and add a `status`. Also supports streaming DataFrames.

    The status is 'header', 'malformed' (all values are null), 'overwide' or 'landed'. Values are unquoted
    but otherwise unchanged.
    """
    fields = split_fields(strip_trailing_cr(F.col("line_text")), len(entity.columns))
    status = (
        F.when(F.isnull("fields"), "malformed")
        .when(any_exceeds_max_length(entity.widths), "overwide")
        .otherwise("landed")
    )
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(
            {
                name: unquote(F.col("fields")[index])
                for index, name in enumerate(entity.columns)
            }
        )
        .withColumn("status", F.when(F.col("line_no") == 1, "header").otherwise(status))
        .drop("fields")
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Summarize the invalid lines in each file. A file is `accepted` only if it has none."""
    status = F.col("status")
    file_stats_df = aggregate_by(
        parsed_df,
        "file_name",
        data_lines=F.count_if(status != "header"),
        malformed_lines=F.count_if(status == "malformed"),
        overwide_lines=F.count_if(status == "overwide"),
        first_bad_line=F.min(
            F.when(status.isin("malformed", "overwide"), F.col("line_no"))
        ),
    )
    is_accepted = F.isnull("first_bad_line")
    return file_stats_df.withColumns(
        {
            "accepted": is_accepted,
            "rows_landed": F.col("data_lines") * is_accepted.cast("int"),
        }
    )


def ingest_valid_files(lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Write all rows from accepted files, skip rejected files, and return the validation report for every file."""
    with store.load() as load:
        report_df = load.replace(FILE_REPORT, validate_files(parse_lines(lines_df)))
        accepted_files_df = report_df.filter("accepted").select("file_name")
        data_lines_df = lookup_join(
            lines_df.filter("line_no <> 1"),
            accepted_files_df,
            ["file_name"],
            how="inner",
            spread_by="line_no",
        )
        load.replace(
            ACCEPTED_ROWS,
            parse_lines(data_lines_df).select(
                *TRANSACTIONS.columns, "file_name", "line_no"
            ),
        )
    return report_df
