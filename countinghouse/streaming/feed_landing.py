"""Streaming ingestion of transaction files. Invalid lines are quarantined without rejecting the whole file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.quality.feeds import parse_lines
from countinghouse.schema import TRANSACTIONS, to_ddl
from countinghouse.sources.store import TableStore
from countinghouse.streaming.jobs import stream_writer

JOB_NAME = "feed_landing"
_STORED_SCHEMA = f"file_name string, line_no bigint, line_text string, {to_ddl(TRANSACTIONS.text_columns)}, status string"


def _lines_folder(store: TableStore) -> str:
    return f"{store.location}/streams/{JOB_NAME}/lines"


def start_feed_landing(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of file lines into one Parquet table partitioned by `status`.

    Bronze and quarantined rows are partitions of the same table, so Spark's file sink commits both atomically.
    """
    parsed_df = parse_lines(lines.filter("line_no <> 1"))
    output_df = parsed_df.withColumn(
        "line_text", F.when(F.col("status") != "landed", F.col("line_text"))
    )
    return (
        stream_writer(output_df, store, JOB_NAME, every)
        .format("parquet")
        .partitionBy("status")
        .start(_lines_folder(store))
    )


def _read_stored_lines(store: TableStore) -> DataFrame:
    return store.spark.read.schema(_STORED_SCHEMA).parquet(_lines_folder(store))


def read_line_outcomes(store: TableStore) -> DataFrame:
    """Return every ingested data line with its status and parsed values."""
    return _read_stored_lines(store).select(
        "file_name", "line_no", "status", *TRANSACTIONS.columns
    )


def landed_transactions(store: TableStore) -> DataFrame:
    """Return the bronze table: the valid lines, with all transaction fields as strings."""
    return read_line_outcomes(store).filter(F.col("status") == "landed").drop("status")


def quarantined_lines(store: TableStore) -> DataFrame:
    """Return the lines that are malformed or have too many fields, with their raw text."""
    invalid_df = _read_stored_lines(store).filter(F.col("status") != "landed")
    return invalid_df.select("file_name", "line_no", "status", "line_text")
