"""Reader for source system CSV extracts. Spark's CSV parser is too permissive, so every line is validated first."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countinghouse.functions.csv_lines import (
    is_well_formed,
    split_fields,
    unquote,
    strip_trailing_cr,
)
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.schema import Entity, to_ddl
from countinghouse.sources.files import Folder
from countinghouse.sources.scratch import materialize

# UTF-8 with a header, optional double quoting with embedded quotes doubled, and surrounding whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The parser can drop this character from quoted values. It defaults to NUL; use LF, which never occurs in a line.
    "charToEscapeQuoteEscaping": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ERROR_PREVIEW_CHARS = 200


class MalformedExtractError(ValueError):
    """Raised when an extract fails CSV validation and must be rejected in full."""


def read_extract(
    spark: SparkSession, folder: str, entity: Entity, multiline: bool = False
) -> DataFrame:
    """Read `<entity>.csv`, a single file or a folder of files in name order, as string columns mapped by position.

    Empty fields are null. Raises `MalformedExtractError` if a file has no header, or if any line is blank, is not
    UTF-8, has the wrong number of fields or has a stray or unclosed quote. `row_no` preserves source order:
    it is a struct of the file name, the file block offset and an ID that increases monotonically within the block.

    Set `multiline` only if quoted values contain line breaks, because reassembling records requires a shuffle.
    """
    name = f"{entity.name}.csv"
    if not Folder(spark, folder).has(name):
        raise FileNotFoundError(f"the extract {name} is missing from {folder}")
    lines_df = spark.read.text(f"{folder}/{name}", lineSep="\n" if multiline else None)
    file_count = len(lines_df.inputFiles())
    if not file_count:
        raise FileNotFoundError(f"the extract {name} in {folder} holds no file")

    records_df = lines_df.withColumn("row_no", _place())
    if multiline:
        records_df = _merge_multiline_records(materialize(records_df))
    _require_well_formed(records_df, name, file_count, len(entity.columns))
    if multiline:
        data_df = records_df.filter("NOT is_header")
        fields_df = data_df.select(
            split_fields(F.col("value"), len(entity.columns)).alias("fields"), "row_no"
        )
        columns = [
            unquote(F.col("fields")[index]).alias(column)
            for index, column in enumerate(entity.columns)
        ]
        return fields_df.select(*columns, "row_no")
    reader = spark.read.schema(to_ddl(entity.text_columns)).options(**CSV_DIALECT)
    return reader.csv(f"{folder}/{name}", mode="FAILFAST").withColumn(
        "row_no", _place()
    )


def _place() -> Column:
    return F.struct(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("sequence"),
    )


def _require_well_formed(
    records_df: DataFrame, name: str, file_count: int, field_count: int
) -> None:
    line = F.col("value")
    is_malformed = ~(F.is_valid_utf8(line) & is_well_formed(line, field_count))
    per_file_df = records_df.groupBy("row_no.file_name").agg(
        F.count_if(is_malformed).alias("bad")
    )
    header_count, malformed_count = per_file_df.agg(F.count("*"), F.sum("bad")).first()
    if header_count < file_count:
        raise MalformedExtractError(
            f"{file_count - header_count} of the {file_count} files of {name} lack even a header"
        )
    if malformed_count:
        preview = F.left(F.make_valid_utf8(line), F.lit(ERROR_PREVIEW_CHARS))
        file_name, first_malformed = (
            records_df.filter(is_malformed)
            .orderBy("row_no")
            .select("row_no.file_name", preview)
            .first()
        )
        raise MalformedExtractError(
            f"{malformed_count} lines are not {field_count} well-formed fields; the first is in {file_name}: {first_malformed!r}"
        )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into CSV records. A line continues a record if an odd number of quotes precede it in its file."""
    block_keys = ["file_name", "block_start"]
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines_df = lines_df.select(
        "row_no.*", "row_no", "value", quote_count.alias("quotes")
    )
    line_window = (
        Window.partitionBy(*block_keys)
        .orderBy("sequence")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_df = lines_df.withColumn(
        "parity", (F.sum("quotes").over(line_window) - F.col("quotes")) % 2
    )

    # Record boundaries depend on the quote parity of prior blocks, so find each block's last start for both parities.
    last_starts = F.array(
        *(
            F.max(F.when(F.col("parity") == parity, F.col("row_no")))
            for parity in (0, 1)
        )
    )
    header_row_no = F.min(F.when(F.col("block_start") == 0, F.col("row_no")))
    blocks_df = aggregate_by(
        lines_df,
        *block_keys,
        quotes=F.sum("quotes"),
        last_starts=last_starts,
        header=header_row_no,
    )
    blocks_df = blocks_df.withColumn(
        "carried",
        (F.coalesce(F.sum("quotes").over(prior_blocks_window), F.lit(0)) % 2).cast(
            "int"
        ),
    )
    prior_record_start = (
        F.max(F.col("last_starts")[F.col("carried")])
        .over(prior_blocks_window)
        .alias("open_record")
    )

    local_record_start = F.max(
        F.when(F.col("parity") == F.col("carried"), F.col("row_no"))
    ).over(line_window)
    joined_df = lines_df.join(
        blocks_df.select(*block_keys, "carried", "header", prior_record_start),
        block_keys,
    )
    joined_df = joined_df.withColumn(
        "record", F.coalesce(local_record_start, "open_record")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row_no", "value")))["value"], "\n"
    )
    is_header = F.bool_or(F.col("row_no").eqNullSafe(F.col("header")))
    records_df = aggregate_by(
        joined_df, "record", value=record_text, is_header=is_header
    ).withColumnRenamed("record", "row_no")
    return materialize(
        records_df.withColumn("value", strip_trailing_cr(F.col("value")))
    )
