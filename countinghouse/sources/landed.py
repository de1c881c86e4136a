"""Readers for extracts landed as Parquet, with one `<table>.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.schema import ACCOUNTS, ENTITIES, TRANSACTIONS, to_ddl

_ORDER_COLUMNS = {"row_no": "bigint"}
_DELIVERY_COLUMNS = {"extract_date": "date", **_ORDER_COLUMNS}

LANDED_SCHEMAS = {
    **{
        f"raw_{name}": to_ddl(entity.text_columns | _ORDER_COLUMNS)
        for name, entity in ENTITIES.items()
    },
    "raw_transactions": to_ddl(TRANSACTIONS.text_columns | _DELIVERY_COLUMNS),
    "raw_account_updates": to_ddl(ACCOUNTS.text_columns | _DELIVERY_COLUMNS),
    "feed_lines": "file_name string, line_no bigint, line_text string",
}


def read_landed(
    spark: SparkSession, folder: str, table_name: str, like: str | None = None
) -> DataFrame:
    """Read a landed table using its declared schema, or the schema of the table named by `like`."""
    return spark.read.schema(LANDED_SCHEMAS[like or table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_landed(
    spark: SparkSession, input_path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a landed table as a stream of Parquet files arriving in `input_path`."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_path)


class LandedBronze(dict):
    """A lazily loaded mapping from `bronze.<entity>` names to landed `<extract>_<entity>` tables."""

    def __init__(self, spark: SparkSession, folder: str, extract: str = "raw"):
        self._spark = spark
        self._folder = folder
        self._extract = extract

    def __missing__(self, name: str) -> DataFrame:
        entity = name.removeprefix("bronze.")
        self[name] = read_landed(
            self._spark, self._folder, f"{self._extract}_{entity}", like=f"raw_{entity}"
        )
        return self[name]
