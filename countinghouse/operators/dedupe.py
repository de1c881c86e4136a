"""Deduplication and duplicate key detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.operators.joins import count_by_key, split_by_bloom_filter

# At this hash width, about 0.1% of a billion distinct keys collide with another key.
HASH_BITS = 40


def keep_first(
    df: DataFrame, keys: list[Column | str], order_by: Column | str, rows: int = 1
) -> DataFrame:
    """Return the first `rows` records per key, ordered by `order_by`, regardless of input partitioning.

    Spark applies the limit on both sides of the shuffle, so even a heavily skewed key shuffles at
    most `rows` records from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= rows)
        .drop("_position")
    )


def split_duplicate_candidates(
    df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be duplicated and rows whose key is guaranteed unique.

    Only a truncated hash of each key is shuffled. Hash collisions only add false positives to the candidates.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)
    return split_by_bloom_filter(
        df,
        key_hash,
        count_by_key(df.select(key_hash.alias("hash")))
        .filter("row_count > 1")
        .select("hash"),
    )


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return duplicated non-null values of `key` and their counts, as `key` and `row_count`."""
    counts = count_by_key(df.select(key.alias("key")))
    return counts.filter(F.col("key").isNotNull() & (F.col("row_count") > 1))
